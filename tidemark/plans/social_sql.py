"""DuckDB statements stating what the social network jobs return."""

from tidemark.functions.codes import CA_PROVINCES, COUNTRIES, US_STATES


def _list(xs) -> str:
    return "[" + ", ".join(f"'{x}'" for x in xs) + "]"


REGISTRY_SQL = """
WITH s AS (SELECT * FROM social_events WHERE action = 'signup' AND login IS NOT NULL),
w AS (SELECT min(seq) AS seq FROM s GROUP BY lower(login)),
i AS (SELECT seq, row_number() OVER (ORDER BY seq) AS id FROM w)
SELECT s.seq, s.login, coalesce(i.id, -1)::BIGINT AS assigned_id FROM s LEFT JOIN i USING (seq)"""

_EDGES = """f AS (SELECT * FROM social_events WHERE action IN ('follow', 'unfollow') AND other_uid IS NOT NULL),
g AS (SELECT uid, other_uid, max(seq) FILTER (WHERE action = 'unfollow') AS cut, arg_max(action, seq) AS last
      FROM f GROUP BY ALL),
edges AS (SELECT g.uid AS follower, g.other_uid AS followee,
            (SELECT arg_min(ts, seq) FROM f WHERE f.uid = g.uid AND f.other_uid = g.other_uid AND f.action = 'follow'
               AND (g.cut IS NULL OR f.seq > g.cut)) AS since
          FROM g WHERE last = 'follow')"""

FOLLOW_EDGES_SQL = "WITH " + _EDGES + " SELECT * FROM edges"

_POSTS = """u AS (SELECT uid, arg_min(login, seq) AS login FROM social_events WHERE action = 'signup' GROUP BY uid),
ap AS (SELECT p.status_id, p.uid, u.login, p.message, p.data, p.ts AS posted FROM social_events p JOIN u USING (uid)
       WHERE p.action = 'post' AND p.status_id IS NOT NULL),
dl AS (SELECT d.status_id, d.uid, d.seq AS del_seq, d.ts AS deleted_at FROM social_events d
       JOIN ap ON ap.status_id = d.status_id AND ap.uid = d.uid WHERE d.action = 'delete'),
st AS (SELECT * FROM ap WHERE NOT EXISTS (SELECT 1 FROM dl WHERE dl.status_id = ap.status_id AND dl.uid = ap.uid))"""

LIVE_POSTS_SQL = "WITH " + _POSTS + " SELECT * FROM st"

USER_COUNTS_SQL = "WITH " + _EDGES + ", " + _POSTS + """
SELECT uid, (SELECT count(*) FROM edges WHERE followee = u.uid) AS followers,
       (SELECT count(*) FROM edges WHERE follower = u.uid) AS following,
       (SELECT count(*) FROM st WHERE st.uid = u.uid) AS posts FROM u"""

_TIMELINE = """tl AS (SELECT * FROM (
  SELECT e.follower AS uid, p.status_id, p.posted,
         row_number() OVER (PARTITION BY e.follower ORDER BY p.posted DESC, p.status_id DESC) AS position
  FROM edges e JOIN {posts} p ON p.uid = e.followee WHERE p.uid <> e.follower) WHERE position <= 1000)"""

HOME_TIMELINES_SQL = "WITH " + _EDGES + ", " + _POSTS + ", " + _TIMELINE.format(posts="st") + """
SELECT uid, status_id, position::INTEGER AS position FROM tl"""

FIRST_TIMELINE_PAGE_SQL = "WITH " + _EDGES + ", " + _POSTS + ", " + _TIMELINE.format(posts="ap") + """
SELECT tl.uid, tl.status_id, tl.position::INTEGER AS position, st.message, st.login
FROM tl JOIN st ON st.status_id = tl.status_id WHERE tl.position <= 30"""

PURGED_ENTRIES_SQL = "WITH " + _POSTS + """,
f AS (SELECT uid AS follower, other_uid AS author, seq, action FROM social_events
      WHERE action IN ('follow', 'unfollow') AND other_uid IS NOT NULL)
SELECT DISTINCT f.follower AS uid, dl.status_id, dl.deleted_at FROM
(SELECT * FROM dl QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY del_seq) = 1) dl JOIN f ON f.author = dl.uid
WHERE f.seq = (SELECT max(seq) FROM f f2 WHERE f2.follower = f.follower AND f2.author = f.author AND f2.seq < dl.del_seq)
  AND f.action = 'follow'"""

_CHAT = """m AS (SELECT chat_id, row_number() OVER (PARTITION BY chat_id ORDER BY seq) AS message_id, uid AS sender,
                  message, ts, seq, recipients FROM social_events WHERE action = 'chat_send' AND chat_id IS NOT NULL),
mem AS (SELECT DISTINCT chat_id, unnest(list_append(coalesce(recipients, []), sender)) AS uid FROM m WHERE message_id = 1),
mem1 AS (SELECT * FROM mem WHERE uid IS NOT NULL),
lf AS (SELECT chat_id, uid, max(seq) AS fseq FROM social_events WHERE action = 'chat_fetch' AND chat_id IS NOT NULL
       GROUP BY ALL),
cur AS (SELECT mem1.chat_id, mem1.uid,
          coalesce((SELECT max(message_id) FROM m WHERE m.chat_id = mem1.chat_id AND m.seq < lf.fseq), 0) AS cursor
        FROM mem1 LEFT JOIN lf USING (chat_id, uid))"""

CHAT_LOG_SQL = "WITH " + _CHAT + " SELECT chat_id, message_id::BIGINT AS message_id, sender, message, ts FROM m"

PENDING_SQL = "WITH " + _CHAT + """
SELECT cur.chat_id, cur.uid, m.message_id::BIGINT AS message_id FROM cur JOIN m ON m.chat_id = cur.chat_id
WHERE m.message_id > cur.cursor"""

KEPT_MESSAGES_SQL = "WITH " + _CHAT + """, fl AS (SELECT chat_id, min(cursor) AS floor FROM cur GROUP BY chat_id)
SELECT m.chat_id, m.message_id::BIGINT AS message_id FROM m JOIN fl USING (chat_id) WHERE m.message_id > fl.floor"""

GUILD_PREFIX_SQL = """
WITH g AS (SELECT guild, member, arg_max(action, seq) AS a FROM social_events
           WHERE action IN ('guild_join', 'guild_leave') AND guild IS NOT NULL AND member IS NOT NULL GROUP BY ALL),
r AS (SELECT guild, member, row_number() OVER (PARTITION BY guild ORDER BY member) AS position FROM g
      WHERE a = 'guild_join' AND starts_with(member, 'ma'))
SELECT guild, member, position::INTEGER AS position FROM r WHERE position <= 10"""

_LOC = f"""l AS (SELECT uid, arg_max(country, seq) AS country, arg_max(state, seq) AS state FROM social_events
        WHERE action = 'locate' GROUP BY uid),
v AS (SELECT uid, country, CASE WHEN (country = 'USA' AND list_contains({_list(US_STATES)}, state))
                               OR (country = 'CAN' AND list_contains({_list(CA_PROVINCES)}, state)) THEN state END AS state
      FROM l WHERE list_contains({_list(COUNTRIES)}, country))"""

_ROLLUP = """SELECT country, NULL::VARCHAR AS state, count(*) AS users FROM {src} GROUP BY country
UNION ALL SELECT country, state, count(*) FROM {src} WHERE state IS NOT NULL GROUP BY ALL"""

LOCATION_ROLLUP_SQL = "WITH " + _LOC + " " + _ROLLUP.format(src="v")

COHORT_ROLLUP_SQL = "WITH " + _LOC + """, c AS (SELECT v.* FROM social_events s JOIN v ON v.uid = s.other_uid
WHERE s.action = 'follow' AND s.other_uid IS NOT NULL) """ + _ROLLUP.format(src="c")

SUGGESTED_ACCOUNTS_SQL = "WITH " + _EDGES + """,
p AS (SELECT a.follower AS uid, b.followee AS suggested_uid, count(*) AS shared
      FROM edges a JOIN edges b ON a.followee = b.follower WHERE a.follower <> b.followee GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY uid ORDER BY shared DESC, suggested_uid) AS position
FROM p ANTI JOIN edges e ON p.uid = e.follower AND p.suggested_uid = e.followee QUALIFY position <= 10"""
