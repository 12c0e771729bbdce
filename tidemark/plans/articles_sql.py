"""DuckDB statements stating what the article and search jobs return."""

from tidemark.functions.text import STOP_WORDS

_STOP = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"

_POSTS = """e AS (SELECT DISTINCT ON (seq) * FROM article_events ORDER BY seq),
p AS (SELECT DISTINCT ON (article_id) article_id, user_name AS poster, ts AS posted, title, link, body
      FROM e WHERE action = 'post' ORDER BY article_id, seq),
vt AS (SELECT DISTINCT v.article_id, v.user_name FROM e v JOIN p USING (article_id)
       WHERE v.action = 'vote' AND v.ts <= p.posted + INTERVAL 604800 SECOND
       UNION SELECT article_id, poster FROM p),
s AS (SELECT p.*, (SELECT count(*) FROM vt WHERE vt.article_id = p.article_id) AS votes FROM p),
sc AS (SELECT *, (floor(epoch(posted)) + 432 * votes)::DOUBLE AS score FROM s)"""

ARTICLE_SCORES_SQL = "WITH " + _POSTS + " SELECT article_id, poster, posted, votes, score FROM sc"

FIRST_SCORE_PAGE_SQL = "WITH " + _POSTS + """
SELECT (row_number() OVER (ORDER BY score DESC, article_id::VARCHAR DESC))::INTEGER AS position,
       article_id, title, link, poster, posted, votes, score
FROM sc ORDER BY position LIMIT 25"""

FIRST_GROUP_SCORE_PAGES_SQL = "WITH " + _POSTS + """,
g AS (SELECT DISTINCT group_name, article_id FROM e WHERE action = 'group' AND group_name IS NOT NULL),
r AS (SELECT g.group_name, g.article_id, sc.score, sc.posted,
             row_number() OVER (PARTITION BY g.group_name ORDER BY sc.score DESC, g.article_id::VARCHAR DESC) AS position
      FROM g JOIN sc USING (article_id))
SELECT group_name, article_id, position::INTEGER AS position, score, posted FROM r WHERE position <= 25"""

_INDEX = _POSTS + f""",
ix AS (SELECT DISTINCT unnest(list_filter(regexp_extract_all(coalesce(title, '') || ' ' || coalesce(body, ''),
         '[a-z'']{{2,}}'), lambda w: length(w) > 2 AND NOT list_contains({_STOP}, w))) AS term, article_id FROM p)"""

POSTINGS_SQL = "WITH " + _INDEX + " SELECT term, article_id FROM ix"

_TERMS = _INDEX + f""",
tok AS (SELECT seq, list_filter(list_transform(regexp_extract_all(lower(query), '[+-]?[a-z'']{{2,}}'),
          lambda t: {{'op': CASE WHEN t[1] IN ('+', '-') THEN t[1] ELSE '' END, 'word': regexp_replace(t, '^[+-]', '')}}),
          lambda x: length(x.word) >= 2 AND NOT list_contains({_STOP}, x.word)) AS tokens
        FROM web_events WHERE kind = 'search' AND query IS NOT NULL),
st AS (SELECT seq, list_distinct_ordered AS terms FROM (
         SELECT seq, list_transform(tokens, lambda x: x.word) AS ws,
                list_filter(list_transform(tokens, lambda x: x.word), lambda w, i: list_position(list_transform(tokens, lambda x: x.word), w) = i) AS list_distinct_ordered
         FROM tok)),
t AS (SELECT seq, unnest(terms) AS term, generate_subscripts(terms, 1) - 1 AS pos FROM st),
n AS (SELECT seq, count(*) AS n FROM t GROUP BY seq),
m AS (SELECT t.seq, t.pos, ix.article_id FROM t JOIN ix USING (term))"""

INTERSECT_HITS_SQL = "WITH " + _TERMS + """
SELECT seq, article_id FROM m GROUP BY seq, article_id HAVING count(*) = (SELECT n FROM n WHERE n.seq = m.seq)"""

UNION_HITS_SQL = "WITH " + _TERMS + " SELECT DISTINCT seq, article_id FROM m"

EXCEPT_HITS_SQL = "WITH " + _TERMS + """
SELECT seq, article_id FROM m WHERE pos = 0
EXCEPT SELECT seq, article_id FROM m WHERE pos > 0"""

SCORED_INTERSECT_SQL = "WITH " + _TERMS + """,
k AS (SELECT seq, article_id, count(*) AS k FROM m GROUP BY ALL)
SELECT k.seq, k.article_id, (k.k + sc.votes)::DOUBLE AS score FROM k JOIN n USING (seq) JOIN sc USING (article_id)
WHERE k.k = n.n"""

SCORED_UNION_SQL = "WITH " + _TERMS + " SELECT seq, article_id, count(*)::DOUBLE AS score FROM m GROUP BY ALL"

_BOOLEAN = _TERMS + """,
tk AS (SELECT seq, unnest(tokens) AS t, generate_subscripts(tokens, 1) AS pos FROM tok),
pos_t AS (SELECT seq, pos, t.word AS term,
            sum(CASE WHEN t.op = '' THEN 1 ELSE 0 END) OVER (PARTITION BY seq ORDER BY pos) AS gid
          FROM tk WHERE t.op <> '-'),
gs AS (SELECT seq, count(DISTINCT gid) AS groups FROM pos_t GROUP BY seq),
gh AS (SELECT DISTINCT seq, gid, article_id FROM pos_t JOIN ix USING (term)),
ok AS (SELECT seq, article_id FROM gh GROUP BY seq, article_id
       HAVING count(*) = (SELECT groups FROM gs WHERE gs.seq = gh.seq)),
bad AS (SELECT DISTINCT tk.seq, ix.article_id FROM tk JOIN ix ON ix.term = tk.t.word WHERE tk.t.op = '-'),
hits AS (SELECT * FROM ok EXCEPT SELECT * FROM bad)"""

BOOLEAN_HITS_SQL = "WITH " + _BOOLEAN + " SELECT seq, article_id FROM hits"

NEWEST_HITS_SQL = "WITH " + _BOOLEAN + """,
h AS (SELECT hits.seq, hits.article_id, floor(epoch(sc.posted)) AS updated FROM hits JOIN sc USING (article_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY updated DESC, article_id DESC) AS position,
             count(*) OVER (PARTITION BY seq) AS total FROM h)
SELECT seq, article_id, position::INTEGER AS position, total FROM r WHERE position <= 20"""

TIME_WEIGHTED_HITS_SQL = "WITH " + _BOOLEAN + """,
h AS (SELECT hits.seq, hits.article_id, (floor(epoch(sc.posted)) * 1.0 + 0.0 * sc.votes)::DOUBLE AS score
      FROM hits JOIN sc USING (article_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY score DESC, article_id DESC) AS position,
             count(*) OVER (PARTITION BY seq) AS total FROM h)
SELECT seq, article_id, position::INTEGER AS position, score, total FROM r WHERE position <= 20"""
