"""Social network jobs over ``social_events``: registry, follow graph, posts,
timelines, chat, contacts, guilds and location rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.codes import COUNTRIES, STATES
from tidemark.operators.keyed import fold_sorted, keyed_scan_input
from tidemark.operators.pairs import shared_pairs
from tidemark.operators.ranking import rank_within, top_per_key
from tidemark.operators.scan import BUCKET, running_before, with_buckets
from tidemark.sources.tables import load
from tidemark.streaming.outputs import result_table

TIMELINE_SIZE = 1000
PAGE_SIZE = 30
REFILL_BELOW = 750
CONTACTS_KEPT = 100


def _social(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "social_events")


# --- users, follows, posts ---------------------------------------------------------

def user_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """First signup per lower-cased login wins a dense id (1, 2, ... in seq order); others get -1."""
    s = _social(spark, data_dir).where((F.col("action") == "signup") & F.col("login").isNotNull())
    s = s.withColumn("_l", F.lower("login"))
    winners = s.groupBy("_l").agg(F.min("seq").alias("seq"))
    ids = rank_within(winners, [], [F.col("seq").asc()], out="_id").select("seq", "_id")
    return s.join(ids, "seq", "left").select(
        "seq", "login", F.coalesce(F.col("_id").cast("long"), F.lit(-1).cast("long")).alias("assigned_id"))


def follow_events(social: DataFrame) -> DataFrame:
    return social.where(F.col("action").isin("follow", "unfollow") & F.col("other_uid").isNotNull())


def follows(social: DataFrame) -> DataFrame:
    """Live follow edges (follower, followee, since).

    The final state of a pair is its last event; a live edge started at the
    first follow after the pair's last unfollow.
    """
    ev = follow_events(social)
    g = ev.groupBy(F.col("uid").alias("follower"), F.col("other_uid").alias("followee")).agg(
        F.max(F.when(F.col("action") == "unfollow", F.col("seq"))).alias("_cut"),
        F.max_by("action", "seq").alias("_last"),
        F.collect_list(F.when(F.col("action") == "follow", F.struct("seq", "ts"))).alias("_f"),
    )
    g = g.where(F.col("_last") == "follow")
    since = F.array_min(F.filter("_f", lambda f: F.col("_cut").isNull() | (f["seq"] > F.col("_cut"))))["ts"]
    return g.select("follower", "followee", since.alias("since"))


def follow_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return follows(_social(spark, data_dir))


def suggestions(edges: DataFrame, n: int = 10, block: int = 10_000) -> DataFrame:
    """For each user the ``n`` accounts followed by most of those they follow, but not by them; smaller ids first."""
    followers = edges.select(F.col("followee").alias("through"), F.col("follower").alias("uid"))
    followed = edges.select(F.col("follower").alias("through"), F.col("followee").alias("suggested_uid"))
    pairs = shared_pairs(followers, followed, "through", block).where("uid != suggested_uid")
    shared = pairs.groupBy("uid", "suggested_uid").agg(F.count("*").alias("shared"))
    known = edges.select(F.col("follower").alias("uid"), F.col("followee").alias("suggested_uid"))
    new = shared.join(known, ["uid", "suggested_uid"], "left_anti")
    top = top_per_key(new, ["uid"], [F.col("shared").desc(), F.col("suggested_uid").asc()], n, out="position")
    return top.withColumn("position", F.col("position").cast("int"))


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return suggestions(follows(_social(spark, data_dir)))


def users(social: DataFrame) -> DataFrame:
    """Registered uids with the login of their first signup."""
    s = social.where(F.col("action") == "signup")
    return s.groupBy("uid").agg(F.min_by("login", "seq").alias("login"))


def accepted_posts(social: DataFrame) -> DataFrame:
    p = social.where((F.col("action") == "post") & F.col("status_id").isNotNull()).drop("login")
    return p.join(users(social), "uid").select("status_id", "uid", "login", "message", "data",
                                               F.col("ts").alias("posted"), "seq")


def rejected_posts(social: DataFrame) -> DataFrame:
    """Posts by unknown users, with the reason they were rejected."""
    p = social.where((F.col("action") == "post") & F.col("status_id").isNotNull())
    return p.join(users(social), "uid", "left_anti").select(
        "seq", "status_id", "uid", "message", F.lit("unknown user").alias("reason"))


def accepted_deletes(social: DataFrame) -> DataFrame:
    """The first delete of each accepted post by its author."""
    d = social.where((F.col("action") == "delete") & F.col("status_id").isNotNull()).select(
        "status_id", F.col("uid").alias("author"), F.col("seq").alias("del_seq"), F.col("ts").alias("deleted_at"))
    posts = accepted_posts(social).select("status_id", F.col("uid").alias("author"))
    first = F.min(F.struct("del_seq", "deleted_at")).alias("first")
    return d.join(posts, ["status_id", "author"]).groupBy("status_id", "author").agg(first).select(
        "status_id", "author", "first.*")


def statuses(social: DataFrame) -> DataFrame:
    live = accepted_posts(social)
    gone = accepted_deletes(social).select("status_id", F.col("author").alias("uid"))
    return live.join(gone, ["status_id", "uid"], "left_anti")


def status_table(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Live posts of known users.  The run's folder gets the ``rejected`` posts with the reason."""
    social = _social(spark, data_dir)
    result_table(rejected_posts(social), "status_table", "rejected", run)
    return statuses(social).select("status_id", "uid", "login", "message", "data", "posted")


def user_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    social = _social(spark, data_dir)
    u = users(social).select("uid")
    edges = follows(social)
    followers = edges.groupBy(F.col("followee").alias("uid")).agg(F.count(F.lit(1)).alias("followers"))
    following = edges.groupBy(F.col("follower").alias("uid")).agg(F.count(F.lit(1)).alias("following"))
    posts = statuses(social).groupBy("uid").agg(F.count(F.lit(1)).alias("posts"))
    out = u.join(followers, "uid", "left").join(following, "uid", "left").join(posts, "uid", "left")
    return out.select("uid", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                               for c in ("followers", "following", "posts")])


# --- timelines ---------------------------------------------------------------------

def timelines(edges: DataFrame, posts: DataFrame, size: int = TIMELINE_SIZE) -> DataFrame:
    """Newest ``size`` posts of followed accounts per follower, own posts excluded.

    No author can place more than ``size`` posts in any timeline, so each
    author's posts are cut to the newest ``size`` before the fan-out join.
    """
    order = [F.col("posted").desc(), F.col("status_id").desc()]
    head = top_per_key(posts.select("uid", "status_id", "posted"), ["uid"], order, size, out="_r").drop("_r")
    fan = edges.select("follower", F.col("followee").alias("uid")).where(F.col("follower") != F.col("uid"))
    cand = fan.join(head, "uid").select(F.col("follower").alias("uid"), "status_id", "posted")
    return top_per_key(cand, ["uid"], order, size, out="position").select(
        "uid", "status_id", F.col("position").cast("int"), "posted")


def home_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    social = _social(spark, data_dir)
    return timelines(follows(social), statuses(social)).select("uid", "status_id", "position")


def stored_timelines(social: DataFrame) -> DataFrame:
    """Timelines as written at post time: accepted posts, deleted or not."""
    return timelines(follows(social), accepted_posts(social))


def timeline_page(spark: SparkSession, data_dir: str, page: int = 1) -> DataFrame:
    """Positions ``(page-1)*30+1 .. page*30`` of each stored timeline; deleted posts drop after paging."""
    social = _social(spark, data_dir)
    t = stored_timelines(social).where(F.col("position").between((page - 1) * PAGE_SIZE + 1, page * PAGE_SIZE))
    live = statuses(social).select("status_id", "message", "login")
    return t.join(live, "status_id").select("uid", "status_id", "position", "message", "login")


def timeline_purge_rows(social: DataFrame) -> DataFrame:
    """(follower, deleted status_id, deleted_at) for each accepted delete, over
    the edges live just before the delete."""
    ev = follow_events(social).select(F.col("uid").alias("follower"), F.col("other_uid").alias("author"), "seq",
                                      "action")
    w = Window.partitionBy("follower", "author").orderBy("seq")
    spans = ev.withColumn("_next", F.lead("seq").over(w)).where(F.col("action") == "follow")
    d = accepted_deletes(social)
    hit = d.join(spans, "author").where(
        (F.col("seq") < F.col("del_seq")) & (F.col("_next").isNull() | (F.col("_next") > F.col("del_seq"))))
    return hit.select(F.col("follower").alias("uid"), "status_id", "deleted_at")


def timeline_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline_purge_rows(_social(spark, data_dir))


def timeline_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored timelines after purges; those left with fewer than 750 entries are
    topped up from followed accounts' live posts to the newest 1,000.

    Columns: uid, status_id, position, refilled.
    """
    social = _social(spark, data_dir)
    purged = timeline_purge_rows(social).select("uid", "status_id")
    stored = stored_timelines(social).join(purged, ["uid", "status_id"], "left_anti")
    sizes = stored.groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
    followers = follows(social).select(F.col("follower").alias("uid")).distinct()
    short = followers.join(sizes, "uid", "full").where(F.coalesce("n", F.lit(0)) < REFILL_BELOW).select("uid")
    full = timelines(follows(social), statuses(social))
    refill = full.join(short, "uid", "left_semi").unionByName(stored.join(short, "uid", "left_semi"))
    refill = refill.select("uid", "status_id", "posted").distinct()
    order = [F.col("posted").desc(), F.col("status_id").desc()]
    refilled = top_per_key(refill, ["uid"], order, TIMELINE_SIZE, out="position").withColumn("refilled", F.lit(True))
    kept = stored.join(short, "uid", "left_anti").withColumn("refilled", F.lit(False))
    kept = kept.withColumn("position", F.row_number().over(Window.partitionBy("uid").orderBy(*order)))
    cols = ["uid", "status_id", F.col("position").cast("int").alias("position"), "refilled"]
    return refilled.select(*cols).unionByName(kept.select(*cols))


# --- chat ----------------------------------------------------------------------------

def chat_messages(social: DataFrame) -> DataFrame:
    s = social.where((F.col("action") == "chat_send") & F.col("chat_id").isNotNull())
    ranked = rank_within(s, ["chat_id"], [F.col("seq").asc()], out="message_id")
    return ranked.select("chat_id", F.col("message_id").cast("long"), F.col("uid").alias("sender"), "message",
                         "ts", "seq", "recipients")


def chat_message_log(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """All chat messages, numbered within their chat.  The run's folder gets the ``members`` and their cursors."""
    social = _social(spark, data_dir)
    result_table(chat_members(social), "chat_message_log", "members", run)
    return chat_messages(social).select("chat_id", "message_id", "sender", "message", "ts")


def chat_members(social: DataFrame) -> DataFrame:
    """Members of each chat: the first message's recipients plus its sender, cursor 0."""
    sent = social.where((F.col("action") == "chat_send") & F.col("chat_id").isNotNull())
    m = sent.groupBy("chat_id").agg(F.min(F.struct("seq", "recipients", F.col("uid").alias("sender"))).alias("m"))
    m = m.select("chat_id", "m.*")
    who = F.array_union(F.coalesce(F.col("recipients"), F.array().cast("array<bigint>")), F.array(F.col("sender")))
    return m.select("chat_id", F.explode(who).alias("uid")).where(F.col("uid").isNotNull()).distinct().withColumn(
        "cursor", F.lit(0).cast("long"))


def member_cursors(social: DataFrame) -> DataFrame:
    """(chat_id, uid, cursor): greatest message id sent before the member's last fetch, 0 if none."""
    members = chat_members(social).select("chat_id", "uid")
    fetch = social.where((F.col("action") == "chat_fetch") & F.col("chat_id").isNotNull())
    last = fetch.groupBy("chat_id", "uid").agg(F.max("seq").alias("seq")).join(members, ["chat_id", "uid"])
    sends = social.where((F.col("action") == "chat_send") & F.col("chat_id").isNotNull()).select(
        "chat_id", "seq", F.lit(1).alias("_m"), F.lit(None).cast("long").alias("uid"))
    merged = sends.unionByName(last.select("chat_id", "seq", F.lit(0).alias("_m"), "uid"))
    merged = keyed_scan_input(merged, ["chat_id"], "seq", unique=None)
    # messages are numbered in seq order, so the count sent before a fetch is the last id it saw
    merged = running_before(merged, F.col("_m").cast("long"), "_seen", ["seq", "_m"], ["chat_id"], "sum")
    got = merged.where(F.col("_m") == 0).select("chat_id", "uid", F.coalesce("_seen", F.lit(0)).cast("long").alias("cursor"))
    return members.join(got, ["chat_id", "uid"], "left").select(
        "chat_id", "uid", F.coalesce("cursor", F.lit(0)).cast("long").alias("cursor"))


def pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    social = _social(spark, data_dir)
    slim = social.where(F.col("action") == "chat_send").select(
        "action", "chat_id", "seq", *[F.lit(None).alias(c) for c in ("uid", "message", "ts", "recipients")])
    msgs = chat_messages(slim).select("chat_id", "message_id")
    cur = member_cursors(social)
    return cur.join(msgs, "chat_id").where(F.col("message_id") > F.col("cursor")).select("chat_id", "uid", "message_id")


def chat_ack_and_trim(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Messages kept after every member's cursor moved: those above the chat's least cursor.

    The run's folder gets the new ``cursors`` and the trimmed ``messages``.
    """
    social = _social(spark, data_dir)
    cursors = result_table(member_cursors(social), "chat_ack_and_trim", "cursors", run)
    floor = cursors.groupBy("chat_id").agg(F.min("cursor").alias("floor"))
    kept = chat_messages(social).join(floor, "chat_id").where(F.col("message_id") > F.col("floor"))
    kept = kept.select("chat_id", "message_id", "sender", "message", "ts")
    return result_table(kept, "chat_ack_and_trim", "messages", run).select("chat_id", "message_id")


# --- contacts and guilds ----------------------------------------------------------------

def recent_contact_lists(social: DataFrame, keep: int = CONTACTS_KEPT) -> DataFrame:
    """Move-to-front contact list per user, at most ``keep`` entries; removals
    never bring back an evicted contact.  A user's events stream by in seq order, and
    only the list is held."""
    ev = social.where(F.col("action").isin("contact_add", "contact_remove") & F.col("member").isNotNull())

    def contacts(key: tuple, rows):
        found: list[str] = []
        for _, _, action, member in rows:
            if member in found:
                found.remove(member)
            if action == "contact_add":
                found = [member, *found[: keep - 1]]
        yield from ((*key, i, member) for i, member in enumerate(found, 1))

    return fold_sorted(ev.select("uid", "seq", "action", "member"), ["uid"], ["seq", "action", "member"], contacts,
                       "uid long, position int, contact string")


def recent_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_contact_lists(_social(spark, data_dir))


def contact_autocomplete(spark: SparkSession, data_dir: str, prefix: str = "ma") -> DataFrame:
    c = recent_contact_lists(_social(spark, data_dir))
    return c.where(F.lower("contact").startswith(prefix))


def member_autocomplete(spark: SparkSession, data_dir: str, prefix: str = "ma", k: int = 10) -> DataFrame:
    g = _social(spark, data_dir).where(
        F.col("action").isin("guild_join", "guild_leave") & F.col("guild").isNotNull() & F.col("member").isNotNull())
    cur = g.groupBy("guild", "member").agg(F.max_by("action", "seq").alias("a")).where(F.col("a") == "guild_join")
    cur = cur.where(F.col("member").startswith(prefix))
    return top_per_key(cur, ["guild"], [F.col("member").asc()], k, out="position").select(
        "guild", "member", F.col("position").cast("int"))


# --- locations --------------------------------------------------------------------------

def valid_locations(social: DataFrame) -> DataFrame:
    """(uid, country, state) from each user's latest location; invalid countries
    drop the user, and a state counts only when it is valid for its country."""
    loc = social.where(F.col("action") == "locate").groupBy("uid").agg(
        F.max_by(F.struct("country", "state"), "seq").alias("l"))
    loc = loc.select("uid", F.col("l.country").alias("country"), F.col("l.state").alias("state"))
    loc = loc.where(F.col("country").isin(*COUNTRIES))
    state_ok = F.lit(False)
    for country, states in STATES.items():
        state_ok = state_ok | ((F.col("country") == country) & F.col("state").isin(*states))
    return loc.withColumn("state", F.when(state_ok, F.col("state")))


def rollup(located: DataFrame) -> DataFrame:
    by_country = located.groupBy("country").agg(F.count(F.lit(1)).alias("users")).withColumn(
        "state", F.lit(None).cast("string"))
    by_state = located.where(F.col("state").isNotNull()).groupBy("country", "state").agg(
        F.count(F.lit(1)).alias("users"))
    return by_country.select("country", "state", "users").unionByName(by_state)


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup(valid_locations(_social(spark, data_dir)))


def cohort_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup over a cohort list (the followed uids, repeats kept): an entry per listing."""
    social = _social(spark, data_dir)
    cohort = social.where((F.col("action") == "follow") & F.col("other_uid").isNotNull()).select(
        F.col("other_uid").alias("uid"))
    return rollup(cohort.join(valid_locations(social), "uid"))
