"""DuckDB statements stating what the shop and telemetry jobs return."""

ITEM_VIEW_RANKING_SQL = """
SELECT item, count(*) AS views, row_number() OVER (ORDER BY count(*) DESC, item ASC)::INTEGER AS rank
FROM web_events WHERE kind = 'view' AND item IS NOT NULL GROUP BY item"""

SESSION_LAST_SEEN_SQL = """
SELECT token, arg_max(user_name, seq) FILTER (WHERE user_name IS NOT NULL) AS user_name, max(ts) AS last_seen
FROM web_events WHERE kind IN ('login', 'view') GROUP BY token"""

LIVE_CART_LINES_SQL = """
SELECT token, item, qty FROM (
  SELECT token, item, arg_max(qty, seq) AS qty FROM web_events
  WHERE kind = 'cart' AND item IS NOT NULL AND qty IS NOT NULL GROUP BY token, item) WHERE qty > 0"""

RECENT_DISTINCT_VIEWS_SQL = """
WITH l AS (SELECT token, item, to_timestamp(floor(epoch_us(max(ts)) / 1000000)::BIGINT) AS last_viewed
           FROM web_events WHERE kind = 'view' AND item IS NOT NULL GROUP BY token, item),
r AS (SELECT *, row_number() OVER (PARTITION BY token ORDER BY last_viewed DESC, item DESC)::INTEGER AS rank FROM l)
SELECT token, item, last_viewed, rank FROM r WHERE rank <= 25"""

NEWEST_SESSIONS_SQL = """
SELECT token, max(ts) AS last_seen FROM web_events WHERE kind IN ('login', 'view')
GROUP BY token ORDER BY last_seen DESC, token DESC LIMIT 1000"""

CACHEABLE_URLS_SQL = """
WITH top AS (SELECT item FROM web_events WHERE kind = 'view' AND item IS NOT NULL
             GROUP BY item ORDER BY count(*) DESC, item ASC LIMIT 10000),
d AS (SELECT seq, url, regexp_matches(url, '^(http://|https://|ftp://|file:)') AS valid,
             CASE WHEN strpos(url, '?') > 0 THEN regexp_extract(url, '^[^?]*\\?([^#]*)', 1) END AS q
      FROM web_events WHERE kind IN ('view', 'request') AND url IS NOT NULL),
p AS (SELECT seq, url, valid,
        CASE WHEN q IS NULL THEN [] ELSE list_transform(string_split(q, '&'),
          lambda x: {'name': split_part(x, '=', 1),
                'value': CASE WHEN strpos(x, '=') > 0 THEN substr(x, strpos(x, '=') + 1) END}) END AS params
      FROM d),
v AS (SELECT seq, url, valid, list_filter(params, lambda x: x.name = 'item')[-1].value AS item,
             len(list_filter(params, lambda x: x.name = '_')) > 0 AS buster FROM p)
SELECT seq, url, coalesce(valid AND NOT buster AND length(v.item) > 0 AND top.item IS NOT NULL, false) AS cacheable
FROM v LEFT JOIN top ON v.item = top.item"""

VIEWED_SO_FAR_SQL = """
SELECT seq, token, list(item) OVER (PARTITION BY token ORDER BY seq) AS items_so_far
FROM web_events WHERE kind = 'view' AND item IS NOT NULL"""

COUNTDOWN_SQL = """
SELECT seq, qty AS start, (CASE WHEN qty >= 1 THEN 0 ELSE qty - 1 END)::INTEGER AS result,
       (CASE WHEN qty >= 1 THEN qty ELSE 1 END)::INTEGER AS rounds
FROM web_events WHERE kind = 'cart' AND qty IS NOT NULL"""

_VISITS = """v AS (SELECT to_timestamp(floor(epoch(ts) / 3600)::BIGINT * 3600) AS hour,
  lower(substr(replace(token, '-', ''), 1, 15)) AS visitor FROM web_events
  WHERE regexp_matches(substr(replace(token, '-', ''), 1, 15), '^[0-9a-fA-F]{15}$'))"""

HOURLY_VISITORS_SQL = "WITH " + _VISITS + """
SELECT hour, count(DISTINCT visitor) AS visitors FROM v GROUP BY hour"""

HOURLY_CAPACITY_SQL = "WITH " + _VISITS + """, u AS (SELECT hour, count(DISTINCT visitor) AS n FROM v GROUP BY hour)
SELECT a.hour, (2 ** ceil(log2(1.5 * coalesce(b.n, 1000000))))::BIGINT AS expected
FROM u a LEFT JOIN u b ON b.hour = a.hour - INTERVAL 24 HOUR"""

LOG_FREQUENCY_RANKING_SQL = """
WITH f AS (SELECT name, severity, to_timestamp(floor(epoch(ts) / 3600)::BIGINT * 3600) AS hour, message,
                  count(*) AS count FROM ops_events WHERE kind = 'log' AND message IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY name, severity, hour ORDER BY count DESC, message DESC)::INTEGER AS rank
FROM f"""

NEWEST_LOG_LINES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY name, severity ORDER BY seq DESC)::INTEGER AS position
           FROM ops_events WHERE kind = 'log' AND message IS NOT NULL)
SELECT seq, name, severity, position,
       strftime(to_timestamp(floor(epoch(ts) / 3600)::BIGINT * 3600), '%a %b %d %H:00:00 %Y') || ' ' || message AS line
FROM r WHERE position <= 100"""

_COUNTERS = """c AS (SELECT name, p::INTEGER AS precision, (floor(floor(epoch(ts)) / p) * p)::BIGINT AS bucket,
  sum(value) AS count FROM ops_events, (SELECT unnest([1, 5, 60, 300, 3600, 18000, 86400]) AS p)
  WHERE kind = 'counter' AND name IS NOT NULL AND value IS NOT NULL GROUP BY ALL)"""

COUNTER_SUMS_SQL = "WITH " + _COUNTERS + " SELECT * FROM c"

RETAINED_COUNTER_SUMS_SQL = "WITH " + _COUNTERS + """
SELECT * FROM c WHERE bucket > (SELECT floor(epoch(max(ts)))::BIGINT FROM ops_events) - 100 * precision"""

HOURLY_HITS_SERIES_SQL = "WITH " + _COUNTERS + """
SELECT bucket, count FROM c WHERE name = 'hits:/' AND precision = 3600"""

MEASUREMENT_STATS_SQL = """
WITH g AS (SELECT context, name AS type, to_timestamp(floor(epoch(ts) / 3600)::BIGINT * 3600) AS hour,
                  count(*) AS count, sum(value) AS sum, sum(value * value) AS sumsq, min(value) AS min,
                  max(value) AS max
           FROM ops_events WHERE kind = 'stat' AND value IS NOT NULL GROUP BY ALL)
SELECT *, sum / count AS average,
       CASE WHEN count = 1 THEN 0.0 ELSE sqrt(greatest((sumsq - sum * sum / count) / (count - 1), 0)) END AS stddev
FROM g"""

SLOWEST_CONTEXTS_SQL = """
SELECT context, avg(value) AS avg_seconds,
       row_number() OVER (ORDER BY avg(value) DESC, context DESC)::INTEGER AS rank
FROM ops_events WHERE kind = 'timing' AND context IS NOT NULL AND value IS NOT NULL
GROUP BY context ORDER BY rank LIMIT 100"""

LATEST_CONFIG_SQL = """
WITH l AS (SELECT name AS type, context AS component, coalesce(arg_max(message, seq), '{}') AS config
           FROM ops_events WHERE kind = 'config' GROUP BY ALL)
SELECT type, component, config, (component = 'is-under-maintenance' AND config = 'yes') AS flag_on FROM l"""

DUE_TASK_BACKLOG_SQL = """
WITH t AS (SELECT *, CASE WHEN coalesce(delay_ms, 0) > 0 THEN ts + to_milliseconds(delay_ms) ELSE ts END AS due
           FROM ops_events WHERE kind = 'task')
SELECT seq, queue, name, args, due, row_number() OVER (PARTITION BY queue ORDER BY due, seq)::INTEGER AS position
FROM t WHERE due <= (SELECT max(ts) FROM ops_events)"""

VIEWED_TOGETHER_SQL = """
WITH v AS (SELECT DISTINCT token, item FROM web_events WHERE kind = 'view' AND item IS NOT NULL),
p AS (SELECT a.item, b.item AS other_item, count(*) AS sessions FROM v a JOIN v b USING (token)
      WHERE a.item <> b.item GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY item ORDER BY sessions DESC, other_item) AS position
FROM p QUALIFY position <= 10"""
