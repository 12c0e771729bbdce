"""DuckDB statements stating what the sensor jobs return, over views named
after the raw tables.  Tests run them beside the Spark jobs and compare."""

_READINGS_ONCE = "r AS (SELECT DISTINCT ON (seq) * FROM readings ORDER BY seq)"


def _arrival(delay: str) -> str:
    return (
        _READINGS_ONCE
        + f", a AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        f" - INTERVAL {delay} AS wm FROM r)"
    )


def _windowed(size_s: int, delay: str) -> str:
    return (
        _arrival(delay)
        + f", w AS (SELECT *, to_timestamp((floor(epoch_us(ts) / {size_s * 1_000_000})::BIGINT + 1) * {size_s})"
        " AS window_end FROM a), k AS (SELECT * FROM w WHERE NOT (wm IS NOT NULL AND"
        " window_end - INTERVAL 1 MILLISECOND <= wm))"
    )


MEAN_CELSIUS_PER_SENSOR_SECOND_SQL = "WITH " + _windowed(1, "5 SECOND") + """
SELECT sensor_id, window_end - INTERVAL 1 SECOND AS window_start, window_end,
       avg((temperature - 32) * 5 / 9) AS avg_celsius
FROM k WHERE temperature IS NOT NULL GROUP BY ALL"""

MIN_PER_SENSOR_15S_SQL = "WITH " + _windowed(15, "5 SECOND") + """
SELECT sensor_id, window_end, min(temperature) AS min_temperature
FROM k WHERE temperature IS NOT NULL GROUP BY ALL"""

MEAN_PER_SENSOR_15S_SQL = "WITH " + _windowed(15, "5 SECOND") + """
SELECT sensor_id, window_end, avg(temperature) AS avg_temperature
FROM k WHERE temperature IS NOT NULL GROUP BY ALL"""

MIN_MAX_PER_SENSOR_5S_SQL = "WITH " + _windowed(5, "5 SECOND") + """
SELECT sensor_id, window_end, min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM k WHERE temperature IS NOT NULL GROUP BY ALL"""

LATEST_10S_MAX_PER_SENSOR_SQL = "WITH " + _windowed(10, "5 SECOND") + """,
g AS (SELECT sensor_id, window_end, max(temperature) AS max_temperature
      FROM k WHERE temperature IS NOT NULL GROUP BY ALL)
SELECT sensor_id, max(window_end) AS window_end, arg_max(max_temperature, window_end) AS max_temperature
FROM g GROUP BY sensor_id"""

ON_TIME_COUNTS_10S_SQL = "WITH " + _windowed(10, "5 SECOND") + """
SELECT sensor_id, window_end, count(*) AS readings FROM k GROUP BY ALL"""

COUNTS_WITH_LATE_UPDATES_SQL = "WITH " + _windowed(10, "5 SECOND").replace(
    ", k AS (SELECT * FROM w WHERE NOT (wm IS NOT NULL AND window_end - INTERVAL 1 MILLISECOND <= wm))", ""
) + """,
c AS (SELECT *, window_end - INTERVAL 1 MILLISECOND AS close FROM w),
f AS (SELECT *, (wm IS NULL OR wm < close) AS on_time,
             (wm IS NOT NULL AND wm >= close AND wm < close + INTERVAL 5 SECOND) AS late_ok FROM c),
b AS (SELECT sensor_id, window_end, count(*) FILTER (WHERE on_time) AS n FROM f GROUP BY ALL),
l AS (SELECT sensor_id, window_end, row_number() OVER (PARTITION BY sensor_id, window_end ORDER BY seq) AS k
      FROM f WHERE late_ok)
SELECT sensor_id, window_end, n AS count, 'first' AS tag FROM b WHERE n > 0
UNION ALL
SELECT l.sensor_id, l.window_end, b.n + l.k AS count, CASE WHEN b.n = 0 AND l.k = 1 THEN 'first' ELSE 'update' END
FROM l JOIN b USING (sensor_id, window_end)"""

WATERMARK_5S_SQL = "WITH " + _arrival("5 SECOND") + " SELECT seq, ts, wm FROM a"

MARKER_WATERMARK_SQL = "WITH " + _READINGS_ONCE + """
SELECT seq, max(CASE WHEN sensor_id = 'sensor_1' THEN ts - INTERVAL 60 SECOND END)
       OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM r"""

LATE_ROWS_SQL = "WITH " + _arrival("5 SECOND") + """
SELECT seq, sensor_id, ts, coalesce(wm IS NOT NULL AND ts < wm, false) AS late FROM a"""

ROOM_PER_READING_SQL = "WITH " + _READINGS_ONCE + """
SELECT seq, r.sensor_id, coalesce(s.room, 'UNKNOWN ROOM') AS room
FROM r LEFT JOIN sensor_rooms s ON r.sensor_id = s.sensor_id"""

MEAN_CELSIUS_PER_ROOM_MINUTE_SQL = "WITH " + _windowed(60, "5 SECOND") + """
SELECT coalesce(s.room, 'UNKNOWN ROOM') AS room, window_end, avg((temperature - 32) * 5 / 9) AS avg_celsius,
       count(DISTINCT k.sensor_id) AS sensors
FROM k LEFT JOIN sensor_rooms s ON k.sensor_id = s.sensor_id
WHERE temperature IS NOT NULL GROUP BY ALL"""

HOT_SENSOR_IDS_SQL = "WITH " + _READINGS_ONCE + " SELECT seq, sensor_id FROM r WHERE temperature >= 25.0"

FREEZING_ALARMS_SQL = "WITH " + _READINGS_ONCE + """
SELECT seq, sensor_id, 'Freezing Alarm for ' || sensor_id AS message FROM r WHERE temperature < 32.0"""

SENSOR_ID_PARTS_SQL = "WITH " + _READINGS_ONCE + """,
p AS (SELECT seq, string_split(regexp_replace(sensor_id, '_+$', ''), '_') AS parts FROM r
      WHERE NOT regexp_matches(sensor_id, '^_*$'))
SELECT seq, (generate_subscripts(parts, 1) - 1)::INTEGER AS pos, unnest(parts) AS part FROM p"""

JUMPS_OVER_1_7_SQL = "WITH " + _READINGS_ONCE + """,
p AS (SELECT *, coalesce(lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq), 0.0) AS prev
      FROM r WHERE temperature IS NOT NULL)
SELECT seq, sensor_id, temperature, abs(temperature - prev) AS diff FROM p WHERE abs(temperature - prev) > 1.7"""

EXPIRING_JUMPS_SQL = "WITH " + _arrival("5 SECOND") + """,
p AS (SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS pt,
             lag(ts) OVER (PARTITION BY sensor_id ORDER BY seq) AS pts
      FROM a WHERE temperature IS NOT NULL),
q AS (SELECT *, CASE WHEN pts IS NULL OR (wm IS NOT NULL AND wm >= pts + INTERVAL 1 HOUR) THEN 0.0 ELSE pt END AS prev
      FROM p)
SELECT seq, sensor_id, temperature, abs(temperature - prev) AS diff FROM q WHERE abs(temperature - prev) > 1.5"""

_MERGED = """m AS (
  SELECT seq, sensor_id, ts, temperature, 1 AS kord, NULL::VARCHAR AS level, NULL::BIGINT AS duration_ms,
         NULL::DOUBLE AS threshold FROM r
  UNION ALL
  SELECT seq, sensor_id, ts, NULL::DOUBLE, 0, level, duration_ms, threshold FROM c)"""

FIRE_RISK_SQL = "WITH " + _READINGS_ONCE + """,
c AS (SELECT DISTINCT ON (seq) * FROM sensor_controls WHERE kind = 'smoke' ORDER BY seq), """ + _MERGED + """,
l AS (SELECT *, last_value(CASE WHEN kord = 0 THEN coalesce(level, 'Low') END IGNORE NULLS)
               OVER (ORDER BY ts, kord, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cur FROM m)
SELECT seq, sensor_id, ts, temperature, 'Risk of fire!' AS message FROM l
WHERE kord = 1 AND temperature > 100 AND cur = 'High'"""

GATED_READINGS_SQL = "WITH " + _READINGS_ONCE + """,
c AS (SELECT DISTINCT ON (seq) * FROM sensor_controls WHERE kind = 'switch' AND sensor_id IS NOT NULL ORDER BY seq),
""" + _MERGED + """,
g AS (SELECT *, max(CASE WHEN kord = 0 THEN ts + to_milliseconds(coalesce(duration_ms, 0)) END)
               OVER (PARTITION BY sensor_id ORDER BY ts, kord, seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS deadline FROM m)
SELECT seq, sensor_id, ts, temperature FROM g WHERE kord = 1 AND ts < deadline"""

THRESHOLD_JUMPS_SQL = "WITH " + _READINGS_ONCE.replace("FROM readings", "FROM readings WHERE temperature IS NOT NULL") + """,
c AS (SELECT DISTINCT ON (seq) * FROM sensor_controls
      WHERE kind = 'threshold' AND sensor_id IS NOT NULL AND threshold IS NOT NULL ORDER BY seq),
""" + _MERGED + """,
g AS (SELECT *,
        last_value(CASE WHEN kord = 0 THEN threshold END IGNORE NULLS) OVER (PARTITION BY sensor_id
          ORDER BY ts, kord, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rule,
        last_value(CASE WHEN kord = 1 THEN temperature END IGNORE NULLS) OVER (PARTITION BY sensor_id
          ORDER BY ts, kord, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM m)
SELECT seq, sensor_id, temperature, abs(temperature - coalesce(prev, 0.0)) AS diff FROM g
WHERE kord = 1 AND rule IS NOT NULL AND rule <> 0.0 AND abs(temperature - coalesce(prev, 0.0)) > rule"""

RUNNING_SUM_SQL = "WITH " + _READINGS_ONCE + """
SELECT seq, sensor_id,
       sum(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS sum_temperature,
       first_value(ts) OVER (PARTITION BY sensor_id ORDER BY seq) AS first_ts,
       first_value(shard) OVER (PARTITION BY sensor_id ORDER BY seq) AS first_shard
FROM r WHERE temperature IS NOT NULL"""

RUNNING_MAX_READING_SQL = "WITH " + _READINGS_ONCE + """,
m AS (SELECT seq, sensor_id, max({'t': temperature, 's': seq, 'ts': ts})
        OVER (PARTITION BY sensor_id ORDER BY seq) AS m FROM r WHERE temperature IS NOT NULL)
SELECT seq, sensor_id, m.t AS max_temperature, m.ts AS max_ts FROM m"""

RUNNING_MIN_READING_SQL = "WITH " + _READINGS_ONCE + """,
m AS (SELECT seq, sensor_id, min({'t': temperature, 's': seq, 'ts': ts})
        OVER (PARTITION BY sensor_id ORDER BY seq) AS m FROM r WHERE temperature IS NOT NULL)
SELECT seq, sensor_id, m.s AS min_seq, m.ts AS min_ts, m.t AS min_temperature FROM m"""

EXCEEDANCE_COUNTS_OVER_10_SQL = "WITH " + _READINGS_ONCE + """
SELECT seq, sensor_id, shard,
       count(*) OVER (PARTITION BY sensor_id ORDER BY seq) AS sensor_count,
       count(*) OVER (PARTITION BY shard ORDER BY seq) AS shard_count
FROM r WHERE temperature > 10.0"""

SHARD_COUNTS_OVER_120_SQL = "WITH " + _READINGS_ONCE + """
SELECT seq, shard, count(*) OVER (PARTITION BY shard ORDER BY seq) AS shard_count
FROM r WHERE temperature > 120.0"""

PROBE_THEN_LARGE_CHARGE_SQL = """WITH t AS (SELECT DISTINCT ON (seq) * FROM transactions WHERE amount IS NOT NULL ORDER BY seq),
p AS (SELECT *, lag(amount) OVER (PARTITION BY account_id ORDER BY seq) AS pa,
             lag(ts) OVER (PARTITION BY account_id ORDER BY seq) AS pts FROM t)
SELECT account_id, seq, ts, amount, pa AS small_amount FROM p
WHERE pa < 1.00 AND amount > 500.00 AND ts > pts AND ts - pts < INTERVAL 60 SECOND"""

SENSOR_ALERT_FEED_SQL = "WITH " + ",\n".join(
    [
        _READINGS_ONCE,
        "fire AS (" + FIRE_RISK_SQL + ")",
        "jump AS (" + JUMPS_OVER_1_7_SQL + ")",
        "thr AS (" + THRESHOLD_JUMPS_SQL + ")",
        "frz AS (" + FREEZING_ALARMS_SQL + ")",
        "al AS (SELECT 'fire' AS alert_type, seq FROM fire UNION ALL SELECT 'jump', seq FROM jump"
        " UNION ALL SELECT 'threshold', seq FROM thr UNION ALL SELECT 'freezing', seq FROM frz)",
    ]
) + """
SELECT alert_type, seq, r.sensor_id, r.ts, r.temperature FROM al JOIN r USING (seq)"""
