"""DuckDB statements stating what the feed and job-board jobs return."""

_RECORD_LINES = """l AS (SELECT DISTINCT ON (source, line_no) * FROM feed_lines WHERE source = 'records'
                         ORDER BY source, line_no),
p AS (SELECT line_no, list_transform(string_split(value, ','), lambda x: trim(x)) AS parts FROM l),
c AS (SELECT line_no, parts,
        CASE WHEN len(parts) <> 3 THEN 'fields'
             WHEN NOT regexp_full_match(parts[1], '[+-]?[0-9]+') OR TRY_CAST(parts[1] AS BIGINT) IS NULL THEN 'time'
             WHEN length(parts[2]) = 0 THEN 'key'
             WHEN NOT regexp_full_match(parts[3], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN 'amount' END AS reason
      FROM p),
rec AS (SELECT line_no,
          CASE WHEN reason IS NULL THEN epoch_ms(parts[1]::BIGINT)::TIMESTAMPTZ END AS ts,
          CASE WHEN reason IS NULL THEN parts[2] END AS key,
          CASE WHEN reason IS NULL THEN parts[3]::DOUBLE END AS amount, reason FROM c)"""

PARSED_RECORDS_SQL = "WITH " + _RECORD_LINES + " SELECT * FROM rec"

RECORD_SUMS_3000S_SQL = "WITH " + _RECORD_LINES + """,
ok AS (SELECT * FROM rec WHERE reason IS NULL),
a AS (SELECT *, max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 1 MILLISECOND AS wm,
             to_timestamp((floor(epoch_us(ts) / 3000000000)::BIGINT + 1) * 3000) AS window_end FROM ok)
SELECT key, window_end, sum(amount) AS amount FROM a
WHERE NOT (wm IS NOT NULL AND window_end - INTERVAL 1 MILLISECOND <= wm) GROUP BY ALL"""

MULTI_RECORD_SUMS_3S_SQL = """
WITH l AS (SELECT DISTINCT ON (source, line_no) * FROM feed_lines WHERE source = 'words' ORDER BY source, line_no),
pc AS (SELECT line_no, list_filter(regexp_split_to_array(value, '[ \\t\\n\\x0B\\f\\r]'), lambda x: length(x) > 0) AS pieces FROM l),
x AS (SELECT line_no, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS pos FROM pc),
r AS (SELECT line_no, pos, string_split(piece, ',') AS parts FROM x),
ok AS (SELECT line_no, pos, epoch_ms(parts[1]::BIGINT)::TIMESTAMPTZ AS ts, parts[2] AS key, parts[3]::DOUBLE AS amount
       FROM r WHERE len(parts) = 3 AND regexp_full_match(parts[1], '[+-]?[0-9]+') AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL
        AND length(parts[2]) > 0 AND regexp_full_match(parts[3], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')),
a AS (SELECT *, max(ts) OVER (ORDER BY line_no, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 1 MILLISECOND AS wm,
             to_timestamp((floor(epoch_us(ts) / 3000000)::BIGINT + 1) * 3) AS window_end FROM ok)
SELECT key, window_end, sum(amount) AS amount FROM a
WHERE NOT (wm IS NOT NULL AND window_end - INTERVAL 1 MILLISECOND <= wm) GROUP BY ALL"""

SLIDING_RECORD_SUMS_SQL = "WITH " + _RECORD_LINES + """,
ok AS (SELECT *, epoch_us(ts) AS us FROM rec WHERE reason IS NULL),
k AS (SELECT key, amount, unnest(range((floor((us - 10000000) / 3000000) + 1)::BIGINT,
                                     (floor(us / 3000000) + 1)::BIGINT)) AS k FROM ok)
SELECT key, to_timestamp(k * 3) AS window_start, to_timestamp(k * 3 + 10) AS window_end, sum(amount) AS amount
FROM k GROUP BY ALL"""

AMOUNT_AS_INT_SQL = """
WITH l AS (SELECT DISTINCT ON (source, line_no) * FROM feed_lines WHERE source = 'records' ORDER BY source, line_no),
t AS (SELECT line_no, CASE WHEN len(string_split(value, ',')) >= 3 THEN trim(string_split(value, ',')[3]) END AS txt FROM l),
v AS (SELECT line_no, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+') THEN TRY_CAST(txt AS INTEGER) END AS amount_int FROM t)
SELECT line_no, amount_int, amount_int IS NULL AS rejected FROM v"""

LOG_FILE_LINES_SQL = """
SELECT source, count(*) AS lines FROM (SELECT DISTINCT source, line_no FROM feed_lines WHERE starts_with(source, 'logs/'))
GROUP BY source"""

_SKILLS = """req AS (SELECT DISTINCT owner_id AS job, unnest(coalesce(skills, [])) AS skill FROM skill_lists WHERE kind = 'job'),
req1 AS (SELECT * FROM req WHERE skill IS NOT NULL)"""

QUALIFIED_APPLICATIONS_SQL = "WITH " + _SKILLS + """,
a AS (SELECT seq, owner_id, applied_job, coalesce(skills, []) AS skills FROM skill_lists WHERE kind = 'candidate')
SELECT seq, owner_id, applied_job,
       NOT EXISTS (SELECT 1 FROM req1 WHERE req1.job = a.applied_job AND NOT list_contains(a.skills, req1.skill)) AS qualified
FROM a"""

MATCHING_JOBS_SQL = "WITH " + _SKILLS + """,
c AS (SELECT DISTINCT owner_id AS candidate_id, unnest(coalesce(skills, [])) AS skill FROM skill_lists WHERE kind = 'candidate'),
need AS (SELECT job, count(*) AS n FROM req1 GROUP BY job),
have AS (SELECT candidate_id, job, count(*) AS n FROM c JOIN req1 USING (skill) GROUP BY ALL)
SELECT candidate_id, have.job AS job_id FROM have JOIN need ON have.job = need.job AND have.n = need.n"""
