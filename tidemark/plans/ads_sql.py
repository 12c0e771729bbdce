"""DuckDB statements stating what the ad index and targeting jobs return."""

from tidemark.functions.text import STOP_WORDS

_STOP = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"


def _terms(text: str) -> str:
    return (f"list_distinct(list_filter(regexp_extract_all(coalesce({text}, ''), '[a-z'']{{2,}}'),"
            f" lambda w: length(w) > 2 AND NOT list_contains({_STOP}, w)))")


_INDEX = f"""ix AS (SELECT ad_id, lower(ad_type) AS ad_type, ad_value AS base_value, ad_value AS ecpm,
    list_sort(list_distinct(list_filter(coalesce(locations, []), lambda x: x IS NOT NULL))) AS locations,
    list_sort({_terms('content')}) AS terms
  FROM (SELECT DISTINCT ON (ad_id) * FROM ad_events WHERE action = 'index' ORDER BY ad_id, seq DESC)
  WHERE lower(ad_type) IN ('cpm', 'cpc', 'cpa'))"""

AD_INDEX_SQL = "WITH " + _INDEX + " SELECT * FROM ix"

_TARGET = _INDEX + f""",
rq AS (SELECT seq, target_id, coalesce(locations, []) AS locations, {_terms('content')} AS page_terms
       FROM ad_events WHERE action = 'request'),
c AS (SELECT rq.seq, ix.ad_id, CASE WHEN len(rq.page_terms) > 0 THEN 2 * ix.ecpm ELSE ix.ecpm END AS score,
             list_sort(list_distinct(list_concat(ix.terms, rq.page_terms))) AS matched
      FROM rq JOIN ix ON len(list_intersect(rq.locations, ix.locations)) > 0),
b AS (SELECT seq, arg_max(ad_id, (score, ad_id)) AS ad_id, max(score) AS score,
             arg_max(matched, (score, ad_id)) AS matched FROM c GROUP BY seq),
tg AS (SELECT rq.target_id, b.ad_id, b.score, b.matched FROM rq LEFT JOIN b USING (seq))"""

TARGETED_ADS_SQL = "WITH " + _TARGET + " SELECT * FROM tg"

AD_VIEWS_SQL = "WITH " + _TARGET + """,
v AS (SELECT tg.*, ix.ad_type FROM tg LEFT JOIN ix USING (ad_id) WHERE tg.ad_id IS NOT NULL)
SELECT ad_type, NULL::VARCHAR AS ad_id, NULL::VARCHAR AS term, count(*) AS views FROM v GROUP BY ad_type
UNION ALL SELECT ad_type, ad_id, NULL, count(*) FROM v GROUP BY ad_type, ad_id
UNION ALL SELECT ad_type, ad_id, term, count(*) FROM (SELECT ad_type, ad_id, unnest(matched) AS term FROM v)
GROUP BY ALL"""
