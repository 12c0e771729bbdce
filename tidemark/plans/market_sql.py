"""DuckDB statement stating what the market listing job returns."""

LISTING_OUTCOMES_SQL = """
WITH e AS (SELECT *, lag(action) OVER (PARTITION BY user_name, item ORDER BY seq) AS prev
           FROM market_events WHERE action IN ('stock', 'list'))
SELECT seq, user_name AS seller, item, price, coalesce(prev = 'stock', false) AS listed FROM e WHERE action = 'list'"""
