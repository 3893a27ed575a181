"""Shared SQL (DuckDB dialect) for the cleaned delivery relations.

The report SQL in the plan modules starts from these common table
expressions, which restate the cleaning rules of
:mod:`tavola.operators.cleaning` in plain SQL.
"""

ITEMS_CTE = """items AS (
  SELECT order_id, customer_id, pizza_id,
         CASE WHEN exclusions IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
         CASE WHEN extras IN ('', 'null') THEN NULL ELSE extras END AS extras,
         order_time
  FROM customer_orders)"""


def trips_cte(keep_fraction: bool = False) -> str:
    number = r"^[0-9]+(\.[0-9]+)?" if keep_fraction else "^[0-9]+"
    return f"""trips AS (
  SELECT order_id, runner_id,
         CASE WHEN regexp_matches(pickup_time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
         TRY_CAST(NULLIF(regexp_extract(NULLIF(distance, 'null'), '{number}', 0), '') AS DOUBLE) AS distance,
         TRY_CAST(NULLIF(regexp_extract(NULLIF(duration, 'null'), '^[0-9]+', 0), '') AS INTEGER) AS duration,
         CASE WHEN cancellation IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
  FROM (SELECT DISTINCT * FROM runner_orders))"""


TRIPS_CTE = trips_cte()


def with_cleaned(body: str) -> str:
    """Prefix ``body`` with the items and trips CTEs."""
    return f"WITH {ITEMS_CTE},\n{TRIPS_CTE}\n{body}"
