"""Loyalty-programme reports over purchases, the menu and members.

Purchases are a bag: identical rows are separate purchases and always count.
customer_id values are compared exactly (no case folding or trimming).  Menu
joins broadcast the (size-checked) menu. Members grow with the data, so joins
with them deal the days of a customer over several tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tavola.operators.extremes import rows_at_extreme
from tavola.sources import store
from tavola.sources.tables import Tables

BONUS_PRODUCT = "sushi"
POINTS_RATE = 10
BONUS_MULTIPLIER = 2
PROMO_CUTOFF = dt.date(2021, 2, 1)
PROMO_DAYS = 8
#: Tasks over which the purchases of one member can be dealt.
SPREAD = 16


def _priced(purchases: DataFrame, menu: DataFrame, how: str = "inner") -> DataFrame:
    return purchases.join(menu, "product_id", how)


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Sum of menu prices per customer over purchases that match the menu."""
    return (
        _priced(purchases, menu)
        .groupBy("customer_id")
        .agg(F.sum("price").cast("bigint").alias("total_amount_spent"))
    )


CUSTOMER_SPEND_SQL = """
SELECT s.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_amount_spent
FROM diner_purchases s JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-NULL purchase dates per customer (0 when all dates are NULL)."""
    return purchases.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("number_of_visits")
    )


CUSTOMER_VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS number_of_visits
FROM diner_purchases GROUP BY customer_id
"""


def first_purchases(purchases: DataFrame, menu: DataFrame, distinct: bool = False) -> DataFrame:
    """Items bought on each customer's earliest purchase date (NULL dates last).

    Rows are picked before the menu match, so a customer whose first-day items
    are all off-menu vanishes.  ``distinct`` keeps each product name once.
    """
    first_day = rows_at_extreme(purchases, ["customer_id"], "order_date", "min", nulls_last=True)
    out = _priced(first_day, menu).select(
        "customer_id", F.col("product_name").alias("first_purchased_item")
    )
    return out.distinct() if distinct else out


_FIRST_DAY_SQL = """
WITH ranked AS (
  SELECT s.*, RANK() OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST) AS r
  FROM diner_purchases s)
SELECT r.customer_id, m.product_name AS first_purchased_item
FROM ranked r JOIN menu m ON r.product_id = m.product_id
WHERE r.r = 1
"""
FIRST_PURCHASES_SQL = _FIRST_DAY_SQL
FIRST_PURCHASES_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({_FIRST_DAY_SQL}) t"


def top_product(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The most purchased product name and its count; ties to the smallest name."""
    return (
        _priced(purchases, menu)
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("purchase_count"))
        .orderBy(F.col("purchase_count").desc(), F.col("product_name").asc())
        .limit(1)
    )


TOP_PRODUCT_SQL = """
SELECT m.product_name, COUNT(*) AS purchase_count
FROM diner_purchases s JOIN menu m ON s.product_id = m.product_id
GROUP BY m.product_name ORDER BY purchase_count DESC, m.product_name ASC LIMIT 1
"""


def favourite_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most-bought product ids (ties kept), named from the menu.

    Counting is per product_id, unknown and NULL ids included; favourites that
    are not on the menu drop after the ranking.
    """
    counts = purchases.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    top = rows_at_extreme(counts, ["customer_id"], "n", "max")
    return _priced(top, menu).select("customer_id", F.col("product_name").alias("popular_item"))


FAVOURITE_PRODUCTS_SQL = """
WITH c AS (SELECT customer_id, product_id, COUNT(*) AS n FROM diner_purchases GROUP BY 1, 2),
r AS (SELECT *, RANK() OVER (PARTITION BY customer_id ORDER BY n DESC) AS rk FROM c)
SELECT r.customer_id, m.product_name AS popular_item
FROM r JOIN menu m ON r.product_id = m.product_id WHERE rk = 1
"""


def _member_purchases(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Members' purchases with the date they joined.

    If members are too many to broadcast, the days of a customer are dealt over
    ``SPREAD`` tasks, so that one with a tenth of all purchases is no bottleneck.
    """
    spread = members.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = purchases.withColumn("spread", F.pmod(F.hash("order_date"), F.lit(SPREAD)))
    return dealt.join(spread, ["customer_id", "spread"]).drop("spread")


def first_purchase_as_member(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Items on each member's first purchase date on or after joining."""
    after = _member_purchases(purchases, members).where(F.col("order_date") >= F.col("join_date"))
    first = rows_at_extreme(after, ["customer_id"], "order_date", "min")
    return _priced(first, menu).select("customer_id", F.col("product_name").alias("first_purchase_after_member"))


FIRST_PURCHASE_AS_MEMBER_SQL = """
WITH j AS (SELECT s.*, RANK() OVER (PARTITION BY s.customer_id ORDER BY s.order_date) AS r
           FROM diner_purchases s JOIN members mb ON s.customer_id = mb.customer_id
           WHERE s.order_date >= mb.join_date)
SELECT j.customer_id, m.product_name AS first_purchase_after_member
FROM j JOIN menu m ON j.product_id = m.product_id WHERE j.r = 1
"""


def last_purchase_before_joining(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Items on each member's last purchase date strictly before joining."""
    before = _member_purchases(purchases, members).where(F.col("order_date") < F.col("join_date"))
    last = rows_at_extreme(before, ["customer_id"], "order_date", "max")
    return _priced(last, menu).select("customer_id", F.col("product_name").alias("last_purchase_before_member"))


LAST_PURCHASE_BEFORE_JOINING_SQL = """
WITH j AS (SELECT s.*, RANK() OVER (PARTITION BY s.customer_id ORDER BY s.order_date DESC) AS r
           FROM diner_purchases s JOIN members mb ON s.customer_id = mb.customer_id
           WHERE s.order_date < mb.join_date)
SELECT j.customer_id, m.product_name AS last_purchase_before_member
FROM j JOIN menu m ON j.product_id = m.product_id WHERE j.r = 1
"""


def spend_before_joining(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Items and amount per member over menu-matched purchases before joining."""
    return (
        _priced(_member_purchases(purchases, members), menu)
        .where(F.col("order_date") < F.col("join_date"))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_items_bought"),
            F.sum("price").cast("bigint").alias("total_amount_spent"),
        )
    )


SPEND_BEFORE_JOINING_SQL = """
SELECT s.customer_id, COUNT(*) AS total_items_bought, CAST(SUM(m.price) AS BIGINT) AS total_amount_spent
FROM diner_purchases s JOIN menu m ON s.product_id = m.product_id
JOIN members mb ON s.customer_id = mb.customer_id
WHERE s.order_date < mb.join_date GROUP BY s.customer_id
"""


def _points(doubled: F.Column, rate: int, multiplier: int) -> F.Column:
    base = F.col("price").cast("bigint") * F.lit(rate)
    return F.when(doubled, base * F.lit(multiplier)).otherwise(base)


def loyalty_points(
    purchases: DataFrame,
    menu: DataFrame,
    bonus_product: str = BONUS_PRODUCT,
    rate: int = POINTS_RATE,
    multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """price * rate points per purchase, times ``multiplier`` for the bonus product (exact name)."""
    is_bonus = F.coalesce(F.col("product_name") == F.lit(bonus_product), F.lit(False))
    return (
        _priced(purchases, menu)
        .groupBy("customer_id")
        .agg(F.sum(_points(is_bonus, rate, multiplier)).alias("total_points"))
    )


LOYALTY_POINTS_SQL = """
SELECT s.customer_id,
       CAST(SUM(CASE WHEN m.product_name = 'sushi' THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT)
         AS total_points
FROM diner_purchases s JOIN menu m ON s.product_id = m.product_id GROUP BY s.customer_id
"""


def promo_points(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    cutoff: dt.date = PROMO_CUTOFF,
    promo_days: int = PROMO_DAYS,
    bonus_product: str = BONUS_PRODUCT,
    rate: int = POINTS_RATE,
    multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """Members' points before ``cutoff``; everything doubles for ``promo_days`` days from joining.

    The promotion window is join_date .. join_date + promo_days - 1 inclusive;
    the bonus product doubles on any date; doubling never stacks.
    """
    in_window = F.col("order_date").between(
        F.col("join_date"), F.date_add(F.col("join_date"), promo_days - 1)
    )
    is_bonus = F.col("product_name") == F.lit(bonus_product)
    doubled = F.coalesce(in_window | is_bonus, F.lit(False))
    return (
        _priced(_member_purchases(purchases, members), menu)
        .where(F.col("order_date") < F.lit(cutoff))
        .groupBy("customer_id")
        .agg(F.sum(_points(doubled, rate, multiplier)).alias("total_points"))
    )


def _promo_sql(days: int) -> str:
    return f"""
SELECT s.customer_id,
  CAST(SUM(CASE WHEN s.order_date BETWEEN mb.join_date AND mb.join_date + {days - 1}
                  OR m.product_name = 'sushi' THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT)
    AS total_points
FROM diner_purchases s JOIN members mb ON s.customer_id = mb.customer_id
JOIN menu m ON s.product_id = m.product_id
WHERE s.order_date < DATE '2021-02-01' GROUP BY s.customer_id
"""


PROMO_POINTS_SQL = _promo_sql(8)
PROMO_POINTS_SEVEN_DAYS_SQL = _promo_sql(7)


def membership_ledger(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Every purchase with menu name and price and a 'Y'/'N' member-at-the-time flag."""
    joined = purchases.join(menu, "product_id", "left").join(members, "customer_id", "left")
    member = F.when(F.col("order_date") >= F.col("join_date"), F.lit("Y")).otherwise(F.lit("N"))
    return joined.select(
        "customer_id", "order_date", "product_name", "price", member.alias("member")
    )


MEMBERSHIP_LEDGER_SQL = """
SELECT s.customer_id, s.order_date, m.product_name, m.price,
       CASE WHEN s.order_date >= mb.join_date THEN 'Y' ELSE 'N' END AS member
FROM diner_purchases s LEFT JOIN menu m ON s.product_id = m.product_id
LEFT JOIN members mb ON s.customer_id = mb.customer_id
"""


def ranked_membership_ledger(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """The ledger plus the dense rank of each member purchase's date within the customer.

    The rank is computed over distinct (customer, member date) pairs - at most
    one row per customer per day - and joined back, so a customer with a huge
    number of purchases never lands whole in one window task.
    """
    ledger = membership_ledger(purchases, members, menu)
    day_rank = (
        ledger.where(F.col("member") == "Y")
        .select("customer_id", "order_date")
        .distinct()
        .withColumn(
            "ranking",
            F.dense_rank().over(Window.partitionBy("customer_id").orderBy("order_date")).cast("bigint"),
        )
    )
    return ledger.join(day_rank, ["customer_id", "order_date"], "left").select(
        "customer_id", "order_date", "product_name", "price", "member",
        F.when(F.col("member") == "Y", F.col("ranking")).alias("ranking"),
    )


RANKED_MEMBERSHIP_LEDGER_SQL = f"""
WITH l AS ({MEMBERSHIP_LEDGER_SQL})
SELECT *, CASE WHEN member = 'Y' THEN
  DENSE_RANK() OVER (PARTITION BY customer_id, member ORDER BY order_date) END AS ranking
FROM l
"""


def customer_profile(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """One row per purchasing customer: visits, items, spend, points, join date, first/last visit."""
    is_bonus = F.coalesce(F.col("product_name") == F.lit(BONUS_PRODUCT), F.lit(False))
    per_customer = (
        purchases.join(menu, "product_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_date").alias("number_of_visits"),
            F.count(F.lit(1)).alias("items_bought"),
            F.sum("price").cast("bigint").alias("total_amount_spent"),
            F.sum(_points(is_bonus, POINTS_RATE, BONUS_MULTIPLIER)).alias("total_points"),
            F.min("order_date").alias("first_visit"),
            F.max("order_date").alias("last_visit"),
        )
    )
    return per_customer.join(members, "customer_id", "left").select(
        "customer_id", "number_of_visits", "items_bought", "total_amount_spent",
        "total_points", "join_date", "first_visit", "last_visit",
    )


CUSTOMER_PROFILE_SQL = """
WITH p AS (
  SELECT s.customer_id, COUNT(DISTINCT s.order_date) AS number_of_visits, COUNT(*) AS items_bought,
         CAST(SUM(m.price) AS BIGINT) AS total_amount_spent,
         CAST(SUM(CASE WHEN m.product_name = 'sushi' THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT)
           AS total_points,
         MIN(s.order_date) AS first_visit, MAX(s.order_date) AS last_visit
  FROM diner_purchases s LEFT JOIN menu m ON s.product_id = m.product_id GROUP BY s.customer_id)
SELECT p.customer_id, number_of_visits, items_bought, total_amount_spent, total_points,
       mb.join_date, first_visit, last_visit
FROM p LEFT JOIN members mb ON p.customer_id = mb.customer_id
"""


def membership_cohort_spend(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Per joining month: members, buying members, and spend before and on/after joining.

    Purchases are first rolled up to one row per (customer, day), which bounds
    a heavy customer to one row per day before the members join.
    """
    daily = (
        purchases.where(F.col("order_date").isNotNull())
        .join(menu, "product_id", "inner")
        .groupBy("customer_id", "order_date")
        .agg(F.sum("price").alias("spend"))
    )
    per_member = (
        daily.join(members, "customer_id", "inner")
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(F.col("order_date") < F.col("join_date"), F.col("spend"))).alias("before"),
            F.sum(F.when(F.col("order_date") >= F.col("join_date"), F.col("spend"))).alias("after"),
        )
        .withColumn("bought", F.lit(1))
    )
    return (
        members.join(per_member, "customer_id", "left")
        .groupBy(F.trunc("join_date", "month").alias("cohort"))
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count("bought").alias("buyers"),
            F.sum("before").cast("bigint").alias("spend_before"),
            F.sum("after").cast("bigint").alias("spend_after"),
        )
    )


MEMBERSHIP_COHORT_SPEND_SQL = """
WITH c AS (
  SELECT s.customer_id, s.order_date, m.price FROM diner_purchases s
  JOIN menu m ON s.product_id = m.product_id WHERE s.order_date IS NOT NULL),
pm AS (
  SELECT mb.customer_id,
         SUM(CASE WHEN c.order_date < mb.join_date THEN c.price END) AS before,
         SUM(CASE WHEN c.order_date >= mb.join_date THEN c.price END) AS after
  FROM members mb JOIN c ON c.customer_id = mb.customer_id GROUP BY mb.customer_id)
SELECT CAST(date_trunc('month', mb.join_date) AS DATE) AS cohort, COUNT(*) AS members,
       COUNT(pm.customer_id) AS buyers, CAST(SUM(pm.before) AS BIGINT) AS spend_before,
       CAST(SUM(pm.after) AS BIGINT) AS spend_after
FROM members mb LEFT JOIN pm ON mb.customer_id = pm.customer_id GROUP BY 1
"""


def visit_intervals(purchases: DataFrame) -> DataFrame:
    """Days since the previous visit day, for every visit day but each customer's first.

    The window runs over distinct (customer, day) pairs, so a customer
    contributes at most one row per calendar day to its partition.
    """
    days = purchases.where(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    prev = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    return (
        days.withColumn("previous", prev)
        .where(F.col("previous").isNotNull())
        .select(
            "customer_id",
            "order_date",
            F.datediff("order_date", "previous").cast("int").alias("days_since_previous"),
        )
    )


VISIT_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, order_date FROM diner_purchases WHERE order_date IS NOT NULL),
l AS (SELECT *, LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS prev FROM d)
SELECT customer_id, order_date, CAST(order_date - prev AS INTEGER) AS days_since_previous
FROM l WHERE prev IS NOT NULL
"""


CONVERSION_DAYS = 30


def member_conversion(purchases: DataFrame, members: DataFrame, days: int = CONVERSION_DAYS) -> DataFrame:
    """Per month of first purchase: buyers, those already members, and those who joined within ``days``.

    A customer's first purchase is its earliest non-NULL order date; it
    converts when its join date falls from that day to ``days`` days later.
    conversion_pct is 100 * converted / customers.
    """
    first = purchases.where(F.col("order_date").isNotNull()).groupBy("customer_id").agg(
        F.min("order_date").alias("first_visit")
    )
    joined = first.join(members, "customer_id", "left")
    converted = F.col("join_date").between(F.col("first_visit"), F.date_add(F.col("first_visit"), days))
    return joined.groupBy(F.trunc("first_visit", "month").alias("first_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("join_date") < F.col("first_visit")).alias("already_members"),
        F.count_if(converted).alias("converted"),
        (F.lit(100.0) * F.count_if(converted) / F.count(F.lit(1))).alias("conversion_pct"),
    )


MEMBER_CONVERSION_SQL = """
WITH f AS (SELECT customer_id, MIN(order_date) AS first_visit FROM diner_purchases
           WHERE order_date IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', f.first_visit) AS DATE) AS first_month, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE mb.join_date < f.first_visit) AS already_members,
       COUNT(*) FILTER (WHERE mb.join_date BETWEEN f.first_visit AND f.first_visit + 30) AS converted,
       100.0 * COUNT(*) FILTER (WHERE mb.join_date BETWEEN f.first_visit AND f.first_visit + 30) / COUNT(*)
         AS conversion_pct
FROM f LEFT JOIN members mb ON f.customer_id = mb.customer_id GROUP BY 1
"""


def visit_retention(purchases: DataFrame) -> DataFrame:
    """Customers active in each month after the month of their first visit.

    cohort is the first day of the month of a customer's first non-NULL
    visit; month_offset counts calendar months from it (0 is the cohort
    month); active_customers counts the cohort's customers with a visit that
    month.  Work runs over distinct (customer, month) pairs.
    """
    months = (
        purchases.where(F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    offset = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return (
        months.join(first, "customer_id", "inner")
        .groupBy("cohort", offset.cast("int").alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )


VISIT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM diner_purchases WHERE order_date IS NOT NULL),
f AS (SELECT customer_id, MIN(month) AS cohort FROM m GROUP BY 1)
SELECT f.cohort, CAST((year(m.month) - year(f.cohort)) * 12 + month(m.month) - month(f.cohort) AS INTEGER)
         AS month_offset,
       COUNT(*) AS active_customers
FROM m JOIN f ON m.customer_id = f.customer_id GROUP BY 1, 2
"""


# Jobs over a table folder ---------------------------------------------------


def return_time_curve(purchases: DataFrame) -> DataFrame:
    """Share of customers who came back within a number of days of their first visit (Kaplan-Meier).

    Customers with a single visit day count as observed until the latest day of
    the table, so recent ones, who may still return, don't lower the share.
    """
    days = (
        purchases.where("order_date is not null").groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("order_date")).alias("days"))
    )
    last = purchases.agg(F.max("order_date")).first()[0]
    gap = F.datediff(F.coalesce(F.get("days", F.lit(1)), F.lit(last).cast("date")), F.get("days", F.lit(0)))
    per_gap = days.groupBy(gap.alias("days")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.size("days") > 1).alias("returned")
    )
    # One row for each number of days, so the windows are short.
    at_least = F.sum("customers").over(Window.orderBy(F.col("days").desc()))
    up_to = Window.orderBy("days")
    return (
        per_gap.withColumn("at_risk", at_least).where("returned > 0")
        .withColumn("away", F.product(1 - F.col("returned") / F.col("at_risk")).over(up_to))
        .select("days", "at_risk", "returned", (1 - F.col("away")).alias("returned_share"))
    )


RETURN_TIME_CURVE_SQL = """
WITH v AS (SELECT DISTINCT customer_id, order_date FROM diner_purchases WHERE order_date IS NOT NULL),
n AS (SELECT *, LEAD(order_date) OVER w AS back, ROW_NUMBER() OVER w AS r
      FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)),
g AS (SELECT COALESCE(back, (SELECT MAX(order_date) FROM v)) - order_date AS days, back IS NOT NULL AS came FROM n WHERE r = 1),
c AS (SELECT d.days, (SELECT COUNT(*) FROM g WHERE g.days >= d.days) AS at_risk, d.returned
      FROM (SELECT days, COUNT(*) AS returned FROM g WHERE came GROUP BY 1) d)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (ORDER BY days) AS returned_share FROM c"""


def member_statements(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    promo_days: int = PROMO_DAYS,
    bonus_product: str = BONUS_PRODUCT,
    rate: int = POINTS_RATE,
    multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """Each member's points per month from joining to the latest purchase of anyone, quiet months included.

    Points are earned as in :func:`promo_points`, those before joining too:
    they are in the first opening balance.
    """
    in_window = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", promo_days - 1))
    doubled = F.coalesce(in_window | (F.col("product_name") == F.lit(bonus_product)), F.lit(False))
    earned = _priced(_member_purchases(purchases.where("order_date is not null"), members), menu).select(
        "customer_id", F.trunc("order_date", "month").alias("month"), F.lit(False).alias("stated"),
        _points(doubled, rate, multiplier).alias("points"), F.col("price").cast("bigint").alias("spent"),
    )
    last = F.lit(purchases.agg(F.max("order_date")).first()[0]).cast("date")
    months = F.sequence(F.trunc("join_date", "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    stated = members.where(F.trunc("join_date", "month") <= last).select(
        "customer_id", F.explode(months).alias("month"), F.lit(True).alias("stated"),
        F.lit(0).cast("bigint").alias("points"), F.lit(0).cast("bigint").alias("spent"),
    )
    closing = F.sum("earned_points").over(Window.partitionBy("customer_id").orderBy("month"))
    return (
        stated.union(earned).groupBy("customer_id", "month")
        .agg(F.bool_or("stated").alias("stated"), F.coalesce(F.sum("points"), F.lit(0)).alias("earned_points"),
             F.coalesce(F.sum("spent"), F.lit(0)).alias("amount_spent"))
        .withColumn("closing_points", closing).where("stated")
        .select("customer_id", "month", (F.col("closing_points") - F.col("earned_points")).alias("opening_points"),
                "earned_points", "closing_points", "amount_spent")
    )


MEMBER_STATEMENTS_SQL = """
WITH e AS (SELECT s.customer_id, date_trunc('month', s.order_date) AS month, m.price AS spent,
                  m.price * CASE WHEN s.order_date BETWEEN b.join_date AND b.join_date + 7 OR m.product_name = 'sushi'
                                 THEN 20 ELSE 10 END AS points
           FROM diner_purchases s JOIN members b ON s.customer_id = b.customer_id JOIN menu m ON s.product_id = m.product_id),
c AS (SELECT customer_id, unnest(generate_series(date_trunc('month', join_date),
             (SELECT date_trunc('month', MAX(order_date)) FROM diner_purchases), INTERVAL 1 MONTH)) AS month FROM members)
SELECT c.customer_id, CAST(c.month AS DATE) AS month,
       CAST(COALESCE(SUM(points) FILTER (WHERE e.month < c.month), 0) AS BIGINT) AS opening_points,
       CAST(COALESCE(SUM(points) FILTER (WHERE e.month = c.month), 0) AS BIGINT) AS earned_points,
       CAST(COALESCE(SUM(points), 0) AS BIGINT) AS closing_points,
       CAST(COALESCE(SUM(spent) FILTER (WHERE e.month = c.month), 0) AS BIGINT) AS amount_spent
FROM c LEFT JOIN e ON c.customer_id = e.customer_id AND e.month <= c.month GROUP BY 1, 2"""


def customer_spend_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_spend(t.purchases, t.menu)


def customer_visit_days_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_visit_days(Tables(spark, base).purchases)


def first_purchases_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return first_purchases(t.purchases, t.menu)


def first_purchases_distinct_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return first_purchases(t.purchases, t.menu, distinct=True)


def top_product_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top_product(t.purchases, t.menu)


def favourite_products_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return favourite_products(t.purchases, t.menu)


def first_purchase_as_member_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return first_purchase_as_member(t.purchases, t.members, t.menu)


def last_purchase_before_joining_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return last_purchase_before_joining(t.purchases, t.members, t.menu)


def spend_before_joining_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return spend_before_joining(t.purchases, t.members, t.menu)


def loyalty_points_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return loyalty_points(t.purchases, t.menu)


def promo_points_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return promo_points(t.purchases, t.members, t.menu)


def promo_points_seven_days_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return promo_points(t.purchases, t.members, t.menu, promo_days=7)


def membership_ledger_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return membership_ledger(t.purchases, t.members, t.menu)


def ranked_membership_ledger_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ranked_membership_ledger(t.purchases, t.members, t.menu)


def customer_profile_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_profile(t.purchases, t.menu, t.members)


def membership_cohort_spend_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return membership_cohort_spend(t.purchases, t.members, t.menu)


def visit_intervals_job(spark: SparkSession, base: str) -> DataFrame:
    return visit_intervals(Tables(spark, base).purchases)


def member_conversion_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return member_conversion(t.purchases, t.members)


def visit_retention_job(spark: SparkSession, base: str) -> DataFrame:
    return visit_retention(Tables(spark, base).purchases)


def return_time_curve_job(spark: SparkSession, base: str) -> DataFrame:
    return return_time_curve(Tables(spark, base).purchases)


def member_statements_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the statements in place of those of an earlier run, and return them."""
    t = Tables(spark, base)
    path = f"{store.work_root(spark)}/tavola/member_statements"
    store.replace_table(member_statements(t.purchases, t.members, t.menu), path)
    return spark.read.parquet(path)
