"""Basket mining and approximate summaries.

Baskets are built with ``collect_set``, whose partial aggregates are bounded
by the number of distinct items, so even a customer holding a third of all
purchases never gathers an unbounded list in one task.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions import columns as C
from tavola.operators.itemsets import frequent_itemsets
from tavola.operators.joins import deal_out
from tavola.sources.tables import Tables

BASKET_MIN_SUPPORT = 0.001
TOPPING_MIN_SUPPORT = 0.005
HEAVY_SHARE = 0.01
SEQUENCE_MIN_SUPPORT = 0.25
#: More products than any customer's history holds, so that no sequence is cut.
LONGEST_SEQUENCE = 1 << 30
#: Most pairs of products whose similarities are sent to every executor (about 100 bytes each).
BROADCAST_PAIRS = 1_000_000


def purchase_baskets(purchases: DataFrame) -> DataFrame:
    """One basket per (customer, non-NULL day): its distinct non-NULL product ids (may be empty)."""
    return (
        purchases.where(F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    )


def basket_itemsets(purchases: DataFrame, min_support: float = BASKET_MIN_SUPPORT) -> DataFrame:
    """Sets of products bought together in at least ``min_support`` of customer-day baskets."""
    return frequent_itemsets(purchase_baskets(purchases), "products", min_support, "baskets")


def topping_baskets(items: DataFrame, toppings: DataFrame) -> DataFrame:
    """One basket per pizza: the distinct known extras ids; pizzas without any are left out.

    The known-id set is worked out once per distinct extras text and joined
    back to the pizzas on that text.
    """
    with_extras = items.where(F.col("extras").isNotNull()).select("extras")
    texts = with_extras.distinct()
    known = (
        texts.select("extras", F.explode(F.array_distinct(C.id_list("extras"))).alias("topping_id"))
        .join(toppings.select("topping_id"), "topping_id", "left_semi")
        .groupBy("extras")
        .agg(F.array_sort(F.collect_set("topping_id")).alias("toppings"))
    )
    return with_extras.join(known, "extras", "inner").select("toppings")


def topping_itemsets(items: DataFrame, toppings: DataFrame, min_support: float = TOPPING_MIN_SUPPORT) -> DataFrame:
    """Sets of extra toppings added together on at least ``min_support`` of pizzas with extras."""
    return frequent_itemsets(topping_baskets(items, toppings), "toppings", min_support, "pizzas")


def approx_daily_customers(purchases: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per purchase day from mergeable HLL sketches.

    Sketches are built per partition and merged, so a day's work is never
    gathered in one place; small days are counted exactly by the sketch's
    list mode, large ones within about 1% (lg_k 14).
    """
    return (
        purchases.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers"))
    )


def approx_top_products(purchases: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products that make up at least ``share`` of purchases with a product id, with counts.

    Counting per product is exact: partial aggregation leaves one row per
    product per task, far less than any sketch would carry.  The total is a
    single scalar.
    """
    known = purchases.where(F.col("product_id").isNotNull())
    total = known.count()
    counts = known.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(share * total))


APPROX_DAILY_CUSTOMERS_SQL = """
SELECT order_date, COUNT(DISTINCT customer_id) AS customers FROM diner_purchases
WHERE order_date IS NOT NULL GROUP BY 1"""


def product_similarities(baskets: DataFrame) -> DataFrame:
    """Cosine similarity of every two products over the customers who bought them.

    ``baskets`` has the distinct product names of each customer. The pairs of a
    customer are at most those of the menu, and are counted before they move.
    """
    pairs = (
        baskets.select(F.explode("basket").alias("product_name"), "basket")
        .select("product_name", F.explode("basket").alias("other"))
        .groupBy("product_name", "other").agg(F.count(F.lit(1)).alias("both"))
    )
    buyers = pairs.where("product_name = other").select("product_name", F.col("both").alias("buyers"))
    return (
        pairs.join(buyers, "product_name")
        .join(buyers.select(F.col("product_name").alias("other"), F.col("buyers").alias("other_buyers")), "other")
        .select("product_name", "other", (F.col("both") / F.sqrt(F.col("buyers") * F.col("other_buyers"))).alias("likeness"))
    )


def product_recommendations(purchases: DataFrame, menu: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products that go best with what each customer has bought, of those not yet bought.

    A product's score is the sum of its similarities to the customer's
    products; ties go to the smaller name. Likenesses are summed as whole
    numbers, so the order of rows never changes a score. Customers are dealt
    out once, and scored where they lie: similarities come to them.
    """
    names = menu.select("product_id", "product_name").where("product_name is not null")
    bought = purchases.where("customer_id is not null").select("customer_id", "product_id").distinct().join(names, "product_id")
    baskets = deal_out(bought, "customer_id").groupBy("customer_id").agg(F.collect_set("product_name").alias("basket"))
    # Parts of 10^-9 and 10^-18: their sums fit whole numbers, which add up much faster than decimals.
    digits = (F.col("likeness").cast("decimal(19,18)") * F.lit(10**18).cast("decimal(19,0)")).cast("bigint")
    likeness = product_similarities(baskets).withColumn("digits", digits).select(
        "product_name", "other", F.expr("digits div 1000000000").alias("high"), (F.col("digits") % 10**9).alias("low")
    )
    if names.count() ** 2 <= BROADCAST_PAIRS:
        likeness = F.broadcast(likeness)
    millionths = F.expr("(sum(high) + sum(low) div 1000000000 + 500) div 1000")
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("product_name"))
    return (
        baskets.select("customer_id", F.explode("basket").alias("product_name")).join(likeness, "product_name")
        .groupBy("customer_id", F.col("other").alias("product_name"))
        .agg((millionths / 10**6).alias("score"), F.bool_or(F.col("product_name") == F.col("other")).alias("has"))
        .where("not has and score > 0")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select("customer_id", "rank", "product_name", "score")
    )


PRODUCT_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT s.customer_id, m.product_name AS p FROM diner_purchases s
           JOIN menu m ON s.product_id = m.product_id WHERE s.customer_id IS NOT NULL AND m.product_name IS NOT NULL),
n AS (SELECT p, COUNT(*) AS n FROM b GROUP BY 1),
likeness AS (SELECT x.p, y.p AS q, COUNT(*) / sqrt(ANY_VALUE(nx.n) * ANY_VALUE(ny.n)) AS s
             FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.p <> y.p
             JOIN n nx ON nx.p = x.p JOIN n ny ON ny.p = y.p GROUP BY 1, 2),
scores AS (SELECT b.customer_id, l.q AS product_name, ROUND(SUM(CAST(l.s AS DECIMAL(28,18))), 6) AS score
           FROM b JOIN likeness l ON b.p = l.p
           WHERE NOT EXISTS (SELECT 1 FROM b o WHERE o.customer_id = b.customer_id AND o.p = l.q) GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, product_name) AS rank
      FROM scores WHERE score > 0)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product_name, CAST(score AS DOUBLE) AS score FROM r WHERE rank <= 5"""


def purchase_sequences(purchases: DataFrame, min_support: float = SEQUENCE_MIN_SUPPORT) -> DataFrame:
    """Sequences of product sets that at least ``min_support`` of customers bought on ever later days.

    Other products and visits may lie between. Found by PrefixSpan over each
    customer's visits, which number at most the days of the table.
    """
    visits = purchase_baskets(purchases.where("product_id is not null"))
    histories = visits.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("order_date", "products")))["products"].alias("sequence")
    )
    found = PrefixSpan(minSupport=min_support, maxPatternLength=LONGEST_SEQUENCE).findFrequentSequentialPatterns(histories)
    return found.select(F.transform("sequence", lambda products: F.array_sort(products)).alias("sequence"), F.col("freq").alias("customers"))


# Jobs over a table folder ---------------------------------------------------


def basket_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    return basket_itemsets(Tables(spark, base).purchases)


def topping_itemsets_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return topping_itemsets(t.items, t.toppings)


def approx_daily_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_daily_customers(Tables(spark, base).purchases)


def approx_top_products_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_top_products(Tables(spark, base).purchases)


def product_recommendations_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return product_recommendations(t.purchases, t.menu)


def purchase_sequences_job(spark: SparkSession, base: str) -> DataFrame:
    return purchase_sequences(Tables(spark, base).purchases)
