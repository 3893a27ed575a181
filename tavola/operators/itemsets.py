"""Frequent-itemset mining over basket DataFrames with Spark ML's FP-Growth.

FP-Growth (parallel FP-tree mining) shuffles conditional transactions by
item, so it scales out with the number of baskets; only the list of frequent
single items - bounded by the number of distinct items - is gathered on the
driver.  An itemset is frequent when at least ``min_support * B`` baskets
contain it, B counting every basket including empty ones.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_itemsets(baskets: DataFrame, items_col: str, min_support: float, count_name: str) -> DataFrame:
    """Every frequent set of ``items_col`` values: ``itemset`` (ascending) and its basket count."""
    model = FPGrowth(itemsCol=items_col, minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("itemset"), F.col("freq").cast("bigint").alias(count_name)
    )
