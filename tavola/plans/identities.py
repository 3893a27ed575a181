"""Loyalty ids that are likely one person.

Ids are compared in a plain form, without case, accents and spaces. Two texts
that differ by one typing error become equal when a character is left out of one
or both, so ids meet on these shortened forms and no id is compared with all
others.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.sources.tables import Tables

#: Shorter forms are too often one typing error apart by chance.
LEAST_CHARACTERS = 4
UNSEEN = regex.compile(r"[\p{Mn}\p{White_Space}]")


def plain_form(text: str) -> str:
    """The text in lower case without accents and white space."""
    return UNSEEN.sub("", unicodedata.normalize("NFD", "".join(map(str.lower, text))))


def _one_error_apart(ids: DataFrame) -> DataFrame:
    """Pairs of plain forms that one added, missing, replaced or swapped character turns into each other."""
    long = ids.select("plain").distinct().where(F.length("plain") >= LEAST_CHARACTERS)
    place = F.explode(F.sequence(F.lit(0), F.length("plain")))
    # Place 0 leaves the form whole, any other leaves that character out.
    shortened = long.select("plain", place.alias("at")).withColumn(
        "key", F.expr("if(at = 0, plain, concat(substring(plain, 1, at - 1), substring(plain, at + 1)))")
    )
    other = shortened.select("key", F.col("plain").alias("other"), F.col("at").alias("other_at"))
    swapped = "concat(substring(plain, 1, at - 1), substring(plain, at + 1, 1), substring(plain, at, 1), substring(plain, at + 2))"
    return (
        shortened.join(other, "key").where("plain != other")
        .where(f"levenshtein(plain, other) = 1 or (at > 0 and other_at = at + 1 and {swapped} = other)")
        .select(F.least("plain", "other").alias("plain"), F.greatest("plain", "other").alias("other")).distinct()
    )


def duplicate_customers(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of customer ids with equal plain forms, or forms one typing error apart.

    Returns both ids in code-point order, the number of typing errors, and each
    id's purchases and membership. Pairs don't chain.
    """
    seen = purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"), F.lit(False).alias("member"))
    joined = members.select("customer_id", F.lit(0).cast("bigint").alias("purchases"), F.lit(True).alias("member"))
    plain = F.pandas_udf(lambda texts: texts.map(plain_form), "string")
    ids = (
        seen.union(joined).where("customer_id is not null").groupBy("customer_id")
        .agg(F.sum("purchases").alias("purchases"), F.bool_or("member").alias("member"))
        .withColumn("plain", plain("customer_id")).where("plain != ''")
    )
    sides = [ids.select(*(F.col(c).alias(f"{c}_{side}") for c in ids.columns)) for side in "ab"]
    equal = sides[0].join(sides[1], F.col("plain_a") == F.col("plain_b")).where("customer_id_a < customer_id_b")
    near = sides[0].join(_one_error_apart(ids), F.col("plain_a") == F.col("plain")).join(
        sides[1], F.col("other") == F.col("plain_b")
    )
    first = F.col("customer_id_a") < F.col("customer_id_b")

    def ordered(name: str) -> list[F.Column]:
        a, b = F.col(f"{name}_a"), F.col(f"{name}_b")
        return [F.when(first, a).otherwise(b).alias(f"{name}_a"), F.when(first, b).otherwise(a).alias(f"{name}_b")]

    def pairs(found: DataFrame, errors: int) -> DataFrame:
        return found.select(
            *ordered("customer_id"), F.lit(errors).alias("typing_errors"), *ordered("purchases"), *ordered("member")
        )

    return pairs(equal, 0).union(pairs(near, 1))


DUPLICATE_CUSTOMERS_SQL = r"""
WITH ids AS (SELECT DISTINCT customer_id AS id FROM diner_purchases UNION SELECT customer_id FROM members),
f AS (SELECT id, regexp_replace(strip_accents(lower(id)), '\s', '', 'g') AS plain,
             (SELECT COUNT(*) FROM diner_purchases p WHERE p.customer_id = id) AS n,
             id IN (SELECT customer_id FROM members) AS member FROM ids WHERE id IS NOT NULL)
SELECT a.id AS customer_id_a, b.id AS customer_id_b, CAST(a.plain <> b.plain AS INTEGER) AS typing_errors,
       a.n AS purchases_a, b.n AS purchases_b, a.member AS member_a, b.member AS member_b
FROM f a JOIN f b ON a.id < b.id
WHERE (a.plain = b.plain AND a.plain <> '')
   OR (a.plain <> b.plain AND least(length(a.plain), length(b.plain)) >= 4 AND damerau_levenshtein(a.plain, b.plain) = 1)"""


def duplicate_customers_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return duplicate_customers(t.purchases, t.members)
