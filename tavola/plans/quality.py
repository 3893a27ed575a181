"""Data quality: missing and unreadable raw text, and references between tables that lead nowhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions import columns as C
from tavola.sources import schemas, store
from tavola.sources.tables import Tables, read_table, table_path

_COUNT_COLUMNS = ("rows", "sql_nulls", "empty_texts", "null_texts", "unreadable")


def _unreadable(column: str) -> F.Column:
    c = F.col(column)
    if column in ("exclusions", "extras"):
        return F.exists(F.split(c, ","), lambda x: F.trim(x).try_cast("bigint").isNull())
    if column in ("distance", "duration"):
        return ~c.rlike(C.LEADING_DIGITS)
    if column == "pickup_time":
        return C.parse_pickup(c).isNull()
    return F.lit(False)


def _profile(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One aggregate pass over ``df``, then one row per column."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for column in columns:
        c = F.col(column)
        ordinary = c.isNotNull() & ~c.isin(*C.MISSING_TEXTS)
        aggs += [
            F.count_if(c.isNull()).alias(f"{column}__sql_nulls"),
            F.count_if(c == "").alias(f"{column}__empty_texts"),
            F.count_if(c == "null").alias(f"{column}__null_texts"),
            F.count_if(ordinary & _unreadable(column)).alias(f"{column}__unreadable"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("__rows").alias("rows"),
            *[F.col(f"{column}__{k}").alias(k) for k in _COUNT_COLUMNS[1:]],
        )
        for column in columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def raw_quality_report(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Missing-value spellings and unreadable values per raw delivery text column."""
    return _profile(customer_orders, "customer_orders", ["exclusions", "extras"]).unionByName(
        _profile(runner_orders, "runner_orders", ["pickup_time", "distance", "duration", "cancellation"])
    )


def _profile_sql(table: str, column: str, unreadable: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE {column} IS NULL) AS sql_nulls, COUNT(*) FILTER (WHERE {column} = '') AS empty_texts,
  COUNT(*) FILTER (WHERE {column} = 'null') AS null_texts,
  COUNT(*) FILTER (WHERE {column} NOT IN ('', 'null') AND ({unreadable})) AS unreadable FROM {table}"""


def _list_bad(column: str) -> str:
    return f"len(list_filter(string_split({column}, ','), lambda x: TRY_CAST(trim(x) AS BIGINT) IS NULL)) > 0"


RAW_QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _profile_sql("customer_orders", "exclusions", _list_bad("exclusions")),
    _profile_sql("customer_orders", "extras", _list_bad("extras")),
    _profile_sql(
        "runner_orders", "pickup_time",
        "NOT regexp_matches(pickup_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') "
        "OR TRY_CAST(pickup_time AS TIMESTAMP) IS NULL",
    ),
    _profile_sql("runner_orders", "distance", "NOT regexp_matches(distance, '^[0-9]')"),
    _profile_sql("runner_orders", "duration", "NOT regexp_matches(duration, '^[0-9]')"),
    _profile_sql("runner_orders", "cancellation", "FALSE"),
])


# (column or columns, table that should hold its values in columns of the same names).
REFERENCES = (
    ("diner_purchases.product_id", "menu"),
    ("customer_orders.pizza_id", "pizza_names"),
    ("customer_orders.pizza_id", "pizza_recipes"),
    ("customer_orders.order_id", "runner_orders"),
    ("runner_orders.order_id", "customer_orders"),
    ("runner_orders.runner_id", "runners"),
    ("runner_ratings.order_id+runner_id", "runner_orders"),
    ("pizza_recipes.pizza_id", "pizza_names"),
    ("pizza_recipes.toppings", "pizza_toppings"),
    ("customer_orders.exclusions", "pizza_toppings"),
    ("customer_orders.extras", "pizza_toppings"),
)
# Each entry of these comma-separated texts refers to a topping_id.
LIST_COLUMNS = ("toppings", "exclusions", "extras")


def _keys(columns: str) -> list[F.Column]:
    """One column, or several joined with '+', as ``key0``, ``key1`` and so on; all NULL if any is."""
    names = columns.split("+")
    return [F.when(F.expr(" and ".join(f"{c} is not null" for c in names)), F.col(c)).alias(f"key{at}") for at, c in enumerate(names)]


def _listed(column: str) -> F.Column:
    """True for texts that hold a list."""
    return F.col(column).isNotNull() & ~F.col(column).isin(*C.MISSING_TEXTS)


def _references(df: DataFrame, columns: str) -> DataFrame:
    """The references in ``columns`` as keys, with the ``times`` each row stands for.

    Entries of lists are texts, integers in their plain form.
    """
    if columns not in LIST_COLUMNS:
        return df.select(*_keys(columns), F.lit(1).cast("bigint").alias("times"))
    texts = df.where(_listed(columns)).groupBy(columns).agg(F.count(F.lit(1)).alias("times"))
    entry = F.trim("entry")
    return texts.select("times", F.explode(F.split(columns, ",")).alias("entry")).select(
        F.coalesce(entry.try_cast("bigint").cast("string"), entry).alias("key0"), "times"
    )


def broken_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every value that refers to nothing: ``source``, ``target``, ``value`` and ``times`` it occurs.

    NULL keys count as broken. References and the keys of their target are
    grouped together, so that each key is held once and frequent values move
    once per task.
    """
    found = None
    for source, target in REFERENCES:
        table, columns = source.split(".")
        own = _references(tables[table], columns)
        known = tables[target].select(*_keys("topping_id" if columns in LIST_COLUMNS else columns)).where("key0 is not null")
        if columns in LIST_COLUMNS:
            known = known.select(F.col("key0").cast("string").alias("key0"))
        keys = known.columns
        met = own.withColumn("known", F.lit(False)).unionByName(known.select("*", F.lit(0).cast("bigint").alias("times"), F.lit(True).alias("known")))
        broken = met.groupBy(*keys).agg(F.sum("times").alias("times"), F.bool_or("known").alias("known")).where("not known").select(
            F.lit(source).alias("source"), F.lit(target).alias("target"),
            F.concat(*[part for k in keys for part in (F.lit("+"), F.col(k).cast("string"))][1:]).alias("value"), "times",
        )
        found = broken if found is None else found.unionByName(broken)
    return found


def _reference_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """How many references each source holds, in one pass over each table."""
    found = None
    for table in dict.fromkeys(source.split(".")[0] for source, _ in REFERENCES):
        own = [(source, target) for source, target in REFERENCES if source.startswith(f"{table}.")]
        counts = []
        for source, _ in own:
            column = source.split(".")[1]
            size = F.when(_listed(column), F.array_size(F.split(column, ","))).otherwise(0)
            counts.append(F.sum(size) if column in LIST_COLUMNS else F.count(F.lit(1)))
        wide = tables[table].agg(*[F.coalesce(n, F.lit(0)).alias(f"n{at}") for at, n in enumerate(counts)])
        rows = [
            F.struct(F.lit(source).alias("source"), F.lit(target).alias("target"), F.col(f"n{at}").alias("total"))
            for at, (source, target) in enumerate(own)
        ]
        totals = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
        found = totals if found is None else found.unionByName(totals)
    return found


def broken_references(tables: dict[str, DataFrame], broken: DataFrame) -> DataFrame:
    """References, broken ones and distinct broken values per source and target.

    ``broken`` is the result of :func:`broken_values` for the same tables.
    """
    counts = broken.groupBy("source", "target").agg(
        F.sum("times").alias("broken"), F.count("value").alias("broken_values")
    )
    zero = F.lit(0).cast("bigint")
    return _reference_totals(tables).join(counts, ["source", "target"], "left").select(
        "source", "target", "total",
        F.coalesce("broken", zero).alias("broken"), F.coalesce("broken_values", zero).alias("broken_values"),
    )


def _reference_sql(source: str, target: str) -> str:
    table, columns = source.split(".")
    if columns in LIST_COLUMNS:
        entries = f"""SELECT trim(unnest(string_split({columns}, ','))) AS e FROM {table}
            WHERE {columns} NOT IN ('', 'null')"""
        value = "CASE WHEN regexp_full_match(e, '[+-]?[0-9]+') THEN TRY_CAST(e AS BIGINT) END"
        refs = f"SELECT COALESCE(CAST({value} AS VARCHAR), e) AS v FROM ({entries})"
        known = f"SELECT CAST(topping_id AS VARCHAR) AS v FROM {target}"
    else:
        key = " || '+' || ".join(f"CAST({c} AS VARCHAR)" for c in columns.split("+"))
        refs, known = f"SELECT {key} AS v FROM {table}", f"SELECT {key} AS v FROM {target}"
    return f"""SELECT '{source}' AS source, '{target}' AS target, COUNT(*) AS total,
  COUNT(*) FILTER (WHERE k.v IS NULL) AS broken, COUNT(DISTINCT r.v) FILTER (WHERE k.v IS NULL) AS broken_values
FROM ({refs}) r LEFT JOIN (SELECT DISTINCT v FROM ({known}) WHERE v IS NOT NULL) k ON r.v = k.v"""


BROKEN_REFERENCES_SQL = "\nUNION ALL\n".join(_reference_sql(source, target) for source, target in REFERENCES)


def broken_references_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes the broken values to a table in the session's work folder and returns their counts."""
    tables = {name: read_table(spark, base, name) for name in schemas.ALL_TABLES}
    path = table_path(store.new_run_dir(spark, "broken_references"), "broken_values")
    store.replace_table(broken_values(tables), path)
    return broken_references(tables, spark.read.parquet(path))


def raw_quality_report_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return raw_quality_report(t.customer_orders, t.runner_orders)
