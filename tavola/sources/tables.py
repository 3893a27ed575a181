"""Reading the input tables with their declared schemas.

Tables live as one Parquet dataset per table under a base folder
(``<base>/<name>.parquet``).  Reads always use the declared schema from
:mod:`tavola.sources.schemas`; nothing is inferred.  Catalogue tables
(menu, pizza names, recipes, toppings) are marked for broadcast only after
their on-disk size has been checked against a limit; above it they are left
to the adaptive planner, which picks a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.sources import schemas

# Largest on-disk size of a catalogue table that is still broadcast.  Parquet
# expands several-fold in memory, so this stays well under what executors
# can hold per broadcast.
BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024


class SchemaMismatchError(ValueError):
    """Raised when a stored table's columns or types differ from its declared schema."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _stored_bytes(spark: SparkSession, path: str) -> int | None:
    """Bytes on disk under ``path`` via the Hadoop file system, or None if unknown."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return int(jpath.getFileSystem(conf).getContentSummary(jpath).getLength())
    except Exception:
        return None


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail unless ``stored`` has exactly the declared column names and types."""
    got = [(f.name, f.dataType) for f in stored.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise SchemaMismatchError(
            f"table {name}: stored columns {[(n, t.simpleString()) for n, t in got]} "
            f"differ from declared {[(n, t.simpleString()) for n, t in want]}"
        )


def read_table(spark: SparkSession, base: str, name: str, *, verify: bool = False) -> DataFrame:
    """Read ``name`` from ``base`` with its declared schema.

    With ``verify=True`` the stored Parquet schema (footer metadata only) is
    compared with the declared one first and a mismatch raises
    :class:`SchemaMismatchError` before any data is read.
    """
    declared = schemas.ALL_TABLES[name]
    path = table_path(base, name)
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_catalogue(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a catalogue table and mark it for broadcast when its size is within the limit."""
    df = read_table(spark, base, name)
    size = _stored_bytes(spark, table_path(base, name))
    if size is not None and size <= BROADCAST_LIMIT_BYTES:
        return F.broadcast(df)
    return df


@dataclass
class Tables:
    """Lazy access to the tables under one base folder.

    Catalogue tables come back broadcast-marked (size checked); fact tables
    come back plain.  Cleaned relations (items, trips) are built on demand.
    """

    spark: SparkSession
    base: str
    _cache: dict = field(default_factory=dict)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in schemas.FIXED_SIZE_TABLES:
                self._cache[name] = read_catalogue(self.spark, self.base, name)
            else:
                self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    @property
    def purchases(self) -> DataFrame:
        return self._get("diner_purchases")

    @property
    def menu(self) -> DataFrame:
        return self._get("menu")

    @property
    def members(self) -> DataFrame:
        return self._get("members")

    @property
    def runners(self) -> DataFrame:
        return self._get("runners")

    @property
    def customer_orders(self) -> DataFrame:
        return self._get("customer_orders")

    @property
    def runner_orders(self) -> DataFrame:
        return self._get("runner_orders")

    @property
    def ratings(self) -> DataFrame:
        return self._get("runner_ratings")

    @property
    def names(self) -> DataFrame:
        return self._get("pizza_names")

    @property
    def recipes(self) -> DataFrame:
        return self._get("pizza_recipes")

    @property
    def toppings(self) -> DataFrame:
        return self._get("pizza_toppings")

    @property
    def items(self) -> DataFrame:
        from tavola.operators.cleaning import clean_order_items

        return clean_order_items(self.customer_orders)

    @property
    def trips(self) -> DataFrame:
        from tavola.operators.cleaning import clean_trips

        return clean_trips(self.runner_orders)


def register_views(spark: SparkSession, base: str) -> list[str]:
    """Register every table under ``base`` plus the cleaned ``items`` and ``trips`` as temp views.

    Lets SQL users query the same data the reports use, e.g.
    ``spark.sql("SELECT runner_id, count(*) FROM trips WHERE pickup_time IS NOT NULL GROUP BY 1")``.
    """
    tables = Tables(spark, base)
    names = []
    for name in schemas.ALL_TABLES:
        tables._get(name).createOrReplaceTempView(name)
        names.append(name)
    tables.items.createOrReplaceTempView("items")
    tables.trips.createOrReplaceTempView("trips")
    return names + ["items", "trips"]
