"""Column expressions shared by the reports.

All of these are plain Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the order screen and courier app use for "no value".
MISSING_TEXTS = ("", "null")

# Strict layout of a courier-app pickup time.
PICKUP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
LEADING_DIGITS = r"^[0-9]+"
LEADING_NUMBER = r"^[0-9]+(\.[0-9]+)?"

MICROS_PER_MINUTE = 60_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: str | Column, missing: tuple[str, ...] = MISSING_TEXTS) -> Column:
    """NULL when the text is exactly one of ``missing`` (case-sensitive, untrimmed)."""
    c = col(c)
    return F.when(~c.isin(*missing), c)


def id_list(c: str | Column) -> Column:
    """Parse a comma-separated topping-id list into ``array<bigint>``.

    NULL or '' give an empty array; each entry is trimmed of spaces and cast
    with ANSI semantics, so a non-integer entry fails the job instead of
    silently vanishing.
    """
    c = col(c)
    parsed = F.transform(F.split(c, ","), lambda x: F.trim(x).cast("bigint"))
    return F.when(c.isNull() | (c == ""), F.array().cast("array<bigint>")).otherwise(parsed)


def list_entry_count(c: str | Column) -> Column:
    """Number of comma-separated entries in a list text; 0 for NULL."""
    c = col(c)
    return F.coalesce(F.array_size(F.split(c, ",")), F.lit(0))


def leading_number_text(c: str | Column, keep_fraction: bool = False) -> Column:
    """Leading run of ASCII digits (optionally with one decimal fraction); '' if none."""
    return F.regexp_extract(col(c), LEADING_NUMBER if keep_fraction else LEADING_DIGITS, 0)


def parse_pickup(c: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text to ``timestamp_ntz``; NULL when unreadable."""
    c = col(c)
    return F.when(c.rlike(PICKUP_LAYOUT), c.try_cast("timestamp_ntz"))


def wait_micros(order_time: str | Column, pickup_time: str | Column) -> Column:
    """Microseconds from order to pickup (negative when the pickup is earlier)."""
    return F.timestamp_diff("MICROSECOND", col(order_time), col(pickup_time))


def minutes(micros: Column) -> Column:
    """Microseconds to minutes: seconds first, then divided by 60."""
    return micros / F.lit(1_000_000.0) / F.lit(60.0)


def mean_minutes_rounded(micros: str | Column) -> Column:
    """Aggregate: mean of a microsecond measure in minutes, rounded half away from zero.

    The sum stays exact in a bigint; one double division follows, which is exact
    at half-minute boundaries, so ``round`` (HALF_UP) rounds them away from zero.
    """
    m = col(micros)
    return F.round(F.sum(m) / (F.count(m) * F.lit(float(MICROS_PER_MINUTE))), 0)


def speed_kmh(distance: str | Column, duration: str | Column) -> Column:
    """distance / duration * 60 as a double; NULL when duration is NULL or 0."""
    return F.try_divide(col(distance), col(duration)) * F.lit(60.0)


def speed_kmh_rounded(distance: str | Column, duration: str | Column, places: int = 2) -> Column:
    """Speed rounded half away from zero in exact decimal arithmetic.

    Multiplying before dividing keeps every terminating quotient exact, so a
    value on a half-cent boundary is never nudged below it.
    """
    d = col(distance).cast("decimal(28,10)") * F.lit(60)
    dur = col(duration)
    q = F.when(dur != 0, d / dur.cast("decimal(28,0)"))
    return F.round(q, places).cast("double")


def trip_pay(distance: str | Column, per_km: float) -> Column:
    """Courier pay for a trip: distance * per_km rounded to cents (half up), in decimal."""
    rate = F.lit(str(per_km)).cast("decimal(10,4)")
    return F.round(col(distance).cast("decimal(28,10)") * rate, 2)


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime, independent of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def hour_start(ts: str | Column) -> Column:
    """The clock hour a ``timestamp_ntz`` falls in, computed without any time zone.

    (``date_trunc`` would pass the value through the session time zone and
    move hours that do not exist on a daylight-saving change.)
    """
    ts = col(ts)
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def iso_weekday(ts: str | Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(col(ts)) + 1).cast("int")


def price_of(name: str | Column, prices: dict[str, int]) -> Column:
    """Price looked up by exact product name; NULL for names not in ``prices``."""
    name = col(name)
    expr = None
    for product, price in prices.items():
        expr = (F.when(name == product, F.lit(price)) if expr is None
                else expr.when(name == product, F.lit(price)))
    return (expr if expr is not None else F.lit(None)).cast("bigint")
