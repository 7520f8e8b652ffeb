"""Column helpers: money arithmetic, calendar parts, day differences, names.

Money is stored as DOUBLE. Sums of doubles depend on the order rows arrive in,
which differs between runs and partitionings and can flip a threshold band.
Sums and averages are therefore taken over an exact decimal form of each amount
and converted back to DOUBLE at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# Exact form of a money amount while summing.
MONEY_DECIMAL = "decimal(28,8)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: str | Column) -> Column:
    """An amount as an exact decimal."""
    return _c(col).cast(MONEY_DECIMAL)


def to_double(col: Column) -> Column:
    return col.cast("double")


def exact_sum(col: str | Column) -> Column:
    """Sum of an amount, exact regardless of row order; NULL if all inputs are NULL."""
    return F.sum(money(col)).cast("double")


def exact_avg(col: str | Column) -> Column:
    """Mean of the non-NULL values of an amount: the exact sum over the count."""
    return F.try_divide(exact_sum(col), F.count(col).cast("double"))


def half_up(col: Column, digits: int) -> Column:
    """Round half away from zero on the exact decimal value."""
    return F.round(col.cast("decimal(38,12)"), digits).cast("double")


def rounded_pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded half away from zero to 2 decimals; NULL when the whole is 0 or NULL.

    Whole-number division of exact decimals, so the ratio is rounded only once.
    """
    size = F.abs(F.nullif(whole, F.lit(0)))
    hundredths = F.call_function("div", F.abs(part) * 20000 + size, size * 2)
    return (F.signum(part) * F.signum(whole) * hundredths / 100).cast("double")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one wall-clock time to another, both without fraction, whatever the session time zone."""
    gap = end - start
    return sum((F.extract(F.lit(unit), gap).cast("bigint") * size
                for unit, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))), F.lit(0))


def trimmed(col: str | Column) -> Column:
    """Text without leading and trailing white space; NULL when nothing is left."""
    return F.nullif(F.regexp_replace(_c(col), r"^\s+|\s+$", ""), F.lit(""))


def latest_known(col: str) -> Column:
    """Aggregate: the value of ``col`` on the latest event that has one, for rows unique in event_at and event_id."""
    return F.max_by(col, F.when(F.col(col).isNotNull(), F.struct("event_at", "event_id"))).alias(col)


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def day_diff(later: str | Column, earlier: str | Column) -> Column:
    """Calendar-date boundaries crossed from ``earlier`` to ``later``."""
    return F.datediff(F.to_date(_c(later)), F.to_date(_c(earlier))).cast("int")


def calendar_parts(ts: str | Column, prefix: str, with_hour: bool = True) -> list[Column]:
    """Date, year, month, quarter, day of week (0 = Sunday) and hour of a wall-clock time."""
    t = _c(ts)
    parts = [
        F.to_date(t).alias(f"{prefix}_date"),
        F.year(t).cast("int").alias(f"{prefix}_year"),
        F.month(t).cast("int").alias(f"{prefix}_month"),
        F.quarter(t).cast("int").alias(f"{prefix}_quarter"),
        (F.dayofweek(t) - 1).cast("int").alias(f"{prefix}_day_of_week"),
    ]
    if with_hour:
        parts.append(F.hour(t).cast("int").alias(f"{prefix}_hour"))
    return parts


def _fmt(value: dt.datetime | dt.date | str) -> str:
    if isinstance(value, str):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    return value.isoformat()


def as_timestamp_ntz(value: dt.datetime | dt.date | str | None) -> Column:
    """A wall-clock (TIMESTAMP_NTZ) literal; ``None`` means the current time in UTC."""
    if value is None:
        return F.localtimestamp().cast("timestamp_ntz")
    return F.lit(_fmt(value)).cast("timestamp_ntz")


def utc_wall_clock(col: str | Column) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock time (TIMESTAMP_NTZ), whatever the
    session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(col).cast("timestamp")), epoch)


def as_timestamp(value: dt.datetime | dt.date | str | None) -> Column:
    """An instant (TIMESTAMP) literal read as UTC; ``None`` means now."""
    if value is None:
        return F.current_timestamp()
    return F.lit(_fmt(value) + "Z").cast("timestamp")
