"""Derived columns of a typed transaction: dates, bands and risk flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG
from txnrisk.functions._col import col

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC, whatever the session zone."""
    return F.pmod(F.floor(F.unix_micros(col(ts)) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def amount_bucket(
    amount: Column | str,
    edges: Sequence[float] = DEFAULT_CONFIG.amount_edges,
    labels: Sequence[str] = DEFAULT_CONFIG.amount_labels,
) -> Column:
    """Left-closed amount band: the first label whose upper edge exceeds the amount."""
    if len(labels) != len(edges) + 1:
        raise ValueError("amount bands need one label more than edges")
    a = col(amount)
    expr = F.when(a < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(a < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def is_high_value(amount: Column | str, threshold: float = DEFAULT_CONFIG.high_amount_threshold) -> Column:
    """Strictly above the threshold; exactly the threshold is not high-value."""
    return col(amount) > F.lit(threshold)


def is_foreign(country: Column | str, home: Sequence[str] = DEFAULT_CONFIG.home_countries) -> Column:
    """True when the country is not exactly one of the home codes; null stays null."""
    return ~col(country).isin(*home)


def minutes_between(previous: Column | str, ts: Column | str) -> Column:
    """Minutes from ``previous`` to ``ts``, rounded half up to 2 decimals."""
    return F.round((F.unix_micros(col(ts)) - F.unix_micros(col(previous))) / F.lit(60_000_000.0), 2)


def is_rapid(gap_minutes: Column | str, minutes: float = DEFAULT_CONFIG.rapid_minutes) -> Column:
    """Gap known and strictly under the limit; never null."""
    return F.coalesce(col(gap_minutes) < F.lit(minutes), F.lit(False))


def cap_amount(x: Column | str, cap: float = 25_000.0) -> Column:
    """Cap an amount and round it to cents; a null stays null."""
    c = col(x)
    return F.bround(F.when(c > F.lit(cap), F.lit(cap)).otherwise(c), 2)


def add_seconds(start: Column | str, n: Column | str) -> Column:
    """Offset a timestamp by a whole number of seconds."""
    return F.timestamp_add("SECOND", col(n), col(start))
