"""Formatting of ids and report text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions._col import col


def format_timestamp(ts: Column | str) -> Column:
    """Inverse of ``parse_timestamp`` for a UTC session: 'yyyy-MM-dd HH:mm:ss'."""
    return F.date_format(col(ts), "yyyy-MM-dd HH:mm:ss")


def format_count(x: Column | str) -> Column:
    """Whole number with a comma every three digits, such as '1,501'."""
    return F.format_number(col(x), 0)


def format_percent(x: Column | str) -> Column:
    """Percentage to 2 decimals with a sign, such as '1.50%'."""
    return F.concat(F.format_number(col(x), 2), F.lit("%"))


def format_money(x: Column | str) -> Column:
    """Whole dollars with separators, such as '$12,346'."""
    return F.concat(F.lit("$"), F.format_number(col(x), 0))


def format_user_id(i: Column | str, prefix: str = "USR", digits: int = 8) -> Column:
    """Card-holder id: the prefix and at least ``digits`` digits; longer ids are kept whole."""
    return F.format_string(f"{prefix}%0{digits}d", col(i))


def transaction_uuid(*parts: Column) -> Column:
    """UUID-shaped id (8-4-4-4-12 hex digits) from the md5 of the given parts."""
    h = F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def top_reason(counts: Sequence[tuple[str, Column | str]]) -> Column:
    """Name of the largest count; ties go to the earliest name in ``counts``."""
    top = F.greatest(*[col(c) for _, c in counts])
    expr = None
    for name, c in counts:
        cond = col(c) == top
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
