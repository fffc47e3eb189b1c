"""Typing of exported text fields.

Exports are dirty, so each parser accepts exactly one written form and turns
everything else into null, independent of the session's ANSI setting and
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions._col import col

# Event times are written as 'yyyy-MM-dd HH:mm:ss' with no zone and mean UTC.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# A plain decimal number: optional sign, digits with an optional point, and
# an optional exponent. NaN is accepted as well. \z allows no line break after it.
AMOUNT_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Texts of a true and a false flag, compared case-insensitively.
TRUE_TEXTS = ("true", "t", "yes", "y", "1")
FALSE_TEXTS = ("false", "f", "no", "n", "0")


def parse_timestamp(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' as a UTC instant; anything else is null.

    Impossible dates such as 2024-02-30 are null too. The UTC offset is
    appended to the text so the result does not depend on the session zone.
    """
    t = col(text)
    return F.when(
        t.rlike(TIMESTAMP_TEXT),
        F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(TIMESTAMP_FORMAT + " Z")),
    )


def parse_amount(text: Column | str) -> Column:
    """Parse a plain decimal number (or NaN) as a double; anything else is null.

    A number beyond the range of doubles is null too: as infinity it would spoil every sum.
    """
    t = col(text)
    number = t.try_cast("double")
    return (
        F.when(t.rlike(AMOUNT_TEXT) & (F.abs(number) < F.lit(float("inf"))), number)
        .when(t == F.lit("NaN"), F.lit(float("nan")))
    )


def parse_flag(text: Column | str) -> Column:
    """Parse true/t/yes/y/1 and false/f/no/n/0 in any case; anything else is null.

    Surrounding spaces are not trimmed: ' true' is not a valid flag.
    """
    low = F.lower(col(text))
    return F.when(low.isin(*TRUE_TEXTS), F.lit(True)).when(low.isin(*FALSE_TEXTS), F.lit(False))
