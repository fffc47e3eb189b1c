"""Column expressions: parsing, derived flags and report formatting.

Every function here returns a ``Column`` built from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation.
"""

from txnrisk.functions.derive import (
    add_seconds,
    amount_bucket,
    cap_amount,
    is_foreign,
    is_high_value,
    is_rapid,
    minutes_between,
    utc_date,
    utc_hour,
)
from txnrisk.functions.parse import parse_amount, parse_flag, parse_timestamp
from txnrisk.functions.text import (
    format_count,
    format_money,
    format_percent,
    format_timestamp,
    format_user_id,
    top_reason,
    transaction_uuid,
)

__all__ = [
    "add_seconds", "amount_bucket", "cap_amount", "format_count", "format_money", "format_percent", "format_timestamp",
    "format_user_id", "is_foreign", "is_high_value", "is_rapid", "minutes_between",
    "parse_amount", "parse_flag", "parse_timestamp", "top_reason", "transaction_uuid",
    "utc_date", "utc_hour",
]
