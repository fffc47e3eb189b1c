"""Cleaning and enrichment of landed transactions.

``process`` is the whole load transform: type the exported text, drop rows
missing a required field, and add the derived columns. It is one narrow
projection and filter, so it runs in a single code-generated stage without a
shuffle and streams through any amount of data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions import (
    amount_bucket,
    is_foreign,
    is_high_value,
    parse_amount,
    parse_flag,
    parse_timestamp,
    utc_date,
    utc_hour,
)
from txnrisk.schema import LANDING_COLUMNS, PROCESSED_COLUMNS, RAW_COLUMNS, REQUIRED_COLUMNS


def cast_transactions(raw: DataFrame) -> DataFrame:
    """Type the four non-text fields; malformed values become null."""
    return raw.withColumns({
        "timestamp": parse_timestamp("timestamp"),
        "amount": parse_amount("amount"),
        "card_present": parse_flag("card_present"),
        "is_fraud": parse_flag("is_fraud"),
    })


def keeps_row() -> Column:
    cond = F.lit(True)
    for c in REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond & ~F.isnan(F.col("amount"))


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Keep rows with every required field present and a non-NaN amount.

    Repeated rows, repeated ids and negative amounts are kept.
    """
    return typed.filter(keeps_row())


def enrich(df: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add date parts, amount band and the high-value and foreign flags."""
    date = utc_date("timestamp")
    return df.withColumns({
        "txn_date": date,
        "txn_year": F.year(date).cast("string"),
        "txn_month": F.month(date).cast("string"),
        "txn_hour": utc_hour("timestamp"),
        "amount_bucket": amount_bucket("amount", config.amount_edges, config.amount_labels),
        "is_high_value": is_high_value("amount", config.high_amount_threshold),
        "is_foreign_txn": is_foreign("country", config.home_countries),
    })


def with_landing_columns(raw: DataFrame) -> DataFrame:
    """Give input without landing columns typed null ones, so it can be processed."""
    missing = {c: F.lit(None).cast("string" if c == "source_file" else "timestamp")
               for c in LANDING_COLUMNS if c not in raw.columns}
    return raw.withColumns(missing) if missing else raw


def process(raw: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw text rows to the processed table: cast, drop incomplete rows, enrich."""
    typed = cast_transactions(with_landing_columns(raw).select(*RAW_COLUMNS))
    return enrich(drop_incomplete(typed), config).select(*PROCESSED_COLUMNS)


def failed_fields() -> Column:
    """Names of the required fields that are missing after typing, in field order.

    An amount of NaN counts as missing.
    """
    checks = []
    for c in REQUIRED_COLUMNS:
        bad = F.col(c).isNull()
        if c == "amount":
            bad = bad | F.isnan(F.col(c))
        checks.append(F.when(bad, F.lit(c)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows the load drops, unchanged, with the list of failed fields."""
    raw = raw.select(*RAW_COLUMNS)
    typed = cast_transactions(raw.select(*RAW_COLUMNS, *[F.col(c).alias(f"__raw_{c}") for c in RAW_COLUMNS]))
    return (
        typed.filter(~keeps_row())
        .select(*[F.col(f"__raw_{c}").alias(c) for c in RAW_COLUMNS], failed_fields().alias("failed_fields"))
    )


def etl_audit(raw: DataFrame) -> DataFrame:
    """One row of raw, dropped and kept counts of a load; raw = dropped + kept."""
    typed = cast_transactions(raw.select(*RAW_COLUMNS))
    return (
        typed.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(keeps_row()).alias("final_rows"))
        .select("raw_rows", (F.col("raw_rows") - F.col("final_rows")).alias("dropped_rows"), "final_rows")
    )


def raw_column_quality(raw: DataFrame) -> DataFrame:
    """Per raw column: null, empty-text and unparseable counts, in table order."""
    raw = raw.select(*RAW_COLUMNS)
    typed_exprs = {
        "timestamp": parse_timestamp("timestamp"),
        "amount": parse_amount("amount"),
        "card_present": parse_flag("card_present"),
        "is_fraud": parse_flag("is_fraud"),
    }
    aggs = []
    for c in RAW_COLUMNS:
        v = F.col(c)
        aggs.append(F.count_if(v.isNull()).alias(f"{c}__null"))
        if c == "landed_at":
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__empty"))
        else:
            aggs.append(F.count_if(v == F.lit("")).alias(f"{c}__empty"))
        if c in typed_exprs:
            t = typed_exprs[c]
            bad = t.isNull() | (F.isnan(t) if c == "amount" else F.lit(False))
            aggs.append(F.count_if(v.isNotNull() & (v != F.lit("")) & bad).alias(f"{c}__invalid"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__invalid"))
    wide = raw.agg(*aggs)
    stack = ", ".join(
        f"'{c}', `{c}__null`, `{c}__empty`, `{c}__invalid`" for c in RAW_COLUMNS
    )
    return wide.selectExpr(
        f"stack({len(RAW_COLUMNS)}, {stack}) AS (column_name, null_count, empty_count, invalid_count)"
    )


# DuckDB form of ``process`` over a view named raw_txn, used as an
# independent statement of what the load keeps.
CLEANED_TRANSACTIONS_SQL = r"""
SELECT transaction_id, user_id, ts AS "timestamp", amt AS amount, merchant, merchant_category,
       country, cp AS card_present, fr AS is_fraud, fraud_reason, source_file,
       landed_at AT TIME ZONE 'UTC' AS landed_at,
       CAST(ts AS DATE) AS txn_date,
       CAST(year(ts) AS VARCHAR) AS txn_year,
       CAST(month(ts) AS VARCHAR) AS txn_month,
       CAST(hour(ts) AS INTEGER) AS txn_hour,
       CASE WHEN amt < 50 THEN '< $50' WHEN amt < 200 THEN '$50–$200'
            WHEN amt < 1000 THEN '$200–$1K' WHEN amt < 5000 THEN '$1K–$5K'
            ELSE '> $5K' END AS amount_bucket,
       amt > 5000 AS is_high_value,
       country NOT IN ('US', 'UK', 'CA', 'AU', 'DE') AS is_foreign_txn
FROM (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(amount AS DOUBLE)
         WHEN amount = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS amt,
    CASE WHEN lower(card_present) IN ('true', 't', 'yes', 'y', '1') THEN true
         WHEN lower(card_present) IN ('false', 'f', 'no', 'n', '0') THEN false END AS cp,
    CASE WHEN lower(is_fraud) IN ('true', 't', 'yes', 'y', '1') THEN true
         WHEN lower(is_fraud) IN ('false', 'f', 'no', 'n', '0') THEN false END AS fr
  FROM raw_txn
) typed
WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
  AND amt IS NOT NULL AND NOT isnan(amt) AND fr IS NOT NULL
"""


def with_cleaned(sql: str) -> str:
    """Prefix a statement over a view ``t`` with the cleaned-transactions CTE."""
    return f"WITH t AS ({CLEANED_TRANSACTIONS_SQL})\n{sql}"


ETL_AUDIT_SQL = with_cleaned("""
SELECT (SELECT count(*) FROM raw_txn) AS raw_rows,
       (SELECT count(*) FROM raw_txn) - (SELECT count(*) FROM t) AS dropped_rows,
       (SELECT count(*) FROM t) AS final_rows
""")


# DuckDB statement of the raw column quality report over ``raw_txn``.
def _quality_sql() -> str:
    typed = {
        "timestamp": "CASE WHEN regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
                     "THEN try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S') END IS NULL",
        "amount": "NOT coalesce(regexp_full_match(amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
                  "AND NOT isnan(TRY_CAST(amount AS DOUBLE)), false)",
        "card_present": "lower(card_present) NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')",
        "is_fraud": "lower(is_fraud) NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')",
    }
    parts = []
    for i, c in enumerate(RAW_COLUMNS):
        q = f'"{c}"'
        empty = "0" if c == "landed_at" else f"count_if(coalesce({q} = '', false))"
        invalid = (f"count_if(coalesce({q} IS NOT NULL AND {q} <> '' AND ({typed[c]}), false))"
                   if c in typed else "0")
        parts.append(f"SELECT {i} AS pos, '{c}' AS column_name, CAST(count(*) - count({q}) AS BIGINT) AS null_count, "
                     f"CAST({empty} AS BIGINT) AS empty_count, CAST({invalid} AS BIGINT) AS invalid_count FROM raw_txn")
    return "SELECT column_name, null_count, empty_count, invalid_count FROM (\n" + "\nUNION ALL ".join(parts) + "\n) x ORDER BY pos"


RAW_COLUMN_QUALITY_SQL = _quality_sql()
