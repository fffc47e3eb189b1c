"""Daily quality of landed data beside the week before, to notice when an exporter starts to fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions import utc_date
from txnrisk.operators.clean import cast_transactions, keeps_row, with_cleaned
from txnrisk.schema import RAW_COLUMNS

CHECKS = ("late", "repeated_line", "required_fields", "unknown_card", "unknown_merchant", "unknown_reason")


def data_quality_monitor(raw: DataFrame, cardholders: DataFrame, directory: DataFrame,
                         config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per landing day and check: landed and failed rows, their rate, and the rate of the 7 days before.

    Equal lines are counted together first, and rows are summed per day, card
    and merchant before they meet the reference tables, so a busy card costs
    a few rows a day there.
    """
    lines = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    late = F.unix_micros("landed_at") - F.unix_micros("timestamp") > 86_400_000_000
    reason = F.col("fraud_reason").isin("NONE", *config.reasons)

    def failed(passes):
        return F.sum(F.when(F.coalesce(passes, F.lit(False)), 0).otherwise(F.col("n")))

    day = cast_transactions(lines).groupBy(utc_date("landed_at").alias("landing_day"), "user_id", "merchant").agg(
        F.sum("n").alias("n"), failed(~F.coalesce(late, F.lit(False))).alias("late"),
        F.sum(F.col("n") - 1).alias("repeated_line"), failed(keeps_row()).alias("required_fields"),
        failed(reason).alias("unknown_reason"))
    cards = cardholders.select("user_id", F.lit(True).alias("card")).distinct()
    merchants = directory.select("merchant", F.lit(True).alias("listed")).distinct()
    days = day.join(cards, "user_id", "left").join(merchants, "merchant", "left").groupBy("landing_day").agg(
        F.sum("n").alias("landed_rows"), failed(F.col("card")).alias("unknown_card"),
        failed(F.col("listed")).alias("unknown_merchant"),
        *[F.sum(c).alias(c) for c in ("late", "repeated_line", "required_fields", "unknown_reason")])
    checks = days.unpivot(["landing_day", "landed_rows"], list(CHECKS), "check_name", "failed_rows")
    week = Window.partitionBy("check_name").orderBy(F.unix_date("landing_day")).rangeBetween(-7, -1)
    return checks.select(
        "landing_day", "check_name", "landed_rows", "failed_rows",
        (F.lit(100.0) * F.col("failed_rows") / F.col("landed_rows")).alias("failed_rate"),
        (F.lit(100.0) * F.sum("failed_rows").over(week) / F.sum("landed_rows").over(week)).alias("usual_rate"),
    ).orderBy("landing_day", "check_name")


# DuckDB statement over ``raw_txn``, the cleaned transactions ``t`` and the reference tables.
_COLUMNS = ", ".join(f'"{c}"' for c in RAW_COLUMNS)
DATA_QUALITY_MONITOR_SQL = with_cleaned(f"""
, r AS (
  SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_day,
         row_number() OVER (PARTITION BY {_COLUMNS}) AS copy,
         CASE WHEN regexp_full_match("timestamp", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
  FROM raw_txn),
kept AS (SELECT CAST(landed_at AS DATE) AS landing_day, count(*) AS n FROM t GROUP BY 1),
days AS (
  SELECT landing_day, count(*) AS landed_rows,
         count_if(coalesce(landed_at AT TIME ZONE 'UTC' - ts > INTERVAL 24 HOUR, false)) AS late,
         count_if(copy > 1) AS repeated_line,
         count(*) - coalesce((SELECT n FROM kept WHERE kept.landing_day = r.landing_day), 0) AS required_fields,
         count_if(user_id IS NULL OR user_id NOT IN (SELECT user_id FROM cardholders)) AS unknown_card,
         count_if(merchant IS NULL OR merchant NOT IN (SELECT merchant FROM merchant_directory)) AS unknown_merchant,
         count_if(coalesce(fraud_reason NOT IN ('NONE', 'HIGH_AMOUNT', 'FOREIGN_COUNTRY', 'HIGH_VALUE_CNP',
                                                'RAPID_SUCCESSION'), true)) AS unknown_reason
  FROM r GROUP BY landing_day),
checks AS (UNPIVOT (SELECT * REPLACE (CAST(late AS BIGINT) AS late, CAST(repeated_line AS BIGINT) AS repeated_line,
                      CAST(required_fields AS BIGINT) AS required_fields, CAST(unknown_card AS BIGINT) AS unknown_card,
                      CAST(unknown_merchant AS BIGINT) AS unknown_merchant, CAST(unknown_reason AS BIGINT) AS unknown_reason)
                    FROM days)
           ON {', '.join(CHECKS)} INTO NAME check_name VALUE failed_rows)
SELECT landing_day, check_name, landed_rows, failed_rows, 100.0 * failed_rows / landed_rows AS failed_rate,
       100.0 * sum(failed_rows) OVER w / sum(landed_rows) OVER w AS usual_rate
FROM checks
WINDOW w AS (PARTITION BY check_name ORDER BY landing_day
             RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
ORDER BY landing_day, check_name
""")
