"""Tables behind the fraud dashboard and the trend breakdowns.

Labels are taken as given in the data; rule hits never feed these tables.
Every table is a single aggregate over the processed rows, reduced to a few
rows per key before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions import format_count, format_money, format_percent
from txnrisk.operators.clean import with_cleaned
from txnrisk.session import ensure_checkpoint_dir
from txnrisk.functions import top_reason

def _fraud() -> Column:
    return F.coalesce(F.col("is_fraud"), F.lit(False))


def _rate(part: Column, whole: Column) -> Column:
    return F.try_divide(F.lit(100.0) * part, whole)


def fraud_kpis(tx: DataFrame) -> DataFrame:
    """One row: transactions, labelled frauds, rate in percent, fraud amount."""
    return tx.agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.count_if(_fraud()).alias("total_fraud"),
        F.coalesce(F.sum(F.when(_fraud(), F.col("amount"))), F.lit(0.0)).alias("total_fraud_amt"),
    ).select(
        "total_txns", "total_fraud",
        _rate(F.col("total_fraud"), F.col("total_txns")).alias("fraud_rate"),
        "total_fraud_amt",
    )


def kpi_headline(kpis: DataFrame) -> DataFrame:
    """The KPIs as display text: '1,501', '1.50%', '$12,346'."""
    return kpis.select(
        format_count("total_fraud").alias("total_fraud_text"),
        format_percent("fraud_rate").alias("fraud_rate_text"),
        format_money("total_fraud_amt").alias("total_fraud_amt_text"),
    )


def _fraud_by(tx: DataFrame, key: str) -> DataFrame:
    return (
        tx.filter(_fraud() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("count"), F.sum("amount").alias("total_amount"))
    )


def fraud_by_reason(tx: DataFrame) -> DataFrame:
    """Labelled fraud count and amount per reason text, most frequent first."""
    return _fraud_by(tx, "fraud_reason").orderBy(F.desc("count"), "fraud_reason")


def fraud_by_country(tx: DataFrame) -> DataFrame:
    """Labelled fraud count and amount per country text, smallest amount first."""
    return _fraud_by(tx, "country").orderBy("total_amount", "country")


def fraud_daily(tx: DataFrame) -> DataFrame:
    """Labelled fraud count and amount per day that has fraud."""
    return (
        tx.filter(_fraud())
        .groupBy("txn_date")
        .agg(F.count(F.lit(1)).alias("fraud_count"), F.sum("amount").alias("fraud_amount"))
        .orderBy("txn_date")
    )


def fraud_reason_share(tx: DataFrame) -> DataFrame:
    """Each reason's percentage of the labelled fraud count.

    The share's denominator is a window over the few reason rows, after the
    aggregate.
    """
    counts = tx.filter(_fraud() & F.col("fraud_reason").isNotNull()).groupBy("fraud_reason").agg(
        F.count(F.lit(1)).alias("count"))
    return counts.withColumn(
        "share", F.lit(100.0) * F.col("count") / F.sum("count").over(Window.partitionBy())
    ).orderBy(F.desc("count"), "fraud_reason")


def _breakdown(tx: DataFrame, *keys: str) -> DataFrame:
    return tx.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(_fraud()).alias("fraud_count"),
        F.coalesce(F.sum(F.when(_fraud(), F.col("amount"))), F.lit(0.0)).alias("fraud_amount"),
    ).select(*keys, "txn_count", "fraud_count",
             _rate(F.col("fraud_count"), F.col("txn_count")).alias("fraud_rate"), "fraud_amount")


def monthly_fraud_trend(tx: DataFrame) -> DataFrame:
    """Per year and month: transactions, frauds, rate and fraud amount."""
    return _breakdown(tx, "txn_year", "txn_month").orderBy(
        F.col("txn_year").cast("int"), F.col("txn_month").cast("int"))


def fraud_by_hour(tx: DataFrame) -> DataFrame:
    """Per hour of day: transactions, frauds, rate and fraud amount."""
    return _breakdown(tx, "txn_hour").orderBy("txn_hour")


def fraud_by_amount_band(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per amount band, lowest band first."""
    order = F.lit(len(config.amount_labels))
    for i, label in reversed(list(enumerate(config.amount_labels))):
        order = F.when(F.col("amount_bucket") == F.lit(label), F.lit(i)).otherwise(order)
    return (
        _breakdown(tx, "amount_bucket")
        .select("amount_bucket", "txn_count", "fraud_count", "fraud_rate", "fraud_amount")
        .orderBy(order)
    )


def fraud_by_merchant_category(tx: DataFrame) -> DataFrame:
    """Per merchant category text (null is a group): counts, rate and amount."""
    return _breakdown(tx, "merchant_category").orderBy(F.col("merchant_category").asc_nulls_last())


DASHBOARD_KEYS = ("fraud_reason", "country", "txn_date", "user_id")


def dashboard_aggregates(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG, by: tuple[str, ...] = ()) -> DataFrame:
    """Every figure behind the dashboard from one pass over the table, for each value of the ``by`` columns.

    One grouping-sets aggregate over (), fraud_reason, country, txn_date and
    user_id: Spark expands each row once per set and combines the copies
    map-side, so the table is read once and shuffled once instead of once
    per dashboard table. ``gid`` tells the sets apart.
    """
    fraud = _fraud()
    keyed = tx.select(
        *by, *DASHBOARD_KEYS, "amount", fraud.alias("__fraud"))
    f = F.col("__fraud")
    return keyed.groupingSets(
        [list(by), *([*by, k] for k in DASHBOARD_KEYS)], *by, *DASHBOARD_KEYS,
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").alias("amount"),
        F.max("amount").alias("max_amount"),
        F.count_if(f).alias("fraud_count"),
        F.sum(F.when(f, F.col("amount"))).alias("fraud_amount"),
        F.count_if(f & F.col("fraud_reason").isNotNull()).alias("reasoned"),
        *[F.count_if(f & (F.col("fraud_reason") == F.lit(r))).alias(r) for r in config.reasons],
    )


def _grouping_id(key: str | None) -> int:
    # grouping_id sets a bit for every grouping column left out of the set,
    # first column highest.
    return sum(1 << (len(DASHBOARD_KEYS) - 1 - i) for i, c in enumerate(DASHBOARD_KEYS) if c != key)


def merged_aggregates(parts: DataFrame) -> DataFrame:
    """One set of dashboard figures from those of several loads."""
    same = ("gid", *DASHBOARD_KEYS)
    figures = [c for c in parts.columns if c not in (*same, "landing_day")]
    return parts.groupBy(*same).agg(*[(F.max if c == "max_amount" else F.sum)(c).alias(c) for c in figures])


def dashboard_tables(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Every table behind the dashboard, by name, all derived from one aggregate."""
    return tables_of_aggregates(dashboard_aggregates(tx, config), config)


def tables_of_aggregates(aggregates: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The dashboard's tables from its figures.

    The figures (a row per user, day, country, reason and one total) are
    checkpointed to the shared folder, so the transactions are read once
    and each table is a small query over the saved rows.
    """
    ensure_checkpoint_dir(aggregates.sparkSession)
    agg = aggregates.checkpoint(eager=True)

    def part(key: str | None) -> DataFrame:
        return agg.filter(F.col("gid") == F.lit(_grouping_id(key)))

    kpis = part(None).select(
        F.col("rows").alias("total_txns"), F.col("fraud_count").alias("total_fraud"),
        _rate(F.col("fraud_count"), F.col("rows")).alias("fraud_rate"),
        F.coalesce(F.col("fraud_amount"), F.lit(0.0)).alias("total_fraud_amt"),
    )

    def fraud_by(key: str) -> DataFrame:
        return part(key).filter((F.col("fraud_count") > 0) & F.col(key).isNotNull()).select(
            key, F.col("fraud_count").alias("count"), F.col("fraud_amount").alias("total_amount"))

    by_reason = fraud_by("fraud_reason")
    share = by_reason.select(
        "fraud_reason", "count",
        (F.lit(100.0) * F.col("count") / F.sum("count").over(Window.partitionBy())).alias("share"))
    daily = part("txn_date").filter(F.col("fraud_count") > 0).select(
        "txn_date", F.col("fraud_count").alias("fraud_count"), F.col("fraud_amount").alias("fraud_amount"))
    users = part("user_id").filter(F.col("reasoned") > 0).select(
        "user_id", F.col("rows").alias("total_transactions"), F.col("amount").alias("total_spend"),
        F.col("fraud_count").alias("confirmed_fraud"), "max_amount", *config.reasons)
    top = (
        users.withColumn("risk_score", risk_score_of(config))
        .orderBy(F.desc("risk_score"), "user_id").limit(config.dashboard_size)
    )
    leaderboard = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("risk_score"), "user_id"))
    ).select(
        "rank", "user_id", "total_transactions", "total_spend", "confirmed_fraud", "max_amount", "risk_score",
        *config.reasons, top_reason([(r, r) for r in config.reasons]).alias("top_reason"),
    ).orderBy("rank")
    return {
        "kpis": kpis,
        "headline": kpi_headline(kpis),
        "by_reason": by_reason.orderBy(F.desc("count"), "fraud_reason"),
        "reason_share": share.orderBy(F.desc("count"), "fraud_reason"),
        "by_country": fraud_by("country").orderBy("total_amount", "country"),
        "daily": daily.orderBy("txn_date"),
        "leaderboard": leaderboard,
    }


def risk_score_of(config: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Weighted reason score from columns named after the reasons."""
    expr = F.lit(0).cast("bigint")
    for reason, weight in config.reason_weights:
        expr = expr + F.col(reason) * F.lit(weight)
    return expr


# Row order of each dashboard table, as (column, descending) pairs.
DASHBOARD_ORDER = {
    "kpis": [],
    "headline": [],
    "by_reason": [("count", True), ("fraud_reason", False)],
    "reason_share": [("count", True), ("fraud_reason", False)],
    "by_country": [("total_amount", False), ("country", False)],
    "daily": [("txn_date", False)],
    "leaderboard": [("rank", False)],
}


def dashboard_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """All dashboard tables as one long table of (table, row, field, value) text.

    Rows are numbered in each table's own order. Lets a job write or return
    the whole dashboard at once; each table is small, so the union is small.
    """
    parts = []
    for name, df in tables.items():
        order = [F.desc(c) if desc else F.asc(c) for c, desc in DASHBOARD_ORDER.get(name, [])] or [F.lit(1)]
        ordered = df.withColumn("__row", F.row_number().over(Window.orderBy(*order)))
        fields = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in df.columns)
        parts.append(ordered.selectExpr(
            f"'{name}' AS table_name", "__row AS row_number",
            f"stack({len(df.columns)}, {fields}) AS (field, value)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements over the cleaned transactions ``t``.
FRAUD_KPIS_SQL = with_cleaned("""
SELECT count(*) AS total_txns, CAST(count_if(coalesce(is_fraud, false)) AS BIGINT) AS total_fraud,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(coalesce(is_fraud, false)) / count(*) END AS fraud_rate,
       coalesce(sum(CASE WHEN is_fraud THEN amount END), 0.0) AS total_fraud_amt
FROM t
""")

KPI_HEADLINE_SQL = with_cleaned("""
, k AS (
  SELECT count_if(coalesce(is_fraud, false)) AS total_fraud,
         CASE WHEN count(*) > 0 THEN 100.0 * count_if(coalesce(is_fraud, false)) / count(*) END AS fraud_rate,
         coalesce(sum(CASE WHEN is_fraud THEN amount END), 0.0) AS total_fraud_amt
  FROM t)
SELECT format('{:,}', CAST(total_fraud AS BIGINT)) AS total_fraud_text,
       printf('%.2f', fraud_rate) || '%' AS fraud_rate_text,
       '$' || format('{:,}', CAST(round(total_fraud_amt) AS BIGINT)) AS total_fraud_amt_text
FROM k
""")

FRAUD_BY_REASON_SQL = with_cleaned("""
SELECT fraud_reason, count(*) AS count, sum(amount) AS total_amount
FROM t WHERE is_fraud AND fraud_reason IS NOT NULL
GROUP BY fraud_reason ORDER BY count DESC, fraud_reason
""")

FRAUD_BY_COUNTRY_SQL = with_cleaned("""
SELECT country, count(*) AS count, sum(amount) AS total_amount
FROM t WHERE is_fraud AND country IS NOT NULL
GROUP BY country ORDER BY total_amount, country
""")

FRAUD_DAILY_SQL = with_cleaned("""
SELECT txn_date, count(*) AS fraud_count, sum(amount) AS fraud_amount
FROM t WHERE is_fraud GROUP BY txn_date ORDER BY txn_date
""")

FRAUD_REASON_SHARE_SQL = with_cleaned("""
SELECT fraud_reason, count(*) AS count, 100.0 * count(*) / sum(count(*)) OVER () AS share
FROM t WHERE is_fraud AND fraud_reason IS NOT NULL
GROUP BY fraud_reason ORDER BY count DESC, fraud_reason
""")


def _breakdown_sql(keys: str, order: str) -> str:
    return with_cleaned(f"""
SELECT {keys}, count(*) AS txn_count, CAST(count_if(coalesce(is_fraud, false)) AS BIGINT) AS fraud_count,
       100.0 * count_if(coalesce(is_fraud, false)) / count(*) AS fraud_rate,
       coalesce(sum(CASE WHEN is_fraud THEN amount END), 0.0) AS fraud_amount
FROM t GROUP BY {keys} ORDER BY {order}
""")


MONTHLY_FRAUD_TREND_SQL = _breakdown_sql(
    "txn_year, txn_month", "CAST(txn_year AS INTEGER), CAST(txn_month AS INTEGER)")
FRAUD_BY_HOUR_SQL = _breakdown_sql("txn_hour", "txn_hour")
FRAUD_BY_AMOUNT_BAND_SQL = _breakdown_sql(
    "amount_bucket",
    "CASE amount_bucket WHEN '< $50' THEN 0 WHEN '$50–$200' THEN 1 WHEN '$200–$1K' THEN 2 "
    "WHEN '$1K–$5K' THEN 3 ELSE 4 END")
FRAUD_BY_MERCHANT_CATEGORY_SQL = _breakdown_sql("merchant_category", "merchant_category NULLS LAST")


def merchant_risk_summary(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per merchant text (null is a group): volume, labelled fraud, rule-01 hits and card-absent share.

    Lets the fraud team see which merchants attract labelled fraud and
    high-value or card-absent activity; one aggregate, highest fraud count
    first.
    """
    fraud = _fraud()
    absent = F.coalesce(~F.col("card_present"), F.lit(False))
    return (
        tx.groupBy("merchant")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(fraud).alias("fraud_count"),
            F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0.0)).alias("fraud_amount"),
            F.count_if(F.col("amount") > F.lit(config.high_amount_threshold)).alias("high_amount_hits"),
            F.count_if(absent).alias("card_absent_count"),
        )
        .select(
            "merchant", "txn_count", "fraud_count",
            _rate(F.col("fraud_count"), F.col("txn_count")).alias("fraud_rate"), "fraud_amount",
            "high_amount_hits",
            _rate(F.col("card_absent_count"), F.col("txn_count")).alias("card_absent_pct"),
        )
        .orderBy(F.desc("fraud_count"), F.col("merchant").asc_nulls_last())
    )


MERCHANT_RISK_SUMMARY_SQL = with_cleaned("""
SELECT merchant, count(*) AS txn_count, CAST(count_if(is_fraud) AS BIGINT) AS fraud_count,
       100.0 * count_if(is_fraud) / count(*) AS fraud_rate,
       coalesce(sum(CASE WHEN is_fraud THEN amount END), 0.0) AS fraud_amount,
       CAST(count_if(amount > 5000) AS BIGINT) AS high_amount_hits,
       100.0 * count_if(coalesce(NOT card_present, false)) / count(*) AS card_absent_pct
FROM t GROUP BY merchant ORDER BY fraud_count DESC, merchant NULLS LAST
""")
