"""Schema discovery of landed CSV files and registration as a catalog table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.session import run_dir
from txnrisk.sources.raw import named_cell, read_csv_cells

#: Types that a column may turn out to have, from the narrowest on; any other text stays text.
TYPES = ("int", "bigint", "double", "boolean", "timestamp")


#: Rows from which a first look tells which types a column can't have.
FIRST_ROWS = 1_000

_BLANK, _NUMBER = r"[\x00-\x20\x7F]*", r"[0-9.]+([eE][+-]?[0-9]+)?[dDfF]?|0[xX].*|[iInN][A-Za-z]*"
#: What text of a type looks like. Other text can't be of it, and parsing it only to fail takes many times longer.
LOOKS = {
    "bigint": f"^{_BLANK}[+-]?0*[0-9]{{1,19}}{_BLANK}$",
    "double": f"^{_BLANK}[+-]?({_NUMBER}){_BLANK}$",
    "boolean": f"(?i)^{_BLANK}(t|true|y|yes|1|f|false|n|no|0){_BLANK}$",
    "timestamp": r"^[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
}


def _as_type(value: Column, type_name: str) -> Column:
    if type_name == "int":
        whole = _as_type(value, "bigint")
        return F.when(whole.between(-2**31, 2**31 - 1), whole).cast("int")
    typed = F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss")) if type_name == "timestamp" else value.try_cast(type_name)
    return F.when(value.rlike(LOOKS[type_name]), typed)


def _types_that_fit(values: DataFrame, tried: dict[str, list[str]]) -> dict[str, list[str]]:
    """Per column those of the ``tried`` types that all its values have; all of them if it has no value."""
    found = values.agg(F.count(F.lit(1)), *[F.count(c).alias(c) for c in tried], *[
        F.count(_as_type(F.col(c), t)).alias(f"{c}_{t}") for c, types in tried.items() for t in types]).first()
    return {c: [t for t in types if found[f"{c}_{t}"] == found[c]] for c, types in tried.items()}


def discover_csv_table(spark: SparkSession, path: str, name: str = "raw") -> DataFrame:
    """Infer the columns of the CSV files under ``path`` and register their rows as a table.

    Columns go by the names in each file's header, whatever their order, and a
    file without one of them has nulls there. A column gets the narrowest type
    that all its values in all files have. The table holds the typed rows,
    stored once in the shared working folder, since a table over the files
    themselves would take columns by position.
    """
    rows, names = read_csv_cells(spark, path)
    values = rows.select(*[named_cell(n).alias(f"c{i}") for i, n in enumerate(names)])
    # One value is enough to rule a type out, so the first rows leave few types to try on all of them.
    left = _types_that_fit(values.limit(FIRST_ROWS), {c: list(TYPES) for c in values.columns})
    left = _types_that_fit(values, left)
    # A column without values keeps all types, and stays text.
    types = [left[c][0] if left[c] and left[c] != list(TYPES) else "string" for c in values.columns]
    stored = run_dir(spark, "discovered")
    values.select(*[(F.col(c) if t == "string" else _as_type(F.col(c), t)).alias(n)
                    for c, t, n in zip(values.columns, types, names)]).write.parquet(stored)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{stored}'")
    return spark.table(name)
