"""The raw zone: landed transaction lines as text, plus landing columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import parse_timestamp
from txnrisk.schema import RAW_COLUMNS, SOURCE_COLUMNS
from txnrisk.session import run_dir

# CSV options that keep every value as written: no trimming on write, quotes
# doubled inside quoted values, null written as an empty field and empty
# text as "". Landing times are written in UTC with whole seconds.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "encoding": "UTF-8",
}
# On read, an unquoted empty field is null and a quoted "" is empty text:
# the null marker is set to text that never occurs, so "" is not taken for it.
NULL_MARKER = "\u0000null\u0000"
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}

#: Files with line breaks inside values that are told apart by name; if there are more, all are read like them.
MOST_BROKEN_FILES = 10_000


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed transactions stored as a table (Parquet): 10 text fields and landing columns."""
    return spark.read.parquet(path).select(*RAW_COLUMNS)


def _cells_of(line: Column | str, columns: int) -> Column:
    names = [f"_c{i}" for i in range(columns)]
    cells = F.from_csv(line, ", ".join(f"{n} string" for n in names), CSV_READ_OPTIONS)
    return F.array(*[cells[n] for n in names])


def read_csv_cells(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Rows of CSV files as lists of text, each with its own file's header; and all column names.

    A first pass over the lines finds each file's header and whether the file
    has line breaks inside values (then some line has an odd number of quotes,
    or a lone carriage return). Such a file is read by one task; all others
    are split. Returns columns ``cells``, ``header``, ``file`` and ``modified``.
    A row that repeats its file's header is left out.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.rtrim(F.col("value"), F.lit("\r")).alias("value"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("begin"), F.monotonically_increasing_id().alias("n"))
    broken = (F.regexp_count("value", F.lit('"')) % 2 == 1) | F.contains("value", F.lit("\r"))
    found = run_dir(spark, "csv-files")
    lines.groupBy("file").agg(F.max(broken).alias("broken"), F.min_by("value", F.when(F.col("begin") == 0, F.col("n")))
                              .alias("line")).write.parquet(found)
    files = spark.read.parquet(found)
    width = files.agg(F.max(F.regexp_count("line", F.lit(",")))).first()[0]
    width = 1 + (width or 0)
    files = files.select("file", "broken", _cells_of("line", width).alias("header"))
    names = [r[0] for r in files.select(F.posexplode("header").alias("at", "name")).where("name is not null")
             .groupBy("name").agg(F.min("at").alias("at")).orderBy("at", "name").select("name").collect()]
    whole = [r[0] for r in files.where("broken").select("file").limit(MOST_BROKEN_FILES + 1).collect()]

    def read(multi_line: bool) -> DataFrame:
        columns = [f"_c{i}" for i in range(width)]
        return spark.read.options(**CSV_READ_OPTIONS | {"header": "false", "multiLine": str(multi_line).lower()}).schema(
            ", ".join(f"{c} string" for c in columns)).csv(path).where(
            F.lit(True) if len(whole) > MOST_BROKEN_FILES else F.col("_metadata.file_path").isin(whole) == multi_line
        ).select(F.array(*columns).alias("cells"), F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.file_modification_time").alias("modified"))

    if not whole:
        rows = read(False)
    else:
        rows = read(True) if len(whole) > MOST_BROKEN_FILES else read(True).union(read(False))
    return rows.join(files.drop("broken"), "file").where(~F.col("cells").eqNullSafe(F.col("header"))), names


def named_cell(name: str) -> Column:
    """The value of a row that its own file's header calls ``name``; null if the file has no such column."""
    return F.get("cells", F.array_position("header", name).cast("int") - 1)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed CSV files, every field as text; no type inference.

    A value belongs to the column that its own file's header names, so the
    files of one read may order their columns differently. Reading fails if
    a file has no header with all exported columns. Files that carry
    source_file and a UTC landed_at text keep them; files without them get
    the file's path and modification time.
    """
    rows, _ = read_csv_cells(spark, path)
    complete = reduce(lambda x, y: x & y, (F.coalesce(F.array_contains("header", c), F.lit(False)) for c in SOURCE_COLUMNS))
    missing = F.raise_error(F.concat(F.lit(f"no header with columns {', '.join(SOURCE_COLUMNS)} in "), "file"))
    header = F.when(complete, F.col("header")).otherwise(missing.cast("array<string>"))

    def has(name: str) -> Column:
        return F.array_contains("header", name)

    return rows.withColumn("header", header).select(
        *[named_cell(c).alias(c) for c in SOURCE_COLUMNS],
        F.when(has("source_file"), named_cell("source_file")).otherwise(F.col("file")).alias("source_file"),
        F.when(has("landed_at"), parse_timestamp(named_cell("landed_at"))).otherwise(F.col("modified")).alias("landed_at"),
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """CSV files read back with their header, every field as text."""
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").csv(path)


def write_raw_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a raw zone of CSV files with a header line, readable back without loss.

    Landed rows are written in the export's column order, which readers
    with a fixed schema rely on.
    """
    if set(RAW_COLUMNS) <= set(df.columns):
        df = df.select(*RAW_COLUMNS)
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
