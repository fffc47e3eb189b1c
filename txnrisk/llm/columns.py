"""Adding a column that Python computes from one text column, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def quoted(*columns: str) -> list[str]:
    """Column names as identifiers, whatever characters they hold."""
    return ["`" + c.replace("`", "``") + "`" for c in columns]


def with_computed(docs: DataFrame, source: str, result: str, result_type: T.DataType,
                  compute: Callable[[pa.Array], object]) -> DataFrame:
    """Add ``result``, which ``compute`` makes from each Arrow batch of ``source``.

    The other columns pass through. A column already named as the result is replaced.
    """
    rest = [c for c in docs.columns if c != result]
    schema = T.StructType([docs.schema[c] for c in rest] + [T.StructField(result, result_type)])
    where, arrow_type = rest.index(source), to_arrow_type(result_type)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = compute(batch.column(where))
            values = values if isinstance(values, pa.Array) else pa.array(values, arrow_type)
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*rest, result])

    return docs.select(*quoted(*rest)).mapInArrow(add, schema)


def text_or_empty(column: str):
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
