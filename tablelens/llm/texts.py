"""Looking at whole texts one by one in Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows whose results a task holds at once.
_AT_ONCE = 500


def map_texts(docs: DataFrame, find: Callable[[str], tuple], found: str, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and the columns ``found`` (a schema), as ``find`` returns them for the text of each row.

    NULL counts as the empty text. Nothing is shuffled, and a task holds a few hundred rows at a time.
    """
    kind = StructType.fromDDL(found)
    types = [f.type for f in to_arrow_schema(kind)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _AT_ONCE):
                part = batch.slice(first, _AT_ONCE)
                rows = [find(text.as_py() or "") for text in part.column(1)]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", *kind.names])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, StructType([rows.schema[0], *kind]))
