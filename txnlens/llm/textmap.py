"""Run a Python function over every whole text of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Arrow types of the result columns, by the name used in Spark schemas.
ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def map_texts(docs: DataFrame, start: Callable[[], Callable[[str | None], tuple]], columns: dict[str, str], keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs``, and ``columns`` (name to type) as the function made by ``start()`` gives them for each text.

    ``start`` runs once per task, so it may load a model. A kept column that has the name of a new one is
    replaced; others are not read. Rows stay where they are: nothing is shuffled, and a lost task is simply run again.
    """
    kept = [c for c in keep if c not in columns]
    names = [*kept, *columns]
    types = [ARROW_TYPES[t] for t in columns.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = start()
        for batch in batches:
            rows = [of_text(text.as_py()) for text in batch.column(0)]
            values = zip(*rows) if rows else [[] for _ in types]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *(pa.array(v, t) for v, t in zip(values, types))], names=names)

    added = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in columns.items()))
    schema = StructType([*(docs.schema[c] for c in kept), *added])
    return docs.select("text", *(F.col(c).alias(f"kept_{i}") for i, c in enumerate(kept))).mapInArrow(run, schema)
