"""Adding computed columns to a DataFrame in Arrow slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A slice has at most so many rows, and fewer if the rows of its batch are long.
SLICE_ROWS = 256
SLICE_BYTES = 256 << 10


def add_columns(df: DataFrame, inputs: list[str], added: str,
                start: Callable[[], Callable[..., list[pa.Array]]]) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``.

    ``start`` runs once per task and returns the function that turns one slice of the input
    columns (as Python lists) into the added Arrow arrays.  A column of ``df`` that has the name
    of an added one, in any case, is replaced, as ``withColumn`` would do.  Rows never leave their partition.
    """
    new = StructType.fromDDL(added)
    source = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in map(str.lower, new.names)])
    schema = StructType(source.schema.fields + new.fields)
    at = [source.columns.index(c) for c in inputs]
    names = schema.names

    def run(batches):
        compute = start()
        for batch in batches:
            rows = max(1, min(SLICE_ROWS, SLICE_BYTES * batch.num_rows // max(1, batch.nbytes)))
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                arrays = compute(*[part.column(i).to_pylist() for i in at])
                yield pa.RecordBatch.from_arrays([*part.columns, *arrays], names=names)
        # The worker process stays for other tasks and would keep this memory.
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
