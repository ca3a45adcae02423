"""Columns computed from whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Bytes of text handed over at a time; a longer text comes alone.
CHUNK_BYTES = 1 << 20


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``CHUNK_BYTES`` of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, side="right")))
        yield start, stop
        start = stop


def with_text_columns(df: DataFrame, text: str, added: str, compute: Callable[[list[bytes]], Sequence[pa.Array]],
                      keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with the columns ``added`` (a DDL list) that ``compute`` makes of UTF-8 texts.

    Null texts count as empty.  ``keep`` lists the columns of ``df`` to return,
    all by default; columns named like added ones are replaced.  The work is
    done row by row where the data lies, without a shuffle.
    """
    fields = StructType.fromDDL(added)
    kept = [c for c in (df.columns if keep is None else keep) if c not in fields.names]
    source = text if text in kept else "_".join(["_text", *kept])
    rows = df.select(*kept, *[F.col(text).cast("binary").alias(source)] * (text not in kept))
    names = [*kept, *fields.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(source).cast(pa.binary())
            for start, stop in text_chunks(texts):
                values = [t or b"" for t in texts.slice(start, stop - start).to_pylist()]
                old = [batch.column(c).slice(start, stop - start) for c in kept]
                yield pa.RecordBatch.from_arrays([*old, *compute(values)], names=names)

    return rows.mapInArrow(run, StructType([*rows.select(*kept).schema.fields, *fields.fields]))


def numbered(df: DataFrame, text: str) -> tuple[DataFrame, str]:
    """``df`` with its columns renamed by position, and the new name of ``text``, so that added columns clash with none."""
    return df.toDF(*[f"_{i}" for i in range(len(df.columns))]), f"_{df.columns.index(text)}"
