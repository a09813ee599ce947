"""Whole texts as byte arrays inside Arrow-batched tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets that part them (one more
    than there are texts).  A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` text bytes, so that working arrays stay
    small; a longer text gets a batch of its own."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def with_results(docs: DataFrame, key: str, text: str, results: dict[str, str], work: Callable[[pa.Array], list]) -> DataFrame:
    """The column ``key`` and, for each text, what ``work`` returns for an array of texts: one
    sequence for each column of ``results``, which gives their names and types."""
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    schema = ", ".join([f"`{key}` {rows.dtypes[0][1]}"] + [f"`{name}` {kind}" for name, kind in results.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = [pa.array(x) for x in work(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *found], [key, *results])

    return rows.mapInArrow(run, schema)


def kept_rows(docs: DataFrame, text: str, keeps: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows, with all their columns, for whose texts ``keeps`` is true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            yield batch.filter(pa.array(np.asarray(keeps(batch.column(text)), bool)))

    return docs.mapInArrow(run, docs.schema)
