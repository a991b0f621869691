"""Arrow batches cut to a bounded number of text bytes, so one batch of long texts never fills a worker."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 18


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """The named string column with null as the empty text and 64-bit offsets."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def chunks(batches: Iterable[pa.RecordBatch], name: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most `limit` bytes in column `name`; a longer single text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added while a column of `df` has it (names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
