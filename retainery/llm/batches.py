"""Arrow batches small enough for Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Most rows and, on average, bytes handled at a time.
ROWS, BYTES = 256, 1 << 22


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that a worker holds few of them as Python objects at once."""
    for batch in batches:
        rows = max(1, min(ROWS, batch.num_rows * BYTES // max(1, batch.nbytes)))
        yield from (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))
