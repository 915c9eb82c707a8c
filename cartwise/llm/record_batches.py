"""Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def small(batches: Iterable[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes``, so that long texts do not add up in a task."""
    for batch in batches:
        rows = max(int(len(batch) * most_bytes / max(batch.nbytes, 1)), 1)
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
