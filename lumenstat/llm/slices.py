"""Cut Arrow batches by the size of their values, so that the memory a task
needs doesn't depend on how long texts are."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows in order, in slices that hold about ``limit`` bytes of ``column``,
    or more where a single value does."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        number = np.cumsum(sizes, dtype=np.int64) // limit
        begins = np.flatnonzero(np.diff(number, prepend=-1)) if len(number) else []
        for begin, end in pairwise([*begins, batch.num_rows]):
            yield batch.slice(begin, end - begin)
