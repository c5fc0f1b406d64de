"""Cache per-word results across the batches of a task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_CACHE_BYTES = 24 << 20


class MemoizedArrayFunction:
    """Memoize an element-wise array function, computing only cache misses. The cache is reset when full."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = _MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: pa.RecordBatch | None = None

    def results(self, distinct_values: pa.Array) -> pa.Array:
        if self._known is None or self._known.nbytes > self._max_bytes:
            self._known = self._computed(distinct_values)
            return self._known["result"]
        input_indices = (
            pc.index_in(self._known["value"], distinct_values).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_values), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = self._known.num_rows + np.arange(
            len(miss_indices)
        )
        self._known = pa.concat_batches(
            [self._known, self._computed(distinct_values.take(miss_indices))]
        )
        return self._known["result"].take(cache_indices)

    def _computed(self, values: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"value": values, "result": self._compute(values)})
