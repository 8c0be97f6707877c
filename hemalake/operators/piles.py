"""Pack NumPy arrays into a binary column, so shuffles and checkpoints move a few large rows, not many small ones."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

SCHEMA = "pile int, arrays binary"

# Pickle this module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_buckets(buckets: Mapping[int, Sequence[np.ndarray]]) -> pa.RecordBatch:
    """Serialize each bucket's arrays into one row."""
    payloads = [pickle.dumps(list(arrays)) for arrays in buckets.values()]
    return pa.record_batch(
        [pa.array(list(buckets), pa.int32()), pa.array(payloads, pa.binary())],
        ["pile", "arrays"],
    )


def partition_arrays(bucket_ids: np.ndarray, *arrays: np.ndarray) -> pa.RecordBatch:
    """Partition equal-length arrays by bucket id and serialize them with `pack_buckets`."""
    order = np.argsort(bucket_ids, kind="stable")
    unique_ids, offsets = np.unique(bucket_ids[order], return_index=True)
    bucket_indices = zip(unique_ids.tolist(), np.split(order, offsets[1:]))
    return pack_buckets(
        {
            bucket_id: [array[indices] for array in arrays]
            for bucket_id, indices in bucket_indices
        }
    )


def unpacked(table: pa.Table | pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """Lazily deserialize the arrays in each row."""
    return (pickle.loads(payload.as_buffer()) for payload in table["arrays"])


def concat_arrays(table: pa.Table) -> list[np.ndarray]:
    """Deserialize all rows and concatenate their corresponding arrays."""
    return [np.concatenate(chunks) for chunks in zip(*unpacked(table))]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Coalesce batches into tables, yielding each once it reaches ``min_rows``. The last may be smaller."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
