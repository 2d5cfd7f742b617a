"""Pack many small records into a few rows to reduce shuffle overhead.

One Spark row per word would be several times the size of the corpus. Instead, a task packs all its
records for one ``address`` (the shuffle key) into a single row with one binary column per field.
Spark shuffles the packed rows, and the receiving task unpacks them into arrays.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwright.llm.support.arrays import run_start_mask
from tillwright.llm.support.texts import to_binary_array, flatten_binary_column

Records = dict[str, np.ndarray]
Batches = Iterator[pa.RecordBatch]

# Target number of distinct keys that a reduce task holds in memory at once.
RECORDS_PER_SHARD = 400_000


def estimate_shard_count(spark: SparkSession, num_records: float) -> int:
    """Return a shard count large enough to fit each shard in memory and use every core."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_records / RECORDS_PER_SHARD),
    )


class RecordCodec:
    """Packs and unpacks records, given the NumPy dtype of each field."""

    def __init__(self, **dtypes: str):
        self.types = dtypes
        self.schema = ", ".join(
            ["address long", *(f"{name} binary" for name in dtypes)]
        )

    def pack(self, addresses: np.ndarray, **fields: np.ndarray | int) -> pa.RecordBatch:
        """Pack records into one row per address, preserving order. A field may be a scalar."""
        order = np.argsort(addresses, kind="stable")
        addresses = addresses[order].astype(np.int64)
        bounds = np.append(np.flatnonzero(run_start_mask(addresses)), len(order))
        columns = {"address": addresses[bounds[:-1]]}
        for name, dtype in self.types.items():
            values = np.broadcast_to(fields[name], len(order))[order]
            columns[name] = to_binary_array(values.astype(dtype, copy=False), bounds)
        return pa.record_batch(columns)

    def unpack(self, packed: pa.Table) -> Records:
        return {
            name: flatten_binary_column(packed[name]).view(dtype)
            for name, dtype in self.types.items()
        }


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Batches]]:
    """Lazily group consecutive rows with the same ``column`` value into ``(key, batches)``."""

    def split_on_key_change() -> Batches:
        for batch in batches:
            starts = np.flatnonzero(run_start_mask(batch[column].to_numpy()))
            for start, stop in pairwise([*starts, len(batch)]):
                yield batch.slice(start, stop - start)

    return groupby(split_on_key_change(), key=lambda batch: batch[column][0].as_py())


def shuffle_and_apply(
    packed_df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    *sort_columns: str,
) -> DataFrame:
    """Shuffle by ``address`` and stream each group through ``func`` without buffering it."""

    def process_partition(batches: Batches) -> Batches:
        for _, group in group_consecutive_rows(batches, "address"):
            yield from func(group)

    shuffled_df = packed_df.repartition("address").sortWithinPartitions(
        "address", *sort_columns
    )
    return shuffled_df.mapInArrow(process_partition, schema)
