"""Find keys, such as words or shingles, shared by texts in different connected components.

Most keys occur in only one component and cannot produce a match, so they are shuffled in packed
batches (parcels) and never exploded into rows. The ``texts`` input has the columns ``node``,
``component`` (the node's current component) and ``text``.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.support.arrays import run_start_mask, mix64, assign_shards
from tillwright.llm.support.parcels import (
    Batches,
    RecordCodec,
    Records,
    shuffle_and_apply,
    estimate_shard_count,
)
from tillwright.llm.support.texts import rebatch_by_size

# Returns the 64-bit keys for each row in a table of texts.
KeyExtractor = Callable[[pa.Table], list[np.ndarray]]

_REQUESTS = RecordCodec(node="i8", component="i8", bucket="i8", shared="?")
_RESPONSES = RecordCodec(node="i8", component="i8", bucket="i8")

# Keys found in more than this many texts of a block are assumed shared, to avoid shard skew.
_MAX_REQUESTS_PER_KEY = 32

_BYTES_PER_WORD = 6


def _mark_shared_keys(records: Records, max_records: float = np.inf) -> Records:
    """Sort by key and mark keys as ``shared`` if they span components or exceed ``max_records``."""
    order = np.argsort(records["bucket"])
    records = {name: values[order] for name, values in records.items()}
    is_first = run_start_mask(records["bucket"])
    is_shared = records["shared"] | run_start_mask(records["component"]) & ~is_first
    group_starts = np.flatnonzero(is_first)
    group_sizes = np.diff(group_starts, append=len(order))
    is_group_shared = np.logical_or.reduceat(is_shared, group_starts) | (
        group_sizes > max_records
    )
    return records | {"shared": np.repeat(is_group_shared, group_sizes)}


def _build_key_requests(keys: KeyExtractor, shards: int, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        keys_by_row = keys(batch)
        row_indices = np.repeat(
            np.arange(len(batch)), [len(row_keys) for row_keys in keys_by_row]
        )
        records = {
            name: batch[name].to_numpy()[row_indices] for name in ("node", "component")
        }
        records |= {
            "bucket": np.concatenate(keys_by_row),
            "shared": np.zeros(len(row_indices), bool),
        }
        records = _mark_shared_keys(records, _MAX_REQUESTS_PER_KEY)
        # One record is enough to tell a key's shard it is shared, so partition the rest by node.
        route_by_node = records["shared"] & ~run_start_mask(records["bucket"])
        partition_keys = np.where(route_by_node, records["node"], records["bucket"])
        yield _REQUESTS.pack(assign_shards(mix64(partition_keys), shards), **records)


def _serve_key_requests(shards: int, parcels: Batches) -> Batches:
    records = _mark_shared_keys(_REQUESTS.unpack(pa.Table.from_batches(parcels)))
    shared_records = {
        name: values[records["shared"]] for name, values in records.items()
    }
    yield _RESPONSES.pack(
        assign_shards(mix64(shared_records["node"]), shards), **shared_records
    )


def _build_packed_keys(
    texts: DataFrame, keys: KeyExtractor, shared_only: bool
) -> DataFrame:
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = estimate_shard_count(texts.sparkSession, total_bytes / _BYTES_PER_WORD)
    requests = texts.mapInArrow(
        partial(_build_key_requests, keys, shards), _REQUESTS.schema
    )
    return (
        shuffle_and_apply(
            requests, partial(_serve_key_requests, shards), _RESPONSES.schema
        )
        if shared_only
        else requests
    )


def _unpack_keys(parcels: Batches) -> Batches:
    for batch in rebatch_by_size(parcels, "bucket"):
        yield pa.record_batch(_RESPONSES.unpack(batch))


def _count_keys_per_node(parcels: Batches) -> Batches:
    nodes = _RESPONSES.unpack(pa.Table.from_batches(parcels))["node"]
    yield pa.record_batch([*np.unique_counts(nodes)], ["node", "n_shared"])


def bucket_by_keys(
    texts: DataFrame, keys: KeyExtractor, shared_only: bool
) -> DataFrame:
    """Return one row per key of each text: ``node``, ``component`` and the key as ``bucket``.

    ``shared_only`` drops keys that occur in only one component, though some hot keys may remain.
    """
    packed_keys = _build_packed_keys(texts, keys, shared_only)
    return packed_keys.mapInArrow(
        _unpack_keys, "node long, component long, bucket long"
    )


def count_shared_keys(texts: DataFrame, keys: KeyExtractor) -> DataFrame:
    """Return ``n_shared``, an upper bound on the keys each ``node`` shares with other components.

    Nodes with a count of zero are omitted.
    """
    return shuffle_and_apply(
        _build_packed_keys(texts, keys, shared_only=True),
        _count_keys_per_node,
        "node long, n_shared long",
    )
