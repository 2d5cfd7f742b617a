"""Find the positions in a corpus that have duplicate fingerprints."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwright.llm.support.arrays import run_start_mask, mix64, assign_shards
from tillwright.llm.support.blocks import Block, Replies
from tillwright.llm.support.parcels import (
    Batches,
    RecordCodec,
    Records,
    shuffle_and_apply,
)
from tillwright.llm.support.texts import rebatch_by_size


def _take_records(records: Records, indexer: np.ndarray) -> Records:
    return {name: values[indexer] for name, values in records.items()}


class DuplicateSearch:
    """A search for duplicate fingerprints, distributed across ``num_shards`` shards.

    ``keys`` maps each fingerprint field to its NumPy dtype; the first must be a 64-bit hash. The
    offset of every duplicate is routed back to its block, along with the ``reply_fields``.

    The search tolerates heavy skew, such as one fingerprint at a third of all positions: each block
    sends a fingerprint to its owning shard only once, and a shard retains one record per
    fingerprint while streaming the rest.
    """

    def __init__(self, num_shards: int, keys: Mapping[str, str], **reply_fields: str):
        self._shards = num_shards
        self._keys = list(keys)
        self._replies = RecordCodec(place="u4", **reply_fields)
        fields = dict(keys) | self._replies.types
        self._requests = RecordCodec(block="i8", repeated="?", **fields)
        self.schema = self._requests.schema

    def _sorted(self, records: Records) -> tuple[Records, np.ndarray]:
        """Sort by fingerprint and flag duplicates. Also return a mask of first occurrences."""
        records = _take_records(records, np.argsort(records[self._keys[0]]))
        keys = [records[key] for key in self._keys]
        if (run_start_mask(*keys) != run_start_mask(keys[0])).any():
            records = _take_records(records, np.lexsort(keys[::-1]))
        is_first = run_start_mask(*(records[key] for key in self._keys))
        records["repeated"] |= ~(is_first & np.roll(is_first, -1))
        return records, is_first

    def requests(
        self, block: Block, offsets: np.ndarray, **fields: np.ndarray
    ) -> pa.RecordBatch:
        """Build packed lookup requests for the fingerprints at the given byte offsets of a block.

        An optional ``repeated`` field flags records already known to be duplicates.
        """
        defaults = {
            "place": block.start + offsets,
            "repeated": np.zeros(len(offsets), bool),
        }
        records, is_first = self._sorted(defaults | fields)
        addresses = assign_shards(records[self._keys[0]], self._shards)
        # Later occurrences are known duplicates that any shard can forward, so salt to avoid skew.
        duplicate_indices = np.flatnonzero(~is_first)
        addresses[duplicate_indices] = assign_shards(
            mix64(block.number * 1_000_003 + duplicate_indices // 64), self._shards
        )
        return self._requests.pack(addresses, block=block.number, **records)

    def _answer(self, request_batches: Batches) -> Batches:
        seen: Records = {}
        for chunk in rebatch_by_size(request_batches, "block"):
            records = self._requests.unpack(chunk)
            records["answered"] = np.zeros(len(records["block"]), bool)
            if seen:
                records = {
                    name: np.concatenate([seen[name], records[name]]) for name in seen
                }
            records, is_first = self._sorted(records)
            pending = _take_records(records, records["repeated"] & ~records["answered"])
            yield self._replies.pack(pending["block"], **pending)
            seen = _take_records(records | {"answered": records["repeated"]}, is_first)

    def replies(self, requests: DataFrame) -> Replies:
        return Replies(
            self._replies,
            shuffle_and_apply(requests, self._answer, self._replies.schema),
        )
