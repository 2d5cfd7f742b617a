"""A materialized corpus in which every byte is addressed by a block ID and a byte offset.

Word-level and byte-level operators shuffle records to other tasks and receive replies. The address
(the ``block`` and ``place`` columns) routes each reply back to its source independently of document
IDs, and no group of rows is ever larger than one block.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwright.llm.support.arrays import lengths_to_offsets
from tillwright.llm.support.columns import PassthroughColumns
from tillwright.llm.support.parcels import (
    Batches,
    RecordCodec,
    Records,
    group_consecutive_rows,
)
from tillwright.llm.support.steps import stored
from tillwright.llm.support.texts import Texts, rebatch_by_size


class Block(NamedTuple):
    """Consecutive rows of one block. Byte ``i`` of ``texts`` is at block offset ``start + i``."""

    number: int
    start: int
    rows: pa.Table
    texts: Texts

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        return cls(
            table["block"][0].as_py(),
            table["place"][0].as_py(),
            table,
            Texts.of(table["text"]),
        )


class Replies(NamedTuple):
    """Packed reply records keyed by destination block, and the codec that decodes them."""

    kind: RecordCodec
    frame: DataFrame

    def through(
        self, store: Callable[[DataFrame, str], DataFrame], label: str
    ) -> "Replies":
        """Materialize the replies with ``store`` and return a copy backed by the written table."""
        return Replies(self.kind, store(self.frame, label))


def _assign_addresses(batches: Batches) -> Batches:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, table in enumerate(rebatch_by_size(batches, "text"), first_block_id):
        sizes = (
            pc.binary_length(table["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        address_columns = {
            "block": np.full(len(table), block_id),
            "place": lengths_to_offsets(sizes)[:-1],
            "size": sizes,
        }
        yield from _append_columns(table, address_columns).to_batches()


def _append_columns(
    table: pa.Table, columns: dict[str, np.ndarray | pa.Array]
) -> pa.Table:
    for name, values in columns.items():
        table = table.append_column(name, [values])
    return table


def _extend_schema(schema: StructType, fields_ddl: str) -> StructType:
    return StructType(schema.fields + StructType.fromDDL(fields_ddl).fields)


class Corpus:
    """Documents with block addresses, materialized so addresses are stable across task retries."""

    def __init__(
        self,
        docs: DataFrame,
        *input_columns: str,
        store: Callable[[DataFrame, str], DataFrame] = stored
    ):
        self._used = ["block", "place", "text", *input_columns]
        self._carried = PassthroughColumns(docs, "text", *input_columns)
        schema = _extend_schema(
            self._carried.frame.schema, "block long, place long, size long"
        )
        self._rows = store(
            self._carried.frame.mapInArrow(_assign_addresses, schema), "corpus"
        )
        self.bytes = self._rows.agg(F.sum("size")).first()[0] or 0

    def map(self, func: Callable[[Block], pa.RecordBatch], schema: str) -> DataFrame:
        """Apply ``func`` to each block without a shuffle.

        A block that spans input partitions is processed in separate parts.
        """

        def process_partition(batches: Batches) -> Batches:
            for _, block_batches in group_consecutive_rows(batches, "block"):
                yield from map(
                    func, _split_contiguous_blocks(pa.Table.from_batches(block_batches))
                )

        return self._rows.select(*self._used, "size").mapInArrow(
            process_partition, schema
        )

    def with_replies(
        self,
        replies: Replies,
        func: Callable[[Block, Records], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Cogroup each complete block with its reply records and apply ``func``."""
        return _cogroup_by_block(self._rows.select(*self._used), replies, func, schema)

    def with_results(
        self,
        replies: Replies,
        compute_columns: Callable[[Block, Records], dict],
        fields_ddl: str,
    ) -> DataFrame:
        """Return the documents with extra columns computed from each block and its replies."""
        result_df = _cogroup_by_block(
            self._rows,
            replies,
            lambda block, records: _append_columns(
                block.rows, compute_columns(block, records)
            ),
            _extend_schema(self._rows.schema, fields_ddl),
        )
        return self._carried.restore(result_df, *StructType.fromDDL(fields_ddl).names)


def _split_contiguous_blocks(table: pa.Table) -> Iterator[Block]:
    """Split a block at offset gaps, which occur when a task reads non-adjacent file splits."""
    offsets = table["place"].to_numpy()
    sizes = table["size"].to_numpy()
    gaps = np.flatnonzero(offsets[1:] != (offsets + sizes)[:-1]) + 1
    for start, stop in zip([0, *gaps], [*gaps, len(table)]):
        yield Block.of(table.slice(start, stop - start))


def _cogroup_by_block(
    df: DataFrame, replies: Replies, func: Callable, schema: StructType | str
) -> DataFrame:
    codec = replies.kind

    def process_block(block_rows: pa.Table, packed_replies: pa.Table) -> pa.Table:
        return pa.table(
            func(Block.of(block_rows.sort_by("place")), codec.unpack(packed_replies))
        )

    cogrouped = df.groupBy("block").cogroup(replies.frame.groupBy("address"))
    return cogrouped.applyInArrow(process_block, schema)
