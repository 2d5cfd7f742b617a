"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

Documents and items are converted to templates and joined on the hashes of their token windows. The
matches for one item at one offset in a document form an *occurrence*. An occurrence counts only if
its slot substitutions are consistent: each value in the item maps to a single value throughout,
and distinct names stay distinct. A re-parameterised question passes this check, while a text with
the same structure but different roles does not.

Windows are also joined on their literal values. This catches copies with changed capitalisation,
where names cannot be distinguished from other words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.joins import join_skewed
from tillwright.llm.support.arrays import (
    GOLDEN_RATIO_64,
    MIX_2,
    lengths_to_offsets,
    window_hashes,
)
from tillwright.llm.support.columns import PassthroughColumns
from tillwright.llm.support.parcels import Batches
from tillwright.llm.support.steps import Steps, stored
from tillwright.llm.support.texts import Texts, rebatch_by_size
from tillwright.llm.templates import NAME, WORD, Canonicaliser, Template

# The Bloom filter of benchmark windows has 2**_FILTER_BITS bits (8 MB) for any benchmark size.
_FILTER_BITS = 26

_WINDOW_SCHEMA = "window long, start long, width long, tokens long, slots array<long>, names array<boolean>"

# Takes window hashes, their width and their texts' lengths. Returns the window indices to emit.
_WindowSelector = Callable[[np.ndarray, int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class OverlapThreshold:
    """Minimum overlap with a benchmark item for a document to count as contaminated.

    Matching windows of ``window`` tokens must cover at least ``tokens`` of the item's tokens, or
    the fraction ``share`` of them. Items shorter than the window must match in full, and items
    shorter than ``shortest_item`` are skipped as too generic.
    """

    window: int = 8
    tokens: int = 13
    share: float = 0.7
    shortest_item: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.shortest_item <= self.window:
            raise ValueError("shortest_item must be between 1 and the window")


def _iter_window_rows(
    template: Template, width: int, selector: _WindowSelector
) -> Iterator[dict]:
    """Yield the selected templated windows, then the selected literal windows.

    Each dict has the ``_WINDOW_SCHEMA`` columns plus ``row``, the index of the source text.
    """
    sizes = np.diff(template.bounds)
    row_ids = np.repeat(np.arange(len(sizes)), sizes)
    templated = template.with_placeholders(), template.kinds, GOLDEN_RATIO_64
    literal = template.values, np.zeros_like(template.kinds), MIX_2
    for tokens, kinds, base in (templated, literal):
        hashes = window_hashes(tokens, width, base)
        starts = selector(hashes, width, sizes[row_ids[: len(hashes)]])
        positions = starts[:, None] + np.arange(width)
        is_slot = kinds[positions] != WORD
        # A window that is mostly slots would match any table of numbers or list of names.
        is_valid = (row_ids[starts] == row_ids[positions[:, -1]]) & (
            3 * is_slot.sum(axis=1) <= 2 * width
        )
        starts = starts[is_valid]
        slots = positions[is_valid][is_slot[is_valid]]
        offsets = lengths_to_offsets(is_slot[is_valid].sum(axis=1)).astype(np.int32)
        yield {
            "row": row_ids[starts],
            "window": hashes[starts].view(np.int64),
            "start": starts - template.bounds[row_ids[starts]],
            "width": np.full(len(starts), width),
            "tokens": sizes[row_ids[starts]],
            "slots": pa.ListArray.from_arrays(
                offsets, template.values[slots].view(np.int64)
            ),
            "names": pa.ListArray.from_arrays(offsets, kinds[slots] == NAME),
        }


def _extract_windows(
    df: DataFrame,
    canonicaliser: Canonicaliser,
    widths: list[int],
    selector: _WindowSelector,
) -> DataFrame:
    """Explode ``text`` into one row per selected window, keeping the other columns."""
    keys = df.drop("text")
    key_columns = keys.columns
    key_schema = keys.schema.toDDL()

    def generate_windows(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text"):
            texts, tables = Texts.of(batch["text"]), []
            for origin, chunk in texts.pieces():
                template = canonicaliser(chunk)
                for windows in (
                    cols
                    for w in widths
                    for cols in _iter_window_rows(template, w, selector)
                ):
                    key_rows = batch.select(key_columns).take(
                        windows.pop("row") + texts.owners(origin)
                    )
                    tables.append(
                        pa.table(dict(zip(key_columns, key_rows.columns)) | windows)
                    )
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    return df.mapInArrow(generate_windows, f"{key_schema}, {_WINDOW_SCHEMA}")


def _select_item_starts(
    window: int, _: np.ndarray, width: int, sizes: np.ndarray
) -> np.ndarray:
    return np.flatnonzero(np.minimum(sizes, window) == width)


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter of 64-bit words, indexed by each window hash's high and low bits."""
    high_bits = F.shiftrightunsigned("window", 64 - _FILTER_BITS)
    bits = F.explode(F.array(high_bits, F.pmod("window", 1 << _FILTER_BITS))).alias(
        "bit"
    )
    bits_by_word = item_windows.select(bits).groupBy(
        F.expr("bit DIV 64").alias("index")
    )
    words = bits_by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS word")
    ).toArrow()
    bloom = np.zeros(1 << _FILTER_BITS - 6, "<i8")
    bloom[words["index"].to_numpy()] = words["word"].to_numpy()
    return bloom


def _select_candidate_starts(
    bloom: Broadcast, hashes: np.ndarray, *_: object
) -> np.ndarray:
    """Select windows that pass the Bloom filter, keeping definite non-matches out of the join."""

    def is_set(bits: np.ndarray) -> np.ndarray:
        bits = bits.view(np.int64)
        return bloom.value.take(bits >> 6) >> (bits & 63) & 1 == 1

    starts = np.flatnonzero(is_set(hashes >> 64 - _FILTER_BITS))
    return starts[is_set(hashes[starts] % (1 << _FILTER_BITS))]


def _count_distinct_elements(values: Column) -> Column:
    return F.size(F.array_distinct(values))


def _filter_consistent_occurrences(matches: DataFrame) -> DataFrame:
    substitutions = F.arrays_zip("item_slots", "slots", "names")
    substitutions = substitutions.cast(
        "array<struct<old: long, new: long, is_name: boolean>>"
    )
    offset = (F.col("start") - F.col("item_start")).alias("offset")
    occurrences = matches.groupBy("doc_id", "text_hash", "item", offset).agg(
        F.collect_set("item_start").alias("starts"),
        F.array_distinct(F.flatten(F.collect_set(substitutions))).alias("fills"),
    )
    names = F.filter("fills", lambda sub: sub.is_name)
    is_consistent = _count_distinct_elements(
        F.col("fills.old")
    ) == _count_distinct_elements(F.arrays_zip("fills.old", "fills.new"))
    return occurrences.filter(
        is_consistent & (_count_distinct_elements(names.new) == F.size(names))
    )


def _aggregate_contamination(
    occurrences: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    def count_covered_tokens(starts: Column) -> Column:
        starts = F.array_distinct(F.flatten(F.collect_set(starts)))
        spans = F.transform(
            starts, lambda start: F.sequence(start, start + F.col("item.width") - 1)
        )
        return _count_distinct_elements(F.flatten(spans))

    has_changed_slot = F.exists("fills", lambda sub: sub.old != sub.new)
    pairs = occurrences.groupBy("doc_id", "text_hash", "item").agg(
        count_covered_tokens(F.col("starts")).alias("covered"),
        F.bool_or(has_changed_slot).alias("changed"),
    )
    coverage = F.col("covered") / F.col("item.tokens")
    contaminated = pairs.filter(
        (F.col("covered") >= threshold.tokens) | (coverage >= threshold.share)
    )
    return contaminated.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set("item.item_id")).alias("item_ids"),
        F.max(coverage).alias("overlap"),
        F.bool_or("changed").alias("reparameterised"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThreshold = OverlapThreshold(),
    canonicaliser: Canonicaliser | None = None,
) -> DataFrame:
    """Flag documents that contain an item from ``benchmark``, which has ``item_id`` and ``text``.

    Adds ``contaminated``; ``item_ids``, the sorted IDs of the matched items; ``overlap``, the
    largest fraction of any item matched; and ``reparameterised``, whether a slot value changed.

    Null and empty texts never match on either side. An item with a null ID still flags documents
    but is not listed. Duplicate items are listed once, and duplicate documents get identical
    results. Texts are never truncated. An empty benchmark flags nothing, and an empty ``docs``
    gives an empty result.
    """
    sc = docs.sparkSession.sparkContext
    canonicalise = canonicaliser or Canonicaliser()
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    hashed_docs = passthrough.frame.withColumn("text_hash", F.xxhash64("text"))
    items = benchmark.select(
        "item_id", F.xxhash64("text").alias("text_hash"), "text"
    ).distinct()
    widths = list(range(overlap.shortest_item, overlap.window + 1))
    with Steps() as steps:
        items = _extract_windows(
            items, canonicalise, widths, partial(_select_item_starts, overlap.window)
        )
        items = steps.store(items, "item-windows")
        widths = items.agg(F.collect_set("width")).first()[0] or [overlap.window]
        selector = partial(
            _select_candidate_starts, sc.broadcast(_build_bloom_filter(items))
        )
        doc_windows = _extract_windows(
            hashed_docs.select("doc_id", "text_hash", "text"),
            canonicalise,
            widths,
            selector,
        )
        items = items.selectExpr(
            "window",
            "struct(item_id, text_hash, tokens, width) AS item",
            "start AS item_start",
            "slots AS item_slots",
        )
        occurrences = _filter_consistent_occurrences(
            join_skewed(doc_windows, items, ["window"])
        )
        contamination = stored(
            _aggregate_contamination(occurrences, overlap), "contamination"
        )
    return passthrough.restore(
        join_skewed(hashed_docs, contamination, ["doc_id", "text_hash"], "left"),
        contaminated=F.col("overlap").isNotNull(),
        item_ids=F.coalesce("item_ids", F.array()),
        overlap=F.coalesce("overlap", F.lit(0.0)),
        reparameterised=F.coalesce("reparameterised", F.lit(False)),
    )
