"""Near-duplicate detection with Order MinHash, verified by banded alignment.

Texts that share a sketch form a bucket. Two of them are joined by an edge if a word-level alignment
verifies the match, and each connected component is a duplicate class. Only pairs that could still
merge components are aligned:

1. Each text is aligned with the few texts that lead most of its buckets. This resolves a group of
   duplicates with a few alignments per member.
2. Members of a hot bucket, typically caused by a common passage, are also bucketed by their rarest
   shingles, which can pair similar texts that share no sketch. The hot bucket itself is replaced by
   buckets keyed on its members' rarest words, which preserve all its near-duplicate pairs. Buckets
   that are still too large are split into tiles that each fit one task; see :mod:`.crowds`.
3. In each bucket that still spans several components, length and word-count filters prune pairs
   that cannot be similar enough. Of the remaining pairs, only a spanning forest over the bucket's
   components is aligned, so there are fewer alignments than components.
4. Where one of those alignments fails, all deferred pairs still in different components are
   aligned, so no edge is lost. A pair is emitted under its first shared key, not under every one.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.joins import join_skewed, semi_join
from tillwright.llm.crowds import (
    bucket_by_rare_shingles,
    bucket_by_rare_words,
    find_hot_bucket_members,
    assign_bucket_families,
    in_tiles,
    drop_unmatchable_texts,
)
from tillwright.llm.order_minhash import (
    BAG_DTYPE,
    PROFILE_FIELDS,
    OrderMinHash,
    verify_near_duplicates,
    may_match,
    compute_profiles,
)
from tillwright.llm.support.arrays import lengths_to_offsets, run_start_mask
from tillwright.llm.support.columns import PassthroughColumns, text_digest
from tillwright.llm.support.parcels import RECORDS_PER_SHARD, Batches
from tillwright.llm.support.steps import Steps, stored
from tillwright.llm.support.texts import flatten_binary_column, rebatch_by_size
from tillwright.operators.components import connected_components
from tillwright.sources.scratch import materialized

# Trying several leaders up front, instead of one, connects a large group of duplicates in one pass.
_FIRST_TRIES = 3

_PAIRS = "left long, right long"
_TRIALS = f"{_PAIRS}, bucket long, has_more boolean"


def _profile_batches(method: OrderMinHash, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        profiles = compute_profiles(batch["text"], method)
        yield from profiles.append_column("digest", batch["digest"]).to_batches()


def _filter_candidate_pairs(method: OrderMinHash, batches: Batches) -> Batches:
    for pairs in batches:
        left, right = (
            flatten_binary_column(pairs[side]).view(BAG_DTYPE)
            for side in ("left_bag", "right_bag")
        )
        yield pairs.select(["left", "right"]).filter(may_match(left, right, method))


def _rebatch_by_bucket(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch rows sorted by bucket so that no bucket is split across tables."""
    buffer = []
    for batch in filter(len, batches):
        last_bucket_start = np.flatnonzero(run_start_mask(batch["bucket"].to_numpy()))[
            -1
        ]
        if last_bucket_start:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_bucket_start)])
            buffer = []
        buffer.append(batch.slice(last_bucket_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sweep_candidate_pairs(members: pa.Table, method: OrderMinHash) -> np.ndarray:
    """Return the row indices of candidate pairs in the same bucket but different components.

    Each bucket with several components is scanned in length order until lengths differ too much.
    """
    buckets, components, sides = (
        members[name].to_numpy() for name in ("bucket", "component", "side")
    )
    bags = flatten_binary_column(members["bag"]).view(BAG_DTYPE)
    pairs = []
    longer = np.flatnonzero(
        np.isin(buckets, buckets[run_start_mask(components) & ~run_start_mask(buckets)])
    )
    for offset in count(1):
        longer = longer[longer >= offset]
        lengths = bags["words"][longer]
        shorter = longer - offset
        within_edit_limit = lengths - bags["words"][shorter] <= method.most_edits(
            lengths
        )
        longer = longer[within_edit_limit & (buckets[longer] == buckets[shorter])]
        candidates = longer[components[longer] != components[longer - offset]]
        candidates = candidates[sides[candidates] != sides[candidates - offset]]
        candidates = candidates[
            may_match(bags.take(candidates), bags.take(candidates - offset), method)
        ]
        pairs.append([candidates, candidates - offset])
        if not len(longer):
            return np.hstack(pairs)


def _find_component_roots(edges: np.ndarray, size: int) -> np.ndarray:
    """Return, for each of ``size`` nodes, the smallest node index in its connected component."""
    roots = np.arange(size)
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compute_spanning_forest_mask(edges: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the edges that form a spanning forest (Borůvka, 1926)."""
    in_forest = np.zeros(edges.shape[1], bool)
    roots = np.arange(size)
    while len(crossing_edges := np.flatnonzero(roots[edges[0]] != roots[edges[1]])):
        min_edges = np.full(size, len(in_forest))
        for endpoints in edges:
            np.minimum.at(min_edges, roots[endpoints[crossing_edges]], crossing_edges)
        in_forest[min_edges[min_edges < len(in_forest)]] = True
        roots = _find_component_roots(edges[:, in_forest], size)
    return in_forest


def _generate_trial_pairs(method: OrderMinHash, batches: Batches) -> Batches:
    """Yield the fewest pairs that resolve each bucket if verified, flagging buckets with more."""
    for members in _rebatch_by_bucket(batches):
        buckets, nodes, components = (
            members[name].to_numpy() for name in ("bucket", "node", "component")
        )
        component_keys = (
            np.cumsum(run_start_mask(buckets)) * len(nodes)
            + np.unique_inverse(components)[1]
        )
        pairs = _sweep_candidate_pairs(members, method)
        in_forest = _compute_spanning_forest_mask(
            np.unique_inverse(component_keys)[1][pairs], len(nodes)
        )
        trial_buckets = buckets[pairs[0, in_forest]]
        deferred_buckets = buckets[pairs[0, ~in_forest]]
        columns = [
            *nodes[pairs[:, in_forest]],
            trial_buckets,
            np.isin(trial_buckets, deferred_buckets),
        ]
        yield pa.record_batch(columns, ["left", "right", "bucket", "has_more"])


def _share_earlier_bucket(members: pa.Table, pairs: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs whose ``sketches`` share a key lower than their bucket's key."""
    keys = members["key"].to_numpy()
    sketches = members["sketches"].combine_chunks()
    unique_keys, codes = np.unique(sketches.flatten().to_numpy(), return_inverse=True)
    sizes = sketches.value_lengths().to_numpy()
    entries = np.sort(np.repeat(np.arange(len(keys)), sizes) * len(unique_keys) + codes)
    offsets = lengths_to_offsets(sizes)
    shares_earlier = np.zeros(pairs.shape[1], bool)
    pending = np.arange(len(shares_earlier))
    for position in range(sizes.max()):
        left, right = pairs[:, pending]
        code = entries[offsets[left] + position] % len(unique_keys)
        probes = right * len(unique_keys) + code
        is_lower = unique_keys[code] < keys[left]
        shares_earlier[pending] = is_lower & (
            entries.take(entries.searchsorted(probes), mode="clip") == probes
        )
        pending = pending[
            is_lower & ~shares_earlier[pending] & (position + 1 < sizes[left])
        ]
    return shares_earlier


def _generate_candidate_pairs(method: OrderMinHash, batches: Batches) -> Batches:
    """Yield candidate pairs, skipping those known to appear in a bucket with a lower key."""
    for members in _rebatch_by_bucket(batches):
        pairs = _sweep_candidate_pairs(members, method)
        nodes = members["node"].to_numpy()[
            pairs[:, ~_share_earlier_bucket(members, pairs)]
        ]
        yield pa.record_batch([*nodes], ["left", "right"])


def _verify_candidate_pairs(method: OrderMinHash, batches: Batches) -> Batches:
    for pairs in rebatch_by_size(batches, "left_text"):
        is_match = verify_near_duplicates(
            pairs["left_text"], pairs["right_text"], method
        )
        yield from pairs.select(["left", "right"]).filter(is_match).to_batches()


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Rewrite edges so that each node points directly to the smallest node in its component."""
    nodes, edges = np.unique(edges, return_inverse=True)
    return pa.record_batch(
        {"left": nodes, "right": nodes[_find_component_roots(edges, len(nodes))]}
    )


def _compress_paths(batches: Batches) -> Batches:
    buffer, num_edges = [], 0
    for edges in batches:
        buffer.append([column.to_numpy() for column in edges.columns])
        num_edges += len(edges)
        if num_edges >= RECORDS_PER_SHARD:
            yield _to_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _find_connected_components(edges: DataFrame, max_edges: int) -> DataFrame:
    """Find the component of each node in ``edges``. Tasks compress paths first to save iterations."""
    star_edges = edges.repartition(max_edges // RECORDS_PER_SHARD + 1).mapInArrow(
        _compress_paths, _PAIRS
    )
    with materialized(star_edges, "links") as compressed_edges:
        return connected_components(compressed_edges)


def _join_pair_attributes(
    pairs: DataFrame, nodes: DataFrame, *columns: str
) -> DataFrame:
    for side in ("left", "right"):
        attributes = nodes.select("node", *columns).toDF(
            side, *(f"{side}_{name}" for name in columns)
        )
        pairs = join_skewed(pairs, attributes, [side])
    return pairs


def _links(pairs: DataFrame, nodes: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the node pairs that alignment verifies as near duplicates."""
    return _join_pair_attributes(pairs, nodes, "text").mapInArrow(
        partial(_verify_candidate_pairs, method), _PAIRS
    )


def _build_text_nodes(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Build one node per distinct text. The lowest ``rank`` (length, then hash) leads a bucket."""
    schema = f"{PROFILE_FIELDS}, digest binary"
    nodes = texts.mapInArrow(partial(_profile_batches, method), schema).dropDuplicates(
        ["digest"]
    )
    rank = F.shiftleft("n_words", 32) + F.shiftrightunsigned(F.xxhash64("digest"), 32)
    return nodes.withColumns({"node": F.monotonically_increasing_id(), "rank": rank})


def _find_shared_sketches(nodes: DataFrame) -> DataFrame:
    """Return the ``index`` and bucket leader of each sketch that a node shares with another."""
    entries = nodes.select(
        "node", "rank", F.posexplode("sketches").alias("index", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min_by("node", "rank").alias("leader"),
        F.min("rank").alias("leader_rank"),
    )
    return join_skewed(
        entries.drop("rank"), buckets.filter("size > 1"), ["bucket"]
    ).drop("bucket")


def _select_leader_pairs(
    shared: DataFrame, nodes: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Pair each node with its most frequent bucket leaders, keeping the pairs that may match.

    Each leader is also paired with the node found in most of the buckets it leads. Otherwise, a
    leader that no node selects could leave its group split.
    """
    leader_counts = (
        shared.filter("node != leader").groupBy("node", "leader", "leader_rank").count()
    )
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "leader_rank")
    )
    top_leaders = leader_counts.withColumn("place", row_number).filter(
        F.col("place") <= _FIRST_TRIES
    )
    closest_members = leader_counts.groupBy("leader").agg(
        F.max(F.struct("count", "node")).node.alias("node")
    )
    pairs = (
        top_leaders.select("node", "leader")
        .unionByName(closest_members)
        .distinct()
        .toDF("left", "right")
    )
    pairs_with_bags = _join_pair_attributes(pairs, nodes, "bag")
    return pairs_with_bags.mapInArrow(partial(_filter_candidate_pairs, method), _PAIRS)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _split_hot_buckets(
    steps: Steps, entries: DataFrame, members: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Add rare-shingle buckets and split hot buckets without losing any near-duplicate pair."""
    shingle_entries = steps.store(
        bucket_by_rare_shingles(members, method, shared_only=True), "rare-shingles"
    )
    hot_members = find_hot_bucket_members(shingle_entries, method.crowd)
    hot_members = hot_members.unionByName(members.select(hot_members.columns)).groupBy(
        "node"
    )
    hot_members = steps.store(
        hot_members.agg(F.expr("flatten(collect_list(buckets)) buckets")), "crowded"
    )
    families = steps.store(assign_bucket_families(hot_members), "families")
    family_members = join_skewed(
        hot_members.selectExpr("node", "explode(buckets) bucket"), families, ["bucket"]
    )
    family_members = (
        family_members.select("node", "family")
        .distinct()
        .join(members.drop("buckets"), "node")
    )
    # Word frequencies are counted per block, so a family's texts must be co-located.
    matchable = drop_unmatchable_texts(
        steps.store(family_members, "kin"), method
    ).repartitionByRange("family", "node")
    word_entries = steps.store(
        bucket_by_rare_words(steps.store(matchable, "linkable"), method), "rare-words"
    )
    non_hot_entries = join_skewed(
        entries.unionByName(shingle_entries), families, ["bucket"], "left_anti"
    )
    return non_hot_entries.unionByName(word_entries)


def _build_tiles(
    steps: Steps, nodes: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Build tiles that co-locate near duplicates from different components that share a sketch."""
    shared_sketches = F.transform("indexes", lambda index: F.col("sketches")[index])
    entries = nodes.select(
        "node", "component", F.explode(shared_sketches).alias("bucket")
    )
    hot_members = find_hot_bucket_members(entries, method.crowd)
    hot_members = steps.store(
        hot_members.join(texts.select("node", "n_words", "text"), "node"), "crowds"
    )
    if not hot_members.isEmpty():
        entries = _split_hot_buckets(steps, entries, hot_members, method)
    return in_tiles(entries, method.crowd)


def _sort_tile_members_by_length(
    tiles: DataFrame, nodes: DataFrame, *node_aggs: Column
) -> DataFrame:
    """Co-locate each tile's members, with their components and word bags, sorted shortest first.

    ``node_aggs`` are extra aggregate columns, computed over all tiles of a node.
    """
    memberships = F.collect_list(F.struct(*tiles.drop("node").columns)).alias("places")
    members = tiles.groupBy("node").agg(memberships, *node_aggs)
    members = members.join(nodes.select("node", "component", "rank", "bag"), "node")
    members = members.select("*", F.inline("places")).drop("places")
    return members.repartition("bucket").sortWithinPartitions("bucket", "rank")


def _find_unresolved_buckets(trials: DataFrame, components: DataFrame) -> DataFrame:
    """Return the buckets of trial pairs whose nodes are still in different components."""
    for side in ("left", "right"):
        labelled = _with_component(trials.withColumnRenamed(side, "node"), components)
        trials = labelled.drop("node").withColumnRenamed("component", side)
    return trials.filter("left != right").select("bucket")


def _merge_components(
    components: DataFrame, pairs: DataFrame, nodes: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Verify the materialized ``pairs`` and merge the components that the matches connect."""
    num_pairs = pairs.count()
    if not num_pairs:
        return components
    existing_edges = components.filter("node != component")
    return _find_connected_components(
        existing_edges.union(_links(pairs, nodes, method)),
        existing_edges.count() + num_pairs,
    )


def _compute_components(
    steps: Steps, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the ``component`` of each distinct ``digest``."""
    nodes = steps.store(_build_text_nodes(texts, method), "sketches")
    shared_sketches = steps.store(_find_shared_sketches(nodes), "shared-sketches")
    indexes = shared_sketches.groupBy("node").agg(
        F.collect_list("index").alias("indexes")
    )
    candidates = texts.dropDuplicates(["digest"]).join(
        nodes.join(indexes, "node"), "digest"
    )
    candidates = steps.store(candidates.drop("digest"), "texts")
    pairs = steps.store(
        _select_leader_pairs(shared_sketches, candidates, method), "pairs"
    )
    components = _find_connected_components(
        _links(pairs, candidates, method), pairs.count()
    )
    labelled = steps.store(
        _with_component(candidates.drop("text"), components), "labelled"
    )
    tiles = steps.store(_build_tiles(steps, labelled, candidates, method), "tiles")
    members = _sort_tile_members_by_length(tiles.drop("key"), labelled)
    trials = steps.store(
        members.mapInArrow(partial(_generate_trial_pairs, method), _TRIALS), "trials"
    )
    pairs = steps.store(trials.select("left", "right").distinct(), "pairs")
    components = _merge_components(components, pairs, candidates, method)
    unresolved = steps.store(
        _find_unresolved_buckets(trials.filter("has_more"), components), "unsettled"
    )
    if not unresolved.isEmpty():
        relabelled = _with_component(labelled.drop("component"), components)
        # A text's lowest keys are enough to detect most pairs that appear in several buckets.
        lowest_keys = F.slice(
            F.sort_array(F.collect_set("key")), 1, method.sketches
        ).alias("sketches")
        members = _sort_tile_members_by_length(
            semi_join(tiles, unresolved, ["bucket"]), relabelled, lowest_keys
        )
        pairs = members.mapInArrow(
            partial(_generate_candidate_pairs, method), _PAIRS
        ).distinct()
        components = _merge_components(
            components, steps.store(pairs, "pairs"), candidates, method
        )
    return _with_component(nodes.select("node", "digest"), components).drop("node")


def _with_dedup_keys(docs: DataFrame) -> DataFrame:
    """Add the text's ``digest`` and a non-null ``key`` that only duplicate rows share."""
    id_bytes = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    return docs.withColumn("digest", text_digest()).withColumn(
        "key", F.concat("digest", id_bytes)
    )


def _classes(keyed_docs: DataFrame, method: OrderMinHash) -> DataFrame:
    with Steps() as steps:
        components = _compute_components(
            steps, keyed_docs.select("digest", "text"), method
        )
        row_counts = keyed_docs.groupBy("key", "digest", "doc_id").count()
        members = steps.store(
            join_skewed(row_counts, components, ["digest"]), "members"
        )
        representative = F.min(
            F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "key")
        ).alias("first")
        classes = members.groupBy("component").agg(
            representative, F.sum("count").alias("class_size")
        )
        labels = join_skewed(members, classes, ["component"]).selectExpr(
            "key",
            "first.doc_id AS class_id",
            "class_size",
            "key = first.key AS is_representative",
        )
        return stored(labels, "classes")


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Group documents into classes of exact and near duplicates.

    Texts are split into words on ASCII whitespace, with only A to Z lowercased. Adds:

    - ``class_id``: the smallest ``doc_id`` in the class, or null if all of its ids are null;
    - ``class_size``: the number of rows in the class;
    - ``is_representative``: true for one document per class, which has that smallest id.

    Null text is treated as empty, and texts with no words are duplicates of each other. Rows with
    the same id and text get the same results. Texts are sketched and aligned in full, regardless of
    length. Empty input returns an empty result.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_docs = _with_dedup_keys(passthrough.frame)
    labelled = join_skewed(keyed_docs, _classes(keyed_docs, method), ["key"])
    return passthrough.restore(labelled, "class_id", "class_size", "is_representative")


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one representative row per class; see :func:`near_duplicate_classes`."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_docs = _with_dedup_keys(passthrough.frame)
    representatives = _classes(keyed_docs, method).filter("is_representative")
    return passthrough.restore(
        keyed_docs.dropDuplicates(["key"]).join(representatives, "key", "left_semi")
    )
