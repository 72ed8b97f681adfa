"""Exact Jaccard similarity self-join of texts on their word shingles.

Candidates come from adaptive multi-match prefix filtering (see `prefixes`). Pairs of texts are
never materialized as rows:

1. Each text is assigned a leader: the text with the highest `commonness` that shares a prefix
   shingle with it. Texts with the same leader form a cluster, so a group of near-duplicates takes
   one entry per posting list.
2. Each text is paired with the candidate clusters in which it has enough prefix matches.
3. The candidates for each cluster pair are split into tiles of bounded size. Each tile counts
   prefix matches per pair, verifies pairs with enough, and returns link counts and a spanning forest.

Jaccard distance satisfies the triangle inequality, so members within half the distance threshold of
their leader (the cluster's core) are all linked to each other. In large groups these links are
counted without pairwise comparison. Nothing is capped or sampled. Shingles are compared by 64-bit
hash; for two texts of 10,000 words, the collision probability is below 1e-10.

Edge cases: a null, empty or blank text has no shingles and no links, even to its exact duplicates.
Null ids are ignored when finding a component's minimum id. Rows with duplicate ids are linked by
text only. Empty input yields an empty result. Other columns may have any name.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from pricetrail.functions.columns import Names
from pricetrail.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from pricetrail.llm.prefixes import MAX_MATCHES, SimilaritySettings, build_ranked_sets
from pricetrail.llm.text import null_to_empty, row_without_text, row_tiebreaker
from pricetrail.operators.components import find_component_roots
from pricetrail.operators.joins import join_lookup
from pricetrail.operators.partitioning import crowded_keys, partition_by
from pricetrail.operators.picks import first_per_key
from pricetrail.sources.scratch import materialize

_TRAITS = ["set_id", "size", "copies", "matches", "probe_length", "index_length"]
_PAIR = ["probe_cluster", "index_cluster"]
_TILE = [*_PAIR, "probe_part", "index_part"]


@dataclass(frozen=True)
class PartitionSizing:
    """Size limits for splitting work into tasks. These do not affect the results."""

    block_bytes: int = 8 << 20
    tile_sets: int = 1_000
    tile_shingles: int = 500_000
    crowd: int = 250


def cluster_documents(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    sizing: PartitionSizing = PartitionSizing(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    `component_id` is the minimum `doc_id` in the row's connected component, including its own.
    `n_links` is the number of other rows it is linked to.
    """
    text_components = _cluster_texts(docs, similarity, sizing, count_links=True)
    doc_digests = materialize(docs.select("doc_id", _text_digest()))
    return _look_up(doc_digests, text_components, "digest").select(
        "doc_id",
        col("size").alias("n_shingles"),
        expr("if(size > 0, smallest.first_id, doc_id)").alias("component_id"),
        expr("if(size > 0, copies - 1 + links, 0)").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    sizing: PartitionSizing = PartitionSizing(),
) -> DataFrame:
    """Keep one row with the minimum `doc_id` from each connected component, unchanged.

    Rows without words are deduplicated only when both id and text match.
    """
    text_components = _cluster_texts(docs, similarity, sizing, count_links=False)
    doc_digests = materialize(docs.select("doc_id", _text_digest()))
    should_keep = expr(
        "size = 0 OR doc_id <=> smallest.first_id AND set_id = smallest.set_id"
    )
    duplicates = _look_up(doc_digests, text_components, "digest").filter(~should_keep)
    duplicate_keys = materialize(
        duplicates.select(_dedup_key(col("digest"))).distinct()
    )
    tiebreaker = row_tiebreaker(row_without_text()).alias("tie")
    row = struct("*").alias("row")
    deduped = first_per_key(
        docs.select(_dedup_key(_text_digest()), tiebreaker, row), "identity", ["tie"]
    )
    return deduped.join(duplicate_keys, "identity", "left_anti").select("row.*")


def _dedup_key(digest: Column) -> Column:
    """Combine text digest and id into a non-null key, so the dedup and anti join share a shuffle."""
    doc_id = null_to_empty(col("doc_id").cast("string"))
    return concat(digest, doc_id.cast("binary")).alias("identity")


def _text_digest() -> Column:
    return unhex(sha2(null_to_empty("text"), 256)).alias("digest")


def _look_up(
    rows: DataFrame, lookup: DataFrame, key: Names, how: str = "inner"
) -> DataFrame:
    return join_lookup(rows, lookup, key, crowded_keys(rows, key), how)


def _cluster_texts(
    docs: DataFrame,
    similarity: SimilaritySettings,
    sizing: PartitionSizing,
    count_links: bool,
) -> DataFrame:
    """Return `size`, `copies`, `links` to other texts and the component's `smallest` per `digest`.

    If `count_links` is False, `links` is omitted and a core includes every member linked to its
    leader.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    text = null_to_empty("text").alias("text")
    rows = docs.select(doc_id, _text_digest(), text)
    sets = materialize(build_ranked_sets(rows, similarity, sizing.block_bytes))
    candidate_sets = sets.filter("peers > 0")
    core_radius = (100 - similarity.percent) / (2 if count_links else 1)
    members = materialize(_assign_clusters(candidate_sets, core_radius, sizing))
    cluster_pairs = materialize(_candidate_cluster_pairs(members))
    edges = _join_tiles(cluster_pairs, candidate_sets, similarity, sizing).unionByName(
        _join_cores(members)
    )
    edges = materialize(edges)

    roots = find_component_roots(edges.select("set_id", "partner")).toDF(
        "set_id", "root"
    )
    link_counts = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
    sets_with_roots = materialize(
        sets.select("digest", "set_id", "size", "copies", "first_id")
        .join(roots, "set_id", "left")
        .join(link_counts, "set_id", "left")
        .withColumns({"root": coalesce("root", "set_id"), "links": zeroifnull("links")})
    )
    sort_key = struct(isnull("first_id"), "first_id", "digest", "set_id")
    min_ids = sets_with_roots.groupBy("root").agg(
        F.min(sort_key).dropFields("digest").alias("smallest")
    )
    return _look_up(sets_with_roots, min_ids, "root").drop(
        *([] if count_links else ["links"])
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    """Explode each set into one row per prefix `shingle`, with two nullable match thresholds.

    `asks`: the number of matches the set requires when probing with this shingle.
    `serves`: the minimum `asks` for which this shingle falls within the set's index prefix.
    """
    position = col("position")
    min_matches = greatest(position - col("index_length") + 2, lit(1))
    return (
        sets.select("*", posexplode("prefix").alias("position", "shingle"))
        .withColumn("asks", when(position < col("probe_length"), col("matches")))
        .withColumn("serves", when(min_matches <= MAX_MATCHES, min_matches))
        .filter("asks IS NOT NULL OR serves IS NOT NULL")
    )


def _assign_clusters(
    candidate_sets: DataFrame, core_radius: float, sizing: PartitionSizing
) -> DataFrame:
    """Return each set's prefix, `leader` and `in_core` flag, and a `cluster` id from the last two."""
    postings = _build_postings(candidate_sets)
    shingle_leaders = postings.groupBy("shingle").agg(
        F.max(struct("commonness", "set_id")).alias("best")
    )
    leader_candidates = _look_up(
        postings.select("shingle", "set_id"), shingle_leaders, "shingle"
    )
    leaders = materialize(
        leader_candidates.groupBy("set_id").agg(F.max("best")["set_id"].alias("leader"))
    )

    dense_sets = candidate_sets.filter(col("peers") > sizing.crowd)
    dense_sets = dense_sets.select(
        "set_id", "size", concat("prefix", "rest").alias("shingles")
    )
    sets_with_leaders = join_lookup(
        dense_sets.join(leaders, "set_id"),
        dense_sets.toDF("leader", "leader_size", "leader_shingles"),
        "leader",
        crowded_keys(leaders, "leader"),
    )
    overlap = size(array_intersect("shingles", "leader_shingles"))
    in_core = (200 - core_radius) * overlap >= (100 - core_radius) * (
        col("size") + col("leader_size")
    )
    core_flags = sets_with_leaders.select("set_id", in_core.alias("in_core"))

    min_load = lit(sizing.tile_shingles // sizing.tile_sets)
    max_load = lit(sizing.tile_shingles)
    return (
        candidate_sets.select(*_TRAITS, "prefix")
        .join(leaders, "set_id")
        .join(core_flags, "set_id", "left")
        .fillna({"in_core": False})
        .withColumn("cluster", 2 * col("leader") + col("in_core").cast("long"))
        .withColumn("load", least(greatest("size", min_load), max_load))
    )


def _candidate_cluster_pairs(members: DataFrame) -> DataFrame:
    """Return each set's candidate cluster pairs; `probes` marks the probe (vs. index) side."""
    postings = _build_postings(members)
    posting_lists = postings.groupBy("shingle", col("cluster").alias("other")).agg(
        F.min("serves").alias("least_served"),
        F.min("asks").alias("least_asked"),
        F.max("asks").alias("most_asked"),
    )
    is_probe_hit = col("least_served") <= col("asks")
    is_index_hit = col("serves") <= col("most_asked")
    # Materialize the posting lists so that AQE can split join partitions skewed by frequent shingles.
    cluster_matches = (
        postings.join(materialize(posting_lists), "shingle")
        .filter("NOT (in_core AND cluster = other)")
        .groupBy("set_id", "load", "cluster", "other")
        .agg(
            (count_if(is_probe_hit) >= F.max("asks")).alias("may_find"),
            (count_if(is_index_hit) >= F.min("least_asked")).alias("may_be_found"),
        )
    )
    unpivot_expr = (
        "stack(2, may_find, true, cluster, other, may_be_found, false, other, cluster)"
        " AS (possible, probes, probe_cluster, index_cluster)"
    )
    return (
        cluster_matches.selectExpr("set_id", "load", unpivot_expr)
        .filter("possible")
        .drop("possible")
    )


def _join_tiles(
    cluster_pairs: DataFrame,
    candidate_sets: DataFrame,
    similarity: SimilaritySettings,
    sizing: PartitionSizing,
) -> DataFrame:
    """Join sets by tile, returning `set_id`, a `partner` in its component and partial `links`."""
    is_probe = col("probes")
    loads = (F.sum(when(side, col("load"))) for side in (is_probe, ~is_probe))
    probe_parts, index_parts = (ceil(load / sizing.tile_shingles) for load in loads)
    part_counts = cluster_pairs.groupBy(*_PAIR).agg(
        probe_parts.alias("probe_parts"),
        index_parts.alias("index_parts"),
        (F.min("set_id") < F.max("set_id")).alias("has_two"),
    )
    own_part = pmod(xxhash64("set_id"), expr("if(probes, probe_parts, index_parts)"))
    other_parts = sequence(lit(0), expr("if(probes, index_parts, probe_parts) - 1"))
    tile_assignments = (
        _look_up(
            cluster_pairs,
            part_counts.filter("has_two AND probe_parts > 0 AND index_parts > 0"),
            _PAIR,
        )
        .withColumn("own", own_part)
        .withColumn("other", explode(other_parts))
        .withColumn("probe_part", expr("if(probes, own, other)"))
        .withColumn("index_part", expr("if(probes, other, own)"))
        .repartition("set_id")
        .groupBy("set_id", *_TILE)
        .agg(bool_or(is_probe).alias("probes"), bool_or(~is_probe).alias("indexed"))
    )
    sets = candidate_sets.select(*_TRAITS, concat("prefix", "rest").alias("shingles"))
    tiles = partition_by(tile_assignments.join(sets, "set_id"), _TILE).groupBy(*_TILE)
    return tiles.applyInArrow(
        lambda tile: _join_tile(tile, similarity.percent),
        "set_id long, partner long, links long",
    )


def _join_cores(members: DataFrame) -> DataFrame:
    """Return the links within each core, using the same schema as `_join_tiles`."""
    cores = members.filter("in_core").select("set_id", "leader", "copies")
    totals = cores.groupBy("leader").agg(F.sum("copies").alias("core_copies"))
    cores_with_totals = _look_up(cores, totals, "leader")
    return cores_with_totals.selectExpr(
        "set_id", "leader AS partner", "core_copies - copies AS links"
    )


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Compute link counts and component roots for one tile.

    Each probe is compared only with indexed sets that precede it in (size, set_id) order, so each
    pair is evaluated in only one tile.
    """
    tile = tile.sort_by([("size", "ascending"), ("set_id", "ascending")])
    ids, sizes, copies, required_matches, probe_lengths, index_lengths = (
        tile[name].to_numpy() for name in _TRAITS
    )
    shingles, lengths = flatten_lists(tile["shingles"])
    _, codes, shingle_counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    set_indices = lengths_to_parent_indices(lengths)
    offsets = lengths_to_offsets(lengths)
    bitsets = _build_bitsets(set_indices, codes, shingle_counts > 1)

    min_matches = (
        np.arange(len(codes)) - offsets[set_indices] - index_lengths[set_indices] + 2
    )
    postings = np.flatnonzero(
        tile["indexed"].to_numpy()[set_indices] & (min_matches <= MAX_MATCHES)
    )
    postings = postings[np.argsort(codes[postings])]
    posting_sets = set_indices[postings]
    posting_min_matches = min_matches[postings]
    list_lengths = np.bincount(codes[postings], minlength=len(shingle_counts))
    list_offsets = lengths_to_offsets(list_lengths)

    link_counts = np.zeros(len(ids), dtype=np.int64)
    roots = ids.copy()
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        prefix = codes[offsets[probe] : offsets[probe] + probe_lengths[probe]]
        entries = concat_ranges(list_offsets[prefix], list_lengths[prefix])
        hits = posting_sets[entries][
            posting_min_matches[entries] <= required_matches[probe]
        ]
        candidates = np.flatnonzero(
            np.bincount(hits)[:probe] >= required_matches[probe]
        )
        nonzero_words = np.flatnonzero(bitsets[probe])
        common_bits = (
            bitsets[candidates[:, None], nonzero_words] & bitsets[probe, nonzero_words]
        )
        overlaps = np.bitwise_count(common_bits).sum(axis=1, dtype=np.int64)
        union_sizes = sizes[probe] + sizes[candidates] - overlaps
        if len(neighbors := candidates[100 * overlaps >= percent * union_sizes]):
            link_counts[probe] += copies[neighbors].sum()
            link_counts[neighbors] += copies[probe]
            roots_to_merge = np.unique(np.append(roots[neighbors], roots[probe]))
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table({"set_id": ids, "partner": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _build_bitsets(
    set_indices: np.ndarray, codes: np.ndarray, is_shared: np.ndarray
) -> np.ndarray:
    """Build one bitset per set, covering the shingles shared by at least two sets in the tile."""
    shared_mask = is_shared[codes]
    bit_indices = (np.cumsum(is_shared) - 1)[codes[shared_mask]].astype(np.uint64)
    bitsets = np.zeros(
        (set_indices[-1] + 1, is_shared.sum() // 64 + 1), dtype=np.uint64
    )
    np.add.at(
        bitsets,
        (set_indices[shared_mask], bit_indices // 64),
        np.uint64(1) << bit_indices % 64,
    )
    return bitsets
