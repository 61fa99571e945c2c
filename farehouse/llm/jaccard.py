"""Exact Jaccard similarity join on word shingles, using parity sketches.

A parity sketch XORs each shingle's hash into one of its cells. Shared shingles cancel out, so the
Hamming distance between two sketches is at most the size of the sets' symmetric difference.

1. Deduplicate documents with identical shingle sets, keeping the lowest id.
2. Sketch each set once per size band in which it could have a match, using 64-bit cells and more
   cells than two matching sets can differ in. By the pigeonhole principle, matching sets agree in
   many cells, including one of the rarest few of each set. Only those are used as join keys.
3. Compare candidates in tiles of bounded size, first by sketches with one-bit cells, then exactly.
   Pairs that are already connected are skipped, and each tile emits only a spanning forest, so
   even a very large cluster of near duplicates takes linear time.
4. If link counts are also needed, use tiles that cover all candidate pairs and emit only counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import RaggedArray, mix64, lengths_to_offsets, concat_ranges
from farehouse.llm.frames import (
    MaterializeFn,
    connected_components,
    select_non_null_texts,
    join_by_id,
    deduplicate_by_id,
    semi_join_ids,
    anti_join_ids,
    workspace,
)
from farehouse.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    find_duplicate_key_entries,
)
from farehouse.llm.words import (
    build_shingle_sets,
    rebatch_by_bytes,
    hash_whitespace_tokens,
)
from farehouse.operators.aggregate import summarize
from farehouse.sources.scratch import materialize

# One sketch cell. ``needed`` is the minimum number of cells a match must share with the sketch.
_CELL_DTYPE = np.dtype(
    [("key", "i8"), ("doc_id", "i8"), ("needed", "i4"), ("band", "i1")]
)

# Each set counts as at least this many shingles, which also limits the number of sets per tile.
_MIN_WEIGHT = 512

_COMPONENT_EXPRS = "doc_id", "n_shingles", "nvl(root, node) AS component_id"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``words``) and minimum Jaccard similarity (``percent``) for a match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and percent lies in 1 to 100."
            )

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the set of hashed shingles for each text."""
        return build_shingle_sets(hash_whitespace_tokens(texts), self.words)

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def max_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the size of the largest set that can match a set of this size."""
        return 100 * size // self.percent


def jaccard_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    shingles_per_tile: int = 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in the component.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
    length forms a single shingle. A null or blank text has no shingles and is its own component.
    Shingles are compared by 64-bit hash. For duplicate ids, the text that sorts last is used. Rows
    with a null id never match and have a null component. Other columns are ignored, and empty
    input gives an empty result.

    Args:
        shingles_per_tile: Approximate number of shingles compared in one unit of work. Does not
            affect the result.
    """
    with workspace() as checkpoint:
        nodes, candidates, sets = _find_candidates(docs, config, checkpoint)
        roots = _find_components(
            candidates, sets, config, shingles_per_tile, checkpoint
        )
        return materialize(
            nodes.join(roots, "node", "left").selectExpr(*_COMPONENT_EXPRS)
        )


def jaccard_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    shingles_per_tile: int = 2**20,
) -> DataFrame:
    """Return ``jaccard_components`` plus ``n_links``, each document's number of direct matches.

    Exact duplicates are counted individually. Rows with no words or a null id have no links. The
    count distinguishes the core of a cluster from texts that are only transitively connected to it.
    Exact duplicates add no cost, but a cluster of near duplicates takes quadratic time,
    distributed over many tasks.
    """
    with workspace() as checkpoint:
        nodes, candidates, sets = _find_candidates(docs, config, checkpoint)
        roots = _find_components(
            candidates, sets, config, shingles_per_tile, checkpoint
        )
        copy_counts = checkpoint(
            summarize(nodes.where("node IS NOT NULL"), ["node"], copies="count(*)")
        )
        members = candidates.join(copy_counts.toDF("doc_id", "copies"), "doc_id")
        neighbour_counts = _count_neighbours(
            members, sets, config, shingles_per_tile, checkpoint
        )
        partial_counts = neighbour_counts.union(
            copy_counts.selectExpr("node", "copies - 1")
        )
        link_counts = checkpoint(
            summarize(partial_counts, ["node"], n_links="sum(partners)")
        )
        joined = nodes.join(
            checkpoint(link_counts.join(roots, "node", "left")), "node", "left"
        )
        return materialize(
            joined.selectExpr(*_COMPONENT_EXPRS, "nvl(n_links, 0) AS n_links")
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document per component, preserving all columns and rows with a null id."""
    docs = deduplicate_by_id(docs)
    duplicates = jaccard_components(docs, config).where("doc_id != component_id")
    return anti_join_ids(docs, duplicates)


def parity_sketches(sets: RaggedArray, bits: int) -> np.ndarray:
    """Build a sketch per set, flipping one bit per shingle. ``bits`` must be a multiple of 64."""
    sketches = np.zeros(len(sets) * bits // 64, np.uint64)
    bit = (sets.values % np.uint64(bits)).astype(np.int64) + bits * sets.owners
    np.bitwise_xor.at(sketches, bit >> 6, np.uint64(1) << (bit & 63).astype(np.uint64))
    return sketches.reshape(len(sets), -1)


def _find_candidates(
    docs: DataFrame, config: SimilarityConfig, checkpoint: MaterializeFn
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document-to-node mapping, the candidate groups and the candidates' shingle sets.

    A document's ``node`` is the lowest id among the documents with the same shingle set.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    fingerprints = checkpoint(_fingerprint_sets(docs, config))
    duplicates = checkpoint(_find_exact_duplicates(fingerprints, checkpoint))
    unique_docs = anti_join_ids(select_non_null_texts(docs), duplicates)
    total_shingles = fingerprints.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = checkpoint(
        _build_candidate_groups(unique_docs, config, total_shingles, checkpoint)
    )
    sets = checkpoint(
        _build_shingle_sets(
            semi_join_ids(select_non_null_texts(docs), candidates), config
        )
    )
    nodes = fingerprints.join(duplicates, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "nvl(original, doc_id) AS node"
    )
    return nodes, candidates, sets


def _fingerprint_sets(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's size and 128-bit fingerprint, split into two 64-bit columns."""

    def compute_fingerprints(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches):
            sets = config.sets(batch["text"])
            prefix_sums = (
                lengths_to_offsets(v.view(np.int64))
                for v in (sets.values, mix64(sets.values))
            )
            yield batch["doc_id"], sets.lengths, *(
                np.diff(s[sets.offsets]) for s in prefix_sums
            )

    return map_batches(
        docs, compute_fingerprints, "doc_id long, n_shingles long, high long, low long"
    )


def _find_exact_duplicates(
    fingerprints: DataFrame, checkpoint: MaterializeFn
) -> DataFrame:
    """Map each duplicate document to its ``original``, the lowest id with the same shingle set."""
    non_empty = fingerprints.where("n_shingles > 0 AND doc_id IS NOT NULL")
    groups = summarize(
        non_empty, ["high", "low"], original="min(doc_id)", copies="count(*)"
    )
    duplicates = non_empty.join(checkpoint(groups.where("copies > 1")), ["high", "low"])
    return duplicates.where("doc_id != original").select("doc_id", "original")


def _sketch_cells(
    doc_ids: np.ndarray, sets: RaggedArray, config: SimilarityConfig
) -> np.ndarray:
    """Compute the cells of all sketches.

    Two sets are compared in band ``b`` if the larger has at most 2**b shingles.
    """
    non_empty = np.flatnonzero(sets.lengths)
    sizes = sets.lengths[non_empty]
    min_band, max_band = (
        np.frexp(n - 1)[1] for n in (sizes, config.max_partner(sizes))
    )
    set_idx = np.repeat(non_empty, max_band - min_band + 1)
    band = concat_ranges(min_band, max_band - min_band + 1)
    size = sets.lengths[set_idx]
    band_limit = 1 << band
    # Use 25% more cells than the pigeonhole bound requires, so a set can skip its most common ones.
    num_cells = config.max_difference(band_limit, band_limit) * 5 // 4 + 2
    min_shared = num_cells - config.max_difference(
        size, np.minimum(band_limit, config.max_partner(size))
    )

    hashes = sets.values[concat_ranges(sets.offsets[set_idx], size)]
    sketch_offsets = lengths_to_offsets(num_cells)
    cell_idx = (hashes >> np.uint64(33)).view(np.int64) * np.repeat(
        num_cells, size
    ) >> 31
    counts = np.bincount(
        cell_idx + np.repeat(sketch_offsets[:-1], size), minlength=sketch_offsets[-1]
    )
    # Sorted hashes fill the cells in order, so each cell is the XOR of two prefix XORs.
    prefix_xor = np.bitwise_xor.accumulate(np.insert(hashes, 0, 0))[
        lengths_to_offsets(counts)
    ]
    entries = np.empty(sketch_offsets[-1], _CELL_DTYPE)
    cell_ids = concat_ranges(0, num_cells) << 8 | np.repeat(band, num_cells)
    entries["key"] = mix64(prefix_xor[1:] ^ prefix_xor[:-1] ^ mix64(cell_ids)).view(
        np.int64
    )
    for name, values in (
        ("doc_id", doc_ids[set_idx]),
        ("needed", min_shared),
        ("band", band),
    ):
        entries[name] = np.repeat(values, num_cells)
    return entries


def _build_candidate_groups(
    docs: DataFrame,
    config: SimilarityConfig,
    total_shingles: int,
    checkpoint: MaterializeFn,
) -> DataFrame:
    """Return (``hub``, ``doc_id``) rows such that any two matching documents share a hub.

    The hub is a blocking key: the lowest id among the documents that share a cell. Near duplicates
    share hundreds of cells but only a few hubs.
    """

    def sketch_cells(batches: Batches) -> Iterator[np.ndarray]:
        for batch in rebatch_by_bytes(batches):
            sets = config.sets(batch["text"])
            yield _sketch_cells(batch["doc_id"].to_numpy(), sets, config)

    def filter_by_shared_cells(cells: DataFrame, cell_expr: str) -> DataFrame:
        grouped = summarize(
            cells, ["doc_id", "band", "needed"], shared=f"collect_list({cell_expr})"
        )
        return grouped.where("size(shared) >= needed")

    estimated_cells = 3 * config.max_difference(total_shingles, total_shingles)
    sketches = checkpoint(
        filter_by_shared_cells(
            find_duplicate_key_entries(
                docs, sketch_cells, _CELL_DTYPE, estimated_cells
            ),
            "key",
        )
    )
    cells = sketches.selectExpr("doc_id", "band", "needed", "explode(shared) AS key")
    key_counts = summarize(cells, ["key"], holders="count(*)", hub="min(doc_id)").where(
        "holders > 1"
    )
    candidates = filter_by_shared_cells(
        cells.join(checkpoint(key_counts), "key"), "struct(holders, key, hub)"
    )
    rarest_cells = "slice(sort_array(shared), 1, size(shared) - needed + 1)"
    return candidates.selectExpr(
        f"explode(array_distinct({rarest_cells}.hub)) AS hub", "doc_id"
    ).distinct()


def _build_shingle_sets(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def serialize_sets(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches):
            sets = config.sets(batch["text"])
            yield batch["doc_id"], np.maximum(
                sets.lengths, _MIN_WEIGHT
            ), sets.to_bytes()

    return map_batches(
        docs, serialize_sets, "doc_id long, weight long, shingles binary"
    )


def _find_components(
    candidates: DataFrame,
    sets: DataFrame,
    config: SimilarityConfig,
    shingles_per_tile: int,
    checkpoint: MaterializeFn,
) -> DataFrame:
    """Return the connected components of all matches within hubs, as ``node`` and ``root``."""

    def find_edges(tiled: DataFrame) -> DataFrame:
        def find_tile_edges(
            _: tuple, members: Iterator[tuple]
        ) -> Iterator[tuple[int, int]]:
            labels, blobs = zip(*sorted(members))
            return _spanning_links(
                np.array(labels), RaggedArray.from_bytes(blobs, "u8"), config
            )

        tile_sets = join_by_id(sets, tiled).select("hub", "tile", "label", "shingles")
        return map_groups(
            tile_sets, ["hub", "tile"], find_tile_edges, "node long, root long"
        )

    num_tiles_expr = f"ceil(sum(weight) / {shingles_per_tile:d})"
    members = candidates.join(sets.select("doc_id", "weight"), "doc_id")
    hubs = summarize(members, ["hub"], tiles=num_tiles_expr, size="count(*)").where(
        "size > 1"
    )
    members = checkpoint(members.join(checkpoint(hubs), "hub"))
    # Assign each member of a large hub to two tiles so that components merge across tiles.
    tile_ids_expr = ", ".join(
        f"pmod(xxhash64(hub, doc_id, {salt}), 2 * tiles - 1)" for salt in (0, 1)
    )
    tile_expr = f"explode(array_distinct(array({tile_ids_expr}))) AS tile"
    roots = connected_components(
        find_edges(members.selectExpr("hub", "doc_id", "doc_id AS label", tile_expr)),
        checkpoint,
    )

    split_members = members.where("tiles > 1").join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    labelled = checkpoint(
        split_members.selectExpr(
            "hub", "doc_id", "weight", "nvl(root, doc_id) AS label"
        )
    )
    if labelled.isEmpty():
        return roots
    extra_edges = find_edges(
        checkpoint(_build_unresolved_tiles(labelled, shingles_per_tile, checkpoint))
    )
    return connected_components(roots.union(extra_edges), checkpoint)


def _build_unresolved_tiles(
    members: DataFrame, shingles_per_tile: int, checkpoint: MaterializeFn
) -> DataFrame:
    """Build tiles that pair each member outside a hub's largest component with all other members.

    A hub's members are hashed into buckets, with those outside the largest component in the
    lowest-numbered ones. Each tile is a pair of buckets.
    """
    component_weights = summarize(members, ["hub", "label"], weight="sum(weight)")
    hub_stats = summarize(
        component_weights,
        ["hub"],
        main="max_by(label, struct(weight, label))",
        stray_stacks=f"ceil((sum(weight) - max(weight)) / {shingles_per_tile:d})",
        main_stacks=f"ceil(max(weight) / {shingles_per_tile:d})",
    )
    bucketed = members.join(
        checkpoint(hub_stats.where("stray_stacks > 0")), "hub"
    ).selectExpr(
        "hub",
        "doc_id",
        "label",
        """if(label = main, stray_stacks + pmod(xxhash64(doc_id), main_stacks),
              pmod(xxhash64(doc_id), stray_stacks)) AS own""",
        "explode(sequence(0, stray_stacks + if(label = main, 0, main_stacks) - 1)) AS other",
    )
    tile_expr = "shiftleft(least(own, other), 32) + greatest(own, other) AS tile"
    return bucketed.selectExpr("hub", "doc_id", "label", tile_expr)


def _spanning_links(
    labels: np.ndarray, sets: RaggedArray, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Return edges from each label to the smallest label reachable through matching sets."""
    roots = labels.copy()
    for i, j in _find_cross_links(roots, sets, config):
        low, high = sorted((roots[i], roots[j]))
        roots[roots == high] = low
    is_relabelled = labels != roots
    return iter(set(zip(labels[is_relabelled].tolist(), roots[is_relabelled].tolist())))


def _count_neighbours(
    members: DataFrame,
    sets: DataFrame,
    config: SimilarityConfig,
    shingles_per_tile: int,
    checkpoint: MaterializeFn,
) -> DataFrame:
    """Return partial ``partners`` counts per ``node`` that sum to the ``copies`` of its matches.

    A hub's members are hashed into buckets, and each tile pairs a bucket with another or itself.
    To avoid double counting, a pair of sets is counted only in the lowest hub they share.
    """

    def count_tile_matches(
        key: tuple, rows: Iterator[tuple]
    ) -> Iterator[tuple[int, int]]:
        _, low, high = key
        doc_ids, buckets, copy_counts, earlier_hubs, blobs = zip(*rows)
        buckets = np.array(buckets)
        counts = [0] * len(doc_ids)
        earlier_hub_sets = [set(hubs) for hubs in earlier_hubs]
        group_ids = np.arange(len(buckets)) if low == high else buckets
        for i, j in _find_cross_links(
            group_ids, RaggedArray.from_bytes(blobs, "u8"), config
        ):
            if earlier_hub_sets[i].isdisjoint(earlier_hub_sets[j]):
                counts[i] += copy_counts[j]
                counts[j] += copy_counts[i]
        return ((doc_id, count) for doc_id, count in zip(doc_ids, counts) if count)

    hubs_by_doc = summarize(members, ["doc_id"], hubs="collect_list(hub)")
    members = checkpoint(
        members.join(hubs_by_doc, "doc_id").join(sets.drop("shingles"), "doc_id")
    )
    num_buckets_expr = f"ceil(sum(weight) / {shingles_per_tile:d})"
    hubs = summarize(members, ["hub"], stacks=num_buckets_expr, size="count(*)").where(
        "size > 1"
    )
    tiled = members.join(checkpoint(hubs), "hub").selectExpr(
        "hub",
        "doc_id",
        "copies",
        "filter(hubs, one -> one < hub) AS earlier_hubs",
        "pmod(xxhash64(doc_id), stacks) AS own",
        "explode(sequence(0, stacks - 1)) AS other",
    )
    tile_exprs = "hub", "least(own, other) AS low", "greatest(own, other) AS high"
    tile_sets = join_by_id(sets, checkpoint(tiled)).selectExpr(
        *tile_exprs, "doc_id", "own", "copies", "earlier_hubs", "shingles"
    )
    return map_groups(
        tile_sets,
        ["hub", "low", "high"],
        count_tile_matches,
        "node long, partners long",
    )


def _find_cross_links(
    group_ids: np.ndarray, sets: RaggedArray, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of matching sets that belong to different groups.

    Callers can merge ``group_ids`` in place while iterating to skip comparisons within a group.
    """
    sizes = sets.lengths
    sketches = parity_sketches(sets, 64 * (int(sizes.max()) // 16 + 1))
    for i in range(len(sets) - 1):
        candidates = i + 1 + np.flatnonzero(group_ids[i + 1 :] != group_ids[i])
        max_diffs = config.max_difference(sizes[i], sizes[candidates])
        within_bound = (
            np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
            <= max_diffs
        )
        for j, max_diff in zip(candidates[within_bound], max_diffs[within_bound]):
            is_cross_group = group_ids[i] != group_ids[j]
            if is_cross_group and len(np.setxor1d(sets[i], sets[j], True)) <= max_diff:
                yield i, j
