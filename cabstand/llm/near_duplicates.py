"""Near-duplicate clustering using ProbMinHash, LSH banding and exact verification.

1. Every text is sketched map-side, and exact duplicates are collapsed into one *node*.
2. Nodes that match on all eight registers of a band share a *bucket*.
3. Each bucket's nodes are verified against the one with the lowest node id. This resolves most
   buckets, even very large ones, with one comparison per member.
4. If a bucket still spans several clusters, nodes outside its largest cluster are compared with the
   rest by sketch, and each is verified against its best candidate.
5. Remaining nodes are verified against every other cluster in which they have a candidate, stopping
   at the first match. This ensures that no edge that would merge clusters is skipped.

Comparisons run in tiles of bounded size, which emit only selected edges rather than all pairs. Each
edge is verified using the exact similarity of the two full texts. With 40 bands, a pair shares a
bucket with probability 0.9994 at similarity 0.8, and 0.999997 at similarity 0.85.
"""

from collections.abc import Iterator
from itertools import chain, pairwise
from math import inf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import find_run_offsets
from cabstand.llm.components import connected_components
from cabstand.llm.hot_keys import lookup_join, with_group_totals
from cabstand.llm.probminhash import (
    find_first_similar,
    compute_sketches,
    compute_weighted_shingles,
)
from cabstand.llm.runtime import (
    BLOCK_ROWS,
    Batches,
    iter_blocks,
    map_batches,
    map_blocks,
    checkpoint_rows,
    to_utf8_bytes,
    align_batches_to_groups,
)
from cabstand.operators.joins import broadcast_if_small

THRESHOLD = 0.8
SHINGLE_WORDS = 5
BANDS = 40
# A register is one byte, so a band is exactly one 64-bit integer.
BAND_REGISTERS = 8
# Approximate number of nodes on each side of a tile.
TILE_SKETCHES = 2_048
TILE_TEXTS = 256
# Average candidates per node that a tile may emit before the best ones have been verified.
_FIRST_PARTNERS = 3
# Sketch filter margin in standard errors. Misses about one in a million pairs at the threshold.
_SKETCH_MARGIN = 5

# Probe row index, candidate target row indices (best first), and their matching register counts.
_Candidates = tuple[int, np.ndarray, np.ndarray]


def _digest(text: Column | str) -> Column:
    return F.unhex(F.substring(F.sha2(to_utf8_bytes(text), 256), 1, 32))


class NearDuplicates:
    """Clusters texts linked, directly or transitively, by a similarity of at least `threshold`.

    Similarity is the probability Jaccard of lower-cased word shingles, weighted by their counts.
    A text shorter than one shingle only matches texts with the same words; nulls and all other
    texts with no words form one cluster. Duplicate rows are treated like any other exact duplicate.
    """

    def __init__(
        self,
        threshold: float = THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        bands: int = BANDS,
    ):
        self.threshold = threshold
        self.shingle_words = shingle_words
        self.bands = bands

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each input row's cluster assignment: `doc_id`, `class_id` and `class_size`.

        `class_id` is the lowest `doc_id` in the cluster, or null if all of its ids are null.
        """
        rows = self._sketched(docs)
        clusters = self._shared_classes(docs, rows)
        return lookup_join(rows, clusters, "digest", "doc_id", "left").select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping exactly one unchanged row with the lowest id per cluster."""
        clusters = self._shared_classes(docs, self._sketched(docs))
        keyed_df = docs.select(
            F.struct("*").alias("row"), "doc_id", _digest("text").alias("digest")
        )
        joined_df = lookup_join(keyed_df, clusters, "digest", "doc_id", "left")
        is_canonical = F.col("names_class") & F.col("doc_id").eqNullSafe(
            F.col("class_id")
        )
        deduped_df = joined_df.filter(
            F.isnull("class_size") | (is_canonical & ~F.col("repeated"))
        )
        if not clusters.filter("names_class AND repeated").isEmpty():
            duplicates_df = joined_df.filter(is_canonical & F.col("repeated"))
            deduped_df = deduped_df.unionByName(
                duplicates_df.dropDuplicates(["digest"])
            )
        return deduped_df.select("row.*")

    def sketch(self, text: Column | str) -> Column:
        """Compute a text's ProbMinHash sketch as one integer per band."""

        def compute_prob_min_hash(texts: pa.Array) -> pa.Array:
            shingles = compute_weighted_shingles(texts, self.shingle_words)
            bands = compute_sketches(shingles, self.bands * BAND_REGISTERS).view(
                np.int64
            )
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * self.bands, bands.ravel()
            )

        return map_blocks(
            compute_prob_min_hash, "array<long>", to_utf8_bytes(F.lower(text))
        )

    def _sketched(self, docs: DataFrame) -> DataFrame:
        columns = _digest("text").alias("digest"), self.sketch("text").alias("sketch")
        return checkpoint_rows(docs.select(F.col("doc_id").cast("long"), *columns))

    def _shared_classes(self, docs: DataFrame, rows: DataFrame) -> DataFrame:
        """Map each `digest` in a multi-row cluster to that cluster, flagging the canonical text."""
        nodes = checkpoint_rows(
            rows.groupBy("digest")
            .agg(
                F.first("sketch").alias("sketch"),
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        duplicate_rows = rows.groupBy("digest", "doc_id").count().filter("count > 1")
        duplicate_flags = duplicate_rows.groupBy("digest").agg(
            F.lit(True).alias("repeated")
        )
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
        clusters = with_group_totals(
            _with_root(nodes.drop("sketch"), self._roots(docs, nodes), "node"),
            "root",
            "node",
            having="class_size > 1",
            class_size=F.sum("copies"),
            lowest=F.min(sort_key),
        )
        return checkpoint_rows(
            clusters.join(duplicate_flags, "digest", "left").select(
                "digest",
                F.col("lowest.doc_id").alias("class_id"),
                "class_size",
                (F.col("lowest.digest") == F.col("digest")).alias("names_class"),
                F.isnotnull("repeated").alias("repeated"),
            )
        )

    def _roots(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        banded_df = nodes.select("node", F.posexplode("sketch").alias("band", "key"))
        bucketed_df = banded_df.select(
            "node", "band", F.xxhash64("band", "key").alias("bucket")
        )
        members = checkpoint_rows(
            with_group_totals(
                bucketed_df,
                "bucket",
                "node",
                "size > 1",
                size=F.count("*"),
                other=F.min("node"),
            )
        )
        texts = _fetch_node_texts(
            docs, nodes.join(members.select("node").distinct(), "node")
        )

        # Each bucket's lowest node is compared with all the others here, so later passes skip it.
        members = members.filter("node <> other")
        roots = connected_components(
            self._pair_links(members.select("node", "other"), texts)
        )

        candidates = checkpoint_rows(
            self._partners(
                _find_unresolved_members(members, roots), texts, _FIRST_PARTNERS
            )
        )
        if candidates.isEmpty():
            return roots
        best_candidates = candidates.groupBy("node").agg(
            F.max(F.struct("agreement", "other")).alias("top")
        )
        roots = _merge_components(
            roots, self._pair_links(best_candidates.select("node", "top.other"), texts)
        )

        # Rescan buckets with truncated candidate lists now that most of their clusters have merged.
        truncated_buckets = candidates.filter("NOT complete").select("bucket")
        if not truncated_buckets.isEmpty():
            unresolved_df = _find_unresolved_members(
                members, roots, truncated_buckets.distinct()
            )
            candidates = candidates.union(
                checkpoint_rows(self._partners(unresolved_df, texts))
            )
        probe_roots = _with_root(candidates, roots, "other").select(
            "node", "root", "other"
        )
        pair_roots = _with_root(
            probe_roots.toDF("asker", "own_root", "node"), roots, "asker"
        )
        probes_df = checkpoint_rows(
            pair_roots.filter("root <> own_root").select("asker", "root").distinct()
        )
        clusters = _with_root(texts.select("node"), roots, "node").select(
            "node", "root"
        )
        return (
            roots
            if probes_df.isEmpty()
            else _merge_components(roots, self._links(probes_df, clusters, texts))
        )

    def _promising(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[int, list[_Candidates]]]:
        """Yield each tile's size and, per probe, targets with a shared band and a similar sketch.

        If `tiles` has a `band` column, a pair is only reported for its first matching band.
        """
        num_registers = self.bands * BAND_REGISTERS
        stddev = sqrt(num_registers * self.threshold * (1 - self.threshold))
        min_agreement = num_registers * self.threshold - _SKETCH_MARGIN * stddev
        sketches = (
            tiles["sketch"]
            .flatten()
            .to_numpy()
            .view(np.uint8)
            .reshape(-1, num_registers)
        )
        is_probe = tiles["probing"].to_numpy(zero_copy_only=False)
        bands = tiles["band"].to_numpy() if "band" in tiles.column_names else None
        for start, stop in pairwise(find_run_offsets(tiles["tile"].to_numpy())):
            targets = start + np.flatnonzero(~is_probe[start:stop])
            candidates = []
            target_sketches = sketches[targets]
            for probe in start + np.flatnonzero(is_probe[start:stop]):
                band_agreement = np.bitwise_count(
                    (target_sketches == sketches[probe]).view(np.uint64)
                )
                agreement = band_agreement.sum(axis=1, dtype=np.int64)
                band_matches = band_agreement == BAND_REGISTERS
                is_eligible = (
                    band_matches.any(axis=1)
                    if bands is None
                    else band_matches.argmax(axis=1) == bands[probe]
                )
                if len(
                    indices := np.flatnonzero(
                        is_eligible & (agreement >= min_agreement)
                    )
                ):
                    indices = indices[np.argsort(-agreement[indices])]
                    candidates.append((probe, targets[indices], agreement[indices]))
            yield stop - start, candidates

    def _partners(
        self, members: DataFrame, texts: DataFrame, max_per_node: float = inf
    ) -> DataFrame:
        """Find the best candidate per cluster for each `node` outside a bucket's largest cluster.

        Candidates are returned in `other`. If a tile averages more than `max_per_node` candidates
        per node, it emits only the best one for each node and sets `complete` to false.
        """

        def compare_sketches(batches: Batches) -> Batches:
            for tiles in align_batches_to_groups(batches, "tile"):
                roots = tiles["root"].to_numpy()
                for tile_size, candidates in self._promising(tiles):
                    matches = [
                        _best_match_per_other_class(roots, *entry)
                        for entry in candidates
                    ]
                    if total := sum(map(len, matches)):
                        yield _build_candidate_pairs(
                            tiles, matches, bool(total <= max_per_node * tile_size)
                        )

        comparison_df = members.join(texts.select("node", "sketch"), "node").selectExpr(
            "bucket",
            "band",
            "bucket AS group",
            "size - largest.count AS probes",
            "size AS targets",
            "explode(IF(root = largest.root, array(false), array(false, true))) AS probing",
            "node",
            "root",
            "sketch",
        )
        schema = "bucket long, node long, other long, agreement long, complete boolean"
        return map_batches(
            _build_comparison_tiles(comparison_df, TILE_SKETCHES),
            compare_sketches,
            schema,
        )

    def _pair_links(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        singleton_groups = pairs.select("other").distinct().select("other", "other")
        return self._links(pairs.distinct(), singleton_groups, texts)

    def _links(
        self, probes_df: DataFrame, targets_df: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Link each (node, group) probe to the first similar target of that group in each tile."""

        def verify_candidates(batches: Batches) -> Batches:
            for tiles in align_batches_to_groups(batches, "tile"):
                shingles, edges = [], []
                for block in iter_blocks([tiles], "text", max_rows=BLOCK_ROWS):
                    block_shingles = compute_weighted_shingles(
                        block["text"], self.shingle_words
                    )
                    shingles += map(block_shingles.of, range(len(block)))
                candidates = chain.from_iterable(
                    entries for _, entries in self._promising(tiles)
                )
                for probe, targets, _ in candidates:
                    target_shingles = [shingles[target] for target in targets]
                    if (
                        match_index := find_first_similar(
                            shingles[probe], target_shingles, self.threshold
                        )
                    ) is not None:
                        edges.append((probe, targets[match_index]))
                endpoints = tiles["node"].to_numpy()[
                    np.array(edges, np.int64).reshape(-1, 2).T
                ]
                yield pa.record_batch({"node": endpoints[0], "other": endpoints[1]})

        comparison_df = probes_df.select("*", F.lit(True)).union(
            targets_df.select("*", F.lit(False))
        )
        count_exprs = {
            "probes": F.count_if("probing"),
            "targets": F.count_if(~F.col("probing")),
        }
        counted_df = with_group_totals(
            comparison_df.toDF("node", "group", "probing"),
            "group",
            "node",
            "probes > 0",
            **count_exprs,
        )
        tiles = _build_comparison_tiles(counted_df.join(texts, "node"), TILE_TEXTS)
        return checkpoint_rows(
            map_batches(tiles, verify_candidates, "node long, other long")
        )


def _best_match_per_other_class(
    roots: np.ndarray, probe: int, targets: np.ndarray, agreement: np.ndarray
) -> np.ndarray:
    clusters, first_indices = np.unique(roots[targets], return_index=True)
    best = np.sort(first_indices[clusters != roots[probe]])
    return np.column_stack([np.full(len(best), probe), targets[best], agreement[best]])


def _build_candidate_pairs(
    tiles: pa.RecordBatch, matches: list[np.ndarray], complete: bool
) -> pa.RecordBatch:
    probes, targets, agreement = np.vstack(
        matches if complete else [pairs[:1] for pairs in matches]
    ).T
    probe_columns = {name: tiles[name].take(probes) for name in ("bucket", "node")}
    target_columns = {"other": tiles["node"].take(targets), "agreement": agreement}
    return pa.record_batch(
        probe_columns | target_columns | {"complete": np.full(len(probes), complete)}
    )


def _merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    return roots if edges.isEmpty() else connected_components(edges.union(roots))


def _with_root(rows: DataFrame, roots: DataFrame, salt_column: str) -> DataFrame:
    joined_df = lookup_join(rows, roots, "node", salt_column, "left")
    return joined_df.withColumn("root", F.coalesce("root", "node"))


def _fetch_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fetch each node's `text` and `sketch`. Also joining on the id avoids skew from duplicates."""
    nodes = checkpoint_rows(nodes)
    node_keys = broadcast_if_small(
        nodes.select("node", "doc_id", "digest").toDF("node", "id", "key")
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("id")) & (
        _digest("text") == F.col("key")
    )
    matched_df = docs.select("doc_id", "text").join(node_keys, join_condition)
    texts = matched_df.select(
        "node", to_utf8_bytes(F.lower("text")).alias("text")
    ).distinct()
    return checkpoint_rows(texts.join(nodes.select("node", "sketch"), "node"))


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, bucket_filter: DataFrame | None = None
) -> DataFrame:
    """Return members of buckets spanning several clusters, with each bucket's `largest` cluster."""
    member_roots = _with_root(members.select("bucket", "band", "node"), roots, "bucket")
    buckets = (
        member_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "root")).alias("largest"),
        )
        .filter("largest.count < size")
    )
    selected_buckets = (
        buckets
        if bucket_filter is None
        else buckets.join(bucket_filter, "bucket", "left_semi")
    )
    return lookup_join(
        member_roots, checkpoint_rows(selected_buckets), "bucket", "node"
    )


def _build_comparison_tiles(comparison_df: DataFrame, size: int) -> DataFrame:
    """Partition each `group` into tiles so that every probe-target pair occurs exactly once.

    `probes` and `targets` hold the group's count for each side, and `probing` flags probe nodes.
    """
    probe_blocks, target_blocks = (
        F.ceil(F.col(name) / size) for name in ("probes", "targets")
    )
    is_probe = F.col("probing")
    node_hash = F.xxhash64("node")
    block_id = F.pmod(
        node_hash, F.when(is_probe, probe_blocks).otherwise(target_blocks)
    )
    other_block_ids = F.sequence(
        F.lit(0), F.when(is_probe, target_blocks).otherwise(probe_blocks) - 1
    )
    probe_tile = F.xxhash64("group", block_id, "met")
    target_tile = F.xxhash64("group", "met", block_id)
    return (
        comparison_df.withColumn("met", F.explode(other_block_ids))
        .withColumn("tile", F.when(is_probe, probe_tile).otherwise(target_tile))
        .drop("group", "probes", "targets", "met")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
