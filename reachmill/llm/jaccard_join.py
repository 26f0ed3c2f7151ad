"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Under any global shingle ordering, two similar sets share at least one shingle in their prefixes. As in GroupJoin
(Bouros, Ge and Mamoulis, 2012), sets with the same prefix and size form a group, the length and position filters
run on groups, and only the surviving group pairs are expanded and verified.

Candidate pairs are never materialised as rows. Each prefix shingle is assigned to a bucket (the `venue` column)
keyed by one of the texts that contain it, so the many shingles shared by near-duplicates map to the same few
buckets. A group is sent to the buckets of its prefix, and each pair is counted in the bucket of its first shared
shingle. Oversized buckets are split into tiles of bounded size, and a tile emits one row per linked member: its
link count and one edge of a spanning forest. Bucket members are screened first, so a text is shuffled only to the
buckets where it may have a match.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sort_array,
    when,
)

from reachmill.llm import tiles
from reachmill.llm.batches import (
    iter_chunks,
    compressed,
    decompress_texts,
    ranges,
    start_offsets,
)
from reachmill.llm.components import find_connected_components
from reachmill.llm.rows import (
    broadcast_or_salted_join,
    select_kept_documents,
    repartition_small_input,
    row_key,
    dedup_sort_key,
    materialize_and_check_size,
)
from reachmill.llm.screening import screen_bucket_members, sketch
from reachmill.llm.shingles import (
    SimilaritySpec,
    order_shingles_by_frequency,
    build_shingle_sets,
)
from reachmill.operators.scaling import lookup
from reachmill.scratch import checkpoint

# Row limit for the broadcast table of frequent shingles. Affects shingle order and performance, never the result.
MAX_COMMON_SHINGLES = 1_000_000

# Chunk size for frequency counting. A shingle is counted only in the chunks of text where it occurs more than once.
STRETCH_BYTES = 4 * 1024 * 1024

SIGNATURE = pa.struct(
    {
        "size": pa.int64(),
        "set_key": pa.binary(),
        "group": pa.int64(),
        "rare": pa.list_(pa.int64()),
        "venues": pa.list_(pa.int64()),
        "sketch": pa.list_(pa.int64()),
    }
)


def link_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySpec = SimilaritySpec(),
    tile_shingles: int = tiles.TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `n_links`, `kept` and `row_key` for each input row.

    The full text is tokenised on ASCII whitespace, with A-Z lowercased. `n_links` counts the other similar rows,
    including exact duplicates. `component_id` is the smallest id in the connected component, and `kept` flags that
    document. A text that is null or has no words has no shingles and no links. Null ids sort last. Rows with the
    same id and text get the same result. Other columns are ignored, and empty input gives empty output.
    """
    prefix_join = _PrefixFilterJoin(docs, similarity, tile_shingles)
    links = prefix_join.verify(prefix_join.seats, tiles.all_parts())
    link_counts = links.groupBy(col("node").alias("set_key")).agg(
        F.sum("links").alias("links")
    )
    n_links = when(
        col("size") > 0, col("copies") - 1 + coalesce("links", lit(0))
    ).otherwise(0)
    sets_with_counts = prefix_join.sets.join(link_counts, "set_key", "left").withColumn(
        "n_links", n_links
    )
    return prefix_join.verdicts(
        _join_component_roots(sets_with_counts, find_connected_components(links)),
        "n_links",
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySpec = SimilaritySpec(),
    tile_shingles: int = tiles.TILE_SHINGLES,
) -> DataFrame:
    """Return the output of `link_near_duplicates` without `n_links`, at a cost linear in the size of a cluster.

    A link between two already connected sets does not change the components. The first pass therefore compares
    each part of an oversized bucket with only a few neighbouring parts, which is enough to connect a cluster of
    near-duplicates. A second pass compares every pair in those buckets that is not within the same large
    component, so the components are still exact.
    """
    prefix_join = _PrefixFilterJoin(docs, similarity, tile_shingles)
    roots = find_connected_components(
        prefix_join.verify(prefix_join.seats, tiles.nearby_parts())
    )
    oversized_buckets = prefix_join.venues.where(tiles.is_oversized_bucket()).select(
        "venue"
    )
    if not oversized_buckets.isEmpty():
        oversized_bucket_members = broadcast_or_salted_join(
            prefix_join.visitors, oversized_buckets, "venue", salt_by=["set_key"]
        )
        part_assignments = checkpoint(
            tiles.assign_parts_by_component(
                _join_component_roots(oversized_bucket_members, roots), tile_shingles
            )
        )
        links = prefix_join.verify(part_assignments, tiles.other_component_parts())
        roots = find_connected_components(links.select("node", "peer").union(roots))
    return prefix_join.verdicts(_join_component_roots(prefix_join.sets, roots))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySpec = SimilaritySpec()
) -> DataFrame:
    """Keep the document with the smallest id in each `cluster_near_duplicates` component, with all its columns."""
    return select_kept_documents(docs, cluster_near_duplicates(docs, similarity))


class _PrefixFilterJoin:
    """Candidate generation for the join: per-row `signatures`, distinct shingle `sets` and their bucket assignments."""

    def __init__(
        self, docs: DataFrame, similarity: SimilaritySpec, tile_shingles: int
    ) -> None:
        self.similarity = similarity
        self.texts = repartition_small_input(docs.select("doc_id", "text")).withColumn(
            "row_key", row_key()
        )
        self.common = docs.sparkSession.sparkContext.broadcast(
            _find_frequent_shingles(self.texts, similarity)
        )
        self.signatures = checkpoint(
            _compute_signatures(self.texts, similarity, self.common)
        )
        self.sets = checkpoint(
            self.signatures.groupBy("set_key", "group", "size").agg(
                F.min(dedup_sort_key()).alias("first"),
                count("*").alias("copies"),
                first("sketch").alias("sketch"),
            )
        )
        members = self.sets.select(
            "first.row_key", "set_key", "group", "size", "copies"
        )
        bucket_members = checkpoint(
            lookup(
                members,
                _assign_prefix_buckets(self.signatures, similarity),
                "group",
                salt_by=["set_key"],
            )
        )
        self.visitors = checkpoint(
            screen_bucket_members(bucket_members, self.sets, similarity, tile_shingles)
        )
        self.venues = checkpoint(tiles.count_bucket_parts(self.visitors, tile_shingles))
        self.seats = tiles.assign_parts_by_hash(self.visitors, self.venues)

    def verify(
        self, part_assignments: DataFrame, parts_to_compare: Column
    ) -> DataFrame:
        """Return one row per tile and linked set (`node`), with its similar-document count (`links`) and a connected `peer`."""
        candidate_keys, can_broadcast = materialize_and_check_size(
            part_assignments.select("row_key").distinct()
        )
        texts = (
            self.texts.join(broadcast(candidate_keys), "row_key", "left_semi")
            if can_broadcast
            else self.texts
        )
        compressed_texts = texts.select(
            "row_key", compressed(col("text")).alias("frame")
        ).dropDuplicates(["row_key"])
        members = (
            part_assignments.join(compressed_texts, "row_key")
            .withColumn("other", explode(parts_to_compare))
            .select(
                *("set_key", "group", "copies", "positions", "venue", "part", "frame"),
                least("part", "other").alias("low"),
                greatest("part", "other").alias("high"),
            )
        )
        return checkpoint(_verify_tiles(members, self.similarity, self.common))

    def verdicts(self, sets: DataFrame, *metric_cols: str) -> DataFrame:
        """Build the result for each input row from its set's component `root`, passing through `metric_cols`."""
        sets = checkpoint(sets.select("set_key", "first", "root", *metric_cols))
        representatives = sets.groupBy("root").agg(F.min("first").alias("head"))
        set_results = lookup(sets, representatives, "root", salt_by=["set_key"]).select(
            "set_key", "head", *metric_cols
        )
        members = self.signatures.select("doc_id", "row_key", "set_key", "size")
        return lookup(members, set_results, "set_key").select(
            "doc_id",
            col("size").alias("n_shingles"),
            col("head.doc_id").alias("component_id"),
            *metric_cols,
            (col("row_key") == col("head.row_key")).alias("kept"),
            "row_key",
        )


def _join_component_roots(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `root` of each set's connected component. A set without links is its own root."""
    joined = sets.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    return joined.withColumn("root", coalesce("root", "set_key"))


def _find_frequent_shingles(
    texts: DataFrame, similarity: SimilaritySpec
) -> pd.DataFrame:
    """Return the bucket (`venue`) of each frequent shingle, indexed by shingle and sorted by ascending frequency.

    All texts are scanned, but each chunk emits only the shingles repeated within it. This finds every shingle
    frequent enough to be a hot key without shuffling the many that occur once.
    """

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            if len(batch)
            for chunk in iter_chunks(batch["text"], STRETCH_BYTES)
        ):
            sets_by_hash = {
                _signed_hash(shingle_set): shingle_set
                for subchunk in iter_chunks(chunk)
                for shingle_set in build_shingle_sets(subchunk, similarity.words)
            }
            shingles = np.concatenate(list(sets_by_hash.values()))
            set_hashes = np.repeat(
                list(sets_by_hash),
                [len(shingle_set) for shingle_set in sets_by_hash.values()],
            )
            sorted_shingles = np.sort(shingles)
            is_repeated = pc.is_in(
                shingles,
                pa.array(
                    sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
                ),
            )
            table = pa.table({"shingle": shingles, "holder": set_hashes}).filter(
                is_repeated
            )
            counts = table.group_by("shingle", use_threads=False).aggregate(
                [("holder", "count"), ("holder", "min")]
            )
            yield from counts.to_batches()

    partial_counts = texts.select("text").mapInArrow(
        count_repeated_shingles, "shingle long, holder_count long, holder_min long"
    )
    counts = checkpoint(
        partial_counts.groupBy("shingle").agg(
            F.sum("holder_count").alias("n"), F.min("holder_min").alias("venue")
        )
    )
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent_shingles = (
        counts.where(col("n") >= total / MAX_COMMON_SHINGLES).toArrow().to_pandas()
    )
    return frequent_shingles.sort_values(["n", "shingle"]).set_index("shingle")[
        ["venue"]
    ]


def _signed_hash(values: np.ndarray, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(values.tobytes(), seed) - 2**63


def _compute_signatures(
    texts: DataFrame, similarity: SimilaritySpec, frequent_shingles: Broadcast
) -> DataFrame:
    """Compute each row's set `size`, `sketch`, `set_key`, `group` key and prefix.

    The prefix is stored as its `rare` shingles, followed by the buckets (`venues`) of its frequent shingles.
    """

    def compute_batch_signatures(batch: pa.Array) -> pa.Array:
        buckets = frequent_shingles.value["venue"].to_numpy()
        signatures = []
        for chunk in iter_chunks(batch):
            for shingles, frequency_ranks in order_shingles_by_frequency(
                build_shingle_sets(chunk, similarity.words), frequent_shingles.value
            ):
                prefix_length = similarity.prefix_length(len(shingles))
                prefix = shingles[:prefix_length]
                frequency_ranks = frequency_ranks[:prefix_length]
                set_key = (
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    if prefix_length
                    else None
                )
                group_key = _signed_hash(prefix, len(shingles))
                rare_shingles = prefix[frequency_ranks < 0]
                prefix_buckets = buckets[frequency_ranks[frequency_ranks >= 0]]
                signatures.append(
                    (
                        len(shingles),
                        set_key,
                        group_key,
                        rare_shingles,
                        prefix_buckets,
                        sketch(shingles),
                    )
                )
        return pa.array(signatures, SIGNATURE)

    schema = "size long, set_key binary, group long, rare array<long>, venues array<long>, sketch array<long>"
    with_signatures = texts.select(
        "doc_id",
        "row_key",
        arrow_udf(compute_batch_signatures, schema)("text").alias("signature"),
    )
    return with_signatures.select("doc_id", "row_key", "signature.*").withColumn(
        "set_key", coalesce("set_key", "row_key")
    )


def _assign_prefix_buckets(
    signatures: DataFrame, similarity: SimilaritySpec
) -> DataFrame:
    """Return, for each `group` and bucket (`venue`), the prefix `positions` that may produce a match.

    Given the position of the first shared shingle, a set can only be similar to sets of at most `max_partner_size`
    shingles. The groups containing a rare shingle are sorted by size and kept if a neighbour could satisfy that
    bound. Frequent shingles already have a bucket, so the only potential hot keys are never shuffled.
    """
    has_multiple_sets = F.min("set_key") != F.max("set_key")
    groups = signatures.groupBy("group", "size", "rare").agg(
        has_multiple_sets.alias("plural")
    )
    prefix_entries = groups.select(
        "group", "size", "plural", posexplode("rare").alias("position", "shingle")
    )
    size, position = col("size"), col("position")
    max_partner_size = (size - position) * (
        100 + similarity.percent
    ) / similarity.percent - size
    size_window = Window.partitionBy("shingle").orderBy("size", "group")
    has_partner = (
        (
            F.max(max_partner_size).over(
                size_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            >= size
        )
        | (lead("size").over(size_window) <= max_partner_size)
        | (col("plural") & (position == 0))
    )
    rare_entries = (
        prefix_entries.repartition("shingle")
        .withColumn("has_partner", has_partner)
        .where("has_partner")
        .select(
            "group",
            F.min("group").over(Window.partitionBy("shingle")).alias("venue"),
            "position",
        )
    )
    prefix_tails = signatures.where(F.size("venues") > 0).select(
        "group", F.size("rare").alias("skipped"), "venues"
    )
    frequent_entries = (
        prefix_tails.distinct()
        .select("group", "skipped", posexplode("venues").alias("position", "venue"))
        .select("group", "venue", (col("skipped") + position).alias("position"))
    )
    positions = sort_array(collect_list("position"))
    return (
        rare_entries.unionByName(frequent_entries)
        .groupBy("group", "venue")
        .agg(positions.alias("positions"))
    )


def _verify_tiles(
    tile_members: DataFrame, similarity: SimilaritySpec, frequent_shingles: Broadcast
) -> DataFrame:
    """Verify each tile's candidate pairs against their full shingle sets and aggregate link counts per member."""

    def verify_tile(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        members = members.sort_by(
            [("part", "ascending"), ("group", "ascending"), ("set_key", "ascending")]
        )
        ordered_sets = order_shingles_by_frequency(
            build_shingle_sets(decompress_texts(members["frame"]), similarity.words),
            frequent_shingles.value,
        )
        high_part_start = int(
            np.searchsorted(members["part"].to_numpy(), key[-1].as_py())
        )
        copy_counts = members["copies"].to_numpy()
        link_counts = np.zeros(len(members), np.int64)
        peers = np.arange(len(members))
        for member, matches in _iter_similar_members(
            [shingles for shingles, _ in ordered_sets],
            members,
            high_part_start,
            similarity,
        ):
            link_counts[member] += copy_counts[matches].sum()
            link_counts[matches] += copy_counts[member]
            peers[np.isin(peers, peers[matches])] = peers[member]
        set_keys = members["set_key"]
        return pa.table(
            {"node": set_keys, "peer": set_keys.take(peers), "links": link_counts}
        ).filter(link_counts > 0)

    return tile_members.groupBy("venue", "low", "high").applyInArrow(
        verify_tile, "node binary, peer binary, links long"
    )


def _iter_similar_members(
    sets: list[np.ndarray],
    members: pa.Table,
    high_part_start: int,
    similarity: SimilaritySpec,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tile member with the later, similar members whose first shingle shared with it is in this bucket.

    `members` must be sorted by part and group. If `high_part_start` is nonzero, the tile has two parts and only
    pairs that cross that boundary are compared.
    """
    if members["low"][0] != members["high"][0] and not 0 < high_part_start < len(sets):
        return
    sizes = np.array([len(shingles) for shingles in sets])
    set_starts = start_offsets(sizes)
    shingle_ids, vocabulary = pd.factorize(np.concatenate(sets))

    group_keys = members["group"].to_numpy()
    group_starts = np.union1d(
        [0, high_part_start], np.flatnonzero(group_keys[1:] != group_keys[:-1]) + 1
    )
    group_sizes = np.diff(group_starts, append=len(sets))
    prefixes = members["positions"].combine_chunks().take(group_starts)
    entry_group = pc.list_parent_indices(prefixes).to_numpy()
    entry_position = prefixes.flatten().to_numpy()
    entry_shingle = shingle_ids[set_starts[group_starts[entry_group]] + entry_position]

    probe_position = np.full(len(vocabulary), -1)
    in_probe_set = np.zeros(len(vocabulary), bool)
    for group, group_start in enumerate(
        group_starts[group_starts < (high_part_start or len(sets))]
    ):
        in_group = entry_group == group
        probe_position[entry_shingle[in_group]] = entry_position[in_group]
        matched_entries = np.flatnonzero(
            (probe_position[entry_shingle] >= 0)
            & (group_starts[entry_group] >= max(group_start, high_part_start))
        )
        matched_entries = matched_entries[
            np.diff(entry_group[matched_entries], prepend=-1) != 0
        ]
        other_sizes = sizes[group_starts[entry_group[matched_entries]]]
        max_overlap = np.minimum(
            sizes[group_start] - probe_position[entry_shingle[matched_entries]],
            other_sizes - entry_position[matched_entries],
        )
        matched_entries = matched_entries[
            similarity.holds(max_overlap, sizes[group_start], other_sizes)
        ]
        probe_position[entry_shingle[in_group]] = -1

        candidates = ranges(
            group_starts[entry_group[matched_entries]],
            group_sizes[entry_group[matched_entries]],
        )
        match_positions = np.repeat(
            entry_position[matched_entries], group_sizes[entry_group[matched_entries]]
        )
        for member in range(group_start, group_start + group_sizes[group]):
            others = candidates[candidates > member]
            other_match_positions = match_positions[candidates > member]
            if len(others):
                probe_shingles = shingle_ids[
                    set_starts[member] : set_starts[member] + sizes[member]
                ]
                in_probe_set[probe_shingles] = True
                shared_indices = np.flatnonzero(
                    in_probe_set[shingle_ids[ranges(set_starts[others], sizes[others])]]
                )
                in_probe_set[probe_shingles] = False
                offsets = start_offsets(sizes[others])
                first_shared = np.searchsorted(shared_indices, offsets)
                is_similar = similarity.holds(
                    np.diff(first_shared, append=len(shared_indices)),
                    sizes[member],
                    sizes[others],
                )
                yield member, others[
                    is_similar
                    & (shared_indices[first_shared] == offsets + other_match_positions)
                ]
