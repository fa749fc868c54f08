"""Exact n-gram Jaccard self-join and near-duplicate clustering.

Two shingle sets are connected by an edge if they meet the similarity threshold. With shingles ordered rarest first,
such sets share two prefix shingles. This reduces the search to an overlap join, which is solved with a size-aware
algorithm (Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees", 2018):

* *Small* sets enumerate the two-shingle subsets of their prefixes. Sets that share a subset are candidates.
* *Large* sets would have too many subsets, so their posting lists are scanned to count shared shingles.
* The size boundary between the two is chosen to minimize the estimated cost.

Candidates are emitted as groups rather than pairs. Each posting list picks one member as its leader, and candidates
from all lists with the same leader form a *candidate group*. Each group is split into blocks and verified exactly
in *tiles*, bounded units of work that hold one block or a pair of blocks.

``jaccard_join`` returns every edge between distinct sets. ``jaccard_components`` only needs enough edges to connect
each component, so a million near duplicates produce about a million rows. It compares all pairs of blocks only for
large candidate groups whose sets are similar but not connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from roadtally.errors import InputError
from roadtally.llm.batches import slice_batches, unique_column_name, to_utf8_bytes
from roadtally.llm.shingle_sets import (
    FREQUENCY_SLOTS,
    PREFIX_OVERLAP,
    Similarity,
    shingle_sets,
    get_frequency_slots,
    find_spanning_forest,
    subset_keys,
)
from roadtally.operators.components import connected_components
from roadtally.operators.reshape import summarize
from roadtally.operators.skew import SizedTable, hint_sort_merge, salted_join
from roadtally.sources.tables import stage_table
from roadtally.sources.workspace import releasing_shuffles

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80

# A shingle is considered frequent if it appears in multiple documents within a batch slice of this size.
COUNTING_SLICE_BYTES = 8 << 20

# Posting lists up to this length are scanned pairwise. All members of a longer list become candidates.
MAX_SCAN_LIST_LENGTH = 16

# Largest size boundary the cost model evaluates. Above it, a prefix has more subsets than postings to scan.
MAX_SIZE_BOUNDARY = 1024

# Approximate capacity units per block. A set uses one unit, plus one per ``SHINGLES_PER_CAPACITY_UNIT`` shingles.
BLOCK_CAPACITY = 768
SHINGLES_PER_CAPACITY_UNIT = 1024

# Initial blocks are smaller by this factor. To connect them, one in ``PROBE_SAMPLE_DIVISOR`` sets probes a second one.
INITIAL_BLOCK_DIVISOR = 6
PROBE_SAMPLE_DIVISOR = 8

# Number of low id bits that identify a leader. Collisions are harmless: they only merge candidate groups.
LEADER_BITS = 44

JOINABLE_PREDICATE = "size > 0 AND id IS NOT NULL"


def _build_similarity(shingle_words: int, percent: int) -> Similarity:
    if not 50 < percent <= 100 or shingle_words < 1:
        raise InputError(
            "The similarity must be above 50 and at most 100 percent, on shingles of one word or more."
        )
    return Similarity(shingle_words, percent)


def _broadcast_frequency_levels(texts: DataFrame, similarity: Similarity) -> Broadcast:
    """Broadcast each slot's log2 shingle recurrence count. Used to order prefixes; does not affect results."""

    def count_recurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, COUNTING_SLICE_BYTES):
            shingles = np.sort(
                np.concatenate(list(shingle_sets(batch["text"], similarity.width)))
            )
            slots, counts = np.unique(
                get_frequency_slots(shingles[1:][shingles[1:] == shingles[:-1]]),
                return_counts=True,
            )
            yield pa.record_batch({"slot": slots.astype(np.int32), "n": counts})

    recurrences = texts.select("text").mapInArrow(count_recurrences, "slot int, n long")
    slot_levels = summarize(
        recurrences, ["slot"], level="tinyint(1 + log2(sum(n)))"
    ).toArrow()
    levels = np.zeros(FREQUENCY_SLOTS, np.uint8)
    levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
    return texts.sparkSession.sparkContext.broadcast(levels)


def _profile_sets(
    texts: DataFrame, similarity: Similarity, levels: Broadcast
) -> DataFrame:
    """Compute each row's set ``size``, 128-bit ``fingerprint`` and estimated cost ``saving`` if treated as small."""

    def estimate_saving(shingles: np.ndarray) -> int:
        if len(shingles) > MAX_SIZE_BOUNDARY:
            return 0
        prefix = similarity.prefix(shingles, levels.value)
        scanned_entries = np.minimum(
            2.0 ** levels.value[get_frequency_slots(prefix)], MAX_SCAN_LIST_LENGTH
        ).sum()
        return int(scanned_entries) - len(prefix) * (len(prefix) - 1) // 2

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = list(shingle_sets(batch["text"], similarity.width))
            columns = [
                list(map(func, sets))
                for func in (len, xxhash.xxh3_128_digest, estimate_saving)
            ]
            yield pa.record_batch(
                [batch["id"], *columns], ["id", "size", "fingerprint", "saving"]
            )

    return stage_table(
        texts.mapInArrow(
            profile_batches, "id long, size long, fingerprint binary, saving long"
        )
    )


def find_optimal_boundary(profiles: DataFrame) -> int:
    """Return the inclusive ``size`` limit for small sets that maximizes their total ``saving``."""
    by_size = summarize(
        profiles.filter(F.col("size") <= MAX_SIZE_BOUNDARY),
        ["size"],
        saving="sum(saving)",
    ).toArrow()
    return int(
        np.argmax(
            np.cumsum(
                np.bincount(by_size["size"].to_numpy(), by_size["saving"].to_numpy(), 1)
            )
        )
    )


def _build_postings(
    texts: DataFrame, similarity: Similarity, levels: Broadcast, boundary: int
) -> DataFrame:
    """Build the inverted index. A small set that could match a large one emits both subset and shingle postings."""

    def generate_entries(doc_id: int, shingles: np.ndarray) -> Iterator[tuple]:
        size = len(shingles)
        prefix = similarity.prefix(shingles, levels.value)
        if size <= boundary:
            yield doc_id, size, True, *subset_keys(prefix)
        if 100 * size >= similarity.percent * (boundary + 1):
            yield doc_id, size, False, prefix, np.arange(len(prefix))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = zip(
                batch["id"].to_pylist(), shingle_sets(batch["text"], similarity.width)
            )
            *set_columns, keys, positions = zip(
                *(
                    entry
                    for doc_id, shingles in sets
                    for entry in generate_entries(doc_id, shingles)
                )
            )
            columns = [
                np.repeat(values, list(map(len, keys))) for values in set_columns
            ]
            columns += [np.concatenate(keys).view(np.int64), np.concatenate(positions)]
            yield pa.record_batch(columns, ["id", "size", "is_subset", "key", "place"])

    return stage_table(
        texts.mapInArrow(
            emit_postings, "id long, size long, is_subset boolean, key long, place long"
        )
    )


def _index_prefix_predicate(size: str, position: str, percent: int) -> str:
    """Return a SQL predicate that checks whether a position is in a set's index prefix.

    The index prefix covers the positions that can hold the first shingles shared with an equal or larger match.
    """
    return f"({size} - {position} - 1 + {PREFIX_OVERLAP}) * {100 + percent} >= {2 * percent} * {size}"


def _select_representatives(profiles: DataFrame, originals: DataFrame) -> DataFrame:
    """Return each distinct representative ``id``, with ``is_repeated`` set if multiple joinable rows have that id."""
    ids = summarize(
        profiles.filter(JOINABLE_PREDICATE), ["id"], is_repeated="count(*) > 1"
    )
    return ids.join(
        hint_sort_merge(originals.selectExpr("original AS id")), "id", "left_semi"
    )


def _filter_candidate_postings(
    postings: DataFrame, representatives: DataFrame, percent: int
) -> DataFrame:
    """Keep representatives' postings in lists that can produce a match, adding the list's ``length`` and ``leader``.

    The smaller set of a matching pair must share a larger fraction of its shingles, so the first two shared ones
    fall in its index prefix. The leader is the set in which the key has the earliest position, which tends to be
    the same set for all lists of a near-duplicate cluster.
    """
    in_index_prefix = _index_prefix_predicate("size", "place", percent)
    max_position = (1 << 63 - LEADER_BITS) - 1
    leader_mask = (1 << LEADER_BITS) - 1
    list_stats = summarize(
        postings,
        ["key"],
        length="count(*)",
        leader=f"min(shiftleft(least(place, {max_position}), {LEADER_BITS}) | (id & {leader_mask})) FILTER (WHERE {in_index_prefix})",
    )
    shared_keys = list_stats.filter("length > 1 AND leader IS NOT NULL").withColumn(
        "leader", F.col("leader").bitwiseAND(leader_mask)
    )
    candidate_postings = salted_join(postings, stage_table(shared_keys), ["key"])
    # Use an inner join: Catalyst would push a semi join below the salted join and shuffle all postings again.
    return stage_table(candidate_postings.join(hint_sort_merge(representatives), "id"))


def _build_candidate_groups(postings: DataFrame, percent: int) -> DataFrame:
    """Return each candidate's ``leader``, ``id`` and ``seats`` (capacity units). Matching sets always share a leader.

    A pair counts only keys in the index prefix of its smaller set. Those posting lists always have a leader, so
    unless a long list makes the pair a candidate anyway, no shared shingle before the last counted one is missed,
    and ``shared + remaining`` is an upper bound on the overlap. The bound does not hold for duplicate ids, whose
    texts are counted together.
    """
    is_scanned = F.expr(f"NOT is_subset AND length <= {MAX_SCAN_LIST_LENGTH}")
    scanned_postings = postings.filter(is_scanned)
    other_postings = scanned_postings.selectExpr(
        "key",
        "id AS other",
        "size AS other_size",
        "place AS other_place",
        "is_repeated AS other_is_repeated",
    )
    pairs = scanned_postings.join(hint_sort_merge(other_postings), "key").filter(
        f"id < other AND 100 * least(size, other_size) >= {percent} * greatest(size, other_size)"
    )
    in_smaller_prefix = _index_prefix_predicate(
        "least(size, other_size)", "if(size <= other_size, place, other_place)", percent
    )
    pair_overlaps = summarize(
        pairs.filter(in_smaller_prefix),
        ["id", "size", "other", "other_size"],
        shared="count(*)",
        remaining="min(least(size - place, other_size - other_place)) - 1",
        is_mixed="any(is_repeated OR other_is_repeated)",
        leader="min(leader)",
    )
    positional_filter = (
        f"(shared + remaining) * {100 + percent} >= {percent} * (size + other_size)"
    )
    scan_candidates = pair_overlaps.filter(
        f"shared >= {PREFIX_OVERLAP} AND (is_mixed OR {positional_filter})"
    ).selectExpr("leader", "stack(2, id, size, other, other_size) AS (id, size)")
    candidates = (
        postings.filter(~is_scanned)
        .select("leader", "id", "size")
        .unionAll(scan_candidates)
    )
    return stage_table(
        summarize(
            candidates,
            ["leader", "id"],
            seats=f"1 + max(size) DIV {SHINGLES_PER_CAPACITY_UNIT}",
        )
    )


def _serialize_shingle_sets(
    texts: DataFrame, ids: DataFrame, similarity: Similarity
) -> DataFrame:
    """Serialize the shingle sets of the given ids into a binary ``shingles`` column."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            serialized = [
                shingles.tobytes()
                for shingles in shingle_sets(batch["text"], similarity.width)
            ]
            yield pa.record_batch({"id": batch["id"], "shingles": serialized})

    selected_texts = texts.join(hint_sort_merge(ids), "id", "left_semi")
    return stage_table(
        selected_texts.mapInArrow(
            serialize_batches, "id long, shingles binary"
        ).distinct()
    )


def _group_by_tile(
    assignments: DataFrame, sets: DataFrame, *columns: str
) -> GroupedData:
    """Explode ``tiles`` and group by ``leader`` and ``tile``, keeping ``id``, ``shingles`` and the given columns."""
    joined = assignments.join(hint_sort_merge(sets), "id")
    return joined.selectExpr(
        "leader", "explode(tiles) AS tile", "id", "shingles", *columns
    ).groupBy("leader", "tile")


def _deserialize_shingle_sets(tile: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(serialized, np.uint64)
        for serialized in tile["shingles"].to_pylist()
    ]


def _tile_ids_expr(blocks: str) -> str:
    """Return SQL for the tile ids pairing a row's ``block`` with each of ``blocks``. A tile id packs both block ids."""
    return f"transform({blocks}, other -> shiftleft(least(block, other), 32) + greatest(block, other))"


def _find_spanning_edges(
    assignments: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare the sets within each tile and return the edges of a spanning forest per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        adjacency = similarity.linked_overlaps(_deserialize_shingle_sets(tile)) > 0
        edges = tile["id"].to_numpy()[
            np.array(find_spanning_forest(adjacency), np.int64).reshape(-1, 2)
        ]
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    return stage_table(
        _group_by_tile(assignments, sets).applyInArrow(verify_tile, "a long, b long")
    )


def _find_all_edges(
    assignments: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare all block pairs in each candidate group and return the distinct edges with their ``similarity``."""

    def verify_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        blocks = tile["block"].to_numpy()
        tile_sets = _deserialize_shingle_sets(tile)
        sizes = np.array(list(map(len, tile_sets)))
        overlaps = similarity.linked_overlaps(tile_sets)
        first_block, second_block = divmod(key[1].as_py(), 1 << 32)
        tile_pair_mask = (blocks[:, None] != blocks) | (first_block == second_block)
        left, right = np.nonzero((overlaps > 0) & (ids[:, None] < ids) & tile_pair_mask)
        overlap = overlaps[left, right]
        return pa.table(
            {
                "a": ids[left],
                "b": ids[right],
                "similarity": overlap / (sizes[left] + sizes[right] - overlap),
            }
        )

    num_blocks = f"ceil(blocks / {INITIAL_BLOCK_DIVISOR})"
    with_blocks = assignments.withColumn(
        "block", F.expr(f"pmod(xxhash64(id), {num_blocks})")
    )
    with_tiles = with_blocks.withColumn(
        "tiles", F.expr(_tile_ids_expr(f"sequence(0L, {num_blocks} - 1)"))
    )
    edges = _group_by_tile(with_tiles, sets, "block").applyInArrow(
        verify_tile, "a long, b long, similarity double"
    )
    return stage_table(summarize(edges, ["a", "b"], similarity="max(similarity)"))


def _assign_initial_tiles(members: DataFrame, block_seats: int) -> DataFrame:
    """Hash-partition each candidate group with multiple sets into small ``blocks``.

    A sample of probe sets is also assigned to a second block to connect the blocks.
    """
    initial_capacity = max(block_seats // INITIAL_BLOCK_DIVISOR, 2)
    group_sizes = summarize(
        members,
        ["leader"],
        n="count(*)",
        blocks=f"ceil(sum(seats) / {initial_capacity})",
    )
    with_block_counts = SizedTable.of(
        stage_table(group_sizes.filter("n > 1").drop("n"))
    ).joined_to(members, ["leader"])
    primary_block = "pmod(xxhash64(id), blocks)"
    probe_block = "pmod(xxhash64(id, 1), blocks)"
    tiles = f"array_distinct(array({primary_block}, if(pmod(xxhash64(id, 2), {PROBE_SAMPLE_DIVISOR}) = 0, {probe_block}, {primary_block})))"
    return stage_table(with_block_counts.withColumn("tiles", F.expr(tiles)))


def _assign_remaining_tiles(
    multi_block_groups: DataFrame, components: DataFrame, block_seats: int
) -> DataFrame:
    """Assign tiles covering every pair that may still need an edge in multi-block candidate groups.

    Sets in a group's largest component are already connected to each other. All other sets are assigned to the
    first ``stray_blocks`` blocks, each of which is compared with every block.
    """
    with_components = multi_block_groups.join(
        hint_sort_merge(components.toDF("id", "component")), "id", "left"
    )
    members = stage_table(
        with_components.selectExpr(
            "leader", "id", "seats", "coalesce(component, id) AS component"
        )
    )
    layout = summarize(
        summarize(members, ["leader", "component"], seats="sum(seats)"),
        ["leader"],
        main="max(struct(seats, component)).component",
        main_blocks=f"ceil(max(seats) / {block_seats})",
        stray_blocks=f"ceil((sum(seats) - max(seats)) / {block_seats})",
    )
    block = "if(component = main, stray_blocks + pmod(xxhash64(id), main_blocks), pmod(xxhash64(id), stray_blocks))"
    blocks_to_compare = (
        "sequence(0L, stray_blocks - 1 + if(component = main, 0, main_blocks))"
    )
    tiles = _tile_ids_expr(blocks_to_compare)
    unresolved = SizedTable.of(
        stage_table(layout.filter("stray_blocks > 0"))
    ).joined_to(members, ["leader"])
    return stage_table(
        unresolved.withColumn("block", F.expr(block)).selectExpr(
            "leader", "id", f"{tiles} AS tiles"
        )
    )


@dataclass(frozen=True)
class _Candidates:
    """Output of candidate generation, ready for verification.

    Attributes:
        profiles: Each row's ``id``, ``size`` and ``fingerprint``.
        originals: The minimum id (``original``, the representative) and maximum id (``last``) of each distinct
            non-empty set.
        seated: Candidate group and initial tile assignments of the representatives.
        sets: Serialized shingle sets for the ids in ``seated``.
    """

    profiles: DataFrame
    originals: DataFrame
    seated: DataFrame
    sets: DataFrame


def _find_candidates(
    docs: DataFrame, similarity: Similarity, boundary: int | None, block_seats: int
) -> _Candidates:
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), to_utf8_bytes("text").alias("text")
    )
    levels = _broadcast_frequency_levels(texts, similarity)
    profiles = _profile_sets(texts, similarity, levels)
    originals = stage_table(
        summarize(
            profiles.filter(JOINABLE_PREDICATE),
            ["fingerprint"],
            original="min(id)",
            last="max(id)",
        )
    )
    texts_with_id = texts.filter("id IS NOT NULL")
    postings = _build_postings(
        texts_with_id,
        similarity,
        levels,
        find_optimal_boundary(profiles) if boundary is None else boundary,
    )
    candidate_postings = _filter_candidate_postings(
        postings, _select_representatives(profiles, originals), similarity.percent
    )
    assignments = _assign_initial_tiles(
        _build_candidate_groups(candidate_postings, similarity.percent), block_seats
    )
    return _Candidates(
        profiles,
        originals,
        assignments,
        _serialize_shingle_sets(texts_with_id, assignments.select("id"), similarity),
    )


def _build_duplicate_edges(candidates: _Candidates) -> DataFrame:
    """Build an edge from each exact duplicate to the smallest id with the same shingle set."""
    joinable = candidates.profiles.filter(JOINABLE_PREDICATE).select(
        "id", "fingerprint"
    )
    duplicates = salted_join(
        joinable, candidates.originals.filter("original < last"), ["fingerprint"]
    ).filter("id != original")
    return stage_table(duplicates.selectExpr("id AS a", "original AS b"))


def _find_components(
    candidates: _Candidates, similarity: Similarity, block_seats: int
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has an edge."""
    edges = _build_duplicate_edges(candidates).unionAll(
        _find_spanning_edges(candidates.seated, candidates.sets, similarity)
    )
    components = stage_table(connected_components(edges))
    remaining = _assign_remaining_tiles(
        candidates.seated.filter("blocks > 1"), components, block_seats
    )
    if (
        not remaining.isEmpty()
        and not (
            extra_edges := _find_spanning_edges(remaining, candidates.sets, similarity)
        ).isEmpty()
    ):
        components = stage_table(
            connected_components(components.toDF("a", "b").unionAll(extra_edges))
        )
    return components


@dataclass(frozen=True)
class JaccardJoin:
    """Result of a Jaccard self-join. Documents with identical shingle sets are grouped into one equivalence class.

    Attributes:
        members: Each row's ``doc_id``, ``n_shingles`` and ``class_id`` (the smallest id with the same set).
        links: One row per pair of matching classes, with ``a < b`` and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other rows in the same class or in a matching class."""
        joinable = self.members.filter("n_shingles > 0 AND class_id IS NOT NULL")
        class_sizes = stage_table(summarize(joinable, ["class_id"], n="count(*)"))
        directed_edges = self.links.selectExpr(
            "stack(2, a, b, b, a) AS (class_id, partner)"
        )
        neighbour_sizes = salted_join(
            directed_edges, class_sizes, ["class_id"]
        ).selectExpr("partner AS class_id", "n")
        counts = summarize(
            neighbour_sizes.unionAll(class_sizes.selectExpr("class_id", "n - 1")),
            ["class_id"],
            n_links="sum(n)",
        )
        unjoinable = self.members.filter(
            "n_shingles = 0 OR class_id IS NULL"
        ).selectExpr("*", "0L AS n_links")
        return unjoinable.unionByName(
            salted_join(joinable, stage_table(counts), ["class_id"])
        )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
    boundary: int | None = None,
    block_seats: int = BLOCK_CAPACITY,
) -> JaccardJoin:
    """Self-join rows (``doc_id``, ``text``) using the same shingling and inclusive threshold as ``jaccard_components``.

    Exact duplicates are never expanded into pairs, but n distinct, mutually similar texts produce n (n - 1) / 2
    edges. Use ``jaccard_components`` if only the clusters are needed.

    A null or blank text forms its own class with no edges, and a row with a null id has a null class. Distinct
    sets with the same smallest id share a class, whose edges take the highest similarity of any of those sets.
    Other columns are ignored, and empty input produces empty results.
    """
    similarity = _build_similarity(shingle_words, percent)
    with releasing_shuffles(docs.sparkSession):
        candidates = _find_candidates(docs, similarity, boundary, block_seats)
        edges = _find_all_edges(candidates.seated, candidates.sets, similarity)
    with_class_ids = salted_join(
        candidates.profiles.filter(JOINABLE_PREDICATE),
        candidates.originals,
        ["fingerprint"],
    )
    unjoinable = candidates.profiles.filter(f"NOT ({JOINABLE_PREDICATE})").selectExpr(
        "id", "size", "id AS original"
    )
    members = with_class_ids.select(unjoinable.columns).unionAll(unjoinable)
    return JaccardJoin(members.toDF("doc_id", "n_shingles", "class_id"), edges)


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
    boundary: int | None = None,
    block_seats: int = BLOCK_CAPACITY,
) -> DataFrame:
    """Cluster rows (``doc_id``, ``text``) and return ``doc_id``, ``n_shingles`` and ``component_id`` for each.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains the distinct shingles of its
    whole text, compared by 64-bit hash; a text shorter than ``shingle_words`` is a single shingle. Two documents
    match when their intersection is at least ``percent`` of their union, so the threshold is inclusive.
    ``component_id`` is the smallest id in the document's connected component, including its own.

    A null or blank text has an empty set and no edges. A row with a null id has no edges and a null component.
    Rows with duplicate ids are all returned, and the id gets the edges of all its texts. Other columns are
    ignored. ``boundary`` and ``block_seats`` override how the work is partitioned and never affect the result.
    """
    similarity = _build_similarity(shingle_words, percent)
    with releasing_shuffles(docs.sparkSession):
        candidates = _find_candidates(docs, similarity, boundary, block_seats)
        components = _find_components(candidates, similarity, block_seats)
    min_ids = stage_table(summarize(components, ["component"], smallest="min(node)"))
    labels = (
        SizedTable.of(min_ids)
        .joined_to(components, ["component"])
        .selectExpr("node AS id", "smallest")
    )
    labelled = candidates.profiles.join(hint_sort_merge(labels), "id", "left")
    return labelled.selectExpr(
        "id AS doc_id", "size AS n_shingles", "coalesce(smallest, id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_components`` cluster, unchanged.

    If multiple rows have that id, the one with the smallest text hash is kept. Rows with a null id are all kept.
    """
    canonical_ids = jaccard_components(docs, shingle_words, percent).filter(
        "doc_id = component_id"
    )
    canonical_ids = stage_table(summarize(canonical_ids, ["doc_id"], n="count(*)"))

    def filter_by_ids(ids: DataFrame) -> DataFrame:
        return docs.join(
            hint_sort_merge(ids), docs["doc_id"] == ids["doc_id"], "left_semi"
        )

    retained_docs = filter_by_ids(canonical_ids.filter("n = 1")).unionAll(
        docs.filter("doc_id IS NULL")
    )
    if (duplicate_ids := canonical_ids.filter("n > 1")).isEmpty():
        return retained_docs
    row_col = unique_column_name(docs, "row")
    deduplicated = (
        filter_by_ids(duplicate_ids)
        .groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), F.xxhash64("text")).alias(row_col))
    )
    return retained_docs.unionAll(deduplicated.select(f"{row_col}.*"))
