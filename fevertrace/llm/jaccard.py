"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering.

1. Documents with the same shingle set are deduplicated. Counting the shingles in one hash range
   then prunes most sets, as they have too many unique shingles to link to any other set.
2. The remaining sets are reduced to their shared tokens (``shingle_sets``). Sets with the same size
   and tokens, such as copies of a page with different timestamps, are merged into one profile.
3. Prefix filtering: two profiles can link only if they have one of their rarest tokens in common.
   Such profiles are assigned to a common block.
4. Blocks are split into tiles of bounded size, each indexed as a signature tree. Spark pairs the
   roots with compatible size ranges, and tasks traverse each pair of trees (``signature_trees``).
5. Each task emits a link count and one edge per profile instead of all matching pairs. Connected
   components are computed from these edges.

In a large block, each tile is first compared with only a few others. This merges most of a large
near-duplicate cluster into one group, whose tiles then only need comparing with tiles outside it.

No approximation is used. Shingles and sets are identified by 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fevertrace.functions.generators import explode_records
from fevertrace.functions.moments import varies
from fevertrace.llm.arrays import run_offsets
from fevertrace.llm.columns import temp_column_name, with_struct_fields
from fevertrace.llm.shingle_sets import (
    SET_KEY,
    summarise_shingle_set,
    compute_overlap_bounds,
    compute_screening_fraction,
    shared_tokens,
)
from fevertrace.llm.signature_trees import link_tiles
from fevertrace.operators.graph import connected_components
from fevertrace.operators.joins import Lookup
from fevertrace.operators.ranking import add_running_totals
from fevertrace.sources.folders import leaves_only_result, materialise

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Exclusive upper bounds on a tile's shared shingles and profiles, not counting its last profile.
TILE_SHINGLES = 2**19
TILE_PROFILES = 2**10
# Number of preceding tiles in a block that each tile is compared with before groups are known.
FIRST_REACH = 3
TILE_PAIR = ("block", "left_tile", "right_tile")
ROWS_PER_BATCH = 10_000


@leaves_only_result
def similarity_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = False,
) -> DataFrame:
    """Cluster ``doc_id, text`` rows and return ``doc_id, n_shingles, component_id`` for each.

    Texts are split on ASCII whitespace, and A-Z are lower-cased. A shingle set holds the distinct
    ``width``-word n-grams of the full text; a text with fewer words is a single shingle. Two rows
    are linked if their Jaccard similarity is greater than or equal to ``threshold``.
    ``component_id`` is the smallest id in the row's connected component.

    ``count_links`` adds each row's exact ``n_links``. This requires comparing all pairs of distinct
    texts in a group, which takes quadratic time.

    A null text or one without words has an empty set and no links. Duplicate rows are all returned
    and link to each other. Rows with a null id are included, but ``component_id`` is null only if
    every id in the component is null. Other columns are ignored, and empty input returns no rows.
    """
    exact_threshold = Fraction(str(threshold)).limit_denominator(10**6)
    if not 0 < exact_threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rows = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    set_summary = summarise_shingle_set(
        "text", width, compute_screening_fraction(exact_threshold)
    )
    doc_summaries = materialise(with_struct_fields(rows, set_summary).drop("text"))
    sets = materialise(
        doc_summaries.where(col("size") > 0)
        .groupBy(*SET_KEY, "n_screened", "probes")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("n_copies"),
            F.min("text_hash").alias("text_hash"),
        )
    )
    candidates = _find_candidates(rows, doc_summaries, sets, width, exact_threshold)
    clustered_sets = (
        sets.join(
            _cluster_candidates(candidates, exact_threshold, count_links),
            list(SET_KEY),
            "left",
        )
        .select(
            *SET_KEY,
            coalesce("component_id", "first_id").alias("component_id"),
            (col("n_copies") - 1 + zeroifnull("n_links")).alias("n_links"),
        )
        .where(col("n_links") > 0)
    )
    clustered_docs = Lookup(clustered_sets, SET_KEY).attach(
        doc_summaries.drop("probes"), "left"
    )
    return clustered_docs.select(
        "doc_id",
        col("size").cast("bigint").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        *([zeroifnull("n_links").alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the row with the smallest id in each ``similarity_groups`` cluster, unchanged.

    Null ids sort last, and ties are broken by text hash. Rows with the same id and text are
    deduplicated. Apart from that, all texts without words are kept.
    """
    key_col = temp_column_name()
    keep_one_col = temp_column_name()
    row_key = struct(
        isnull("doc_id").alias("is_unnamed"),
        col("doc_id").alias("id"),
        xxhash64("text").alias("text_hash"),
    )
    groups = similarity_groups(
        docs.select(row_key.alias("doc_id"), "text"), width, threshold
    )
    is_representative = col("doc_id") == col("component_id")
    duplicate_lookup = Lookup(
        groups.groupBy(
            col("doc_id").alias(key_col), is_representative.alias(keep_one_col)
        )
        .count()
        .where(~col(keep_one_col) | (col("count") > 1))
        .drop("count"),
        [key_col],
        statistics=[count_if(keep_one_col).alias("n_repeated")],
    )
    same_keys = groups.withColumnRenamed("doc_id", key_col)
    flagged_docs = duplicate_lookup.attach(
        docs.withColumn(key_col, row_key), "left", same_keys
    )
    deduplicated = flagged_docs.where(isnull(keep_one_col))
    if duplicate_lookup.summary.n_repeated:
        deduplicated = deduplicated.union(
            flagged_docs.where(keep_one_col).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col, keep_one_col)


def _meets_threshold(overlap: Column, union: Column, threshold: Fraction) -> Column:
    return overlap * threshold.denominator >= union.cast("bigint") * threshold.numerator


@leaves_only_result
def _find_candidates(
    rows: DataFrame,
    described: DataFrame,
    sets: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the sets that share enough shingles to link, with their tokens and ``profile``."""
    overlap_bounds = compute_overlap_bounds(
        rows.select("text"), sets, width, compute_screening_fraction(threshold)
    )
    candidate_sets = materialise(
        overlap_bounds.where(
            _meets_threshold(col("max_overlap"), col("size"), threshold)
        )
    )
    # One text per set is enough. Another text with the same hash would only add work.
    text_hash_lookup = Lookup(
        candidate_sets.select("text_hash"), ["text_hash"], is_stored=True
    )
    texts = text_hash_lookup.attach(rows, "semi", same_keys=described).select("text")
    return (
        shared_tokens(texts, candidate_sets, width)
        .where(_meets_threshold(col("shared"), col("size"), threshold))
        .join(candidate_sets.select(*SET_KEY, "first_id", "n_copies"), list(SET_KEY))
        .withColumn("profile", xxhash64("size", "tokens"))
    )


def _cluster_candidates(
    candidates: DataFrame, threshold: Fraction, find_all: bool
) -> DataFrame:
    """Return ``component_id`` and the ``n_links`` found for each set that links to another."""
    profiles = materialise(
        candidates.groupBy("profile", "size", "shared", "tokens", "weights").agg(
            count("*").alias("n_sets"),
            F.sum("n_copies").alias("n_docs"),
            F.min("first_id").alias("first_id"),
        )
    )
    links = _link_profiles(profiles, threshold, find_all)
    link_counts = links.groupBy("profile").agg(F.sum("n_links").alias("n_outside"))
    components = connected_components(links.select("profile", "anchor")).toDF(
        "profile", "group"
    )

    # The intersection of two sets in the same profile is exactly the profile's shared shingles.
    size = col("size").cast("bigint")
    shared = col("shared")
    links_within_profile = _meets_threshold(shared, 2 * size - shared, threshold)
    linked_profiles = materialise(
        profiles.join(link_counts, "profile", "left")
        .where(isnotnull("n_outside") | links_within_profile & (col("n_sets") > 1))
        .join(components, "profile", "left")
        .select(
            "profile",
            "first_id",
            coalesce("group", "profile").alias("group"),
            when(links_within_profile, col("n_docs")).alias("n_inside"),
            "n_outside",
        )
    )
    component_ids = linked_profiles.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    clustered_profiles = (
        Lookup(component_ids, ["group"])
        .attach(linked_profiles)
        .drop("group", "first_id")
    )
    n_links = zeroifnull(col("n_inside") - col("n_copies")) + zeroifnull("n_outside")
    return (
        Lookup(clustered_profiles, ["profile"], is_stored=True)
        .attach(candidates.select(*SET_KEY, "profile", "n_copies"))
        .select(*SET_KEY, "component_id", n_links.alias("n_links"))
    )


def _link_profiles(
    profiles: DataFrame, threshold: Fraction, find_all: bool
) -> DataFrame:
    """Find all links, or enough to determine the components, in the ``_join_tiles`` format."""
    members = _assign_blocks(profiles, threshold).withColumn(
        "group", lit(None).cast("bigint")
    )
    size_order = ["group", "size", "shared", "profile"]
    if find_all:
        return _join_tiles(_assign_tiles(members, size_order), profiles, threshold)

    # ``profile`` is a hash, so ordering by it makes each tile an unbiased sample of its block.
    hash_tiles = _assign_tiles(members, ["profile"])
    links = _join_tiles(hash_tiles, profiles, threshold, FIRST_REACH)
    block_spans = hash_tiles.groupBy("block").agg(
        (F.max("tile") - F.min("tile")).alias("span")
    )
    large_blocks = block_spans.where(col("span") > FIRST_REACH)
    if large_blocks.isEmpty():
        return links
    known_groups = connected_components(links.select("profile", "anchor")).toDF(
        "profile", "group"
    )
    remaining_members = (
        Lookup(large_blocks, ["block"]).attach(hash_tiles, "semi").drop("group")
    )
    grouped_tiles = _assign_tiles(
        remaining_members.join(known_groups, "profile", "left"), size_order
    )
    return links.union(_join_tiles(grouped_tiles, profiles, threshold))


def _join_tiles(
    members: DataFrame,
    profiles: DataFrame,
    threshold: Fraction,
    reach: int | None = None,
) -> DataFrame:
    """Return a link count and one ``anchor`` for each linked ``profile`` in each tile pair."""
    sides = [
        {"tile": col("left_tile"), "is_right": False},
        {"tile": nullif("right_tile", "left_tile"), "is_right": True},
    ]
    pair_tiles = _tile_pairs(members, threshold, reach).select(
        *TILE_PAIR, explode_records(sides)
    )
    spark = profiles.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return materialise(
        members.select("block", "tile", "profile", "earlier_blocks")
        .join(profiles, "profile")
        .join(pair_tiles, ["block", "tile"])
        # Fix the partition count: this stage is CPU-heavy, so data size must not set parallelism.
        .repartition(
            max(n_partitions, spark.sparkContext.defaultParallelism), *TILE_PAIR
        )
        .sortWithinPartitions(*TILE_PAIR, "profile")
        .mapInArrow(
            lambda batches: _summarise_links(batches, threshold),
            "profile bigint, anchor bigint, n_links bigint",
        )
    )


def _assign_blocks(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per profile and block, such that any two linked profiles share a block.

    The first token common to two linked profiles is in both of their prefixes. A prefix consists of
    the tokens at which the remaining weight still meets the threshold. A token's block id is the
    smallest profile with that token in its prefix, so a group's many tokens map to few blocks.
    """

    def extend_prefix(acc: Column, weight: Column) -> Column:
        in_prefix = _meets_threshold(acc.left, col("size"), threshold).cast("int")
        return struct((acc.left - weight).alias("left"), (acc.n + in_prefix).alias("n"))

    initial_state = struct(col("shared").alias("left"), lit(0).alias("n"))
    prefix = F.slice("tokens", 1, aggregate("weights", initial_state, extend_prefix).n)
    prefix_tokens = profiles.select(
        "profile", "size", "shared", explode(prefix).alias("token")
    )
    token_blocks = prefix_tokens.groupBy("token").agg(
        F.min("profile").alias("block"), count("*").alias("n")
    )
    return (
        Lookup(token_blocks.where(col("n") > 1).drop("n"), ["token"])
        .attach(prefix_tokens)
        .groupBy("profile", "size", "shared")
        .agg(sort_array(collect_set("block")).alias("blocks"))
        .select("*", posexplode("blocks").alias("n_earlier", "block"))
        .withColumn("earlier_blocks", F.slice("blocks", 1, col("n_earlier")))
        .drop("blocks", "n_earlier")
    )


def _assign_tiles(members: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Split blocks into tiles in ``order_by`` order, so large blocks are spread across tasks."""
    load = greatest("shared", lit(TILE_SHINGLES // TILE_PROFILES))
    with_load = members.withColumn("load", least(load, lit(TILE_SHINGLES)))
    with_totals = add_running_totals(with_load, ["block", *order_by], "load")
    return materialise(
        with_totals.withColumn("tile", expr(f"before div {TILE_SHINGLES}"))
    )


def _tile_pairs(
    members: DataFrame, threshold: Fraction, reach: int | None
) -> DataFrame:
    """Return the pairs of tiles (tree roots) within each block whose size ranges allow a link.

    Each tile is paired with itself and up to ``reach`` preceding tiles. Tiles that contain only one
    known group are contiguous, and are paired only with tiles before that group's first such tile.
    """
    is_single_group = (count("group") == count("*")) & ~varies(col("group"))
    roots = members.groupBy("block", "tile").agg(
        F.min("size"), F.max("shared"), when(is_single_group, F.min("group"))
    )
    left = roots.toDF("block", "left_tile", "left_size", "left_shared", "left_group")
    right = roots.toDF(
        "block", "right_tile", "right_size", "right_shared", "right_group"
    )
    tile = col("right_tile")
    first_tile = greatest(
        F.min(tile).over(Window.partitionBy("block")), tile - lit(reach)
    )
    tile_before_group = F.min(tile).over(Window.partitionBy("block", "right_group")) - 1
    last_tile = when(isnull("right_group"), tile).otherwise(tile_before_group)
    overlap = least("left_shared", "right_shared")
    union = greatest("left_size", overlap) + greatest("right_size", overlap) - overlap
    return (
        right.withColumns({"first": first_tile, "last": last_tile})
        .where(col("first") <= col("last"))
        .withColumn("left_tile", explode(sequence("first", "last")))
        .join(left, ["block", "left_tile"])
        .where(_meets_threshold(overlap, union, threshold))
    )


def _summarise_links(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for sets in _group_by_tile_pair(batches):
        buffer.append(_summarise_tile_pair(sets, *link_tiles(sets, threshold)))
        n_buffered += len(sets)
        if n_buffered >= ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _group_by_tile_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into one batch per tile pair.

    Most pairs have only two rows, too few to justify a separate batch from Spark.
    """

    def iter_keyed_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            keys = np.stack([batch[name].to_numpy() for name in TILE_PAIR])
            for start, end in pairwise(run_offsets(*keys).tolist()):
                yield keys[:, start].tolist(), batch[start:end]

    for _, group in groupby(iter_keyed_slices(), key=lambda item: item[0]):
        yield pa.concat_batches([rows for _, rows in group])


def _summarise_tile_pair(
    sets: pa.RecordBatch, src: np.ndarray, dst: np.ndarray
) -> pa.RecordBatch:
    """Return each linked profile's count of linked documents and its component's first profile."""
    profiles = sets["profile"].to_numpy()
    n_docs = sets["n_docs"].to_numpy()
    n_links = np.zeros(len(sets), np.int64)
    np.add.at(n_links, src, n_docs[dst])
    np.add.at(n_links, dst, n_docs[src])

    anchors = np.arange(len(sets))
    while len(src):
        np.minimum.at(anchors, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(anchors, anchors[anchors]):
            anchors = anchors[anchors]
        is_unmerged = anchors[src] != anchors[dst]
        src = anchors[src[is_unmerged]]
        dst = anchors[dst[is_unmerged]]

    linked_indices = np.flatnonzero(n_links)
    columns = [
        profiles[linked_indices],
        profiles[anchors[linked_indices]],
        n_links[linked_indices],
    ]
    return pa.record_batch(columns, names=["profile", "anchor", "n_links"])
