"""Approximate nearest neighbour search by inner product, using an LSH forest.

Each tree hashes a vector to a bit string of random hyperplane signs and is stored as a sorted array
of those hashes, so a subtree is a range with a common prefix. A query descends to its longest prefix
match, then ascends all trees synchronously, scoring new candidates as the ranges widen (Bawa, Condie
and Ganesan, 2005). It stops once a vector as good as its k-th best would have been found with the
target probability (Aumüller, Christiani, Pagh and Vesterli, 2019), so the recall guarantee holds
for any data and only the cost varies.

Vectors are hash-partitioned into shards of bounded size, each with its own forest, and every block
of queries is searched against every shard. Shards are processed in waves of increasing size, and a
query's k-th best score so far is its score threshold (``floor``) in the next wave. With more vectors
a query can therefore stop earlier in each forest, and the number of candidates it emits grows only
with the number of waves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from fevertrace.llm.arrays import from_list_array, is_run_start, concat_ranges
from fevertrace.operators.joins import Lookup
from fevertrace.operators.ranking import top_k
from fevertrace.sources.folders import (
    leaves_only_result,
    materialise,
    materialise_with_metrics,
)

HASH_BITS = 48
# Approximate size limits for a shard or query block, in vectors or components, whichever is hit first.
SHARD_VECTORS = 2**14
BLOCK_QUERIES = 2**12
GROUP_COMPONENTS = 2**22
# Shards in the first wave. Each later wave multiplies the total number searched by WAVE_GROWTH.
MIN_SHARDS = 4
WAVE_GROWTH = 8
TASK = ("shard", "block", "dimensions")
# Queries per ascent batch. A batch of this size uses less memory than building the forest.
BATCH_QUERIES = 32
# Copying this fraction of a shard's rows per query costs at least as much as a full matrix product.
MAX_COPIED_SHARE = 1 / 8
# Tolerance relative to the product of the norms, well above an inner product's rounding error.
ROUNDING_MARGIN = 1e-9
NEIGHBOUR = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@leaves_only_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    n_trees: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` approximate nearest neighbours.

    Both inputs need an integer ``vec_id`` and an ``embedding``. The score is the exact inner
    product in double precision. Ranks start at 1, ties go to the smaller id, and a query never
    matches its own id. Each true neighbour is found with probability at least ``recall``; a recall
    of 1 makes the search exhaustive.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or have a null or
    non-finite component. Only vectors of equal dimension are compared. Rows are deduplicated, and
    an id with multiple vectors is ranked by its best score. If there are fewer than ``k``
    candidates, all are returned; with no candidates or no queries, the result is empty. Other
    columns are ignored.
    """
    if not 0 < recall <= 1:
        raise ValueError("the recall must be above 0 and at most 1")
    index_df, n_shards = _prepare_vectors(vectors, SHARD_VECTORS)
    query_df, n_blocks = _prepare_vectors(queries, BLOCK_QUERIES)
    n_shards = max(n_shards, MIN_SHARDS)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if len(shard) == 0 or len(block) == 0:
            return NEIGHBOUR.empty_table()
        forest = Forest.grow(shard["vec_id"].to_numpy(), _matrix(shard), n_trees, seed)
        floors = block["floor"].fill_null(-math.inf).to_numpy()
        return forest.search(
            block["vec_id"].to_numpy(), _matrix(block), k, recall, floors
        )

    index_df = index_df.withColumn("shard", _assign_hash_group(n_shards))
    query_df = query_df.withColumn("block", _assign_hash_group(n_blocks))
    best = None
    for wave in _iter_shard_waves(n_shards):
        shards = index_df.where(col("shard").between(wave[0], wave[-1]))
        blocks = _with_score_thresholds(query_df, best, k)
        matches = (
            _group_by_task(shards.withColumn("block", _explode_groups(range(n_blocks))))
            .cogroup(_group_by_task(blocks.withColumn("shard", _explode_groups(wave))))
            .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
        )
        best = _top_k_per_query(
            matches if best is None else matches.union(best.select(*matches.columns)), k
        )
        if wave.stop < n_shards:
            best = materialise(best)
    return best


def _iter_shard_waves(n_shards: int) -> Iterator[range]:
    """Yield consecutive ranges of shard numbers that grow by a factor of ``WAVE_GROWTH``."""
    start, stop = 0, MIN_SHARDS
    while start < n_shards:
        yield range(start, min(stop, n_shards))
        start, stop = stop, stop * WAVE_GROWTH


def _with_score_thresholds(
    queries: DataFrame, best: DataFrame | None, k: int
) -> DataFrame:
    """Add each query's k-th best score so far as ``floor``, or null if it has fewer than k matches."""
    if best is None:
        return queries.withColumn("floor", lit(None).cast("double"))
    floors = (
        best.where(col("rank") == k).select("query_id", "score").toDF("vec_id", "floor")
    )
    return Lookup(floors, ["vec_id"], is_stored=True).attach(queries, "left")


def _group_by_task(rows: DataFrame) -> GroupedData:
    # Pin the partition count: the work is compute-heavy, so data size must not decide parallelism.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_partitions, *TASK).groupBy(*TASK)


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring distinct ids for each query."""
    max_scores = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    best = top_k(max_scores, [desc("score"), "vec_id"], k, by=["query_id"])
    return best.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _prepare_vectors(vectors: DataFrame, group_size: int) -> tuple[DataFrame, int]:
    """Materialise the distinct valid rows and return them with the number of groups they need."""
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    valid_df = vectors.select(
        col("vec_id").cast("bigint"), embedding, size(embedding).alias("dimensions")
    ).where(col("vec_id").isNotNull() & is_finite & exists(embedding, lambda x: x != 0))
    row_load = greatest(lit(1 / group_size), col("dimensions") / GROUP_COMPONENTS)
    total_load = zeroifnull(F.sum(row_load)).alias("load")
    materialised_df, metrics = materialise_with_metrics(valid_df.distinct(), total_load)
    return materialised_df, math.floor(metrics.load) + 1


def _assign_hash_group(n_groups: int) -> Column:
    """Assign a group by hashing the whole row, so an id with many vectors does not cause skew."""
    return pmod(xxhash64("vec_id", "embedding"), lit(n_groups)).cast("int")


def _explode_groups(groups: range) -> Column:
    return explode(sequence(lit(groups[0]), lit(groups[-1])))


def _matrix(rows: pa.Table) -> np.ndarray:
    return (
        from_list_array(rows["embedding"])[0].astype(np.float64).reshape(len(rows), -1)
    )


@dataclass(frozen=True)
class Forest:
    """The LSH forest for one shard. ``keys`` holds all hashes, each prefixed with its tree index."""

    ids: np.ndarray
    vectors: np.ndarray
    norm_range: tuple[float, float]
    planes: np.ndarray
    keys: np.ndarray
    rows: np.ndarray

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, n_trees: int, seed: int
    ) -> "Forest":
        """Build a forest that indexes every vector in every tree."""
        shape = (n_trees, vectors.shape[1], HASH_BITS)
        planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        unit_vectors, norms = _normalise_vectors(vectors)
        keys = _compute_lsh_keys(unit_vectors, planes)
        rows = np.argsort(keys, axis=1)
        keys = np.take_along_axis(keys, rows, axis=1).ravel()
        norm_range = (float(norms.min()), float(norms.max()))
        return cls(
            ids, vectors, norm_range, planes, keys, rows.astype(np.int32).ravel()
        )

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        recall: float,
        floors: np.ndarray | float = -math.inf,
    ) -> pa.Table:
        """Return the top ``k`` matches per query, excluding those clearly below its score threshold."""
        unit_vectors, norms = _normalise_vectors(queries)
        keys = np.ascontiguousarray(_compute_lsh_keys(unit_vectors, self.planes).T)
        norms, floors, matches = (
            norms.tolist(),
            np.broadcast_to(floors, len(ids)).tolist(),
            [],
        )
        batches = (
            slice(start, start + BATCH_QUERIES)
            for start in range(0, len(ids), BATCH_QUERIES)
        )
        candidates = chain.from_iterable(
            self.ascend(
                ids[batch],
                queries[batch],
                norms[batch],
                keys[batch],
                k,
                recall,
                floors[batch],
            )
            for batch in batches
        )
        for query_id, query, rows in zip(ids, queries, candidates, strict=True):
            # Sum left to right so identical vectors get identical scores regardless of position.
            scores = np.cumsum(self.vectors[rows] * query, axis=1)[:, -1].copy()
            best = self._best_per_id(rows, scores)[:k]
            matches.append(
                (np.full(len(best), query_id), self.ids[rows[best]], scores[best])
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*matches, strict=True)], NEIGHBOUR
        )

    def descend(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's insertion point per tree and its longest prefix match in any tree."""
        positions = self._places(keys)
        adjacent_keys = self.keys.take([positions - 1, positions], mode="clip")
        min_xors = (adjacent_keys ^ keys).min(axis=(0, 2)).tolist()
        return positions, np.array(
            [max(HASH_BITS - xor.bit_length(), 0) for xor in min_xors]
        )

    def ascend(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        norms: list[float],
        keys: np.ndarray,
        k: int,
        recall: float,
        floors: list[float],
    ) -> list[np.ndarray]:
        """Widen each query's search until it meets ``recall``, and return its top-k candidate rows.

        The queries advance in lockstep, but each tracks its own depth and candidates.
        """
        scorer = _InnerProductScorer(queries, self.vectors)
        is_seen = self.ids == ids[:, None]
        pending = dict.fromkeys(range(len(ids)), (np.empty(0, np.int32), np.empty(0)))
        starts, depths = self.descend(keys)
        ends, results = starts.copy(), {}
        while active := list(pending):
            left, right = self._subtrees(keys[active], depths[active])
            # Unseen rows can only be in the ranges just added on either side of each subtree.
            new_ranges = np.hstack([left, ends[active]]), np.hstack(
                [starts[active], right]
            )
            starts[active], ends[active] = left, right
            for i, range_starts, range_ends in zip(active, *new_ranges, strict=True):
                rows, scores = pending.pop(i)
                new_rows = _visit_new_rows(
                    self._within(range_starts, range_ends), is_seen[i]
                )
                rows = np.concatenate([rows, new_rows], dtype=np.int32)
                scores = np.concatenate([scores, scorer.score(i, new_rows)])
                kth_best = max(self._kth_best(rows, scores, k), floors[i])
                margin = ROUNDING_MARGIN * norms[i] * self.norm_range[1]
                candidate_idx = np.flatnonzero(~(scores < kth_best - margin))
                target_depth = self._sufficient_depth(kth_best / norms[i], recall)
                if depths[i] <= target_depth:
                    results[i] = rows[candidate_idx]
                else:
                    # Ascend only halfway, since better candidates may still allow an earlier stop.
                    depths[i] = (depths[i] + target_depth) // 2
                    pending[i] = rows[candidate_idx], scores[candidate_idx]
        return [results[i] for i in range(len(ids))]

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Return the insertion points in ``self.keys`` for hashes given as one column per tree."""
        # Search tree by tree: a single tree fits in the CPU cache, but the whole forest does not.
        trees = zip(self.keys.reshape(len(self.planes), -1), keys.T, strict=True)
        positions = np.array(
            [tree.searchsorted(query_keys) for tree, query_keys in trees]
        ).T
        return positions + np.arange(0, len(self.keys), len(self.ids))

    def _subtrees(self, keys: np.ndarray, depths: np.ndarray) -> list[np.ndarray]:
        """Return the start and end of the range matching ``depths`` prefix bits, per query and tree."""
        suffix_mask = (2 ** (HASH_BITS - depths[:, None]) - 1).astype(np.uint64)
        return np.vsplit(
            self._places(np.vstack([keys & ~suffix_mask, (keys | suffix_mask) + 1])), 2
        )

    def _within(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the rows in the given key ranges, once per range that contains them."""
        return self.rows.take(concat_ranges(starts, ends - starts))

    def _kth_best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> float:
        """Return the score of the k-th best id, using a full sort only if there are duplicate ids."""
        if len(rows) < k:
            return -math.inf
        top_idx = np.argpartition(-scores, k - 1)[:k]
        if len(set(self.ids[rows[top_idx]].tolist())) == k:
            return float(scores[top_idx[-1]])
        best = self._best_per_id(rows, scores)
        return float(scores[best[k - 1]]) if len(best) >= k else -math.inf

    def _best_per_id(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the index of each id's best score, in descending score order."""
        order = np.lexsort((self.ids[rows], -scores))
        return order[np.sort(np.unique(self.ids[rows[order]], return_index=True)[1])]

    def _sufficient_depth(self, projection: float, recall: float) -> int:
        """Return the depth needed to find a vector with this query projection at the given recall."""
        min_norm, max_norm = self.norm_range
        cosine = projection / (max_norm if projection > 0 else min_norm)
        if recall == 1 or not cosine > -1:
            return 0
        collision_prob = 1 - math.acos(min(cosine, 1 - ROUNDING_MARGIN)) / math.pi
        recall_per_tree = 1 - (1 - recall) ** (1 / len(self.planes))
        return math.floor(math.log(recall_per_tree) / math.log(collision_prob))


@dataclass
class _InnerProductScorer:
    """Computes inner products between a batch of queries and their candidate rows.

    Small candidate sets are copied out of the shard. Copying costs far more than the arithmetic, so
    once any query has many candidates, the batch reads its scores from one cached matrix product.
    """

    queries: np.ndarray
    vectors: np.ndarray
    product: np.ndarray | None = None

    def score(self, query_idx: int, rows: np.ndarray) -> np.ndarray:
        if self.product is None:
            if len(rows) < MAX_COPIED_SHARE * len(self.vectors):
                return self.vectors.take(rows, axis=0) @ self.queries[query_idx]
            self.product = self.queries @ self.vectors.T
        return self.product[query_idx].take(rows)


def _visit_new_rows(rows: np.ndarray, is_seen: np.ndarray) -> np.ndarray:
    """Mark rows as seen and return the previously unseen ones, deduplicated."""
    was_seen = is_seen.copy()
    is_seen[rows.astype(np.intp)] = True
    return np.flatnonzero(is_seen != was_seen)


def _normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and norms, rescaling first to avoid overflow and underflow."""
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / scales, axis=1, keepdims=True)
    return (vectors / scales / scaled_norms).astype(np.float32), (
        scales * scaled_norms
    ).ravel()


def _compute_lsh_keys(unit_vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return a key per tree and vector: the tree index followed by the vector's sign bits."""
    packed = np.zeros((len(planes), len(unit_vectors), 8), np.uint8)
    for tree, normals in enumerate(planes):
        packed[tree, :, : HASH_BITS // 8] = np.packbits(
            unit_vectors @ normals > 0, axis=1
        )
    tree_prefixes = np.arange(len(planes), dtype=np.uint64)[:, None] << np.uint64(
        HASH_BITS
    )
    return packed.view("<u8")[:, :, 0] | tree_prefixes
