"""Approximate nearest neighbour search by cosine similarity: scan one-bit codes, prune by error bound, then rerank.

Vectors are ignored if they are null or zero, contain a null or non-finite value, have a null id or
do not match the index dimension. Rows are deduplicated by id, keeping the lexicographically smallest vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, size

from strayscope.functions.expressions import is_finite, with_columns
from strayscope.llm.columns import column
from strayscope.llm.one_bit_codes import BinaryCodes, Quantizer, unit_vectors
from strayscope.llm.tasks import share, sum_arrays
from strayscope.operators.lookup import repartition_by_key
from strayscope.session import get_shuffle_partitions
from strayscope.settings import SEED
from strayscope.sources.files import resolve_arrow_path, qualify_path
from strayscope.sources.workspace import materialize, new_scratch_path

_CORRECTIONS = ("scale", "offset", "error")
_CELLS_PER_CHUNK = 1 << 19
# Fixed-point scale for summing unit vectors, which makes addition exact and therefore order-independent.
_GRID = 2.0**16
# Each batch multiplies the number of shards searched by this factor, so it finds about factor * k better vectors per query.
_SHARD_BATCH_GROWTH = 8


@dataclass(frozen=True)
class VectorIndex:
    """An index on shared storage. ``rows`` holds each ``id`` with its ``vector``, ``code`` and correction factors."""

    rows: DataFrame
    quantizer: Quantizer


@dataclass(frozen=True)
class _ShardSearch:
    """The quantizer and parameters a task needs to search one index shard."""

    quantizer: Quantizer
    k: int
    skip_own_id: bool
    n_deviations: float

    def improvements(
        self, shard: pa.Table, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield up to ``k`` of the shard's best vectors per query that outrank its cutoff (``bar``, ``bar_id``)."""
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        vectors = _to_unit_vectors(shard["vector"])
        codes = BinaryCodes(
            _to_matrix(shard["code"]).view(np.uint64),
            *(shard[name].to_numpy() for name in _CORRECTIONS),
        )
        for batch in query_batches:
            query_ids, cutoffs, cutoff_ids = (
                batch[name].to_numpy() for name in ("id", "bar", "bar_id")
            )
            queries = _to_unit_vectors(batch["vector"])
            estimates, deviations = self.quantizer.estimate(queries, codes)
            if self.skip_own_id:
                estimates[query_ids[:, None] == ids] = -np.inf
            rows, columns, scores = _rerank(
                queries,
                vectors,
                estimates + self.n_deviations * deviations,
                cutoffs,
                self.k,
            )
            candidates = pa.record_batch(
                {"query_id": query_ids[rows], "vec_id": ids[columns], "score": scores}
            )
            yield candidates.filter(
                (scores > cutoffs[rows]) | (ids[columns] < cutoff_ids[rows])
            )


def build_index(
    vectors: DataFrame,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    seed: int = SEED,
) -> VectorIndex:
    """Quantize all valid vectors of the most common dimension, centred on the mean of their unit vectors."""
    valid_df = _filter_valid_vectors(vectors, vec_id, vector)
    dim_counts = valid_df.groupBy(size("vector").alias("length")).count()
    most_common = dim_counts.orderBy(desc("count"), "length").first()
    dim = most_common["length"] if most_common else 1
    valid_df = _deduplicate_by_id(valid_df, dim)

    def accumulate(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        sums += np.append(
            np.rint(_to_unit_vectors(batch["vector"]) * _GRID).sum(axis=0), len(batch)
        )

    sums = sum_arrays(valid_df, accumulate, (dim + 1,))
    quantizer = Quantizer.around(sums[:-1] / _GRID / max(sums[-1], 1), seed)
    broadcast_quantizer = share(vectors.sparkSession, quantizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = broadcast_quantizer.value.encode(_to_unit_vectors(batch["vector"]))
            packed = pa.FixedSizeListArray.from_arrays(
                codes.words.view(np.int64).ravel(), codes.words.shape[1]
            )
            corrections = [codes.scale, codes.offset, codes.error]
            columns = [*batch.columns, packed.cast(pa.list_(pa.int64())), *corrections]
            yield pa.record_batch(
                columns, names=["id", "vector", "code", *_CORRECTIONS]
            )

    schema = f"{valid_df.schema.toNullable().toDDL()}, code array<long>, scale double, offset double, error double"
    return VectorIndex(materialize(valid_df.mapInArrow(encode, schema)), quantizer)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    skip_own_id: bool = True,
    n_deviations: float = 2.2,
    tile_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

    Ties are broken by smallest id. A vector is reranked if its estimate plus ``n_deviations`` standard
    deviations reaches the current ``k``-th best exact score, so a true neighbour is missed only if its
    estimation error exceeds that margin.

    Neither side is broadcast, and shuffle volume scales with the sum of their sizes, not the product. The
    index is hash-partitioned into shards of about ``tile_bytes`` of vectors. Each task loads one shard and
    streams the queries from shared storage. Shards are searched in growing batches, each using every query's
    ``k``-th best score so far as a cutoff, so most shards rerank few vectors and emit no rows.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    spark = queries.sparkSession
    dim = len(index.quantizer.centre)
    valid_queries = materialize(
        _deduplicate_by_id(_filter_valid_vectors(queries, vec_id, vector), dim)
    )
    n_blocks, n_shards = (
        max(ceil(df.count() * dim * 8 / tile_bytes), 1)
        for df in (valid_queries, index.rows)
    )
    sharded = with_columns(index.rows, {"shard": f"pmod(xxhash64(id), {n_shards})"})
    search = share(spark, _ShardSearch(index.quantizer, k, skip_own_id, n_deviations))

    top_k = _rank_top_k(
        spark.range(0).selectExpr("id AS query_id", "id AS vec_id", "0D AS score"), k
    )
    for shard_batch in _shard_batches(n_shards):
        folder = _write_queries(valid_queries, top_k.where(col("rank") == k), n_blocks)
        n_lanes = min(n_blocks, ceil(get_shuffle_partitions(spark) / len(shard_batch)))
        candidates = _scan(
            sharded.where(col("shard").between(shard_batch[0], shard_batch[-1])),
            folder,
            n_lanes,
            search,
        )
        top_k = materialize(_rank_top_k(top_k.drop("rank").union(candidates), k))
    return top_k


def _shard_batches(n_shards: int) -> Iterator[range]:
    start, end = 0, _SHARD_BATCH_GROWTH
    while start < n_shards:
        yield range(start, min(end, n_shards))
        start, end = end, end * _SHARD_BATCH_GROWTH


def _write_queries(queries: DataFrame, kth_neighbours: DataFrame, n_blocks: int) -> str:
    """Write the queries with their k-th neighbour's score (``bar``) and id (``bar_id``), and return the new folder."""
    spark = queries.sparkSession
    folder = qualify_path(spark, new_scratch_path(spark, "queries"))
    cutoffs = kth_neighbours.selectExpr(
        "query_id AS id", "score AS bar", "vec_id AS bar_id"
    )
    with_cutoffs = queries.join(cutoffs, "id", "left").fillna(
        {"bar": -np.inf, "bar_id": 0}
    )
    with_cutoffs.repartition(n_blocks, "id").write.parquet(folder)
    return folder


def _read_queries(
    folder: str, file_slice: slice, batch_rows: int
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_arrow_path(folder)
    for file_path in sorted(ds.dataset(path, filesystem=filesystem).files)[file_slice]:
        with pq.ParquetFile(file_path, filesystem=filesystem) as parquet_file:
            yield from parquet_file.iter_batches(batch_rows)


def _scan(shards: DataFrame, folder: str, n_lanes: int, search: Broadcast) -> DataFrame:
    """Search each shard for all queries, split into ``n_lanes`` groups so that even a few shards use the full cluster."""

    def scan_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches)
        file_slice = slice(shard["lane"][0].as_py(), None, n_lanes)
        yield from search.value.improvements(
            shard,
            _read_queries(folder, file_slice, ceil(_CELLS_PER_CHUNK / len(shard))),
        )

    replicated_shards = repartition_by_key(
        with_columns(shards, {"lane": f"explode(sequence(0, {n_lanes - 1}))"}),
        ["shard", "lane"],
    )
    return replicated_shards.groupBy("shard", "lane").applyInArrow(
        scan_shard, "query_id long, vec_id long, score double"
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank, "vec_id", "score").where(
        f"rank <= {k}"
    )


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    projected = df.select(
        column(vec_id).cast("long").alias("id"), column(vector).alias("vector")
    )
    return projected.where(
        f"id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> {is_finite('x')})"
    )


def _deduplicate_by_id(df: DataFrame, dim: int) -> DataFrame:
    return (
        df.where(size("vector") == dim)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_unit_vectors(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unit_vectors(_to_matrix(lists))


def _rerank(
    queries: np.ndarray,
    vectors: np.ndarray,
    upper_bounds: np.ndarray,
    prior_cutoffs: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return each query's top ``k`` ``(query, vector, score)`` that reach its cutoff, pruning by ``upper_bounds``.

    The few candidates with the highest bounds are scored first. Their ``k``-th best score tightens the cutoff for the rest.
    """
    shortlist_size = min(4 * k, len(vectors))
    shortlist = np.argpartition(-upper_bounds, shortlist_size - 1, axis=1)[
        :, :shortlist_size
    ]
    query_idx = np.arange(len(queries))[:, None]
    is_eligible = np.isfinite(upper_bounds)
    shortlist_scores = _cosine_similarities(
        queries, vectors, query_idx.repeat(shortlist_size), shortlist.ravel()
    ).reshape(shortlist.shape)
    sorted_scores = np.sort(
        np.where(is_eligible[query_idx, shortlist], shortlist_scores, -np.inf), axis=1
    )
    cutoffs = np.maximum(prior_cutoffs, sorted_scores[:, max(shortlist_size - k, 0)])

    is_candidate = upper_bounds >= cutoffs[:, None] - 1e-9
    is_candidate[query_idx, shortlist] = True
    rows, columns = np.nonzero(is_candidate & is_eligible)
    scores = _cosine_similarities(queries, vectors, rows, columns)
    passing_idx = np.flatnonzero(scores >= cutoffs[rows])
    order = passing_idx[
        np.lexsort((columns[passing_idx], -scores[passing_idx], rows[passing_idx]))
    ]
    top_k_idx = order[
        np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
    ]
    return rows[top_k_idx], columns[top_k_idx], scores[top_k_idx]


def _cosine_similarities(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows))
    pairs_per_chunk = max(_CELLS_PER_CHUNK // vectors.shape[1], 1)
    for start in range(0, len(rows), pairs_per_chunk):
        chunk = slice(start, start + pairs_per_chunk)
        scores[chunk] = (queries[rows[chunk]] * vectors[columns[chunk]]).sum(axis=1)
    return scores
