import numpy as np
import pyarrow as pa
import pytest

from strayscope.llm import neighbours, queries
from strayscope.llm.neighbours import build_index, nearest_neighbours
from strayscope.llm.one_bit_codes import Quantizer, unit_vectors
from tests.llm.corpus import collect_sorted_rows, with_conflicting_columns
from tests.tables import run_sql

NAN, INF = float("nan"), float("inf")


def embeddings(spark, vectors, ids=None):
    vec_ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {
            "vec_id": vec_ids,
            "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def assert_recall(result_df, vectors, min_recall):
    """Check ranks, scores and recall@5 against brute-force cosine similarity.

    Assumes ``vectors`` have sequential IDs starting at 0 and every 50th vector is a query.
    """
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[::50] @ vectors.T / norms / norms[::50, None]
    np.fill_diagonal(cosines[:, ::50], -INF)
    query_ids, ranks, ids, scores = np.array(
        collect_sorted_rows(result_df, "*")
    ).T.reshape(4, -1, 5)
    assert (query_ids.T == np.arange(0, len(vectors), 50)).all() and (
        ranks == [1, 2, 3, 4, 5]
    ).all()
    np.testing.assert_allclose(
        scores, np.take_along_axis(cosines, ids.astype(int), axis=1), atol=1e-14
    )
    assert (np.diff(scores) <= 0).all() and np.mean(
        scores >= np.sort(cosines)[:, [-5]] - 1e-12
    ) >= min_recall


@pytest.mark.parametrize("n_axes", [20, 64, 300])
def test_similarity_estimates_are_unbiased_and_within_error_bounds(n_axes):
    rng = np.random.default_rng(1)
    vectors = unit_vectors(rng.normal(0.5, rng.random(n_axes), (2100, n_axes)))
    quantizer = Quantizer.around(vectors.mean(axis=0), seed=1)
    codes = quantizer.encode(vectors[100:])
    estimates, std_devs = quantizer.estimate(vectors[:100], codes)
    z_scores = (estimates - vectors[:100] @ vectors[100:].T) / std_devs
    assert codes.words.shape == (2000, -(-n_axes // 64))
    assert (
        abs(z_scores.mean()) < 0.05
        and 0.8 < z_scores.std() < 1.1
        and np.mean(z_scores < -2.2) < 0.02
    )


@pytest.mark.parametrize("shape", ["even", "clustered", "a third at one vector"])
def test_recall_against_brute_force_over_many_tiles(spark, shape):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 48)) * rng.lognormal(0, 2, (6000, 1))
    if shape == "clustered":
        vectors = rng.normal(3, 1, (12, 48))[rng.integers(12, size=6000)] + rng.normal(
            0, 0.2, (6000, 48)
        )
    elif shape == "a third at one vector":
        vectors[::3] = vectors[0]
    df = embeddings(spark, vectors)
    result_df = nearest_neighbours(
        build_index(df), df.where("vec_id % 50 = 0"), 5, tile_bytes=40_000
    )
    assert_recall(result_df, vectors, 0.98)


def test_breaks_ties_by_smallest_id_across_search_rounds(spark):
    df = embeddings(spark, [[1.0, 2.0]] * 300)
    result_df = nearest_neighbours(
        build_index(df), df.where("vec_id IN (1, 299)"), 3, tile_bytes=48
    )
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id") == [
        (query_id, rank, vec_id)
        for query_id, ids in [(1, [0, 2, 3]), (299, [0, 1, 2])]
        for rank, vec_id in enumerate(ids, 1)
    ]


def test_shuffled_rows_scale_with_sum_of_query_and_vector_counts(spark, monkeypatch):
    original_scan = neighbours._scan
    input_counts = []
    output_counts = []

    def counting_scan(shards, directory, n_lanes, search):
        candidates_df = original_scan(shards, directory, n_lanes, search)
        input_counts.append(shards.count() * n_lanes)
        output_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(neighbours, "_scan", counting_scan)
    vectors = np.random.default_rng(3).normal(size=(12_800, 16))
    df = embeddings(spark, vectors)
    # 256 shards and 256 queries in 6 blocks. If every shard returned its full top 5, each query would get 1,280 rows.
    result_df = nearest_neighbours(
        build_index(df), df.where("vec_id % 50 = 0"), 5, tile_bytes=50 * 16 * 8
    )
    assert_recall(result_df, vectors, 0.98)
    assert sum(input_counts) < 1.1 * len(vectors) and sum(output_counts) < 256 * 120


def test_results_are_independent_of_query_parallelism(spark, set_setting):
    df = embeddings(spark, np.random.default_rng(4).normal(size=(400, 8)))
    index = build_index(df)
    baseline = collect_sorted_rows(
        nearest_neighbours(index, df, 3, tile_bytes=100 * 8 * 8), "*"
    )
    set_setting("spark.sql.shuffle.partitions", 12)
    assert (
        collect_sorted_rows(
            nearest_neighbours(index, df, 3, tile_bytes=100 * 8 * 8), "*"
        )
        == baseline
    )
    assert len(baseline) == 400 * 3


def test_handles_ties_invalid_vectors_and_duplicate_rows(spark):
    valid_vectors = {9: [1, 0], 7: [3, 0], 8: [1e300, 0], 1: [0, 1e-300], 2: [-1, 0]}
    invalid_vectors = [None, [], [0, 0], [1, None], [NAN, 1], [INF, 1], [1, 0, 0]]
    df = embeddings(
        spark,
        [*valid_vectors.values(), [3, 0], [1, 0], *invalid_vectors],
        [*valid_vectors, 7, None, *range(20, 27)],
    )
    index = build_index(df)
    result_df = nearest_neighbours(index, df.where("vec_id >= 9"), 5)
    assert collect_sorted_rows(result_df, "*") == [
        (9, 1, 7, 1),
        (9, 2, 8, 1),
        (9, 3, 1, 0),
        (9, 4, 2, -1),
    ]
    assert collect_sorted_rows(
        nearest_neighbours(index, df.where("vec_id = 1"), 1, skip_own_id=False), "*"
    ) == [(1, 1, 1, 1)]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]]])
def test_returns_no_neighbours_with_fewer_than_two_vectors(spark, vectors):
    df = embeddings(spark, vectors)
    assert nearest_neighbours(build_index(df), df, 5).collect() == []


def test_nearest_embeddings_schema_and_recall(spark, medium_dir):
    vectors = np.array(
        run_sql(medium_dir, "FROM embeddings ORDER BY vec_id")["embedding"].to_pylist()
    )
    result_df = queries.nearest_embeddings(spark, medium_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_recall(result_df, vectors, 0.97)
