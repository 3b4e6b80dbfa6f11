"""Test that nearest neighbour search matches brute force and returns exact distances."""

import itertools
import math
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import read_sample_table, with_conflicting_columns
from voltlake.llm import neighbours
from voltlake.llm.neighbours import NeighbourIndex
from voltlake.llm.queries import nearest_embeddings
from voltlake.llm.stable_hashing import HashTables


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def validate_and_compute_recall(results, vectors: dict, query_ids) -> float:
    """Validate each query's ranking and distances, and return recall@10."""
    hits = []
    for query_id in query_ids:
        rows = sorted(row[1:] for row in results if row[0] == query_id)
        distances = {
            n: math.dist(vectors[query_id], v)
            for n, v in vectors.items()
            if n != query_id
        }
        assert [rank for rank, _, _ in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: (row[2], row[1]))
        assert [row[2] for row in rows] == pytest.approx(
            [distances[row[1]] for row in rows], 1e-12
        )
        true_neighbours = sorted(
            distances, key=lambda vec_id: (distances[vec_id], vec_id)
        )[:10]
        hits += [vec_id in true_neighbours for _, vec_id, _ in rows]
    return float(np.mean(hits))


def rank_in_single_cell(
    points: np.ndarray, queries: np.ndarray, probed_buckets: list[int]
) -> list[tuple]:
    """Rank candidates with point ``n`` in bucket ``n % 3`` and the first 50 also in bucket 3."""
    ids = np.concatenate([np.arange(len(points)), np.arange(50)])
    buckets = np.concatenate([np.arange(len(points)) % 3, np.full(50, 3)])
    index_table = pa.table({"id": ids, "vector": list(points[ids]), "bucket": buckets})
    query_rows = [
        {"id": n, "vector": query, "buckets": probed_buckets}
        for n, query in enumerate(queries)
    ]
    results = neighbours._rank_candidates(
        10, index_table, pa.Table.from_pylist(query_rows)
    )
    return list(zip(*results.to_pydict().values()))


def test_computes_exact_distances_only_for_close_candidates(monkeypatch):
    original_nearest = neighbours._nearest
    candidate_counts = []

    def nearest_spy(query, vectors, ids, rows, k):
        candidate_counts.append(len(rows))
        return original_nearest(query, vectors, ids, rows, k)

    monkeypatch.setattr(neighbours, "_nearest", nearest_spy)
    points = np.random.default_rng(2).normal(size=(3000, 32)).astype(np.float32)
    assert len(rank_in_single_cell(points, points[:20], [0, 1, 2, 3])) == 200
    assert max(candidate_counts) <= 15


@pytest.mark.parametrize("precision", [np.float32, np.float64])
@pytest.mark.parametrize(
    "kind", ["plain", "tied", "far off", "tiny", "huge", "all sizes"]
)
def test_rounding_errors_do_not_drop_neighbours(kind, precision):
    rng = np.random.default_rng(3)
    float_info = np.finfo(precision)
    noise = rng.normal(size=(900, 8))
    min_scale = float_info.tiny**0.5
    max_scale = float_info.max**0.5
    values = {
        "plain": noise,
        "tied": np.sign(noise) / 10,
        "far off": 1 + noise * float_info.eps**0.5,
        "tiny": noise * min_scale * float_info.eps**0.5,
        "huge": noise * max_scale / 2,
        "all sizes": noise * rng.choice([min_scale, 1, max_scale], (900, 1)),
    }[kind]
    points = values.astype(precision)
    queries = values[:20]
    for probed_buckets in ([0, 3], [0, 1, 2, 3]):
        ids, expected = [n for n in range(900) if n % 3 in probed_buckets or n < 50], []
        with np.errstate(over="ignore"):
            for query_id, query in enumerate(queries):
                distances = np.sqrt(np.square(points[ids] - query).sum(axis=1))
                ranked = [
                    (query_id, n, d)
                    for d, n in sorted(zip(distances, ids))
                    if n != query_id
                ]
                expected += ranked[:10]
            assert rank_in_single_cell(points, queries, probed_buckets) == expected


def test_probes_are_ordered_by_boundary_distance():
    tables = HashTables.random(tables=1, hashes=5, dimensions=4, slot_width=1.0, seed=3)
    vector = np.array([[0.3, -1.2, 0.8, 2.0]])
    projection = tables.directions[0] @ vector[0] + tables.phases[0]
    perturbations = np.array(list(itertools.product((-1, 0, 1), repeat=5)))
    costs = (
        np.select(
            [perturbations < 0, perturbations > 0], [projection % 1, 1 - projection % 1]
        )
        ** 2
    )
    keys = tables.buckets(vector)[0] + perturbations @ tables.multipliers[0]
    expected_order = costs.sum(axis=1).argsort()[:40]
    assert tables.probes(vector, 40)[0, 0].tolist() == keys[expected_order].tolist()


def test_recall_on_sample_embeddings(spark, sample_dir):
    table = read_sample_table(sample_dir, "embeddings").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    result_df = nearest_embeddings(spark, sample_dir)
    expected_dtypes = {
        "query_id": "bigint",
        "rank": "int",
        "vec_id": "bigint",
        "score": "double",
    }
    assert dict(result_df.dtypes) == expected_dtypes
    assert (
        validate_and_compute_recall(
            result_df.collect(), vectors, [n for n in vectors if n % 100 == 0]
        )
        >= 0.9
    )


def test_splitting_hot_buckets_does_not_change_results(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 12))
    points = centres[rng.integers(40, size=3000)] + rng.normal(0, 0.2, (3000, 12))
    points[::3] = points[0] + rng.normal(0, 1e-4, (1000, 12))
    points[1:900:3] = points[1]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = create_embeddings_df(spark, list(vectors.items()))
    index = NeighbourIndex.fit(embeddings_df)
    queries_df = embeddings_df.where("vec_id % 50 = 0")
    results = sorted(index.search(queries_df).collect())
    assert (
        index.sample_recall >= 0.99
        and len(np.unique(index.tables.buckets(points))) > 200
    )
    assert validate_and_compute_recall(results, vectors, range(0, 3000, 50)) >= 0.9
    assert sorted(index.search(queries_df, cell_bytes=40_000).collect()) == results


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [1.0, 0.0]),
        (5, [1.0, 3.0]),
        (-2, [1.0, -3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 100), (None, [1.0, 0.1])]
    )
    results = (
        NeighbourIndex.fit(embeddings_df)
        .search(embeddings_df.where("vec_id = 0 OR vec_id >= 100"))
        .collect()
    )
    assert sorted(map(tuple, results)) == [
        (0, 1, 7, 0.0),
        (0, 2, -2, 3.0),
        (0, 3, 5, 3.0),
    ]


@pytest.mark.parametrize("kind", ["float", "double"])
def test_limits_duplicate_vectors_sorting_by_hash(spark, capsys, kind):
    duplicates = [(n, [1.0, -0.0 if n % 2 else 0.0]) for n in range(9)]
    rows = [
        *duplicates,
        *duplicates[:2],
        (9, [0.0, 1.0]),
        (0, [2.0, 2.0]),
        (None, [1.0, 0.0]),
        (10, None),
    ]
    embeddings_df = spark.createDataFrame(rows, f"id long, vector array<{kind}>")
    index = NeighbourIndex.fit(
        embeddings_df, k=2, id_column="id", vector_column="vector"
    )
    expected = [*duplicates[:3], (9, [0.0, 1.0]), (0, [2.0, 2.0])]
    assert sorted(map(tuple, index.vectors.collect())) == sorted(expected)

    neighbours._limit_duplicate_vectors(embeddings_df, 3).explain()
    assert set(re.findall(r"Sort \[(\w+)", capsys.readouterr().out)) == {"digest"}


def test_finds_neighbours_for_query_far_from_all_buckets(spark):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(400, 6)).tolist()))
    index = NeighbourIndex.fit(create_embeddings_df(spark, list(vectors.items())))
    outlier = {999: [500.0] * 6}
    results = index.search(create_embeddings_df(spark, list(outlier.items()))).collect()
    assert validate_and_compute_recall(results, vectors | outlier, outlier) == 1


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    embeddings_df = create_embeddings_df(spark, rows)
    assert NeighbourIndex.fit(embeddings_df).search(embeddings_df).collect() == []
