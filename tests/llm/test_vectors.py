"""Tests for embedding grouping and Hamming search against brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.llm.definitions import NEAREST_SIGN_CODES_SQL
from reeltally.llm.hamming_search import MultiIndex, find_nearest_codes, sign_code
from reeltally.llm.quantisation import learn_quantiser, learn_rotation, normalize_rows
from reeltally.llm.queries import nearest_sign_codes, similar_vector_groups
from reeltally.llm.vector_copies import group_similar_vectors
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_matches_sql,
    create_dataframe,
    reference_components,
    query_sample,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"
CODES_SCHEMA = "vec_id long, code binary"
DEGENERATE_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [-math.inf, 1.0],
    [math.inf] * 2,
]


def rotate_vectors(rng, vectors, cosine):
    unit_vectors = normalize_rows(vectors)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_similarity_groups(vectors, labels):
    unit_vectors = normalize_rows(np.array(vectors, np.float32).astype(float))
    labels = np.array(labels)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_ids = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            vec_id == component_ids[vec_id],
        )
        for vec_id in component_ids
    ]


def run_vector_grouping(spark, vectors, labels, **options):
    rows = zip(
        range(len(labels)), np.asarray(vectors).tolist(), np.asarray(labels).tolist()
    )
    return collect_sorted_rows(
        group_similar_vectors(create_dataframe(spark, rows, VECTORS_SCHEMA), **options)
    )


def test_learned_rotation_balances_bits_and_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 16)) * np.geomspace(3, 0.3, 16)
    rotation = learn_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(16), abs=1e-9)
    baselines = [
        np.eye(16),
        *(np.linalg.qr(rng.normal(size=(16, 16))).Q for _ in range(5)),
    ]
    assert all(
        np.abs(points @ rotation).sum() > np.abs(points @ baseline).sum()
        for baseline in baselines
    )
    assert (points @ rotation > 0).mean(axis=0) == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize(
    ("dimensions", "offset"), [(2, 0), (8, 0), (64, 0), (64, 1), (200, 0)]
)
def test_pairs_at_similarity_threshold_share_a_bucket(dimensions, offset):
    rng = np.random.default_rng(1)
    train, holdout = np.split(
        normalize_rows(rng.normal(offset, size=(1000, dimensions))), 2
    )
    quantiser = learn_quantiser(train, 0.93, 0.98, segment_bits=12)
    bucket_keys = [
        quantiser.encode(unit_vectors)[0]
        for unit_vectors in (holdout, rotate_vectors(rng, holdout, 0.93))
    ]
    assert (bucket_keys[0] == bucket_keys[1]).any(axis=1).mean() >= 0.95


def test_high_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(1000, 64))
    vectors = np.vstack(
        [originals, rotate_vectors(rng, originals, rng.uniform(0.92, 0.94, (1000, 1)))]
    )
    labels = np.arange(2000) % 4
    actual, expected = (
        np.array(rows)[:, 1]
        for rows in (
            run_vector_grouping(spark, vectors, labels, sample_rows=300),
            brute_force_similarity_groups(vectors, labels),
        )
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.95 * expected.sum() > 800


@pytest.mark.parametrize("block_rows", [16, 256])
def test_edges_in_dense_cluster_are_counted_once(spark, block_rows):
    rng = np.random.default_rng(3)
    cluster = rotate_vectors(
        rng, np.repeat(rng.normal(size=(1, 32)), 200, axis=0), 0.995
    )
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:30], 2 * cluster[:9], rng.normal(size=(400, 32))])
    )
    labels = rng.choice([1, 1, 1, 2], len(vectors))
    assert run_vector_grouping(
        spark, vectors, labels, block_rows=block_rows
    ) == brute_force_similarity_groups(vectors, labels)


def test_handles_edge_case_vectors_ids_and_labels(spark):
    singletons = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(DEGENERATE_VECTORS * 2)
    ]
    singletons += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [1.0], 1),
    ]
    connected = [(30, [1e-40, 0.0], 1), (31, [3e38, 1.0], 1), (31, [3e38, 1.0], 1)]
    vectors = with_conflicting_columns(
        create_dataframe(
            spark, [*singletons, *connected, (None, [1.0, 0.0], 1)], VECTORS_SCHEMA
        )
    )
    assert collect_sorted_rows(group_similar_vectors(vectors)) == [
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in singletons),
        (30, 2, 30, True),
        *[(31, 2, 30, False)] * 2,
        (None, 0, None, True),
    ]


def test_empty_tables(spark):
    assert (
        group_similar_vectors(
            create_dataframe(spark, [], VECTORS_SCHEMA), within=None
        ).collect()
        == []
    )
    empty_df = create_dataframe(spark, [], CODES_SCHEMA)
    single_row_df = create_dataframe(spark, [(1, b"a")], CODES_SCHEMA)
    assert (
        find_nearest_codes(single_row_df, empty_df).collect()
        == find_nearest_codes(empty_df, single_row_df).collect()
        == []
    )


def test_sample_groups_match_brute_force(spark, sample):
    vectors, labels = zip(
        *query_sample(sample, "SELECT embedding, label FROM embeddings ORDER BY vec_id")
    )
    assert collect_sorted_rows(
        similar_vector_groups(spark, sample)
    ) == brute_force_similarity_groups(vectors, labels)


@pytest.mark.parametrize(
    ("n_rows", "n_bytes"), [(1, 1), (7, 3), (300, 1), (3000, 8), (500, 17)]
)
def test_index_search_matches_full_scan(n_rows, n_bytes):
    rng = np.random.default_rng(n_rows)
    codes, queries = (
        rng.integers(256, size=(row_count, n_bytes), dtype=np.uint8)
        for row_count in (n_rows, 20)
    )
    _, row_indices, distances = MultiIndex(codes).search(queries, 10)
    pairwise_distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    assert (
        row_indices.tolist()
        == np.argsort(pairwise_distances, kind="stable")[:, :10].ravel().tolist()
    )
    assert distances.tolist() == np.sort(pairwise_distances)[:, :10].ravel().tolist()


def test_search_stops_once_radius_reaches_kth_distance(monkeypatch):
    codes = np.random.default_rng(4).integers(256, size=(50_000, 8), dtype=np.uint8)
    index, probes = MultiIndex(codes), []
    original_rows_at = index._rows_at
    monkeypatch.setattr(
        index,
        "_rows_at",
        lambda *args: probes.append(args[:2]) or original_rows_at(*args),
    )
    query = codes[:1] ^ np.array([1, 0, 3, 0, 1, 0, 0, 1], np.uint8)
    assert [result.tolist() for result in index.search(query, 1)] == [[0], [0], [5]]
    assert probes == [(0, 0), (1, 0), (2, 0), (3, 0), (0, 1), (1, 1)]


def test_search_is_exact_with_shards_query_blocks_and_skewed_codes(spark):
    int_codes = np.random.default_rng(5).integers(1 << 16, size=900) * (
        np.arange(900) % 3 > 0
    )
    codes = create_dataframe(
        spark,
        ((vec_id, int(code).to_bytes(2)) for vec_id, code in enumerate(int_codes)),
        CODES_SCHEMA,
    )
    expected = []
    for query_id in range(0, 900, 20):
        neighbours = sorted(
            (int(int_codes[query_id] ^ code).bit_count(), vec_id)
            for vec_id, code in enumerate(int_codes)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(neighbours[:5], 1)
        ]
    actual = find_nearest_codes(
        codes.where("vec_id % 20 = 0"), codes, k=5, shard_rows=200, block_queries=16
    )
    assert collect_sorted_rows(actual) == expected


def test_handles_edge_case_codes_and_fewer_than_k_rows(spark):
    rows = [(1, b"\1"), (1, b"\1"), (2, b"\1\0"), (3, b""), (4, None), (None, b"\1")]
    codes = with_conflicting_columns(create_dataframe(spark, rows, CODES_SCHEMA))
    actual = find_nearest_codes(
        codes.where("vec_id is null or vec_id in (1, 4)"), codes, skip_self=False
    )
    assert collect_sorted_rows(actual) == [(1, 1, 1, 0), (1, 2, 2, 0), (1, 3, 3, 1)]


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.0, 2.0], [1.0] * 9, *DEGENERATE_VECTORS]
    df = create_dataframe(
        spark,
        ((vec_id, vector, 1) for vec_id, vector in enumerate(vectors)),
        VECTORS_SCHEMA,
    )
    codes = [
        code
        for _, code in collect_sorted_rows(
            df.select("vec_id", sign_code(F.col("embedding")))
        )
    ]
    assert codes == [b"\x90", b"\xff\x80", *[None] * len(DEGENERATE_VECTORS)]


def test_sample_search_matches_reference_sql(spark, sample):
    assert_matches_sql(
        nearest_sign_codes(spark, sample), sample, NEAREST_SIGN_CODES_SQL
    )
