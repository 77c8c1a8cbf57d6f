"""Test column functions and operators against brute-force Python reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reeltally.functions.numbers import percentage, rounded_ratio, whole_percentage
from reeltally.functions.times import (
    hour_start,
    full_days_between,
    full_seconds_between,
)
from reeltally.operators.checks import DataCheckError, require_unique_key
from reeltally.operators.graphs import connected_components, page_rank
from reeltally.operators.ordered import (
    MIN_SLICE_ROWS_SETTING,
    OrderedGroups,
    max_before,
    next_row,
    previous_row,
    sum_before,
)
from reeltally.operators.pairs import build_similarity_edges, count_frequent_pairs
from reeltally.sources.scratch import materialize
from tests.compare import collect_sorted_rows, reference_page_rank
from tests.shops import at


def test_durations_truncate_toward_zero(spark):
    cases = [
        (at("01-01 23:00"), at("01-03 01:00"), 1, 93_600),
        (at("01-02 00:00:00.5"), at("01-01 00:00:01"), 0, -86_399),
        (at("03-09 12:00"), at("03-10 12:00"), 1, 86_400),
    ]
    df = spark.createDataFrame(
        [case[:2] for case in cases], "a timestamp_ntz, b timestamp_ntz"
    )
    assert (
        collect_sorted_rows(
            df.select("*", full_days_between("a", "b"), full_seconds_between("a", "b"))
        )
        == cases
    )


def test_hour_start_preserves_hour_in_dst_gap(spark):
    df = spark.createDataFrame([(at("03-10 02:45"),)], "moment timestamp_ntz")
    assert collect_sorted_rows(df.select(hour_start("moment"))) == [
        (at("03-10 02:00"),)
    ]


def test_ratios_are_rounded_once_and_half_away_from_zero(spark):
    cases = [(1, 8), (-1, 8), (44_999_999, 10**9), (1, 0)]
    ratios = [rounded_ratio(F.lit(total), F.lit(count)) for total, count in cases]
    percentages = [percentage(F.lit(2), F.lit(3)), whole_percentage(F.lit(2), F.lit(3))]
    actual = spark.range(1).select(*ratios, *percentages).first()
    assert list(map(str, actual)) == ["0.13", "-0.13", "0.04", "None", "66.67", "66"]


@pytest.mark.parametrize("keys", [[1, 2, 2], [1, None]])
def test_unique_key_check_rejects_duplicate_or_null_keys(spark, keys):
    with pytest.raises(DataCheckError):
        require_unique_key(
            spark.createDataFrame([(key,) for key in keys], "key int"), "key"
        )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("slice_rows", [1, 100, 10**9])
def test_fold_results_are_independent_of_slice_size(spark, configure, keys, slice_rows):
    configure({MIN_SLICE_ROWS_SETTING: slice_rows})
    rng = random.Random(slice_rows)
    rows = [
        (rng.choice([1, None, n % 50]), rng.choice([None, 5, n % 99]), n, value)
        for n, value in enumerate(rng.choices([None] * 40 + list(range(-5, 9)), k=900))
    ]
    df = spark.createDataFrame(rows, "key int, time int, id int, value int")
    result_df = OrderedGroups(df, keys, ["time", "id"]).fold(
        df,
        total=sum_before(F.col("value")),
        top=max_before(F.col("value")),
        before=previous_row("id"),
        after=next_row("id"),
    )

    groups, expected = {}, []
    for row in sorted(rows, key=lambda row: (-1 if row[1] is None else row[1], row[2])):
        groups.setdefault(row[0] if keys else 0, []).append(row)
    for group in groups.values():
        ids = [None, *(row[2] for row in group), None]
        for index, row in enumerate(group):
            values = [
                preceding_row[3]
                for preceding_row in group[:index]
                if preceding_row[3] is not None
            ]
            adjacent_ids = ids[index], ids[index + 2]
            expected.append(
                (row[2], sum(values), max(values, default=None), *adjacent_ids)
            )
    assert collect_sorted_rows(
        result_df.select("id", "total", "top", "before.id", "after.id")
    ) == sorted(expected)


@pytest.mark.parametrize("small_basket", [0, 4, 1000])
def test_pair_counts_are_exact_for_any_basket_size_threshold(spark, small_basket):
    rng = random.Random(small_basket)
    baskets = [rng.sample(range(60), rng.randint(1, 8)) for _ in range(150)]
    baskets += [rng.sample(range(900), size) for size in (600, 300, 300, 40)]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    result_df = count_frequent_pairs(
        spark.createDataFrame(basket_items, "basket int, item int"), small_basket
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n > 1
    )


def test_single_oversized_basket_does_not_cause_pair_explosion(spark):
    large_basket_df = spark.range(300_000).selectExpr("0 basket", "id item")
    basket_items_df = large_basket_df.union(
        spark.createDataFrame([(1, 7), (1, 9)], large_basket_df.schema)
    )
    assert collect_sorted_rows(count_frequent_pairs(basket_items_df)) == [(7, 9, 2)]


@pytest.mark.parametrize(
    ("small_basket", "one_in"), [(0, 3), (4, 2), (4, 20), (1000, 3)]
)
def test_similarity_edges_yield_same_components_as_all_similar_pairs(
    spark, small_basket, one_in
):
    rng = random.Random(small_basket + one_in)
    baskets = [
        rng.sample(range(start, start + 9), rng.randint(1, 6))
        for start in rng.choices(range(300), k=330)
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    similar_pairs = [
        (a, b)
        for (a, b), n in pair_counts.items()
        if n > 1 and n * one_in >= max(item_counts[a], item_counts[b])
    ]

    def find_components(edges):
        components = {item: frozenset([item]) for item in item_counts}
        for a, b in edges:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
        return set(components.values())

    edges_df = build_similarity_edges(
        materialize(spark.createDataFrame(basket_items, "basket int, item int")),
        one_in,
        small_basket,
    )
    assert find_components(edges_df.collect()) == find_components(similar_pairs)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = [(node, node + 1) for node in range(-100, 100)]
    star = [(2**62, node) for node in range(500, 550)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star, (900, 900)], "a long, b long"
    )
    assert collect_sorted_rows(connected_components(edges_df)) == [
        *((node, -100, 201) for node in range(-100, 101)),
        *((node, 500, 51) for node in range(500, 550)),
        (900, 900, 1),
        (2**62, 500, 51),
    ]


def test_page_rank_converges_with_rank_sinks_dangling_and_isolated_nodes(spark):
    rng = random.Random(3)
    weights = {
        (rng.randrange(20), rng.randrange(26)): rng.randint(1, 9) for _ in range(60)
    }
    weights |= {(0, 26): 5, (26, 27): 1, (27, 26): 1}
    edges = [(*edge, weight) for edge, weight in weights.items()]
    nodes_df = spark.range(30).toDF("node")
    ranks_df = page_rank(
        nodes_df, spark.createDataFrame(edges, "source long, target long, weight long")
    )
    assert collect_sorted_rows(ranks_df) == reference_page_rank(range(30), edges)
