"""Find pairs of items that co-occur in at least two baskets.

Enumerating all pairs is quadratic in basket size, which is acceptable only for small baskets. Large
ones use a prefix filter (Chaudhuri, Ganti and Kaushik, 2006): a pair that shares two baskets shares
one that is the largest basket of neither item. Each item is therefore excluded from its largest
basket during candidate generation, and one lookup per pair corrects the count. A single outlier
basket then generates no pairs, and the counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.frames import join_null_safe, count_rows
from reeltally.sources.scratch import materialize

MAX_SMALL_BASKET_SIZE = 32
_ITEMS_PER_BLOCK = 256


def count_frequent_pairs(
    basket_items: DataFrame, max_small_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` sharing two or more baskets, with the count as ``together``.

    ``basket_items`` has one row per distinct ``basket`` and ``item``. It is read several times.
    """
    large_baskets = _find_large_baskets(basket_items, max_small_size)
    if large_baskets.isEmpty():
        counts = count_rows(
            _generate_small_basket_pairs(basket_items), ["item_a", "item_b"], "together"
        )
    else:
        counts = _count_pairs_with_large_baskets(basket_items, large_baskets)
    return counts.where("together >= 2")


def build_similarity_edges(
    basket_items: DataFrame,
    overlap_divisor: int,
    max_small_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full similarity graph.

    Two items are similar if they share at least two baskets and at least ``1 / overlap_divisor`` of
    each item's baskets. Items with identical large baskets that meet their overlap threshold on
    those alone form a clique. To avoid enumerating its pairs, each is linked to a representative,
    the item with the lowest threshold, and only representatives are paired in those baskets.
    """
    min_overlap = F.greatest(
        F.ceil(F.col("baskets") / overlap_divisor), F.lit(2)
    ).alias("needs")
    items = count_rows(basket_items, ["item"], "baskets").where("baskets >= 2")
    items = materialize(items.select("item", min_overlap))
    large_baskets = _find_large_baskets(basket_items, max_small_size)
    small_basket_items = basket_items.join(large_baskets, "basket", "anti")
    pairs = count_rows(
        _generate_small_basket_pairs(small_basket_items),
        ["item_a", "item_b"],
        "together",
    )
    if large_baskets.isEmpty():
        return _filter_similar_pairs(pairs, items)

    large_basket_items = materialize(basket_items.join(large_baskets, "basket", "semi"))
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in range(2))
    )
    profiles = large_basket_items.groupBy("item").agg(
        F.count("*").alias("large"), digest.alias("digest")
    )
    profiles = materialize(profiles.join(items, "item"))
    clique_items = profiles.where("large >= needs")
    lowest_threshold_item = F.min(F.struct("needs", "item"))["item"]
    representatives = clique_items.groupBy("digest").agg(
        lowest_threshold_item.alias("leader")
    )
    star_edges = join_null_safe(clique_items, representatives, ["digest"]).selectExpr(
        "leader a", "item b"
    )
    representative_items = large_basket_items.join(
        representatives.selectExpr("leader item"), "item", "semi"
    )
    representative_pairs = count_frequent_pairs(
        materialize(representative_items), max_small_size
    )
    return star_edges.union(
        _filter_similar_pairs(
            _add_large_basket_counts(pairs, large_basket_items, profiles).union(
                representative_pairs
            ),
            items,
        )
    )


def _find_large_baskets(basket_items: DataFrame, max_small_size: int) -> DataFrame:
    return materialize(
        count_rows(basket_items, ["basket"], "size").where(
            F.col("size") > max_small_size
        )
    )


def _join_item_column(pairs: DataFrame, items: DataFrame, name: str) -> DataFrame:
    """Look up column ``name`` for both items of each pair, as ``{name}_a`` and ``{name}_b``."""
    for side in "ab":
        lookup = items.selectExpr(f"item item_{side}", f"{name} {name}_{side}")
        pairs = join_null_safe(pairs, lookup, [f"item_{side}"])
    return pairs


def _filter_similar_pairs(pairs: DataFrame, items: DataFrame) -> DataFrame:
    candidates = _join_item_column(pairs.where("together >= 2"), items, "needs")
    return candidates.where("together >= greatest(needs_a, needs_b)").selectExpr(
        "item_a a", "item_b b"
    )


def _add_large_basket_counts(
    pairs: DataFrame, large_basket_items: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add large-basket co-occurrences to the counts of pairs found in small baskets.

    The join starts from whichever item is in fewer large baskets.
    """
    shared_baskets = (
        _join_item_column(pairs, profiles, "large")
        .dropna()
        .withColumn("item", F.expr("if(large_a <= large_b, item_a, item_b)"))
        .join(large_basket_items, "item")
        .withColumn("item", F.expr("if(item = item_a, item_b, item_a)"))
        .join(large_basket_items, ["basket", "item"], "semi")
    )
    cooccurrences = pairs.union(shared_baskets.select("item_a", "item_b", F.lit(1)))
    return cooccurrences.groupBy("item_a", "item_b").agg(
        F.sum("together").alias("together")
    )


def _generate_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", F.posexplode("items").alias("index", "item_a"))
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return exploded.select("item_a", F.explode(later_items).alias("item_b"))


def _generate_large_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate pairs with a self-join, salted by the first item to spread a basket across tasks."""
    num_blocks = F.ceil(F.col("size") / _ITEMS_PER_BLOCK)
    salt = F.pmod(F.xxhash64("item"), num_blocks)
    all_salts = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    left = basket_items.select(
        "basket", salt.alias("block"), F.col("item").alias("item_a")
    )
    right = basket_items.select(
        "basket", all_salts.alias("block"), F.col("item").alias("item_b")
    )
    pairs = left.join(right.hint("merge"), ["basket", "block"])
    return pairs.where("item_a < item_b").select("item_a", "item_b")


def _count_pairs_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    large_basket_items = basket_items.join(large_baskets, "basket")
    max_basket = F.max(F.struct("size", "basket")).alias("top")
    largest_by_item = materialize(large_basket_items.groupBy("item").agg(max_basket))
    prefix_items = large_basket_items.join(largest_by_item, "item").where(
        "basket != top.basket"
    )
    pairs = _generate_small_basket_pairs(
        basket_items.join(large_baskets, "basket", "anti")
    ).union(_generate_large_basket_pairs(prefix_items))

    # Of the two baskets excluded for a pair's items, only the smaller one can contain both.
    smaller_excluded = F.when(
        F.isnotnull("top_a") & F.isnotnull("top_b"), F.least("top_a", "top_b")
    )
    other_item = F.expr("if(top_a <= top_b, item_b, item_a)")
    return (
        count_rows(pairs, ["item_a", "item_b"], "seen")
        .join(largest_by_item.toDF("item_a", "top_a"), "item_a", "left")
        .join(largest_by_item.toDF("item_b", "top_b"), "item_b", "left")
        .withColumns({"basket": smaller_excluded["basket"], "item": other_item})
        .join(large_basket_items, ["basket", "item"], "left")
        .withColumn("together", F.col("seen") + F.isnotnull("size").cast("int"))
        .select("item_a", "item_b", "together")
    )
