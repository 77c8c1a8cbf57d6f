"""Film affinity analysis based on checkout co-occurrence and consecutive rentals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.frames import join_null_safe, count_rows, global_aggregate
from reeltally.operators.graphs import connected_components, page_rank
from reeltally.operators.ordered import OrderedGroups, previous_row
from reeltally.operators.pairs import build_similarity_edges, count_frequent_pairs
from reeltally.plans.lookups import film_rentals, filter_known_customers, with_film
from reeltally.sources.scratch import materialize
from reeltally.sources.shop import Shop, Source, open_shop


def films_rented_together(spark: SparkSession, source: Source) -> DataFrame:
    """Return film pairs that co-occur in at least two checkouts, with their ``lift``.

    A checkout is a group of rentals with the same customer, staff member and timestamp.
    """
    baskets = _build_checkout_baskets(open_shop(spark, source))
    film_counts = count_rows(baskets, ["item"], "checkouts")
    pairs = count_frequent_pairs(baskets).toDF("film_a", "film_b", "together")
    for side in "ab":
        pairs = join_null_safe(
            pairs,
            film_counts.toDF(f"film_{side}", f"checkouts_{side}"),
            [f"film_{side}"],
        )
    total_checkouts = global_aggregate(baskets, F.count_distinct("basket"))
    lift = (
        F.col("together")
        / F.col("checkouts_a")
        * total_checkouts
        / F.col("checkouts_b")
    )
    return pairs.withColumn("lift", lift)


def film_bundles(spark: SparkSession, source: Source, one_in: int = 20) -> DataFrame:
    """Group films into bundles, such as series, using connected components of the co-rental graph.

    Two films share an edge if each appears in at least ``1 / one_in`` of the other's checkouts.
    ``bundle_id`` is the lowest film id in the bundle. An isolated film forms its own bundle.
    """
    shop = open_shop(spark, source)
    edges = build_similarity_edges(_build_checkout_baskets(shop), one_in)
    bundles = connected_components(edges).withColumnRenamed("node", "film_id")
    return shop.film.join(bundles, "film_id", "left").select(
        "film_id",
        F.coalesce("component", "film_id").alias("bundle_id"),
        F.coalesce("size", F.lit(1)).alias("bundle_size"),
    )


def _build_checkout_baskets(shop: Shop) -> DataFrame:
    """Materialize the distinct pairs of checkout (``basket``) and film (``item``)."""
    checkout_key = F.struct("customer_id", "staff_id", "rental_date")
    return materialize(
        film_rentals(shop)
        .where("customer_id is not null and staff_id is not null")
        .select(checkout_key.alias("basket"), F.col("film_id").alias("item"))
        .distinct()
    )


def film_next_rental_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute film PageRank over the transitions between each customer's consecutive rentals."""
    shop = open_shop(spark, source)
    sequences = OrderedGroups(
        shop.rental, ["customer_id"], ["rental_date", "rental_id"]
    ).fold(
        with_film(filter_known_customers(shop.rental, shop), shop),
        previous=previous_row("film_id"),
    )
    # First rentals and consecutive repeats have a null source, so they add a node but no edge.
    source_node = F.nullif(F.col("previous.film_id"), F.col("film_id")).alias("source")
    target_node = F.col("film_id").alias("target")
    transitions = materialize(
        count_rows(sequences, [source_node, target_node], "weight")
    )
    ranked = page_rank(
        transitions.selectExpr("target node"), transitions.where(F.isnotnull("source"))
    )
    return ranked.withColumnRenamed("node", "film_id")
