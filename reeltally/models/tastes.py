"""Taste community detection on the bipartite graph of customers and the films they rent.

Random signals are propagated back and forth between films and customers. They converge quickly
within a community and slowly across communities, so after a few iterations films in one community
have nearly identical signals and k-means can separate them (power iteration clustering, Lin and
Cohen, 2010). Each iteration is two tiled sums over the links; film pairs are never generated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import to_money, coalesce_zero, sum_where, sums
from reeltally.models.learning import quality_table, result_table, with_cluster
from reeltally.models.tiles import (
    LANES,
    explode_film_blocks,
    select_film_blocks,
    build_link_blocks,
    propagate_signals_once,
    partition_into_tiles,
)
from reeltally.operators.frames import count_rows
from reeltally.operators.ranking import top_label
from reeltally.plans.lookups import (
    film_rentals,
    filter_known_customers,
    rentals_with_payments,
    with_film,
)
from reeltally.plans.returns import is_late
from reeltally.sources.scratch import (
    Target,
    Workspace,
    cached,
    materialize,
    resolve_target_folder,
)
from reeltally.sources.shop import Shop, Source, open_shop

COMMUNITIES = 16
_SIGNAL_COLUMNS = [f"signal_{index}" for index in range(16)]
_PROPAGATED_COLUMNS = ["strength", *_SIGNAL_COLUMNS]
# Stop iterating once the relative change in the signals' decay rate falls below this value.
_TOLERANCE = 0.05
# Low-degree customers mostly feed a film's own signal back to it; this pseudo-count of zero-signal
# films damps that feedback.
_FEEDBACK_DAMPING = 5

# A full tile takes 256 MB for its links and 128 MB for its customers.
_TILE_LINKS = 64_000_000
_TILE_CUSTOMERS = 4_000_000
_BLOCK_LINKS, _BLOCK_FILMS = 1_000_000, 25_000


def build_customer_film_links(shop: Shop) -> DataFrame:
    """Return the distinct pairs of known customers and known films, materialised for reuse."""
    pairs = film_rentals(shop).select("customer_id", "film_id").distinct()
    return materialize(filter_known_customers(pairs, shop))


def detect_film_communities(links: DataFrame, communities: int) -> DataFrame:
    """Return each linked film with its degree (``links``) and its ``community``."""
    films, _ = propagate_signals(links)

    # Centre and L2-normalise: the mean carries no taste information, and only direction matters.
    signals = [F.col(name) / F.col("strength") for name in _SIGNAL_COLUMNS]
    means = films.agg(*(coalesce_zero(F.avg(signal)) for signal in signals)).first()
    centred = F.array(
        *(signal - mean for signal, mean in zip(signals, means, strict=True))
    )
    norm = F.sqrt(F.aggregate("rest", F.lit(1e-30), lambda acc, x: acc + x * x))
    embeddings = films.withColumn("rest", centred).withColumn("length", norm)
    unit_vector = F.transform("rest", lambda x: x / F.col("length"))
    clustered = with_cluster(
        embeddings, "film_id", unit_vector, communities, "community"
    )
    return materialize(clustered.select("film_id", "links", "community"))


def propagate_signals(links: DataFrame) -> tuple[DataFrame, int]:
    """Propagate until convergence and return each film's signals and the number of iterations.

    Noise decays faster than the differences between communities, so the fraction of the standard
    deviation retained per iteration rises until the noise is gone, then plateaus. ``strength``
    starts at 1 and is propagated with the signals to track how much they were damped.
    """
    initial_cols = {"strength": F.array_repeat(F.lit(1.0), F.size("links"))}
    initial_cols |= {name: _initial_signal(name) for name in _SIGNAL_COLUMNS}
    stddev = F.sqrt(
        sum(F.var_pop(F.col(name) / F.col("strength")) for name in _SIGNAL_COLUMNS)
    )
    stddevs: list[float] = []
    n_blocks, n_partitions = _choose_partition_counts(links)
    with (
        Workspace() as workspace,
        cached(build_link_blocks(links, n_blocks, n_partitions)) as link_blocks,
        cached(partition_into_tiles(link_blocks, n_partitions)) as tiles,
    ):
        films = workspace.store(
            select_film_blocks(link_blocks).withColumns(initial_cols)
        )
        while not _has_converged(stddevs):
            films = workspace.replace(
                films,
                propagate_signals_once(
                    films, _PROPAGATED_COLUMNS, tiles, n_partitions, _FEEDBACK_DAMPING
                ),
            )
            stddevs.append(
                explode_film_blocks(films, _PROPAGATED_COLUMNS)
                .agg(coalesce_zero(stddev))
                .first()[0]
            )
        return materialize(explode_film_blocks(films, _PROPAGATED_COLUMNS)), len(
            stddevs
        )


def _initial_signal(name: str) -> Column:
    """Return the pseudo-random initial values of one signal for a block of films."""
    return F.zip_with(
        "film_id",
        "links",
        lambda film_id, links: F.signum(F.xxhash64(F.lit(name), film_id))
        / F.sqrt(links),
    )


def _choose_partition_counts(links: DataFrame) -> tuple[int, int]:
    """Return the fewest film blocks and customer partitions that fit memory and use all cores."""
    distinct_counts = map(F.approx_count_distinct, ("film_id", "customer_id"))
    n_links, n_films, n_customers = links.agg(F.count("*"), *distinct_counts).first()
    n_cores = links.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(n_links / _BLOCK_LINKS, n_films / _BLOCK_FILMS, n_cores)
    n_partitions = max(
        n_links / _TILE_LINKS, n_customers / _TILE_CUSTOMERS, n_cores / LANES, 2
    )
    return math.ceil(n_blocks), math.ceil(n_partitions)


def _has_converged(stddevs: list[float]) -> bool:
    """Check whether the standard deviation is negligible or its last two decay rates are close."""
    if stddevs and stddevs[-1] <= 1e-9 * stddevs[0]:
        return True
    return (
        len(stddevs) > 2
        and abs(stddevs[-1] * stddevs[-3] / stddevs[-2] ** 2 - 1) < _TOLERANCE
    )


def community_sizes(members: DataFrame) -> DataFrame:
    """Return each community's count of ``members``, link ``volume`` and ``market_share``."""
    volume = F.sum("links").alias("volume")
    sizes = members.groupBy("community").agg(F.count("*").alias("members"), volume)
    total_volume = F.sum("volume").over(Window.partitionBy())
    return sizes.withColumn("market_share", F.col("volume") / total_volume)


def assign_best_communities(
    links: DataFrame, side: str, neighbours: DataFrame
) -> DataFrame:
    """Assign each node on one ``side`` to the community where its links most exceed expectation.

    This maximises modularity given ``neighbours``, the community assignments of the other side.
    ``links`` is a node's degree, and ``links_inside`` counts its links in the chosen ``community``.
    """
    (other_side,) = set(links.columns) - {side}
    shares = F.broadcast(community_sizes(neighbours))
    best_choice = top_label("choice", "excess")["choice"]
    return (
        count_rows(links.join(neighbours, other_side), [side, "community"], "shared")
        .join(shares, "community")
        .withColumn("links", F.sum("shared").over(Window.partitionBy(side)))
        .withColumn("excess", F.col("shared") - F.col("links") * F.col("market_share"))
        .withColumn("choice", F.struct("community", "shared"))
        .groupBy(side, "links")
        .agg(
            best_choice["community"].alias("community"),
            best_choice["shared"].alias("links_inside"),
        )
    )


def customer_taste_communities(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    communities: int = COMMUNITIES,
) -> DataFrame:
    """Assign a ``community`` to every customer and film with rentals.

    ``member_type`` is 'customer' or 'film'. ``links`` counts a member's distinct films or
    customers, and ``links_inside`` those in its own community. Modularity is the stored metric.
    """
    folder = resolve_target_folder(spark, target) / "taste_communities"
    links = build_customer_film_links(open_shop(spark, source))
    clustered = detect_film_communities(links, communities)
    customers = materialize(assign_best_communities(links, "customer_id", clustered))
    films = materialize(assign_best_communities(links, "film_id", customers))

    # Films were reassigned after customers, so only the customers' `links_inside` can be stale.
    join_keys = ["customer_id", "community"]
    labelled_links = links.join(films.select("film_id", "community"), "film_id")
    link_counts = count_rows(labelled_links, join_keys, "links_inside")
    updated_customers = customers.drop("links_inside").join(
        link_counts, join_keys, "left"
    )
    combined = _select_members(updated_customers, "customer").union(
        _select_members(films, "film")
    )
    members = result_table(folder).replace(combined)
    quality_table(folder).replace(_compute_modularity(members))
    return members


def _select_members(side: DataFrame, kind: str) -> DataFrame:
    return side.select(
        F.lit(kind).alias("member_type"),
        F.col(f"{kind}_id").alias("member_id"),
        "community",
        "links",
        coalesce_zero("links_inside").alias("links_inside"),
    )


def _compute_modularity(members: DataFrame) -> DataFrame:
    """Compute the fraction of intra-community links minus the fraction expected by chance."""
    is_film = F.col("member_type") == "film"
    communities = members.groupBy("community").agg(
        sum_where(is_film, "links_inside").alias("inside"),
        sum_where(is_film, "links").cast("double").alias("film_links"),
        sum_where(~is_film, "links").alias("customer_links"),
    )
    total_links = F.sum("film_links")
    expected_links = F.sum(F.col("film_links") * F.col("customer_links")) / total_links
    return communities.agg(
        F.count("*").alias("communities"),
        ((F.sum("inside") - expected_links) / total_links).alias("modularity"),
    )


def daily_audience_report(
    spark: SparkSession, source: Source, communities: int = COMMUNITIES
) -> DataFrame:
    """Aggregate daily rentals, revenue, customers and late returns by customer taste community.

    Rentals by unassigned customers are kept with a null ``community``, so daily totals reconcile.
    """
    shop = open_shop(spark, source)
    links = build_customer_film_links(shop)
    customer_communities = assign_best_communities(
        links, "customer_id", detect_film_communities(links, communities)
    )
    return (
        rentals_with_payments(shop)
        .transform(with_film, shop, "left")
        .groupBy("rental_day", "customer_id")
        .agg(
            F.count("*").alias("rentals"),
            F.sum("revenue").alias("revenue"),
            F.count_if(is_late()).alias("late_returns"),
        )
        .join(customer_communities, "customer_id", "left")
        .groupBy("rental_day", "community")
        .agg(
            *sums("rentals"),
            to_money(F.sum("revenue")).alias("revenue"),
            F.count("customer_id").alias("customers"),
            *sums("late_returns"),
        )
    )
