"""Daily rental counts by category, title, rating, city and staff member.

Rankings group by the label exactly as stored, not by id: entities with the same label are counted
together, and null is a valid label.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.frames import union_all
from reeltally.plans.lookups import (
    with_rental_date_columns,
    film_categories,
    staff_names,
    through_copies,
    with_city,
)
from reeltally.sources.shop import Shop

# Maps each ranking to its label column.
RANKING_LABEL_COLUMNS = {
    "category": "name",
    "film": "title",
    "rating": "rating",
    "city": "city",
    "staff": "staff_name",
}
_FILM_RANKINGS = ("category", "film", "rating")


def label_counts(
    shop: Shop, rankings: Sequence[str], measures: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate ``rentals`` and any ``measures`` by ``rental_day``, ``ranking`` and ``label``.

    A rental counts once per matching label row, and is excluded from a ranking only if that lookup
    has no match. The category, film and rating rankings share one scan and one join of the rentals.
    """
    labelled = union_all(_labelled_rentals(shop, rankings))
    by_label = labelled.groupBy("rental_day", "ranking", "label")
    return by_label.agg(F.count("*").alias("rentals"), *measures)


def _labelled_rentals(shop: Shop, rankings: Sequence[str]) -> Iterator[DataFrame]:
    rentals = with_rental_date_columns(shop.rental)
    film_labels = [
        _with_ranking_label(
            film_categories(shop) if ranking == "category" else shop.film, ranking
        )
        for ranking in rankings
        if ranking in _FILM_RANKINGS
    ]
    if film_labels:
        yield through_copies(rentals, shop, union_all(film_labels))
    if "city" in rankings:
        yield _with_ranking_label(with_city(rentals, shop), "city")
    if "staff" in rankings:
        yield _with_ranking_label(rentals.join(staff_names(shop), "staff_id"), "staff")


def _with_ranking_label(df: DataFrame, ranking: str) -> DataFrame:
    return df.withColumns(
        {"ranking": F.lit(ranking), "label": F.col(RANKING_LABEL_COLUMNS[ranking])}
    )
