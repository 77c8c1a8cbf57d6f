"""Per-group ranking. Each task reduces its own rows first, so skewed groups add no extra cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.frames import join_null_safe


def top_label(
    label_col: str, count_col: str, *, fewest: bool = False, among: Column | None = None
) -> Column:
    """Aggregate to a struct with the label and count of the row with the highest count.

    With ``fewest``, pick the lowest count instead. Ties are broken by ascending label in UTF-8
    byte order; null is a valid label and sorts last. If ``among`` is given, only rows matching
    that condition are considered.
    """
    sort_key = F.col(count_col) if fewest else -F.col(count_col)
    candidate = F.struct(
        sort_key.alias("_standing"),
        F.isnull(label_col).alias("_null"),
        label_col,
        count_col,
    )
    return F.min(candidate if among is None else F.when(among, candidate))


def top_and_bottom_labels(label_col: str, count_col: str) -> list[Column]:
    """Return :func:`top_label` for the highest (``most``) and lowest (``fewest``) count."""
    return [
        top_label(label_col, count_col).alias("most"),
        top_label(label_col, count_col, fewest=True).alias("fewest"),
    ]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in column ``name``."""
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        raise ValueError(
            f"{limit} places would sort whole groups; rank with OrderedGroups"
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).where(F.col(name) <= limit)


def latest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``version_col``."""
    value_cols = [name for name in df.columns if name != key]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), version_col).alias("_latest")
    )
    return latest.select(key, "_latest.*").select(*df.columns)


def filter_newer_versions(
    df: DataFrame, stored: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Keep rows whose key is missing from ``stored`` or has a lower version there."""
    stored_versions = stored.select(key, F.col(version_col).alias("_stored"))
    is_newer = F.isnull("_stored") | (F.col(version_col) > F.col("_stored"))
    return join_null_safe(df, stored_versions, [key]).where(is_newer).drop("_stored")
