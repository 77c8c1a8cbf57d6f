"""Source column profiling to detect failed loads, outliers and hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.numbers import coalesce_zero, sum_where
from reeltally.operators.frames import count_rows, union_all
from reeltally.operators.ranking import top_label
from reeltally.operators.tasks import small_tasks
from reeltally.sources.schemas import SNAPSHOT_TABLES, column_names
from reeltally.sources.scratch import Target, resolve_target_folder
from reeltally.sources.shop import Source, open_shop
from reeltally.sources.tables import StoredTable

_COLUMNS = [
    (table, column) for table in SNAPSHOT_TABLES for column in column_names(table)
]
# Keep values typed until output formatting to preserve each type's sort order.
_VALUE_SLOT_TYPES = {
    "number": "bigint",
    "amount": "decimal(12,2)",
    "moment": "timestamp_ntz",
    "text": "string",
}


def profile_source_tables(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write each column's null count, exact distinct count, min, max and most frequent value.

    Each table is scanned once, and values from all columns are counted in one aggregation. Empty
    tables are included. Ties for the most frequent value resolve to the smallest value.
    """
    shop = open_shop(spark, source)
    unpivoted = union_all(
        _unpivot_table(table, shop.table(table)) for table in SNAPSHOT_TABLES
    )
    value = F.when(
        F.expr(" or ".join(f"{slot} is not null" for slot in _VALUE_SLOT_TYPES)),
        F.struct(*_VALUE_SLOT_TYPES),
    )
    counts = count_rows(unpivoted, ["place", *_VALUE_SLOT_TYPES], "rows").withColumn(
        "value", value
    )
    all_column_indexes = spark.range(0, len(_COLUMNS), 1, 1).selectExpr("int(id) place")

    names = F.get(F.lit([list(names) for names in _COLUMNS]), "place")
    most_frequent = top_label("value", "rows", among=F.isnotnull("value"))
    profile = (
        union_all([counts, all_column_indexes])
        .groupBy("place")
        .agg(
            names[0].alias("table_name"),
            names[1].alias("column_name"),
            coalesce_zero(F.sum("rows")).alias("total_rows"),
            sum_where(F.isnull("value"), "rows").alias("null_rows"),
            F.count("value").alias("distinct_values"),
            _format_value(F.min("value")).alias("min_value"),
            _format_value(F.max("value")).alias("max_value"),
            _format_value(most_frequent["value"]).alias("top_value"),
            coalesce_zero(most_frequent["rows"]).alias("top_rows"),
        )
    )
    folder = resolve_target_folder(spark, target) / "source_profile"
    # Keep tasks small, since each holds a counter for every distinct value in its partition.
    with small_tasks(unpivoted):
        return StoredTable(folder, ["table_name", "column_name"]).replace(
            profile.drop("place")
        )


def _unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell: the column index (``place``) and the value in its typed slot."""

    def build_cell_struct(column: str, dtype: str) -> Column:
        widened_type = "bigint" if dtype == "int" else dtype
        slots = [
            (F.col(column) if widened_type == slot_type else F.lit(None))
            .cast(slot_type)
            .alias(slot)
            for slot, slot_type in _VALUE_SLOT_TYPES.items()
        ]
        return F.struct(
            F.lit(_COLUMNS.index((table_name, column))).alias("place"), *slots
        )

    return df.select(
        F.inline(F.array(*(build_cell_struct(*field) for field in df.dtypes)))
    )


def _format_value(value: Column) -> Column:
    """Format a value as a string. Avoids ``date_format``, which shifts times in a DST gap."""
    seconds = F.substring_index(value["moment"].cast("string"), ".", 1)
    fraction = F.right(
        F.extract(F.lit("SECOND"), value["moment"]).cast("string"), F.lit(7)
    )
    numbers = (value[slot].cast("string") for slot in ("number", "amount"))
    return F.coalesce(*numbers, F.concat(seconds, fraction), value["text"])
