"""The source tables of one rental chain, read from a folder, a catalog or supplied DataFrames."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.frames import conform_to_schema
from reeltally.sources.schemas import SCHEMAS, column_names

_CATALOG_PREFIX = "catalog:"


class Shop:
    """The source tables as attributes. Each is loaded lazily with its declared schema."""

    rental: DataFrame
    payment: DataFrame
    inventory: DataFrame
    film: DataFrame
    film_category: DataFrame
    category: DataFrame
    renter: DataFrame
    address: DataFrame
    city: DataFrame
    staff: DataFrame
    rental_feed: DataFrame
    payment_upload: DataFrame

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"the shop has no table {name!r}")
        return self.table(name)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str | os.PathLike) -> Shop:
        """Read each table from ``folder/NAME.parquet``, a file or optionally partitioned folder."""

        def read_table(name: str) -> DataFrame:
            df = spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
            return df.select(*column_names(name))

        return cls(read_table)

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        database: str,
        name_overrides: Mapping[str, str] | None = None,
    ) -> Shop:
        """Read tables from ``database``; ``name_overrides`` maps logical names to catalog names."""
        catalog_names = {name: name for name in SCHEMAS} | dict(name_overrides or {})
        return cls(
            lambda name: conform_to_schema(
                spark.table(f"{database}.{catalog_names[name]}"), SCHEMAS[name]
            )
        )

    def with_tables(self, **tables: DataFrame) -> Shop:
        """Return a copy of this shop with the given tables replaced."""
        if unknown_tables := tables.keys() - SCHEMAS.keys():
            raise ValueError(f"the shop has no tables {sorted(unknown_tables)}")
        return Shop(lambda name: tables[name] if name in tables else self.table(name))


Source = str | os.PathLike | Shop


def open_shop(spark: SparkSession, source: Source) -> Shop:
    """Resolve ``source`` (a ``Shop``, a folder path or ``catalog:DATABASE``) to a ``Shop``.

    Table name overrides can follow the database name: ``catalog:public,renter=customer``.
    """
    if isinstance(source, Shop):
        return source
    if isinstance(source, str) and source.startswith(_CATALOG_PREFIX):
        database, *name_overrides = source.removeprefix(_CATALOG_PREFIX).split(",")
        return Shop.from_catalog(
            spark, database, dict(override.split("=") for override in name_overrides)
        )
    return Shop.from_folder(spark, source)
