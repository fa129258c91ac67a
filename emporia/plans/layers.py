"""Lazy access to the silver and typed tables of every feed.

``Layers`` hands out, per feed, the silver table and its typed version.  The silver
table either comes from consolidating bronze on the fly (a bronze lake or a folder of
bronze snapshots) or from the staging tables of a lake.  Nothing is read until a plan
asks for a feed, and a missing optional feed yields ``None``.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from emporia.plans.typed import type_table
from emporia.sources.bronze import FeedMissingError, read_bronze
from emporia.sources.feeds import Feed, feed as lookup
from emporia.sources.layout import LakeLayout, SnapshotFolder
from emporia.sources.silver import consolidate, read_silver


class Layers:
    def __init__(self, spark: SparkSession, load_silver: Callable[[Feed], DataFrame | None],
                 load_bronze: Callable[[Feed], DataFrame] | None = None):
        self.spark = spark
        self._load_silver = load_silver
        self._load_bronze = load_bronze
        self._silver: dict[str, DataFrame | None] = {}

    @classmethod
    def from_bronze(cls, spark: SparkSession, location: LakeLayout | SnapshotFolder) -> "Layers":
        """Silver tables consolidated on the fly from bronze batches."""

        def bronze(f: Feed) -> DataFrame:
            return read_bronze(spark, location.bronze(f), f)

        def silver(f: Feed) -> DataFrame | None:
            try:
                return consolidate(read_bronze(spark, location.bronze(f), f, bool(f.business_key)), f)
            except FeedMissingError:
                if f.required:
                    raise
                return None

        return cls(spark, silver, bronze)

    @classmethod
    def from_snapshots(cls, spark: SparkSession, folder: str) -> "Layers":
        """Silver tables consolidated from a folder of bronze snapshots."""
        return cls.from_bronze(spark, SnapshotFolder(folder))

    @classmethod
    def from_staging(cls, spark: SparkSession, layout: LakeLayout) -> "Layers":
        """Silver tables read from a lake's staging area."""
        return cls(spark, lambda f: read_silver(spark, layout.staging(f), f.required),
                   lambda f: read_bronze(spark, layout.bronze(f), f))

    def bronze(self, name: str) -> DataFrame:
        """Every landed row of a feed, as landed."""
        if self._load_bronze is None:
            raise RuntimeError("these layers have no bronze source")
        return self._load_bronze(lookup(name))

    def silver(self, name: str) -> DataFrame | None:
        f = lookup(name)
        if f.entity not in self._silver:
            self._silver[f.entity] = self._load_silver(f)
        return self._silver[f.entity]

    def typed(self, name: str) -> DataFrame | None:
        f = lookup(name)
        s = self.silver(f.entity)
        return None if s is None else type_table(s, f)

    # The typed entities the marts read.
    @property
    def orders(self) -> DataFrame:
        return self.typed("orders")

    @property
    def customers(self) -> DataFrame:
        return self.typed("customers")

    @property
    def items(self) -> DataFrame:
        return self.typed("items")

    @property
    def payments(self) -> DataFrame:
        return self.typed("payments")

    @property
    def reviews(self) -> DataFrame:
        return self.typed("reviews")

    @property
    def products(self) -> DataFrame:
        return self.typed("products")

    @property
    def sellers(self) -> DataFrame:
        return self.typed("sellers")

    @property
    def geolocation(self) -> DataFrame | None:
        return self.typed("geolocation")

    @property
    def categories(self) -> DataFrame | None:
        return self.typed("categories")
