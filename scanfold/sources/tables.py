"""Landed tables of one landing folder, read as Parquet.

``uploads`` holds one row per uploaded report (its content for JSON and XML reports).
``scan_rows``, ``asset_vulns`` and ``policy_checks`` hold the data lines of uploaded CSV reports.
``bounty_units``, ``bounty_pages`` and ``bounty_details`` hold bug-bounty API responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "uploads",
    "scan_rows",
    "asset_vulns",
    "policy_checks",
    "bounty_units",
    "bounty_pages",
    "bounty_details",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Landing:
    """Lazy access to the landed tables under ``root``; each property is a new DataFrame."""

    def __init__(self, spark: SparkSession, root: str, **overrides: DataFrame):
        self.spark = spark
        self.root = root
        self.overrides = overrides
        self._read: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The table ``name``; each file is listed and its schema read once per landing."""
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.root, name)
        return self._read[name]

    def with_tables(self, **overrides: DataFrame) -> "Landing":
        """The same landing with some tables replaced, e.g. one micro-batch of uploads."""
        return Landing(self.spark, self.root, **{**self.overrides, **overrides})

    @property
    def uploads(self) -> DataFrame:
        return self.table("uploads")

    @property
    def scan_rows(self) -> DataFrame:
        return self.table("scan_rows")

    @property
    def asset_vulns(self) -> DataFrame:
        return self.table("asset_vulns")

    @property
    def policy_checks(self) -> DataFrame:
        return self.table("policy_checks")

    @property
    def bounty_units(self) -> DataFrame:
        return self.table("bounty_units")

    @property
    def bounty_pages(self) -> DataFrame:
        return self.table("bounty_pages")

    @property
    def bounty_details(self) -> DataFrame:
        return self.table("bounty_details")
