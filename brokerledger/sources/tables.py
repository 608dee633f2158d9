"""Parquet tables of the platform, read by name from a base folder.

Each table lives in ``<base>/<name>.parquet``.  Reads are lazy: Catalyst
prunes the columns a job uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "receipt_moves", "credit_moves", "surety_moves", "commission_records",
    "portfolio", "brokers", "classifiers", "txns", "credits", "payments",
    "corrections", "instalments", "commission_plans", "vendor_config", "vendor_requests", "bulk_policies",
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the platform from ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, base).credits`` reads ``credits``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
