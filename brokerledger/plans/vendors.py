"""Vendor-master jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerledger.operators import vendors
from brokerledger.sources import Tables


def vendor_payment_terms(spark: SparkSession, base: str) -> DataFrame:
    """Account group, route and terms of each broker for each entity."""
    t = Tables(spark, base)
    return vendors.vendor_payment_terms(t.brokers, t.classifiers)


def vendor_bank_details(spark: SparkSession, base: str) -> DataFrame:
    """Bank key, bank and account of each broker's IBAN."""
    t = Tables(spark, base)
    return vendors.vendor_bank_details(t.brokers, t.classifiers, t.payments)


def vendor_records(spark: SparkSession, base: str) -> DataFrame:
    """Vendor-master records of every request per accounting configuration."""
    t = Tables(spark, base)
    return vendors.vendor_records(t.brokers, t.vendor_requests, t.vendor_config, t.classifiers)


def replace_pending_vendors(spark: SparkSession, base: str) -> DataFrame:
    """The outbox after each broker's latest request superseded its earlier, unsent ones."""
    return vendors.replace_pending_vendors(*vendors.latest_requests(vendor_records(spark, base)))


def vendor_master_sync(spark: SparkSession, base: str) -> DataFrame:
    """The outbox with each broker's bank details."""
    t = Tables(spark, base)
    banks = vendors.vendor_bank_details(t.brokers, t.classifiers, t.payments).drop("iban")
    return replace_pending_vendors(spark, base).join(banks, "position_seq", "left")
