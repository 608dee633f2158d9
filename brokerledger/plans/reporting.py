"""Management reports over credits and brokers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brokerledger.operators import reports
from brokerledger.plans.params import AS_OF
from brokerledger.sources import Tables


def broker_commission_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Commission each broker earns per month and currency."""
    t = Tables(spark, base)
    return reports.commission_by_broker_month(t.credits, t.brokers)


def territory_commission_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Commission per sales territory, month and currency."""
    t = Tables(spark, base)
    return reports.commission_by_territory_month(t.credits, t.brokers)


def unpaid_credits_by_broker(spark: SparkSession, base: str,
                             as_of: dt.date = AS_OF) -> DataFrame:
    """Commission calculated but not yet paid, per broker and currency."""
    return reports.unpaid_credits(Tables(spark, base).credits, as_of)
