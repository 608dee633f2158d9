"""Lookup jobs: code-table and broker enrichment over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger.operators import dimensions as dims
from brokerledger.sources import Tables


def current_classifiers(spark: SparkSession, base: str) -> DataFrame:
    """One lookup of every live code-table entry."""
    return dims.current_classifiers(Tables(spark, base).classifiers)


def with_currency(spark: SparkSession, base: str) -> DataFrame:
    """Currency of each transaction, by id else by ISO code."""
    t = Tables(spark, base)
    return (dims.with_currency(t.txns.select("txn_seq", "currency", "unit"), t.classifiers)
            .select("txn_seq", "currency_id", "iso", "name"))


def with_country(spark: SparkSession, base: str) -> DataFrame:
    """Country and business unit of each broker position."""
    t = Tables(spark, base)
    return (dims.with_country(t.brokers.select("position_seq", "country_id", "business_unit"),
                              t.classifiers)
            .select("position_seq", "country_id", "iso", "country_name", "unit_id", "unit_name"))


def with_company(spark: SparkSession, base: str) -> DataFrame:
    """Accounting entity booking each transaction."""
    t = Tables(spark, base)
    return (dims.with_company(t.txns.select("txn_seq", "company", "country"), t.classifiers)
            .select("txn_seq", "company", "country", "entity"))


def with_product(spark: SparkSession, base: str) -> DataFrame:
    """Product of each portfolio row."""
    t = Tables(spark, base)
    rows = t.portfolio.select("policy_no", "policy_year", "broker_code", "sub_code",
                              "start_date", "modality", "sub_modality", "country_id")
    return (dims.with_product(rows, t.classifiers)
            .select("policy_no", "policy_year", "broker_code", "sub_code", "start_date",
                    "modality", *dims.PRODUCT_FIELDS))


def with_broker(spark: SparkSession, base: str) -> DataFrame:
    """Position of each broker code and sub-code held in the portfolio."""
    t = Tables(spark, base)
    pairs = t.portfolio.select("broker_code", "sub_code").distinct()
    return dims.with_broker(pairs, t.brokers).select(
        "broker_code", "sub_code", "position_seq", "position_name", "host_id", "channel",
        "territory", "business_unit")


def classify_risk(spark: SparkSession, base: str) -> DataFrame:
    """Guarantee code and risk class of each transaction."""
    return dims.classify_risk(Tables(spark, base).txns)


def period_context(spark: SparkSession, base: str) -> DataFrame:
    """Name and calendar of each calculation period credits belong to."""
    t = Tables(spark, base)
    return dims.period_context(t.credits, t.classifiers)


def with_period(spark: SparkSession, base: str) -> DataFrame:
    """Main-calendar period of each closing month of the service-commission files."""
    t = Tables(spark, base)
    months = t.commission_records.select(F.substring("record", 1, 6).alias("mes_cierre")).distinct()
    return dims.with_period(months, t.classifiers).select("mes_cierre", "period_seq")
