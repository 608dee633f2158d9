"""Service-commission, instalment and settlement-statement jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger.functions.classifiers import live
from brokerledger.functions.lookups import dimension
from brokerledger.operators import ingest, services
from brokerledger.operators.search import stand_in_visibility
from brokerledger.plans.params import AS_OF
from brokerledger.sources import Tables


def _service_txns(t: Tables) -> DataFrame:
    records = ingest.parse_service_records(t.commission_records)
    return services.service_transactions(records, t.brokers)


def service_commission_txns(spark: SparkSession, base: str) -> DataFrame:
    """Transactions and full-share assignments of service commissions."""
    return _service_txns(Tables(spark, base)).select(*services.SERVICE_TXN_COLUMNS)


def settlement_statement_run(spark: SparkSession, base: str) -> DataFrame:
    """Monthly settlement statement header of service commissions."""
    t = Tables(spark, base)
    return services.settlement_statement(_service_txns(t), t.brokers, t.classifiers)


def settlement_detail(spark: SparkSession, base: str) -> DataFrame:
    """Settlement statement lines, one per movement."""
    t = Tables(spark, base)
    return services.settlement_detail(_service_txns(t), t.classifiers, t.portfolio)


def settlement_views(spark: SparkSession, base: str, user_id: str = "CENTRAL_ES") -> DataFrame:
    """The statement header as a user sees it: 15 columns, own positions only."""
    t = Tables(spark, base)
    header = services.settlement_statement(_service_txns(t), t.brokers, t.classifiers)
    positions = services.positions_by_name(t.brokers).select(
        "position_name", "position_seq", F.col("country_id").alias("_c"))
    countries = dimension(live(t.classifiers, "COUNTRY").select(
        F.col("item_id").alias("_cid"), F.col("attr1").alias("country_iso")).dropDuplicates(["_cid"]))
    view = (header.join(positions, "position_name", "left")
            .join(countries, F.col("country").cast("string") == F.col("_cid"), "left"))
    return (services.scope(view, stand_in_visibility(t.brokers), user_id)
            .select(*services.HEADER_VIEW_COLUMNS))


def instalment_load(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Transactions of the other-concept instalments due by ``as_of``."""
    due = services.due_instalments(Tables(spark, base).instalments, as_of)
    return services.instalment_transactions(due, as_of)


def settlement_detail_view(spark: SparkSession, base: str, user_id: str = "CENTRAL_ES") -> DataFrame:
    """The statement detail as a user sees it: 25 columns, own positions only."""
    t = Tables(spark, base)
    rows = services.settlement_detail_rows(_service_txns(t), t.classifiers, t.portfolio, t.brokers)
    return services.scope(rows, stand_in_visibility(t.brokers), user_id).select(*services.DETAIL_VIEW_COLUMNS)
