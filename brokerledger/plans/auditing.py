"""Checks of commission money over the platform's tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brokerledger.operators import audits, bookings, ingest, receipts
from brokerledger.plans.params import AS_OF, BOOKS_FROM, BOOKS_TO
from brokerledger.sources import Tables


def commission_rate_audit(spark: SparkSession, base: str) -> DataFrame:
    """Commission credits whose rate can be held against the agreed one."""
    t = Tables(spark, base)
    return audits.commission_rate_audit(t.credits, t.txns, t.commission_plans)


def broker_share_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Periods in which a credit policy's brokers share more or less than 100%."""
    return audits.broker_share_gaps(Tables(spark, base).portfolio)


def unpaid_premium_by_broker(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Premium issued but not collected, per broker, currency and age."""
    t = Tables(spark, base)
    states = receipts.latest_receipt_state(ingest.receipt_history(t.receipt_moves))
    return audits.unpaid_premium(states, t.portfolio, as_of)


def payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Broker payments that do and don't equal the credits behind them."""
    t = Tables(spark, base)
    return audits.payment_reconciliation(t.payments, t.credits)


def assignment_audit(spark: SparkSession, base: str) -> DataFrame:
    """Transactions booked to other brokers than those who held the policy that day."""
    t = Tables(spark, base)
    return bookings.assignment_audit(t.txns, t.portfolio, t.credits)


def uncommissioned_premium(spark: SparkSession, base: str) -> DataFrame:
    """Premium booked to brokers for which no commission was calculated."""
    t = Tables(spark, base)
    return bookings.uncommissioned_premium(t.txns, t.credits)


def broker_book_changes(spark: SparkSession, base: str, first: dt.date = BOOKS_FROM,
                        last: dt.date = BOOKS_TO) -> DataFrame:
    """How each broker's book of policies changes from month to month."""
    return bookings.broker_book_changes(Tables(spark, base).portfolio, first, last)
