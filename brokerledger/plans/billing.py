"""Invoicing jobs of a calculated period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brokerledger.operators import billing
from brokerledger.plans.params import AS_OF, RUN_PERIOD_SEQ
from brokerledger.sources import Tables


def _receipts(t: Tables, period_seq: int) -> DataFrame:
    return billing.receipts_of_period(t.payments, period_seq)


def payment_receipts(spark: SparkSession, base: str, period_seq: int = RUN_PERIOD_SEQ) -> DataFrame:
    """One receipt per payment of the period with vendor, entity, route and terms."""
    t = Tables(spark, base)
    return billing.payment_receipts(_receipts(t, period_seq), t.brokers, t.classifiers)


def trace_payment_credits(spark: SparkSession, base: str) -> DataFrame:
    """Every payment traced through its deposits to the credits behind it."""
    t = Tables(spark, base)
    return billing.trace_payment_credits(t.payments, t.credits)


def _lines(t: Tables, period_seq: int) -> DataFrame:
    return billing.receipt_lines(_receipts(t, period_seq),
                                 billing.trace_payment_credits(t.payments, t.credits))


def receipt_lines(spark: SparkSession, base: str, period_seq: int = RUN_PERIOD_SEQ) -> DataFrame:
    """Lines of each receipt of the period."""
    return _lines(Tables(spark, base), period_seq)


def fallback_receipt_lines(spark: SparkSession, base: str,
                           period_seq: int = RUN_PERIOD_SEQ) -> DataFrame:
    """Placeholder lines of receipts left without lines."""
    t = Tables(spark, base)
    return billing.fallback_receipt_lines(_receipts(t, period_seq), _lines(t, period_seq))


def mark_orders_settled(spark: SparkSession, base: str, period_seq: int = RUN_PERIOD_SEQ,
                        as_of: dt.date = AS_OF) -> DataFrame:
    """Orders behind the period's receipt lines, flagged settled."""
    return billing.mark_orders_settled(_lines(Tables(spark, base), period_seq), as_of)


def issue_invoices(spark: SparkSession, base: str, period_seq: int = RUN_PERIOD_SEQ,
                   as_of: dt.date = AS_OF) -> DataFrame:
    """Invoice number and status of each receipt (no stored counters)."""
    t = Tables(spark, base)
    receipts = billing.payment_receipts(_receipts(t, period_seq), t.brokers, t.classifiers)
    invoices, _ = billing.issue_invoices(receipts, t.brokers, as_of)
    return invoices


def invoice_run(spark: SparkSession, base: str, period_seq: int = RUN_PERIOD_SEQ,
                as_of: dt.date = AS_OF) -> DataFrame:
    """The period's receipts with their line count, amount and issued invoice."""
    from pyspark.sql import functions as F
    t = Tables(spark, base)
    receipts = billing.payment_receipts(_receipts(t, period_seq), t.brokers, t.classifiers)
    lines = _lines(t, period_seq)
    placeholders = billing.fallback_receipt_lines(_receipts(t, period_seq), lines)
    per_receipt = (lines.select("payment_seq", "amount").unionByName(placeholders.select("payment_seq", "amount"))
                   .groupBy("payment_seq").agg(F.count(F.lit(1)).alias("lines"),
                                               F.sum("amount").alias("lines_amount")))
    invoices, _ = billing.issue_invoices(receipts, t.brokers, as_of)
    return (receipts.join(per_receipt, "payment_seq", "left")
            .join(invoices.select("payment_seq", "status", "invoice_no", "doc_type", "doc_code"),
                  "payment_seq", "left"))
