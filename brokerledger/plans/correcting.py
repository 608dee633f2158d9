"""Monthly correction jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brokerledger.operators import corrections, ingest, receipts
from brokerledger.plans.params import CORRECTIONS_AS_OF
from brokerledger.sources import Tables


def reverse_transactions(spark: SparkSession, base: str,
                         as_of: dt.date = CORRECTIONS_AS_OF) -> DataFrame:
    """Reversing transactions of closed-period broker changes."""
    t = Tables(spark, base)
    return corrections.reverse_transactions(t.corrections, t.txns, as_of)


def rebook_closed_period(spark: SparkSession, base: str,
                         as_of: dt.date = CORRECTIONS_AS_OF) -> DataFrame:
    """New bookings of corrected closed-period transactions."""
    t = Tables(spark, base)
    return corrections.rebook_closed_period(t.corrections, t.txns, as_of)


def rebook_open_period(spark: SparkSession, base: str,
                       as_of: dt.date = CORRECTIONS_AS_OF) -> DataFrame:
    """Restated open-period transactions."""
    t = Tables(spark, base)
    return corrections.rebook_open_period(t.corrections, t.txns, as_of)


def assign_orphan_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Assignments of broker-less transactions to the requested broker."""
    t = Tables(spark, base)
    return corrections.assign_orphan_transactions(t.corrections, t.txns, t.brokers)


def correction_run(spark: SparkSession, base: str, as_of: dt.date = CORRECTIONS_AS_OF) -> DataFrame:
    """Every leg of the month's corrections, tagged by leg: transactions to book and receipt movements to load again."""
    t = Tables(spark, base)
    history = ingest.receipt_history(receipts.landing_of_requested(t.receipt_moves, t.corrections))
    replays = corrections.replay_legs(receipts.select_replay_movements(history, t.corrections))
    return (corrections.correction_batch(t.corrections, t.txns, t.brokers, as_of)
            .unionByName(replays, allowMissingColumns=True))
