"""Correction requests: reversals, rebookings, orphan assignment.

A transaction is in a closed period when it is dated before the first day
of the run month.  Requests join their transaction on its id and the
transaction's assignment of the request's position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerledger.functions.lookups import dimension
from brokerledger.operators import dimensions as dims
from brokerledger.operators.receipts import order_id

PENDING = "PENDIENTE"
SENT = "ENVIADO"
# Request kinds: broker change on the credit, whole-transaction change,
# transaction without broker, receipt missing from the portfolio.
CHANGE_CREDIT, CHANGE_TXN, NO_BROKER, NOT_IN_PORTFOLIO = "-CRED", "-TXN", "-SINMED", "-NOCAR"
# Reversal of each state: new state, movement type and situation.
REVERSALS = {"E": ("AE", "12", "23"), "C": ("AC", "60", "21"),
             "AC": ("C", "13", "22"), "AE": ("E", "15", "21")}
# Digit written at position 8 of the sub-line of reversals and of rebookings.
REVERSAL_DIGIT, REBOOK_DIGIT = "9", "8"
SUB_LINE_DIGIT_POSITION = 8
REVERSAL_LABEL_SUFFIX = " NEGATIVO"


def pending_requests(corrections: DataFrame, *kinds: str) -> DataFrame:
    """Requests pending exactly (no trailing blank), identical rows once."""
    return (corrections.where((F.col("status") == PENDING) & F.col("kind").isin(*kinds))
            .distinct())


def first_of_month(as_of: dt.date) -> dt.date:
    return as_of.replace(day=1)


def with_sub_line_digit(sub_line: Column, digit: str) -> Column:
    """Sub-line number with its 8th decimal digit replaced."""
    text = sub_line.cast("string")
    return F.overlay(text, F.lit(digit), SUB_LINE_DIGIT_POSITION, 1).try_cast("bigint")


def joined_requests(requests: DataFrame, txns: DataFrame) -> DataFrame:
    """Each request with its transaction and that transaction's assignment of its position."""
    req = requests.select(
        "txn_seq", "kind", F.col("position_name").alias("_req_position"), "new_position_name",
        "old_rate", "new_rate", "new_compensation_date", "new_receipt_type",
        "new_receipt_type_label")
    joined = req.join(txns, "txn_seq", "inner")
    mine = F.filter("assignments", lambda a: a["position_name"] == F.col("_req_position"))
    return (joined.withColumn("_assignment", F.explode(mine))
            .withColumn("_share", F.when(F.coalesce(F.col("_assignment.share"), F.lit(0)) == 0,
                                         F.lit(1)).otherwise(F.col("_assignment.share"))
                        .cast("decimal(7,6)")))


def _closed(as_of: dt.date) -> Column:
    return F.col("compensation_date") < F.lit(first_of_month(as_of))


def reverse_transactions(requests: DataFrame, txns: DataFrame, as_of: dt.date) -> DataFrame:
    """Reversals of closed-period transactions whose credit changes broker.

    The amount keeps its sign: the flipped state (E↔AE, C↔AC) cancels it.
    """
    j = joined_requests(pending_requests(requests, CHANGE_CREDIT), txns).where(_closed(as_of))
    def flip(i):
        pairs = []
        for state, target in REVERSALS.items():
            pairs += [F.lit(state), F.lit(target[i])]
        return F.create_map(*pairs)[F.col("state")]
    label = F.concat(F.coalesce(F.col("receipt_type_label"), F.lit("")), F.lit(" - "),
                     F.coalesce(F.col("new_receipt_type_label"), F.lit("")),
                     F.lit(REVERSAL_LABEL_SUFFIX))
    return (j.where(F.col("state").isin(*REVERSALS))
            .select("txn_seq", "order_id", "line_number",
                    with_sub_line_digit(F.col("sub_line_number"), REVERSAL_DIGIT).alias("sub_line_number"),
                    flip(0).alias("state"), flip(1).alias("movement_type"), flip(2).alias("situation"),
                    "value", F.col("_req_position").alias("position_name"),
                    F.col("old_rate").cast("decimal(6,4)").alias("rate"),
                    F.col("_share").alias("share"),
                    F.col("new_compensation_date").alias("compensation_date"),
                    F.lit(None).cast("decimal(18,3)").alias("min_premium"),
                    label.alias("receipt_type_label")))


def _rebooked(j: DataFrame, sub_line: Column, compensation: Column, receipt_type: Column) -> DataFrame:
    return j.select(
        "txn_seq", "kind", "order_id", "line_number", sub_line.alias("sub_line_number"), "state",
        "value", F.coalesce(F.col("new_position_name"), F.col("_req_position")).alias("position_name"),
        F.col("new_rate").cast("decimal(6,4)").alias("rate"), F.col("_share").alias("share"),
        compensation.alias("compensation_date"), receipt_type.alias("receipt_type"),
        F.lit(None).cast("decimal(18,3)").alias("min_premium"))


def rebook_closed_period(requests: DataFrame, txns: DataFrame, as_of: dt.date) -> DataFrame:
    """New bookings of closed-period transactions under the new broker, rate and date.

    ``-CRED`` rebookings mark the sub-line with 8 and take the new receipt
    type; ``-TXN`` ones keep key and receipt type.
    """
    j = joined_requests(pending_requests(requests, CHANGE_CREDIT, CHANGE_TXN), txns).where(_closed(as_of))
    credit = F.col("kind") == CHANGE_CREDIT
    sub_line = F.when(credit, with_sub_line_digit(F.col("sub_line_number"), REBOOK_DIGIT)) \
        .otherwise(F.col("sub_line_number"))
    receipt_type = F.when(credit, F.col("new_receipt_type")).otherwise(F.col("receipt_type"))
    return _rebooked(j, sub_line, F.col("new_compensation_date"), receipt_type)


def rebook_open_period(requests: DataFrame, txns: DataFrame, as_of: dt.date) -> DataFrame:
    """Open-period transactions restated under the new broker and rate, no reversal."""
    j = joined_requests(pending_requests(requests, CHANGE_CREDIT, CHANGE_TXN), txns).where(~_closed(as_of))
    return _rebooked(j, F.col("sub_line_number"), F.col("compensation_date"), F.col("receipt_type"))


def assign_orphan_transactions(requests: DataFrame, txns: DataFrame, brokers: DataFrame) -> DataFrame:
    """Full-share assignments of broker-less transactions to the requested broker."""
    # One assignment per (transaction, broker); repeated requests that differ
    # only in their date keep the latest date.
    req = (pending_requests(requests, NO_BROKER)
           .groupBy("txn_seq", F.col("new_position_name").alias("position_name"))
           .agg(F.max("new_compensation_date").alias("compensation_date")))
    known = dimension(brokers.select("position_name").distinct())
    return (req.join(txns.select("txn_seq", "min_premium"), "txn_seq", "inner")
            .join(known, "position_name", "left_semi")
            .select("txn_seq", "position_name", F.lit(1).cast("decimal(7,6)").alias("share"),
                    F.col("min_premium").cast("decimal(18,3)").alias("min_premium"),
                    "compensation_date"))


def _broker_requests(requests: DataFrame, brokers: DataFrame) -> DataFrame:
    """Requests that name a known broker for a transaction without one, each pair once with its latest date."""
    known = dimension(brokers.select(F.col("position_name").alias("new_position_name")).distinct())
    return (pending_requests(requests, NO_BROKER).join(known, "new_position_name", "left_semi")
            .groupBy("txn_seq", "kind", "new_position_name")
            .agg(F.max("new_compensation_date").alias("new_compensation_date")))


def correction_batch(requests: DataFrame, txns: DataFrame, brokers: DataFrame,
                     as_of: dt.date) -> DataFrame:
    """All transaction legs of the month's corrections, tagged by leg.

    Every request meets its transaction once and then unfolds into its legs: a
    reversal and a rebooking in a closed period, a restatement in an open one,
    an assignment for a transaction without broker.  Missing guarantee and risk
    class are decoded from the risk code.
    """
    changes = pending_requests(requests, CHANGE_CREDIT, CHANGE_TXN).select(
        "txn_seq", "kind", F.col("position_name").alias("_old"), "new_position_name", "old_rate", "new_rate",
        "new_compensation_date", "new_receipt_type")
    asked = changes.unionByName(_broker_requests(requests, brokers), allowMissingColumns=True)
    orphan, credit, closed = F.col("kind") == NO_BROKER, F.col("kind") == CHANGE_CREDIT, _closed(as_of)
    shares = F.transform(F.filter("assignments", lambda a: a["position_name"] == F.col("_old")),
                         lambda a: F.coalesce(F.nullif(a["share"], F.lit(0)), F.lit(1)).cast("decimal(7,6)"))
    joined = asked.join(txns, "txn_seq").withColumn(
        "share", F.explode(F.when(orphan, F.array(F.lit(1).cast("decimal(7,6)"))).otherwise(shares)))

    sub_line, new_date = F.col("sub_line_number"), F.col("new_compensation_date")
    new_position = F.coalesce("new_position_name", "_old")

    def leg(name: str, sub_line: Column, state: Column, position: Column, rate: Column, day: Column, receipt_type: Column) -> Column:
        return F.struct(F.lit(name).alias("leg"), sub_line.alias("sub_line_number"), state.alias("state"),
                        position.alias("position_name"), rate.cast("decimal(6,4)").alias("rate"),
                        day.alias("compensation_date"), receipt_type.cast("string").alias("receipt_type"))

    state, receipt_type, nothing = F.col("state"), F.col("receipt_type"), F.lit(None)
    flipped = F.create_map(*[F.lit(x) for old, new in REVERSALS.items() for x in (old, new[0])])[state]
    reversal = leg("reverse", with_sub_line_digit(sub_line, REVERSAL_DIGIT), flipped, F.col("_old"), F.col("old_rate"), new_date, nothing)
    rebooking = leg("rebook_closed", F.when(credit, with_sub_line_digit(sub_line, REBOOK_DIGIT)).otherwise(sub_line), state, new_position,
                    F.col("new_rate"), new_date, F.when(credit, F.col("new_receipt_type")).otherwise(receipt_type))
    restated = leg("rebook_open", sub_line, state, new_position, F.col("new_rate"), F.col("compensation_date"), receipt_type)
    assigned = leg("orphan", sub_line, state, new_position, nothing, new_date, receipt_type)
    legs = F.array_compact(F.array(F.when(orphan, assigned), F.when(~orphan & closed & credit & state.isin(*REVERSALS), reversal),
                                   F.when(~orphan & closed, rebooking), F.when(~orphan & ~closed, restated)))
    guarantee, risk_class = dims.risk_codes(F.substring("order_id", 1, 3).try_cast("int"), F.col("risk_code"))
    return (joined.withColumn("l", F.explode(legs))
            .select("l.leg", "txn_seq", "kind", "order_id", "line_number", "l.sub_line_number", "l.state", "value",
                    "l.position_name", "l.rate", "share", "l.compensation_date", "l.receipt_type",
                    F.when(orphan, F.col("min_premium")).cast("decimal(18,3)").alias("min_premium"),
                    F.coalesce("guarantee", guarantee.cast("string")).alias("guarantee"),
                    F.coalesce("risk_class", risk_class.cast("string")).alias("risk_class")))


def replay_legs(movements: DataFrame) -> DataFrame:
    """Receipt movements to load again, as further legs of the month's corrections.

    They have no transaction yet: the file and number of the movement tell them apart.
    """
    return movements.select(F.lit("replay").alias("leg"), F.lit(NOT_IN_PORTFOLIO).alias("kind"),
                            order_id(F.col("cod_operacion"), F.col("num_recibo")).alias("order_id"),
                            F.col("batchname").alias("batch_name"), F.col("num_mvto").alias("movement_no"))


def mark_sent(corrections: DataFrame, kinds=(CHANGE_CREDIT, CHANGE_TXN, NO_BROKER, NOT_IN_PORTFOLIO)) -> DataFrame:
    """Requests after the run: pending ones of the handled kinds become sent."""
    handled = (F.col("status") == PENDING) & F.col("kind").isin(*kinds)
    return corrections.withColumn("status", F.when(handled, F.lit(SENT)).otherwise(F.col("status")))
