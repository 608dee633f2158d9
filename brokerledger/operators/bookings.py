"""Checks of who a transaction was booked to, what was never commissioned, and how books of policies move."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerledger.operators.corrections import CHANGE_CREDIT, CHANGE_TXN, NO_BROKER, NOT_IN_PORTFOLIO
from brokerledger.operators.portfolio import ACTIVE
from brokerledger.operators.receipts import TXN_KEY, dedupe_transactions

COMMISSION = "Comision_"  # part of the name of every commission credit
SHARE = "decimal(7,6)"
LONGEST_SPAN = 61  # months whose holdings fit in one number


def _full_if_empty(share: Column) -> Column:
    """A missing or zero share stands for the whole."""
    return F.coalesce(F.nullif(share, F.lit(0)), F.lit(1)).cast(SHARE)


def booked_positions(txns: DataFrame, *columns: str) -> DataFrame:
    """One row per transaction and position it is assigned to, with the largest share.

    A transaction's assignments are compared within its own row, so nothing is shuffled.
    """
    booked = F.transform(F.filter("assignments", lambda a: a["position_name"].isNotNull()),
                         lambda a: F.struct(a["position_name"].alias("position_name"),
                                            _full_if_empty(a["share"]).alias("share")))
    largest = F.filter("booked", lambda a: ~F.exists("booked", lambda b: (
        (a["position_name"] == b["position_name"]) & (a["share"] < b["share"]))))
    return (txns.withColumn("booked", booked).withColumn("b", F.explode(F.array_distinct(largest)))
            .select(*columns, "b.position_name", F.col("b.share").alias("booked_share")))


def assignment_audit(txns: DataFrame, portfolio: DataFrame, credits: DataFrame) -> DataFrame:
    """Positions for which a transaction's assignments and the portfolio disagree.

    ``kind`` is the correction request that would mend the difference.  The
    portfolio is joined once per policy and day, not once per transaction.
    """
    policy_day = ["modality", "policy", "movement_date"]
    sold = txns.select("txn_seq", F.substring("order_id", 1, 3).alias("modality"),
                       F.col("policy_no").try_cast("bigint").alias("policy"), "movement_date")
    held = (portfolio.where(F.col("active") == ACTIVE)
            .groupBy("modality", F.col("policy_no").alias("policy"), "start_date", "end_date",
                     F.concat_ws("-", "broker_code", "sub_code").alias("position_name"))
            .agg(F.max(_full_if_empty(F.col("share_pct") / 100)).alias("held_share")))
    holders = (sold.select(*policy_day).distinct().join(held, ["modality", "policy"])
               .where(F.col("movement_date").between(F.col("start_date"), F.col("end_date")))
               .groupBy(*policy_day, "position_name").agg(F.max("held_share").alias("held_share")))
    nothing = F.lit(None).cast(SHARE)
    # A transaction without holders keeps one row here, with neither position nor share.
    holding = (sold.join(holders, policy_day, "left")
               .select("txn_seq", "position_name", nothing.alias("booked_share"), "held_share"))
    booked = booked_positions(txns, "txn_seq").withColumn("held_share", nothing)
    whole = Window.partitionBy("txn_seq")
    both = (holding.unionByName(booked)
            .withColumn("any_held", F.max(F.col("held_share").isNotNull()).over(whole))
            .withColumn("any_booked", F.max(F.col("booked_share").isNotNull()).over(whole))
            .where(F.col("any_held") | F.col("position_name").isNull())
            .groupBy("txn_seq", "position_name", "any_held", "any_booked")
            .agg(F.max("booked_share").alias("booked_share"), F.max("held_share").alias("held_share"))
            .where(~F.col("any_held") | ~F.col("booked_share").eqNullSafe(F.col("held_share"))))
    credited = credits.select("txn_seq", F.lit(True).alias("credited")).distinct()
    issue = (F.when(~F.col("any_held"), "NO_HOLDER").when(F.col("held_share").isNull(), "WRONG_BROKER")
             .when(F.col("booked_share").isNull(), "MISSING_BROKER").otherwise("WRONG_SHARE"))
    kind = (F.when(~F.col("any_held"), NOT_IN_PORTFOLIO).when(~F.col("any_booked"), NO_BROKER)
            .when(F.col("credited"), CHANGE_CREDIT).otherwise(CHANGE_TXN))
    return (both.join(credited, "txn_seq", "left")
            .select("txn_seq", "position_name", issue.alias("issue"), kind.alias("kind"), "booked_share", "held_share"))


def uncommissioned_premium(txns: DataFrame, credits: DataFrame) -> DataFrame:
    """Premium of booked positions that no commission credit was calculated for.

    Transactions that repeat count once; a credit of any repeat will do.
    """
    paid = (credits.where(F.col("name").contains(COMMISSION)).select("txn_seq", "position_name").distinct()
            .join(txns.select("txn_seq", *TXN_KEY), "txn_seq").select(*TXN_KEY, "position_name"))
    figures = ["compensation_date", "unit", "state", "value"]
    sold = dedupe_transactions(txns.select(*TXN_KEY, "txn_seq", *figures, "assignments"))
    booked = booked_positions(sold, *TXN_KEY, *figures)
    premium = F.round(F.col("value") * F.col("booked_share"), 2)
    return (booked.join(paid, [*TXN_KEY, "position_name"], "left_anti")
            .groupBy("position_name", F.date_format("compensation_date", "yyyyMM").alias("month"), "unit", "state")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum(premium).cast("decimal(28,2)").alias("premium")))


def broker_book_changes(portfolio: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Policies each broker won, took over, passed on and lost, month by month.

    ``first`` and ``last`` are days of the first and last month.  The
    month-ends on which a broker holds a policy are the bits of one number, bit
    0 being the month-end before ``first``, so a policy's years and renewals
    collapse to one row per broker before anything is compared.
    """
    months = 12 * (last.year - first.year) + last.month - first.month + 1
    if not 1 <= months <= LONGEST_SPAN:
        raise ValueError(f"between 1 and {LONGEST_SPAN} months can be compared, not {months}")

    def months_after_start(day: Column) -> Column:
        return 12 * (F.year(day) - first.year) + F.month(day) - first.month + 1

    def bit(number: str, at: Column) -> Column:
        return F.getbit(number, at) == 1

    def power(exponent: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), exponent)

    # A period holds the month-ends from that of its first month to the last one before the day after it.
    begin = F.greatest(months_after_start(F.col("start_date")), F.lit(0))
    end = F.least(months_after_start(F.date_add("end_date", 1)), F.lit(months + 1))
    held = (portfolio.where((F.col("active") == ACTIVE) & (begin < end))
            .groupBy("modality", "policy_no", F.concat_ws("-", "broker_code", "sub_code").alias("position_name"))
            .agg(F.bit_or(power(end) - power(begin)).alias("own")))
    anyone = F.bit_or("own").over(Window.partitionBy("modality", "policy_no"))
    month, before = F.col("m"), F.col("m") - 1
    opening, closing = bit("own", before), bit("own", month)
    moved = (held.withColumn("anyone", anyone)
             .withColumn("m", F.explode(F.sequence(F.lit(1), F.lit(months)))).where(opening | closing))
    return (moved.groupBy("position_name", "m")
            .agg(F.count_if(opening).alias("opening"),
                 F.count_if(closing & ~opening & ~bit("anyone", before)).alias("won"),
                 F.count_if(closing & ~opening & bit("anyone", before)).alias("taken_over"),
                 F.count_if(opening & ~closing & ~bit("anyone", month)).alias("lost"),
                 F.count_if(opening & ~closing & bit("anyone", month)).alias("passed_on"),
                 F.count_if(closing).alias("closing"))
            .select("position_name",
                    F.date_format(F.add_months(F.lit(first.replace(day=1)), F.col("m") - 1), "yyyyMM").alias("month"),
                    "opening", "won", "taken_over", "lost", "passed_on", "closing"))
