"""Checks of commission money: agreed rates, broker shares, unpaid premium and payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerledger.operators.portfolio import ACTIVE

ISSUE, RENEWAL = "Comision_Emision", "Comision_Renovacion"
PENDING = "21"  # situation of a receipt that is issued and not collected
MONEY_SUM = "decimal(28,3)"


def commission_rate_audit(credits: DataFrame, txns: DataFrame, plans: DataFrame) -> DataFrame:
    """Issue and renewal credits beside the rate agreed with the broker.

    A special rate of the broker's assignment comes before the plan in force
    on the credit's date.  ``overpaid`` is the part of the commission that the
    rate difference explains, negative where too little was paid.
    """
    audited = credits.where(F.col("name").contains(ISSUE) | F.col("name").contains(RENEWAL))
    sold = txns.select("txn_seq", "product_id", "assignments")
    # All plans of a position and product travel as one row, so no credit is multiplied.
    agreed = plans.groupBy("position_name", "product_id").agg(F.collect_list(F.struct(
        "start_date", "plan_seq", "end_date", "issue_rate", "renewal_rate")).alias("plans"))
    special = F.array_max(F.transform(
        F.filter("assignments", lambda a: a["position_name"] == F.col("position_name")), lambda a: a["special_rate"]))
    day = F.col("compensation_date")
    plan = F.array_max(F.filter("plans", lambda p: (p["start_date"] <= day) & (day <= p["end_date"])))
    rated = (audited.join(sold, "txn_seq", "left").withColumn("special", special).drop("assignments")
             .join(agreed, ["position_name", "product_id"], "left").withColumn("plan", plan)
             .withColumn("planned", F.when(F.col("name").contains(ISSUE), F.col("plan.issue_rate"))
                         .otherwise(F.col("plan.renewal_rate")))
             .withColumn("agreed_rate", F.coalesce("special", "planned").cast("decimal(8,4)"))
             .withColumn("rate_difference", (F.col("applied_rate") - F.col("agreed_rate")).cast("decimal(9,4)")))
    source = (F.when(F.col("special").isNotNull(), "special").when(F.col("planned").isNotNull(), "plan")
              .otherwise("none"))
    overpaid = F.col("value") * F.col("rate_difference") / F.nullif(F.col("applied_rate"), F.lit(0))
    return rated.select("credit_seq", "position_name", "product_id", "unit", "value", "applied_rate", "agreed_rate",
                        source.alias("source"), "rate_difference",
                        F.round(overpaid, 3).cast("decimal(18,3)").alias("overpaid"))


def broker_share_gaps(portfolio: DataFrame) -> DataFrame:
    """Periods in which the brokers of a credit policy don't share exactly 100%.

    Every row changes its policy's total on its first day and on the day after
    its last, and running sums over those days give the total of each period.
    The changes are added up by day first, so a policy with very many rows
    still has no more of them than days.
    """
    policy, broker = ["modality", "policy_no"], ["broker_code", "sub_code"]
    held = portfolio.where((F.col("line") == "CREDITO") & (F.col("active") == ACTIVE) &
                           (F.col("start_date") <= F.col("end_date")))
    share = F.coalesce("share_pct", F.lit(0).cast("decimal(5,2)"))
    changes = (held.select(*policy, *broker, F.explode(F.array(
                   F.struct(F.col("start_date").alias("day"), share.alias("share"), F.lit(1).alias("rows")),
                   F.struct(F.date_add("end_date", 1).alias("day"), (-share).alias("share"), F.lit(-1).alias("rows"))))
                   .alias("c"))
               .groupBy(*policy, *broker, "c.day").agg(F.sum("c.share").alias("share"), F.sum("c.rows").alias("rows")))
    by_broker = Window.partitionBy(*policy, *broker).orderBy("day")
    holds = (F.sum("rows").over(by_broker) > 0).cast("int")
    by_day = (changes.withColumn("holds", holds)
              .withColumn("joined", F.col("holds") - F.lag("holds", 1, 0).over(by_broker))
              .groupBy(*policy, "day").agg(F.sum("share").alias("share"), F.sum("joined").alias("joined")))
    by_policy = Window.partitionBy(*policy).orderBy("day")
    state = F.struct(F.sum("share").over(by_policy).cast("decimal(15,2)").alias("total_share"),
                     F.sum("joined").over(by_policy).alias("brokers"))
    return (by_day.withColumn("state", state)
            .withColumn("before", F.lag("state").over(by_policy))
            .where(~F.col("state").eqNullSafe(F.col("before")))
            .withColumn("to_date", F.date_sub(F.lead("day").over(by_policy), 1))
            .where(F.col("to_date").isNotNull() & (F.col("state.total_share") != 100))
            .select(*policy, F.col("day").alias("from_date"), "to_date", "state.total_share", "state.brokers"))


def unpaid_premium(states: DataFrame, portfolio: DataFrame, as_of: dt.date) -> DataFrame:
    """Premium of pending receipts per principal broker, currency and age.

    ``states`` are latest receipt states.  The broker is the one who held the
    policy as principal on the day of the receipt's movement.  Amounts count
    without sign, since a cancelled collection makes the premium due again.
    """
    # A policy's receipts of one day share their broker, so they are added up before the portfolio is joined.
    key = ["modality", "policy_no", "fecha_mvto", "iddivisa"]
    pending = (states.where(F.col("situacion_recibo") == PENDING)
               .select(F.substring("cod_operacion", 1, 3).alias("modality"),
                       F.substring("cod_operacion", 4, 8).try_cast("bigint").alias("policy_no"),
                       "fecha_mvto", "iddivisa", F.abs("importe_total_recibo").alias("amount"))
               .groupBy(*key).agg(F.count(F.lit(1)).alias("receipts"), F.sum("amount").alias("unpaid")))
    principals = (portfolio.where((F.col("active") == ACTIVE) & (F.col("principal_broker") == 1))
                  .select("modality", "policy_no", "start_date", "end_date",
                          F.concat_ws("-", "broker_code", "sub_code").alias("position_name")))
    p, b = pending.alias("p"), principals.alias("b")
    held = p.join(b, (F.col("p.modality") == F.col("b.modality")) & (F.col("p.policy_no") == F.col("b.policy_no")) &
                  F.col("p.fecha_mvto").between(F.col("b.start_date"), F.col("b.end_date")), "left")
    of_broker = (held.groupBy(*(F.col(f"p.{c}") for c in key), "receipts", "unpaid")
                 .agg(F.min("position_name").alias("position_name")))
    age = F.datediff(F.lit(as_of), "fecha_mvto")
    band = F.when(age > 90, "90+").when(age > 60, "61-90").when(age > 30, "31-60").when(age.isNotNull(), "0-30")
    return (of_broker.groupBy("position_name", "iddivisa", band.alias("age_band"))
            .agg(F.sum("receipts").alias("receipts"), F.sum("unpaid").cast(MONEY_SUM).alias("unpaid"),
                 F.min("fecha_mvto").alias("oldest")))


def payment_reconciliation(payments: DataFrame, credits: DataFrame) -> DataFrame:
    """Every payment beside the credits of its deposits, and whether both agree.

    Credits in another currency than the payment's are counted, not summed.
    """
    head = (payments.groupBy("payment_seq")
            .agg(F.min_by(F.struct("period_seq", "position_name", "earning_code", "unit", "value"), "deposit_seq").alias("h"))
            .select("payment_seq", "h.*"))
    amount = F.coalesce("signed_amount", "value")
    behind = (credits.where(F.col("deposit_seq").isNotNull())
              .groupBy("deposit_seq", F.col("unit").alias("credit_unit"))
              .agg(F.sum(amount).alias("amount"), F.count(F.lit(1)).alias("n")))
    traced = (payments.select("payment_seq", "deposit_seq").distinct().join(behind, "deposit_seq")
              .groupBy("payment_seq", "credit_unit").agg(F.sum("amount").alias("amount"), F.sum("n").alias("n")))
    own = F.col("credit_unit") == F.col("unit")
    none = F.lit(0)
    summed = (head.join(traced, "payment_seq", "left").groupBy(*head.columns)
              .agg(F.coalesce(F.sum(F.when(own, F.col("amount"))), none).cast(MONEY_SUM).alias("credited"),
                   F.coalesce(F.sum(F.when(own, F.col("n"))), none).cast("bigint").alias("credits"),
                   F.coalesce(F.sum(F.when(~own, F.col("n"))), none).cast("bigint").alias("other_currency"))
              .withColumn("difference", (F.col("value") - F.col("credited")).cast("decimal(29,3)")))
    status = (F.when((F.col("credits") == 0) & (F.col("other_currency") == 0), "NO_CREDITS")
              .when(F.col("difference") == 0, "MATCHED").otherwise("DIFFERS"))
    return summed.select("payment_seq", "period_seq", "position_name", "earning_code", "unit", "value", "credited",
                         "difference", "credits", "other_currency", status.alias("status"))
