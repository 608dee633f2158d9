"""Payment receipts, their lines, and gapless invoice numbering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from brokerledger.functions.classifiers import live
from brokerledger.functions.lookups import dimension
from brokerledger.functions.parse import number_or_zero
from brokerledger.operators import vendors
from brokerledger.operators.ingest import PORTUGAL

MANUAL_ADJUSTMENT = "AJUSTE_MANUAL"
NO_PAYMENT = "SIN_PAGO"
# Deposit prefix whose receipts belong to the entity of country 28.
SURETY_PREFIX = "F"
SURETY_ENTITY_COUNTRY = "28"


def receipts_of_period(payments: DataFrame, period_seq: int) -> DataFrame:
    """One receipt per payment of the period, from its lowest same-currency deposit.

    Manual adjustments are not receipted.  Payments repeat per deposit; a
    min-by aggregate keeps the lowest deposit map-side.
    """
    eligible = payments.where((F.col("period_seq") == period_seq) &
                              (F.col("earning_code") != MANUAL_ADJUSTMENT) &
                              (F.col("deposit_unit") == F.col("unit")))
    others = [c for c in payments.columns if c != "payment_seq"]
    first = F.min_by(F.struct(*others), F.col("deposit_seq"))
    return (eligible.groupBy("payment_seq").agg(first.alias("_p"))
            .select("payment_seq", *[F.col(f"_p.{c}").alias(c) for c in others]))


def payment_receipts(receipts: DataFrame, brokers: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Receipts with vendor, accounting entity, payment route and terms."""
    b = vendors.broker_countries(brokers, classifiers).select(
        F.col("position_seq").alias("_pseq"), "host_id", F.col("country_id").alias("_country"),
        "country_name", "eu", "payment_method", "own_invoicing")
    entities = dimension(live(classifiers, "ENTITY").groupBy("attr1")
                         .agg(F.min("item_id").alias("_entity")))
    letter = F.substring("deposit_name", 1, 1)
    entity_country = F.when(letter == SURETY_PREFIX, F.lit(SURETY_ENTITY_COUNTRY)) \
        .otherwise(F.col("_country").cast("string"))
    joined = (receipts.join(dimension(b), F.col("position_seq") == F.col("_pseq"), "left")
              .withColumn("_entity_country", entity_country)
              .join(entities, F.col("_entity_country") == F.col("attr1"), "left")
              .withColumn("entity", F.col("_entity")))
    terms_route = F.when(F.col("entity").isNull(), F.lit("")).otherwise(
        vendors.payment_route(F.col("entity"), F.col("country_name"), F.col("eu"),
                              F.col("payment_method"), F.col("own_invoicing")))
    route = F.when(F.col("_country") == PORTUGAL, F.lit("V")).otherwise(terms_route)
    return (joined.withColumn("route", route)
            .select("payment_seq", "period_seq", "position_name", "deposit_seq",
                    F.concat(letter, F.col("host_id")).alias("vendor"), "entity", "route",
                    F.concat(F.lit(vendors.TERMS_PREFIX), F.col("route")).alias("terms"),
                    "value", "unit", "earning_code"))


def trace_payment_credits(payments: DataFrame, credits: DataFrame) -> DataFrame:
    """Every (payment, deposit, credit) where the credit was paid by that deposit."""
    cr = credits.where(F.col("deposit_seq").isNotNull()).select(
        "deposit_seq", "credit_seq", "txn_seq", "order_id", F.col("name").alias("credit_name"),
        F.col("value").alias("credit_value"), "signed_amount")
    return (payments.select("payment_seq", "deposit_seq").join(cr, "deposit_seq", "inner")
            .select("payment_seq", "deposit_seq", "credit_seq", "txn_seq", "order_id",
                    "credit_name", "credit_value", "signed_amount"))


def receipt_lines(receipts: DataFrame, traces: DataFrame) -> DataFrame:
    """Lines of each receipt with the amount each carries; zero lines are dropped.

    A receipt without payment (``SIN_PAGO``) repeats the payment value on
    every credit line; otherwise the signed amount, else the credit value.
    """
    r = receipts.select("payment_seq", "deposit_seq", F.col("value").alias("_payment_value"),
                        "earning_code")
    amount = (F.when(F.col("earning_code") == NO_PAYMENT, F.col("_payment_value"))
              .otherwise(F.coalesce(F.col("signed_amount"), F.col("credit_value"))))
    lines = r.join(traces, ["payment_seq", "deposit_seq"], "inner").withColumn("amount", amount)
    return (lines.where(~F.coalesce(F.col("amount") == 0, F.lit(False)))
            .select("payment_seq", "credit_seq", "txn_seq", "order_id",
                    number_or_zero(F.substring("order_id", 4, 8)).alias("policy"),
                    number_or_zero(F.substring("order_id", 12, 6)).alias("receipt"),
                    F.col("amount").cast("decimal(18,3)").alias("amount")))


def fallback_receipt_lines(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """A placeholder line with the payment value for receipts left without lines."""
    return (receipts.join(lines.select("payment_seq").distinct(), "payment_seq", "left_anti")
            .select("payment_seq", F.lit(None).cast("bigint").alias("credit_seq"),
                    F.col("value").cast("decimal(18,3)").alias("amount")))


def mark_orders_settled(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Orders behind receipt lines, flagged settled on ``as_of``."""
    return (lines.where(F.col("order_id").isNotNull()).select("order_id").distinct()
            .select("order_id", F.lit(True).alias("settled"), F.lit(as_of).alias("settled_date")))


# Receipt statuses.
INFO, PENDING, SENT = "INFO", "PENDIENTE", "ENVIADO"
# Entity whose invoice numbers carry the digit 9 (the others 0).
ENTITY_DIGITS = {"CE14": "9"}
DEFAULT_ENTITY_DIGIT = "0"
MAX_INVOICE_SEQUENCE = 99_999
COUNTER_KEY = ("position_name", "entity", "year")


def invoice_status(receipts: DataFrame, brokers: DataFrame) -> DataFrame:
    own = dimension(brokers.select("position_name", "own_invoicing")
                    .groupBy("position_name").agg(F.max("own_invoicing").alias("_own")))
    status = (F.when(F.col("earning_code") == NO_PAYMENT, F.lit(INFO))
              .when(F.coalesce(F.col("_own"), F.lit(False)), F.lit(PENDING))
              .otherwise(F.lit(SENT)))
    return receipts.join(own, "position_name", "left").withColumn("status", status).drop("_own")


# Slices each counter's receipts are cut into before numbering, so one
# position with a large share of receipts is numbered by many tasks.
NUMBERING_SLICES = 64


def sequence_numbers(rows: DataFrame, keys: list[str], order: str, name: str,
                     slices: int = NUMBERING_SLICES) -> DataFrame:
    """Gapless 1, 2, 3... per ``keys`` in ``order`` (unique), as (order, name).

    Approximate quantiles of ``order`` cut each key's rows into slices; the
    rows before each slice are counted on a per-(key, slice) aggregate, and
    rows are numbered within their slice.  The numbers are exact whatever
    the cut points: only the work is spread, a hot key over many tasks.
    """
    probs = [i / slices for i in range(1, slices)]

    def same_key(right: DataFrame, extra=()) -> tuple[DataFrame, Column]:
        # Keys may be NULL (an unknown entity); NULL keys still form one counter.
        cols = [*keys, *extra]
        renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                               *[c for c in right.columns if c not in cols])
        cond = None
        for c in cols:
            eq = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
            cond = eq if cond is None else cond & eq
        return renamed, cond

    bounds, on = same_key(rows.groupBy(*keys).agg(F.percentile_approx(order, probs).alias("_bounds")))
    sliced = (rows.select(*keys, order).join(bounds, on, "left")
              .withColumn("_slice", F.size(F.filter("_bounds", lambda b: b < F.col(order))))
              .select(*keys, order, "_slice"))
    sizes = sliced.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets, on = same_key(sizes.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
                           .drop("_size"), ("_slice",))
    within = Window.partitionBy(*keys, "_slice").orderBy(order)
    return (sliced.join(offsets, on, "inner")
            .select(order, (F.row_number().over(within) + F.col("_before")).cast("int").alias(name)))


def entity_digit(entity: Column) -> Column:
    expr = F.lit(DEFAULT_ENTITY_DIGIT)
    for ent, digit in ENTITY_DIGITS.items():
        expr = F.when(entity == ent, F.lit(digit)).otherwise(expr)
    return expr


def counters_of(invoices: DataFrame) -> DataFrame:
    """The last number of every counter, read from the numbers already issued."""
    number = F.col("invoice_no")
    return (invoices.where(number.isNotNull())
            .groupBy("position_name", "entity", F.substring(number, 1, 2).cast("int").alias("year"))
            .agg(F.max(F.substring(number, 4, 5).cast("int")).alias("last_number"),
                 F.max(F.substring(number, 3, 1)).alias("digit")))


def issue_invoices(receipts: DataFrame, brokers: DataFrame, as_of: dt.date,
                   counters: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Issue gapless invoice numbers; return (invoices, new counters).

    Within (position, entity, year) the sent receipts are numbered in
    payment order after the stored counter.  The number is ``yy`` + the
    entity digit (a stored digit wins) + 5 digits; past 99,999 the job
    fails rather than reuse a number.
    """
    year = as_of.year % 100
    staged = invoice_status(receipts, brokers).withColumn("year", F.lit(year))
    if counters is None:
        counters = staged.sparkSession.createDataFrame(
            [], "position_name string, entity string, year int, last_number int, digit string")
    # A receipt without an entity has a counter too, so keys are compared with NULL equal to NULL.
    stored = counters.select(*(F.col(c).alias(f"_c_{c}") for c in COUNTER_KEY), F.col("last_number").alias("_last"),
                             F.col("digit").alias("_digit"))
    same_counter = [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in COUNTER_KEY]
    sent = F.col("status") == SENT
    ranks = sequence_numbers(staged.where(sent), list(COUNTER_KEY), "payment_seq", "_rank")
    numbered = (staged.join(ranks, "payment_seq", "left")
                .join(stored, same_counter, "left")
                .withColumn("_n", F.when(sent, F.col("_rank") + F.coalesce(F.col("_last"), F.lit(0)))))
    checked = numbered.withColumn("_n", F.when(
        F.col("_n") > MAX_INVOICE_SEQUENCE,
        F.raise_error(F.lit("invoice sequence exhausted")).cast("int")).otherwise(F.col("_n")))
    digit = F.coalesce(F.col("_digit"), entity_digit(F.col("entity")))
    invoice_no = F.when(sent, F.concat(F.lpad(F.lit(str(year)), 2, "0"), digit,
                                       F.lpad(F.col("_n").cast("string"), 5, "0")))
    positive = F.col("value") >= 0
    invoices = checked.select(
        "payment_seq", "position_name", "entity", "status", invoice_no.alias("invoice_no"),
        F.when(sent, F.when(positive, F.lit("KR")).otherwise(F.lit("KG"))).alias("doc_type"),
        F.when(sent, F.when(positive, F.lit("31")).otherwise(F.lit("21"))).alias("doc_code"),
        F.col("_n").alias("_n"), "year", F.col("_digit"))
    new_counters = (invoices.where(F.col("status") == SENT)
                    .groupBy(*COUNTER_KEY)
                    .agg(F.max("_n").cast("int").alias("last_number"),
                         F.first(F.coalesce(F.col("_digit"), entity_digit(F.col("entity")))).alias("digit")))
    renewed = new_counters.select(*(F.col(c).alias(f"_c_{c}") for c in COUNTER_KEY))
    merged = (counters.join(renewed, same_counter, "left_anti")
              .unionByName(new_counters))
    return invoices.drop("_n", "year", "_digit"), merged
