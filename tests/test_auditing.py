"""Money checks on small made-up rows, and their laws over whole tables."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from brokerledger.operators import audits, ingest, receipts
from brokerledger.plans import auditing
from brokerledger.sources import Tables

DAY = dt.date


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def book(spark, *held):
    """Portfolio rows (broker, share, first day, last day) of one credit policy."""
    return spark.createDataFrame(
        [("CREDITO", "100", 7, 1, b, "0000", None if s is None else D(s), a, z, 1) for b, s, a, z in held],
        "line string, modality string, policy_no bigint, active int, broker_code string, sub_code string, "
        "share_pct decimal(5,2), start_date date, end_date date, principal_broker int")


def test_share_gap_after_a_broker_leaves(spark):
    first, mid, last = DAY(2024, 1, 1), DAY(2024, 6, 30), DAY(2024, 12, 31)
    want = [("100", 7, DAY(2024, 7, 1), last, D("60.00"), 1)]
    columns = ("modality", "policy_no", "from_date", "to_date", "total_share", "brokers")
    assert rows(audits.broker_share_gaps(book(spark, ("0001", "60", first, last), ("0002", "40", first, mid))), *columns) == want
    split = book(spark, ("0001", "60", first, DAY(2024, 8, 3)), ("0001", "60", DAY(2024, 8, 4), last), ("0002", "40", first, mid))
    assert rows(audits.broker_share_gaps(split), *columns) == want


def test_share_gap_between_periods_and_repeated_broker(spark):
    df = audits.broker_share_gaps(book(
        spark, ("0001", "100", DAY(2024, 1, 1), DAY(2024, 1, 31)), ("0001", "80", DAY(2024, 3, 1), DAY(2024, 3, 31)),
        ("0001", "80", DAY(2024, 3, 1), DAY(2024, 3, 31)), ("0002", None, DAY(2024, 3, 31), DAY(2024, 3, 31))))
    assert rows(df, "from_date", "to_date", "total_share", "brokers") == [
        (DAY(2024, 2, 1), DAY(2024, 2, 29), D("0.00"), 0), (DAY(2024, 3, 1), DAY(2024, 3, 30), D("160.00"), 1),
        (DAY(2024, 3, 31), DAY(2024, 3, 31), D("160.00"), 2)]


def test_rates_come_from_the_assignment_then_the_latest_plan(spark):
    day = DAY(2024, 5, 1)
    credits = spark.createDataFrame(
        [(1, 1, "A", "CD_SP_Comision_Emision", "EUR", D(100), D("0.10"), day), (2, 2, "A", "CD_SP_Comision_Emision", "EUR", D(100), D("0.10"), day),
         (3, 2, "A", "CD_SP_Comision_Renovacion", "EUR", D(100), D(0), day), (4, 2, "B", "CD_SP_Comision_Emision", "EUR", D(100), D("0.10"), day),
         (5, 2, "A", "CD_SP_Ajuste", "EUR", D(100), D("0.10"), day)],
        "credit_seq bigint, txn_seq bigint, position_name string, name string, unit string, value decimal(18,3), applied_rate decimal(8,4), compensation_date date")
    txns = spark.createDataFrame(
        [(1, "P", [("A", D("0.07")), ("A", D("0.08")), ("B", D("0.5"))]), (2, "P", [("A", None)])],
        "txn_seq bigint, product_id string, assignments array<struct<position_name string, special_rate decimal(6,4)>>")
    plans = spark.createDataFrame(
        [(1, "A", "P", DAY(2024, 1, 1), DAY(2024, 12, 31), D("0.2"), D("0.2")), (2, "A", "P", DAY(2024, 2, 1), day, D("0.12"), D("0.05")),
         (3, "A", "P", DAY(2024, 5, 2), DAY(2024, 12, 31), D("0.3"), D("0.3"))],
        "plan_seq bigint, position_name string, product_id string, start_date date, end_date date, issue_rate decimal(6,4), renewal_rate decimal(6,4)")
    assert rows(audits.commission_rate_audit(credits, txns, plans), "credit_seq", "agreed_rate", "source", "overpaid") == [
        (1, D("0.0800"), "special", D("20.000")), (2, D("0.1200"), "plan", D("-20.000")),
        (3, D("0.0500"), "plan", None), (4, None, "none", None)]


def test_payments_meet_each_credit_once(spark):
    payments = spark.createDataFrame(
        [(1, 10), (1, 11), (1, 11), (2, 12), (3, 13)], "payment_seq bigint, deposit_seq bigint").select(
        "*", F.lit(5).cast("bigint").alias("period_seq"), F.lit("A").alias("position_name"), F.lit("COMISION").alias("earning_code"),
        F.lit("EUR").alias("unit"), F.lit(D("30.000")).cast("decimal(18,3)").alias("value"))
    credits = spark.createDataFrame(
        [(10, "EUR", D(10), D(-10)), (11, "EUR", D(40), None), (12, "USD", D(30), D(30)), (None, "EUR", D(1), D(1))],
        "deposit_seq bigint, unit string, value decimal(18,3), signed_amount decimal(18,3)")
    assert rows(audits.payment_reconciliation(payments, credits), "payment_seq", "credited", "credits", "other_currency", "status") == [
        (1, D("30.000"), 2, 0, "MATCHED"), (2, D("0.000"), 0, 1, "DIFFERS"), (3, D("0.000"), 0, 0, "NO_CREDITS")]


def test_unpaid_premium_goes_to_the_principal_of_the_day(spark):
    states = spark.createDataFrame(
        [("10000000007", "21", DAY(2024, 3, 1), D(-5), "1"), ("10000000007", "21", DAY(2025, 1, 10), D(7), "1"),
         ("100ABC00007", "21", DAY(2024, 12, 10), None, "1"), ("10000000007", "22", DAY(2024, 3, 1), D(9), "1")],
        "cod_operacion string, situacion_recibo string, fecha_mvto date, importe_total_recibo decimal(18,3), iddivisa string")
    held = book(spark, ("0002", "50", DAY(2024, 1, 1), DAY(2024, 12, 31)), ("0001", "50", DAY(2024, 1, 1), DAY(2024, 12, 31)))
    assert rows(audits.unpaid_premium(states, held, DAY(2025, 1, 15)), "position_name", "age_band", "receipts", "unpaid") == [
        ("0001-0000", "90+", 1, D("5.000")), (None, "0-30", 1, D("7.000")), (None, "31-60", 1, None)]


def test_no_pending_receipt_is_lost(spark, sf_dir):
    states = receipts.latest_receipt_state(ingest.receipt_history(Tables(spark, sf_dir).receipt_moves))
    counted = auditing.unpaid_premium_by_broker(spark, sf_dir).agg(F.sum("receipts")).first()[0]
    assert counted == states.where("situacion_recibo = '21'").count()
