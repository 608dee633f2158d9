"""The month's corrections on small made-up requests, and against the jobs for single legs."""

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

from brokerledger.operators import corrections, receipts
from brokerledger.plans import correcting, receipting

DAY, AS_OF = dt.date, dt.date(2024, 12, 15)
OLD, OPEN, NEW = DAY(2024, 11, 30), DAY(2024, 12, 1), DAY(2025, 1, 14)


def made_up(spark):
    requests = spark.createDataFrame(
        [(1, "-CRED", "A", "B", "PENDIENTE", NEW), (1, "-CRED", "A", "B", "PENDIENTE", NEW), (1, "-CRED", "A", "C", "ENVIADO", NEW),
         (2, "-TXN", "A", None, "PENDIENTE", NEW), (3, "-CRED", "A", "B", "PENDIENTE", NEW), (3, "-CRED", "Z", "B", "PENDIENTE", NEW),
         (4, "-SINMED", None, "B", "PENDIENTE", OLD), (4, "-SINMED", None, "B", "PENDIENTE", NEW), (4, "-SINMED", None, "?", "PENDIENTE", NEW),
         (5, "-CRED", "A", "B", "PENDIENTE", NEW), (9, "-TXN", "A", "B", "PENDIENTE", NEW), (1, "-NOCAR", "A", "B", "PENDIENTE", NEW)],
        "txn_seq bigint, kind string, position_name string, new_position_name string, status string, new_compensation_date date"
    ).selectExpr("*", "0.1BD old_rate", "0.2BD new_rate", "'2' new_receipt_type", "'Regularización' new_receipt_type_label")
    txns = spark.createDataFrame(
        [(1, "E", OLD, [("A", D("0.6")), ("B", D("0.4"))]), (2, "AC", OLD, [("A", D(0))]), (3, "C", OPEN, [("A", None)]),
         (4, "E", OLD, None), (5, "CP", OLD, [("A", D(1))]), (6, "E", OLD, [("A", D(1))])],
        "txn_seq bigint, state string, compensation_date date, assignments array<struct<position_name string, share decimal(7,6)>>"
    ).selectExpr("*", "'10010000738065941' order_id", "202411L line_number", "2700144480L sub_line_number", "100BD value", "'1' receipt_type",
                 "'Emisión' receipt_type_label", "5BD min_premium", "'7' guarantee", "'1' risk_class", "'2040201' risk_code")
    return requests, txns, spark.createDataFrame([("A",), ("B",), ("B",)], "position_name string")


def test_every_request_unfolds_into_its_legs(spark):
    legs = corrections.correction_batch(*made_up(spark), AS_OF)
    got = sorted(tuple(r) for r in legs.select("txn_seq", "leg", "sub_line_number", "state", "position_name", "share", "compensation_date").collect())
    full = D("1.000000")
    assert got == [
        (1, "rebook_closed", 2700144880, "E", "B", D("0.600000"), NEW), (1, "reverse", 2700144980, "AE", "A", D("0.600000"), NEW),
        (2, "rebook_closed", 2700144480, "AC", "A", full, NEW), (3, "rebook_open", 2700144480, "C", "B", full, OPEN),
        (4, "orphan", 2700144480, "E", "B", full, NEW), (5, "rebook_closed", 2700144880, "CP", "B", full, NEW)]
    by_leg = {r["leg"]: (r["rate"], r["receipt_type"], r["min_premium"]) for r in legs.where("txn_seq IN (1, 3, 4)").collect()}
    assert by_leg == {"reverse": (D("0.1000"), None, None), "rebook_closed": (D("0.2000"), "2", None),
                      "rebook_open": (D("0.2000"), "1", None), "orphan": (None, "1", D("5.000"))}


def test_movements_of_missing_receipts_are_loaded_again(spark):
    requests, _, _ = made_up(spark)
    history = spark.createDataFrame(
        [("f1", "10010000738", "65941", "0001"), ("f1", "10010000738", "65941", "0001"), ("f2", "10010000738", "065941", "0002"),
         ("f2", "10010000738", "65942", "0003")], "batchname string, cod_operacion string, num_recibo string, num_mvto string")
    named = requests.selectExpr("*", "'10010000738065941' order_id")
    legs = corrections.replay_legs(receipts.select_replay_movements(history, named))
    assert sorted(tuple(r) for r in legs.collect()) == [
        ("replay", "-NOCAR", "10010000738065941", *movement) for movement in (("f1", "0001"), ("f1", "0001"), ("f2", "0002"))]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_legs_are_those_of_the_single_jobs(spark, request, folder):
    base = request.getfixturevalue(folder)
    run = correcting.correction_run(spark, base).collect()
    columns = ("txn_seq", "position_name", "share", "compensation_date", "min_premium")
    jobs = {"reverse": correcting.reverse_transactions, "rebook_closed": correcting.rebook_closed_period,
            "rebook_open": correcting.rebook_open_period, "orphan": correcting.assign_orphan_transactions}
    for leg, job in jobs.items():
        of_job = job(spark, base)
        shared = columns if leg == "orphan" else (*columns, "sub_line_number", "state", "rate", "value")
        assert Counter(tuple(r[c] for c in shared) for r in run if r["leg"] == leg) == Counter(tuple(r) for r in of_job.select(*shared).collect())
    replays = Counter((r["batch_name"], r["movement_no"]) for r in run if r["leg"] == "replay")
    assert replays == Counter((r["batchname"], r["num_mvto"]) for r in receipting.select_replay_movements(spark, base).collect())


def test_transactions_are_read_once(spark, sf_dir):
    plan = correcting.correction_run(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("txns.parquet") == 1
