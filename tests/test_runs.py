"""Runs with effects: replays are safe and numbering continues across runs."""

import tempfile

from pyspark.sql import functions as F

from brokerledger.operators import billing
from brokerledger.plans import runs

NOVEMBER_2024 = 2533274790395923
DECEMBER_2024 = 2533274790395924


def scratch():
    return tempfile.mkdtemp(prefix="brokerledger-test-")


def test_accounting_export_sends_nothing_twice(spark, sf_dir):
    out = scratch()
    first = runs.accounting_export_run(spark, sf_dir, out).count()
    second = runs.accounting_export_run(spark, sf_dir, out).count()
    assert first > 0
    assert second == 0
    assert spark.read.parquet(f"{out}/accounting_sent").count() == first


def test_invoice_numbers_continue_without_gaps(spark, sf_dir):
    out = scratch()
    runs.invoice_run(spark, sf_dir, out, period_seq=NOVEMBER_2024)
    runs.invoice_run(spark, sf_dir, out, period_seq=DECEMBER_2024)
    again = runs.invoice_run(spark, sf_dir, out, period_seq=DECEMBER_2024)
    assert again.count() == 0
    inv = spark.read.parquet(f"{out}/invoices").where(F.col("invoice_no").isNotNull())
    seq = inv.select("position_name", "entity", F.substring("invoice_no", 4, 5).cast("int").alias("n"))
    stats = seq.groupBy("position_name", "entity").agg(F.min("n").alias("lo"), F.max("n").alias("hi"),
                                                       F.count("*").alias("c"), F.countDistinct("n").alias("d"))
    assert stats.where((F.col("lo") != 1) | (F.col("hi") != F.col("c")) | (F.col("d") != F.col("c"))).count() == 0
    counters = billing.counters_of(spark.read.parquet(f"{out}/invoices"))
    joined = stats.join(counters, ["position_name", "entity"])
    assert joined.where(F.col("hi") != F.col("last_number")).count() == 0


def test_settlement_replay_replaces_rows(spark, sf_dir):
    out = scratch()
    paths = runs.settlement_run(spark, sf_dir, out)
    n1 = spark.read.parquet(paths["detail"]).count()
    runs.settlement_run(spark, sf_dir, out)
    assert spark.read.parquet(paths["detail"]).count() == n1


def test_snapshot_taken_twice_leaves_one_copy(spark, sf_dir):
    out = scratch()
    runs.snapshot_run(spark, sf_dir, out)
    expired = runs.snapshot_run(spark, sf_dir, out)
    copies = spark.read.parquet(f"{out}/portfolio_snapshots")
    assert copies.select("snapshot_date").distinct().count() == 1
    assert copies.count() == spark.read.parquet(f"{sf_dir}/portfolio.parquet").count()
    assert expired.count() == 0


def test_service_load_replays_and_requests_calculation(spark, sf_dir):
    out = scratch()
    paths = runs.service_load_run(spark, sf_dir, out)
    n = spark.read.parquet(paths["records"]).count()
    runs.service_load_run(spark, sf_dir, out, revision=2)
    assert spark.read.parquet(paths["records"]).count() == n
    staged = spark.read.parquet(paths["staged"])
    assert staged.count() == n
    assert set(r[0] for r in staged.select("status").distinct().collect()) <= {"ENVIADA", "NO_APLICA"}
    assert spark.read.parquet(f"{out}/requests").where(F.col("request") == "COMMISSION_CALCULATION").count() > 0


def test_instalment_restage_replaces_rows(spark, sf_dir):
    out = scratch()
    first = runs.instalment_run(spark, sf_dir, out)
    staged = spark.read.parquet(f"{out}/instalment_stage").count()
    runs.instalment_run(spark, sf_dir, out)
    assert spark.read.parquet(f"{out}/instalment_stage").count() == staged
    assert first.where(F.col("status") == "PTE_LIQ").count() >= staged


def test_correction_run_marks_requests_sent(spark, sf_dir):
    out = scratch()
    runs.correction_run_requests(spark, sf_dir, out)
    after = spark.read.parquet(f"{out}/corrections_after")
    assert after.where((F.col("status") == "PENDIENTE")).count() == 0
    report = spark.read.parquet(f"{out}/replay_report").first()
    assert report["movements"] >= 0


def test_policyholder_counts(spark, sf_dir):
    out = scratch()
    counts = {r["action"]: r["policies"] for r in runs.policyholder_run(spark, sf_dir, out).collect()}
    assert set(counts) <= {"insert", "update", "none"}


def test_second_period_returns_and_settles_what_it_stores(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="runs-")
    first = runs.invoice_run(spark, sf_dir, out, period_seq=NOVEMBER_2024, settle_orders=True)
    settled = spark.read.parquet(f"{out}/settled_orders").count()
    second = runs.invoice_run(spark, sf_dir, out, period_seq=DECEMBER_2024, settle_orders=True)
    assert first.count() > 0 and second.count() > 0
    assert first.count() + second.count() == spark.read.parquet(f"{out}/invoices").count()
    assert spark.read.parquet(f"{out}/settled_orders").count() > settled > 0


def test_second_accounting_export_returns_its_entries(spark, sf_dir):
    out = scratch()
    runs.accounting_export_run(spark, sf_dir, out, NOVEMBER_2024)
    logged = spark.read.parquet(f"{out}/accounting_sent").count()
    entries = runs.accounting_export_run(spark, sf_dir, out, DECEMBER_2024)
    assert entries.count() == spark.read.parquet(f"{out}/accounting_sent").count() - logged > 0
