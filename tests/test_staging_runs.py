"""Runs that stage receipts, load bulk deliveries and apply movements, against SQL and run twice."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from brokerledger.operators import deliveries, ingest, ingest_sql, receipts, receipts_sql
from brokerledger.plans import runs
from tests.conftest import assert_same_rows, duck_over

CASES = [
    (runs.bulk_delivery_run, deliveries.REGISTER_DELIVERIES_SQL),
    (runs.receipt_staging_run, receipts_sql.STAGE_RECEIPTS_SQL),
    (runs.portfolio_movement_run, ingest_sql.MOVEMENT_HISTORY_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_run_matches_sql(spark, request, folder, run, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(run(spark, base), duck_over(base), sql)


def scratch():
    return tempfile.mkdtemp(prefix="brokerledger-test-")


def test_second_movement_run_changes_nothing(spark, sf_dir):
    out = scratch()
    first = runs.portfolio_movement_run(spark, sf_dir, out)
    registry = spark.read.parquet(f"{out}/movement_runs")
    folder = registry.first()["folder"]
    book = spark.read.parquet(f"{folder}/portfolio")
    before = spark.read.parquet(f"{sf_dir}/portfolio.parquet")
    snapshot = spark.read.parquet(f"{out}/portfolio_snapshots")
    assert snapshot.count() == before.count()
    assert book.count() > before.count()
    assert book.where(F.col("policy_year").isNull()).count() == 0
    second = runs.portfolio_movement_run(spark, sf_dir, out)
    assert first.exceptAll(second).count() == 0
    assert spark.read.parquet(f"{out}/movement_runs").select("folder").distinct().count() == 1


def test_movement_run_stores_the_history_it_returns(spark, odd_dir):
    out = scratch()
    returned = runs.portfolio_movement_run(spark, odd_dir, out)
    folder = spark.read.parquet(f"{out}/movement_runs").first()["folder"]
    stored = spark.read.parquet(f"{folder}/history")
    assert stored.count() > 0
    assert returned.exceptAll(stored).count() == stored.exceptAll(returned).count() == 0


def test_second_staging_run_publishes_nothing(spark, sf_dir):
    out = scratch()
    runs.receipt_staging_run(spark, sf_dir, out)
    published = spark.read.parquet(f"{out}/published_transactions").count()
    runs.receipt_staging_run(spark, sf_dir, out)
    assert published > 0
    assert spark.read.parquet(f"{out}/published_transactions").count() == published


def test_transactions_that_get_a_broker_later_are_published(spark, sf_dir):
    base, out = scratch(), scratch()
    for table in ("receipt_moves", "classifiers"):
        spark.read.parquet(f"{sf_dir}/{table}.parquet").write.parquet(f"{base}/{table}.parquet")
    book = spark.read.parquet(f"{sf_dir}/portfolio.parquet")
    book.where(F.pmod(F.xxhash64("policy_no"), F.lit(2)) == 0).write.parquet(f"{base}/portfolio.parquet")
    runs.receipt_staging_run(spark, base, out)
    before = spark.read.parquet(f"{out}/published_transactions").count()
    book.write.mode("overwrite").parquet(f"{base}/portfolio.parquet")
    assigned = runs.receipt_staging_run(spark, base, out).where(F.col("status") == receipts.ASSIGNED)
    published = spark.read.parquet(f"{out}/published_transactions")
    assert 0 < before < published.count()
    assert published.exceptAll(assigned).count() == assigned.exceptAll(published).count() == 0


def delivery(day, *lines):
    """Made-up lines of one delivery of the file A, given as (policy, client, due date, premium)."""
    return [(policy, client, "VIGOR", "X", "2024-01-01", due, "2024-01-01", "T", "2024-01-01", premium, "BAJO", "B",
             "C", "A", dt.datetime(2024, 1, day), n) for n, (policy, client, due, premium) in enumerate(lines, 1)]


def load(spark, folder, rows):
    columns = ", ".join(f"{c} string" for c in [*ingest.BULK_REQUIRED, "batchname"])
    spark.createDataFrame(rows, f"{columns}, createdate timestamp_ntz, line_no int").write.mode("overwrite").parquet(
        f"{folder}/bulk_policies.parquet")


def test_a_file_is_registered_each_time_but_stored_once(spark):
    base, out = scratch(), scratch()
    failed = delivery(1, ("1", "ann", "2024-12-31", "1.250,00"), ("2", " ", "2024-12-31", "5"))
    repaired = delivery(2, ("1", "ann", "31/12/2024", " 1250.00 "), ("2", "bob", "soon", "5"))
    load(spark, base, failed + repaired)
    rows = {r["revision"]: r for r in runs.bulk_delivery_run(spark, base, out).collect()}
    assert [(rows[n]["status"], rows[n]["rejected"], rows[n]["appended"]) for n in (1, 2)] == [
        ("FAILED", 1, 0), ("SUCCESS", 1, 1)]
    assert runs.bulk_delivery_run(spark, base, out).count() == 0
    load(spark, base, failed + repaired + delivery(3, ("7", "eve", "2024-12-31", "-3")))
    [again] = runs.bulk_delivery_run(spark, base, out).collect()
    assert (again["revision"], again["status"], again["appended"]) == (3, "SUCCESS", 0)
    assert [r["num_poliza"] for r in spark.read.parquet(f"{out}/bulk_history").collect()] == [1]
    assert [r["client"] for r in spark.read.parquet(f"{out}/bulk_landing").collect()] == ["eve"]
    assert spark.read.parquet(f"{out}/bulk_quarantine").count() == 2
