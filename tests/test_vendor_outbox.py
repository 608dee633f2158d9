"""Vendor records of requests, and which unsent ones newer records replace."""

from pyspark.sql import functions as F

from brokerledger.operators import vendors
from brokerledger.plans import searching, vendors as jobs

COLUMNS = "action string, tax_id string, host_code string, entity string, status string, n int"


def test_newer_records_replace_only_unsent_ones_of_the_same_vendor(spark):
    # Made-up vendors.
    create, change, waiting = vendors.CREATE, vendors.CHANGE, vendors.PENDING_SEND
    outbox = spark.createDataFrame([
        (create, "T1", "E1", "CE01", waiting, 1), (create, None, "E2", "CE01", waiting, 2),
        (change, "T3", "E3", "CE01", waiting, 3), (change, "T3", "E3", "CE14", waiting, 4),
        (create, "T1", "E1", "CE01", "ENVIADO", 5)], COLUMNS)
    new = spark.createDataFrame([(create, "T1", "E1", "CE01", waiting, 11), (create, None, "E2", "CE01", waiting, 12),
                                 (change, "T3", "E3", "CE01", waiting, 13)], COLUMNS)
    assert sorted(r["n"] for r in vendors.replace_pending_vendors(outbox, new).collect()) == [4, 5, 11, 12, 13]


def test_records_fit_the_vendor_master(spark, odd_dir):
    records = jobs.vendor_records(spark, odd_dir).cache()
    assert records.count() > 0
    assert records.groupBy("request_seq", "entity").count().where("count > 1").count() == 0
    widths = {"name": 40, "treasury_group": 10, "vendor_type": 25, "company_type": 20, "payment_type": 1}
    longest = records.select(*[F.max(F.length(c)).alias(c) for c in widths]).first()
    assert all(longest[c] <= n for c, n in widths.items())
    assert 0 < jobs.vendor_master_sync(spark, odd_dir).count() <= records.count()


def test_chilean_tax_ids_get_one_separator(spark):
    rows = spark.createDataFrame([("123456785",), ("12345678-5",)], "tax_id string")
    assert {r[0] for r in rows.select(vendors.chilean_tax_id(F.col("tax_id"))).collect()} == {"12345678-5"}


def test_plan_search_keeps_every_plan_in_force(spark, sf_dir):
    found = searching.search_commission_plans(spark, sf_dir, unit=None)
    plans = spark.read.parquet(f"{sf_dir}/commission_plans.parquet")
    assert found.count() == plans.where("start_date < '2024-06-30' AND end_date > '2024-06-30'").count() > 0
