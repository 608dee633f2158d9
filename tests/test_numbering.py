"""Gapless numbering against a brute-force ranking, with a hot counter."""

import datetime as dt

from pyspark.sql import functions as F

from brokerledger.operators import billing
from brokerledger.sources import Tables


def test_sequence_numbers_match_brute_force(spark):
    # Made-up receipts: one counter holds most rows, one has a NULL entity.
    rows = [("HOT", "CE01", 25, 1000 + 7 * i) for i in range(3000)]
    rows += [("P2", "CE14", 25, 5), ("P2", "CE14", 25, 3), ("P3", None, 25, 11), ("P3", None, 25, 2)]
    df = spark.createDataFrame(rows, "position_name string, entity string, year int, payment_seq long")
    got = {r["payment_seq"]: r["n"] for r in
           billing.sequence_numbers(df, ["position_name", "entity", "year"], "payment_seq", "n", slices=16).collect()}
    want = {}
    groups = {}
    for p, e, y, seq in rows:
        groups.setdefault((p, e, y), []).append(seq)
    for seqs in groups.values():
        for i, seq in enumerate(sorted(seqs), start=1):
            want[seq] = i
    assert got == want


def test_counter_without_an_entity_goes_on(spark, sf_dir):
    """A receipt of no entity takes the number after the stored one, and its counter stays one row."""
    t = Tables(spark, sf_dir)
    receipts = billing.payment_receipts(billing.receipts_of_period(t.payments, 2533274790395924), t.brokers, t.classifiers)
    receipts = receipts.withColumn("entity", F.lit(None).cast("string"))
    invoices, counters = billing.issue_invoices(receipts, t.brokers, dt.date(2025, 1, 15))
    again, after = billing.issue_invoices(receipts, t.brokers, dt.date(2025, 1, 15), counters)
    issued = [r[0] for r in invoices.union(again).where("invoice_no IS NOT NULL").select(F.concat("position_name", "invoice_no")).collect()]
    assert issued and len(issued) == len(set(issued))
    assert after.count() == counters.count()
