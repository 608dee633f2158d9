"""Values that are longer or other than expected must not merge rows or stop a job."""

from __future__ import annotations

from pyspark.sql import functions as F

from brokerledger.functions.parse import pad


def test_pad_keeps_longer_values_whole(spark):
    df = spark.createDataFrame([("7",), ("1234567",), ("1234568",), (None,)], "receipt string")
    assert [r[0] for r in df.select(pad("receipt", 6)).collect()] == ["000007", "1234567", "1234568", None]


def test_a_thousand_sequence_numbers_stay_apart(spark):
    df = spark.range(1, 1101).select(pad(F.col("id").cast("string"), 3).alias("seq"))
    assert df.distinct().count() == 1100
