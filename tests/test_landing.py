"""Reading landed files: delimited and fixed-width, batch taken from the file name."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from brokerledger.operators import ingest
from brokerledger.sources import landing


def test_delimited_files_keep_text_and_file_name(spark):
    folder = tempfile.mkdtemp(prefix="brokerledger-landing-")
    # Made-up movement lines; the second has a comma decimal and a blank field.
    with open(os.path.join(folder, "MVCAR_20240101_p00.txt"), "w") as f:
        f.write("100;10000001;0001\n120;10000002;\n")
    df = landing.read_delimited(spark, folder, ["idmodalidad", "num_poliza", "idmediador"])
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("100", "10000001", "0001", "MVCAR_20240101_p00.txt"),
                    ("120", "10000002", None, "MVCAR_20240101_p00.txt")]
    routed = df.select(ingest.route_of(F.col("batchname")).alias("t")).distinct().collect()
    assert routed[0]["t"] == "credit"
    stamped = landing.land_batch(df, "loader", dt.datetime(2025, 1, 15))
    assert stamped.where(F.col("modif_user") == "loader").count() == 2


def test_fixed_width_records_parse(spark):
    folder = tempfile.mkdtemp(prefix="brokerledger-landing-")
    # A made-up 148-character service-commission record and a short line.
    amount = "0" * 15 + "1234" + "p"
    amount = amount[-18:]
    record = ("202401" + "1" + "116" + "00010001055" + "20230101" + "04" + "1" + "2" + "0003" +
              "391" + "015" + "FAC" + "35956924" + "001" + "20240103" + "3021" + "002" + "0001" +
              amount * 4)
    assert len(record) == 148
    with open(os.path.join(folder, "COMRM_20240101_p00.txt"), "w") as f:
        f.write(record + "\n" + record[:40] + "\n")
    parsed = ingest.parse_service_records(landing.read_fixed_width(spark, folder).withColumn("line_no", F.lit(1)))
    rows = parsed.orderBy(F.col("importe_cobrada").asc_nulls_last()).collect()
    assert str(rows[0]["importe_cobrada"]) == "-12.34"
    assert rows[0]["tipo_mvto"] == 2 and rows[0]["idpais"] == 116
    assert rows[1]["importe_cobrada"] is None
