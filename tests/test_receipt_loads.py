"""Receipt files delivered again; all lines are made up for the test."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from brokerledger.operators import ingest, ingest_sql, receipt_loads as loads
from brokerledger.plans import receipt_loads
from brokerledger.streaming import receipts
from tests.conftest import assert_same_rows, duck_over

SCHEMA = ", ".join(f"{c} string" for c in (*ingest.RECEIPT_CONTENT, "note")) + ", line_no int, delivery long"


def line(delivery, file, movement, n=1, amount="5,5", day="20240102", levy="1"):
    given = dict(batchname=file, fecha_datos=day, cod_operacion="00100000001", num_recibo="1", num_mvto=str(movement), tipo_mvto="15",
                 fecha_mvto="20240101", tipo_recibo="1", importe_cobrado=amount, situacion_recibo="21", iddivisa="1", num_periodo="1",
                 cod_riesgo="1010101", importe_mvto_riesgo="1", cod_aval="1", cod_gravamen=levy)
    return (*[given.get(c) for c in ingest.RECEIPT_CONTENT], None, n, delivery)


def scratch():
    return tempfile.mkdtemp(prefix="brokerledger-test-")


def load(spark, out, rows, deliveries, **options):
    told = spark.createDataFrame(deliveries, "batchname string, delivery long")
    done = receipt_loads.load_deliveries(spark, spark.createDataFrame(rows, SCHEMA), out, told, **options)
    return [tuple(r) for r in done.orderBy("revision", "batchname").select(*loads.REVISION, "lines", "rejected", "removed", "appended").collect()]


def history(spark, out):
    rows = receipt_loads.receipt_history_of(spark, out)
    return sorted((r["batchname"], int(r["num_mvto"]), str(r["importe_cobrado"])) for r in rows.collect())


def test_corrected_and_broken_files_leave_no_old_row(spark):
    out = scratch()
    assert load(spark, out, [line(1, "A", 1), line(1, "A", 2, day=" "), line(2, "B", 1), line(2, "B", 3)], [("A", 1), ("B", 2)]) == [
        ("A", 1, 2, 1, 0, 1), ("B", 1, 2, 0, 0, 1)]
    assert receipt_loads.loaded_rows(spark, out, "quarantine").count() == 1
    assert load(spark, out, [line(1, "A", 2)], [("A", 1)]) == [("A", 2, 1, 0, 1, 1)]  # corrected: the reject is gone
    assert receipt_loads.loaded_rows(spark, out, "quarantine").count() == 0
    assert history(spark, out) == [("A", 2, "5.500"), ("B", 3, "5.500")]  # movement 1 of B doesn't come back
    assert load(spark, out, [line(1, "B", 1, day="")], [("B", 1), ("A", 2)]) == [("B", 2, 1, 1, 1, 0), ("A", 3, 0, 0, 1, 0)]
    assert history(spark, out) == [] and receipt_loads.loaded_rows(spark, out, "quarantine").count() == 1


def test_a_failed_load_is_registered_and_changes_nothing(spark, monkeypatch):
    out = scratch()
    load(spark, out, [line(1, "A", 1)], [("A", 1)])

    def broken(*_):
        raise ValueError("x" * 2000)
    with monkeypatch.context() as patch, pytest.raises(ValueError):
        patch.setattr(loads, "registry_rows", broken)
        load(spark, out, [line(1, "A", 2)], [("A", 1)])
    failed = receipt_loads.registry_of(spark, out).where("status = 'FAILED'").first()
    assert (failed["revision"], failed["error"], failed["appended"]) == (2, "x" * 1000, 0)
    assert history(spark, out) == [("A", 1, "5.500")]
    assert load(spark, out, [line(1, "A", 3)], [("A", 1)]) == [("A", 3, 1, 0, 1, 1)]


def told_one_by_one(rows, deliveries):
    """The same loads on a list, one after another."""
    store, counts, revision = [], [], {}
    for file, delivery in deliveries:
        lines = [r for r in rows if r[-1] == delivery]
        removed = [r for r in store if r[0] == file]
        store = [r for r in store if r[0] != file]
        good = {(file, r[5], r[14], r[23]) for r in lines if (r[1] or "").strip()}
        new = [r for r in good if r[3] is None or not any(r[1] == s[1] and r[3] == s[3] for s in store)]
        store += new
        revision[file] = revision.get(file, 0) + 1
        counts.append((file, revision[file], len(lines), sum(not (r[1] or "").strip() for r in lines), len(removed), len(new)))
    return sorted((f, int(m), f"{a.replace(',', '.')}00") for f, m, a, _ in store), sorted(counts)


@pytest.mark.parametrize("cuts", [[], [4], [2, 5, 9]])
def test_any_cut_into_loads_gives_what_one_by_one_gives(spark, cuts):
    pick, out, counts = random.Random(3), scratch(), []
    deliveries = [(pick.choice("ABCD"), n) for n in range(1, 13)]
    rows = [line(n, f, pick.randint(1, 6), i, pick.choice(["1,5", "2,5"]), pick.choice(["20240102"] * 5 + [" "]), pick.choice(["1", "1", None]))
            for f, n in deliveries for i in range(pick.randint(0, 7))]
    for lo, hi in zip([0, *cuts], [*cuts, 12]):
        counts += load(spark, out, [r for r in rows if lo < r[-1] <= hi], deliveries[lo:hi])
    want, told = told_one_by_one(rows, deliveries)
    assert sorted(counts) == told and history(spark, out) == want


def test_loading_all_files_again_changes_nothing(spark, sf_dir):
    out = scratch()
    for revision in (1, 2):
        done = receipt_loads.receipt_load_run(spark, sf_dir, out)
        raw = spark.read.parquet(f"{sf_dir}/receipt_moves.parquet").count()
        assert done.agg(F.sum("lines"), F.min("revision"), F.max("revision")).first() == (raw, revision, revision)
        assert done.agg(F.sum("rejected")).first()[0] == receipt_loads.loaded_rows(spark, out, "quarantine").count()
        assert_same_rows(receipt_loads.receipt_history_of(spark, out), duck_over(sf_dir), ingest_sql.RECEIPT_FILE_LOAD_SQL)
    assert receipt_loads.loaded_rows(spark, out, "staged").select("batchname", "revision").distinct().where("revision <> 2").count() == 0


def test_stream_resumes_and_takes_a_file_sent_again(spark):
    root = scratch()

    def land(name, rows):
        spark.createDataFrame(rows, SCHEMA).drop("delivery").coalesce(1).write.parquet(f"{root}/landing/{name}")

    def run():
        schema = spark.createDataFrame([], SCHEMA).drop("delivery").schema
        receipts.start_receipt_stream(spark, f"{root}/landing/*", f"{root}/out", f"{root}/checkpoint", schema).awaitTermination()
        return history(spark, f"{root}/out")
    land("first", [line(0, "A", 1), line(0, "A", 2), line(0, "B", 2), line(0, "B", 3)])
    assert run() == [("A", 1, "5.500"), ("A", 2, "5.500"), ("B", 3, "5.500")] == run()
    land("again", [line(0, "A", 1, day=" ")])
    assert run() == [("B", 3, "5.500")]
    registry = receipt_loads.registry_of(spark, f"{root}/out")
    assert sorted((r["batchname"], r["revision"]) for r in registry.collect()) == [("A", 1), ("A", 2), ("B", 1)]
    # A micro-batch that is retried after it was registered changes nothing.
    load = registry.where("revision = 2").first()["load"]
    receipt_loads.load_deliveries(spark, spark.createDataFrame([line(0, "A", 9)], SCHEMA).drop("delivery"), f"{root}/out", load=load)
    assert history(spark, f"{root}/out") == [("B", 3, "5.500")]


def test_first_load_shuffles_its_lines_once(spark):
    lines = spark.createDataFrame([line(1, "A", 1)], SCHEMA)
    numbered = spark.range(1, 2).selectExpr("'A' AS batchname", "id AS delivery", "1 AS revision", "CAST(NULL AS long) AS until")
    rows = loads.appended_rows(lines, F.broadcast(numbered), receipt_loads.receipt_history_of(spark, scratch()))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_lines_are_not_validated_again_for_the_registry(spark):
    lines = spark.createDataFrame([line(1, "A", 1), line(1, "A", 2, day=" ")], SCHEMA)
    numbered = spark.range(1, 2).selectExpr("'A' AS batchname", "id AS delivery", "1 AS revision", "CAST(NULL AS long) AS until")
    nothing = receipt_loads.registry_of(spark, scratch())
    rows = loads.registry_rows(lines, numbered, ingest.rejected_receipts(lines).localCheckpoint(), lines.limit(1), nothing)
    assert [(r["lines"], r["rejected"], r["appended"]) for r in rows.collect()] == [(2, 1, 1)]
    assert "RLIKE" not in rows._jdf.queryExecution().optimizedPlan().toString()
