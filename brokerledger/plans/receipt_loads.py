"""Loads receipt deliveries into versioned tables and reads what counts.

Under the output folder, ``receipt_registry`` holds one row per file and
revision, and each load has a folder of its own with ``history``,
``quarantine`` and ``staged`` (orders, transactions and the brokers they are
assigned to).  One load runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger import io
from brokerledger.operators import ingest, receipt_loads as loads, receipts
from brokerledger.sources import Tables


def registry_of(spark: SparkSession, out: str) -> DataFrame:
    """Every load of every file."""
    return io.read_or_empty(spark, f"{out}/receipt_registry", loads.REGISTRY_SCHEMA)


def loaded_rows(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    """The rows of table ``name`` that count now: those of each file's newest revision; None before the first load."""
    newest = loads.newest_revisions(registry_of(spark, out)).select(*loads.REVISION, "folder")
    folders = [r["folder"] for r in newest.select("folder").distinct().collect()]  # one per load that still counts
    if not folders:
        return None
    rows = spark.read.parquet(*[f"{f}/{name}" for f in sorted(folders)])
    return rows.join(newest, loads.REVISION, "left_semi")


def receipt_history_of(spark: SparkSession, out: str) -> DataFrame:
    """The receipt history as of the last load."""
    rows = loaded_rows(spark, out, "history")
    if rows is None:
        columns = spark.createDataFrame([], ", ".join(f"{c} string" for c in ingest.RECEIPT_CONTENT))
        return ingest.type_receipts(columns).where(F.lit(False))  # known to be empty, so plans leave out what reads it
    return rows.select(*ingest.RECEIPT_HISTORY_COLUMNS)


def load_deliveries(spark: SparkSession, lines: DataFrame, out: str, deliveries: DataFrame | None = None,
                    portfolio: DataFrame | None = None, load: str | None = None) -> DataFrame:
    """Load landed receipt lines, delivery by delivery; returns their registry rows.

    ``deliveries`` has (batchname, delivery) and ``lines`` the delivery each
    line came with; without it every file is delivered once, in name order.
    A ``load`` that the registry already holds isn't repeated.  With a
    portfolio, the new history rows are also staged for the brokers who hold
    their policies.  If the load fails, its deliveries are registered as such,
    earlier revisions go on counting, and the error is raised.
    """
    registry = registry_of(spark, out)
    load = load or uuid.uuid4().hex
    known = registry.where(F.col("load") == load)
    if not known.isEmpty():
        return known
    folder = f"{out}/receipt_loads/{uuid.uuid4().hex}"
    if deliveries is None:
        deliveries = loads.in_name_order(lines)
        lines = lines.join(deliveries, "batchname")
    loads.number_revisions(deliveries, registry).write.parquet(f"{folder}/deliveries")
    numbered = spark.read.parquet(f"{folder}/deliveries")
    try:
        loads.appended_rows(lines, numbered, receipt_history_of(spark, out)).write.parquet(f"{folder}/history")
        appended = spark.read.parquet(f"{folder}/history")
        rejected = ingest.rejected_receipts(lines).join(numbered.select("delivery", "revision"), "delivery")
        rejected.withColumn("loaded_at", F.current_timestamp().cast("timestamp_ntz")).write.parquet(f"{folder}/quarantine")
        if portfolio is not None:
            newest = numbered.where("until IS NULL").select(*loads.REVISION)
            staged = receipts.stage_receipts(appended.join(newest, loads.REVISION, "left_semi").drop("revision"), portfolio)
            staged.join(newest, "batchname").write.parquet(f"{folder}/staged")
        done = loads.registry_rows(lines, numbered, spark.read.parquet(f"{folder}/quarantine"), appended, registry)
        _register(done, out, load, folder)
    except Exception as error:
        _register(loads.failed_rows(numbered, str(error)), out, load, folder)
        raise
    return registry_of(spark, out).where(F.col("load") == load)


def _register(rows: DataFrame, out: str, load: str, folder: str) -> None:
    io.append(rows.select("*", F.lit(load).alias("load"), F.lit(folder).alias("folder"),
                          F.current_timestamp().cast("timestamp_ntz").alias("loaded_at")).coalesce(1), f"{out}/receipt_registry")


def receipt_load_run(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Load every landed receipt file and stage its transactions; run again, it replaces each file by its new revision."""
    t = Tables(spark, base)
    return load_deliveries(spark, t.receipt_moves, out, portfolio=t.portfolio)
