"""Runs with effects: they read the platform's tables, write their outputs
and bookkeeping under an output folder, and can be replayed safely."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger import io
from brokerledger.operators import billing, deliveries, exports, ingest, movements, portfolio as pf, receipts, services
from brokerledger.plans.params import AS_OF, CORRECTIONS_AS_OF, RUN_PERIOD_SEQ
from brokerledger.session import checkpoint_dir
from brokerledger.sources import Tables


def _path(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def _output_folder(spark: SparkSession, out: str | None) -> str:
    """``out``, or a fresh folder that all machines share: then the run starts from nothing."""
    return out or _path(checkpoint_dir(spark), f"run-{uuid.uuid4().hex}")


ACCOUNTING_FILES_SCHEMA = "file string, period_seq bigint, folder string, status string, at timestamp_ntz"
PENDING, SENT = "PENDIENTE", "ENVIADO"


def accounting_export_run(spark: SparkSession, base: str, out: str | None = None,
                          period_seq: int | None = RUN_PERIOD_SEQ) -> DataFrame:
    """Export the unsent accounting entries of a period, or of every period, one file per period; returns them.

    Entries are stored first and their file is registered as pending, which
    also gives it its name; then it is written and registered as sent.  A run
    first finishes files that an earlier one left pending, so a stop at any
    point neither loses an entry nor sends it twice.
    """
    out = _output_folder(spark, out)
    t = Tables(spark, base)
    registry_path, log = _path(out, "accounting_files"), _path(out, "accounting_sent")
    registry = io.read_or_empty(spark, registry_path, ACCOUNTING_FILES_SCHEMA)
    folders = [r["folder"] for r in registry.select("folder").distinct().collect()]  # one per file
    sent = spark.read.parquet(*folders) if folders else None
    found = _materialise_to(spark, exports.accounting_entries(t.credits, t.txns, t.brokers, t.classifiers, period_seq, sent=sent), out, "accounting")
    stamp = dt.datetime.now().replace(microsecond=0)
    names = {r["file"] for r in registry.select("file").distinct().collect()}
    for period in [r["period_seq"] for r in found.select("period_seq").distinct().orderBy("period_seq").collect()]:
        while (name := f"{exports.ACCOUNTING_FILE_PREFIX}{stamp:%Y%m%d_%H%M%S}_{exports.ACCOUNTING_FILE_ENTITY}.csv") in names:
            stamp += dt.timedelta(seconds=1)  # names are told apart by their second
        names.add(name)
        folder = _path(log, f"file={name}")
        found.where(F.col("period_seq") == period).write.mode("overwrite").parquet(folder)
        _register_accounting_file(spark, registry_path, name, period, folder, PENDING)
    _send_pending_files(spark, out)
    return found


def _register_accounting_file(spark: SparkSession, path: str, *row) -> None:
    io.append(spark.createDataFrame([(*row, dt.datetime.now())], ACCOUNTING_FILES_SCHEMA).coalesce(1), path)


def _send_pending_files(spark: SparkSession, out: str) -> None:
    """Write the files that are registered but not sent; one that is there already only lacks its mark."""
    path, folder = _path(out, "accounting_files"), _path(out, "exports")
    waiting = (io.read_or_empty(spark, path, ACCOUNTING_FILES_SCHEMA).groupBy("file", "period_seq", "folder")
               .agg(F.max((F.col("status") == SENT).cast("int")).alias("sent")).where("sent = 0").orderBy("file").collect())
    for r in waiting:
        if not io.exists(spark, _path(folder, r["file"])):
            io.write_file(exports.accounting_lines(spark.read.parquet(r["folder"])), folder, r["file"])
        _register_accounting_file(spark, path, r["file"], r["period_seq"], r["folder"], SENT)


def commission_feed_run(spark: SparkSession, base: str, out: str,
                        period_seq: int = RUN_PERIOD_SEQ) -> str:
    """Write the period's fixed-width feed; the file is named by the period's month."""
    t = Tables(spark, base)
    facts = exports.commission_facts(t.credits, t.txns, period_seq)
    lines = exports.sorted_feed(exports.feed_lines(exports.direct_channel_offsets(
        exports.attribute_premium(facts))))
    month = (t.classifiers.where((F.col("category") == "PERIOD") &
                                 (F.col("item_id") == str(period_seq)))
             .select(F.date_format("start_date", "yyyyMM")).first())
    name = exports.FEED_FILE_PREFIX + (month[0] if month else str(period_seq))
    return io.write_file(lines, _path(out, "feeds"), name)


INVOICE_SCHEMA = ("payment_seq bigint, position_name string, entity string, status string, invoice_no string, "
                  "doc_type string, doc_code string")


def invoice_run(spark: SparkSession, base: str, out: str, period_seq: int = RUN_PERIOD_SEQ,
                as_of: dt.date = AS_OF, settle_orders: bool = False) -> DataFrame:
    """Receipt the period's unreceipted payments, build their lines and issue invoices.

    The stored invoices are the only record of what is done: numbering goes on
    from them, and payments that have one are left out.  They are written last,
    so a run that stops halfway repeats no number and can be started again.
    """
    t = Tables(spark, base)
    issued = io.read_or_empty(spark, _path(out, "invoices"), INVOICE_SCHEMA)
    new = billing.receipts_of_period(t.payments, period_seq).join(issued, "payment_seq", "left_anti")
    receipts_ = _materialise_to(spark, billing.payment_receipts(new, t.brokers, t.classifiers), out, "receipts")
    lines = _materialise_to(spark, billing.receipt_lines(new, billing.trace_payment_credits(t.payments, t.credits)), out, "lines")
    placeholders = _materialise_to(spark, billing.fallback_receipt_lines(new, lines), out, "placeholders")
    invoices = _materialise_to(spark, billing.issue_invoices(receipts_, t.brokers, as_of, billing.counters_of(issued))[0], out, "invoices")
    _append_unstored(spark, receipts_, _path(out, "receipts"))
    _append_unstored(spark, lines.unionByName(placeholders.select(
        "payment_seq", "credit_seq", F.lit(None).cast("bigint").alias("txn_seq"),
        F.lit(None).cast("string").alias("order_id"), F.lit(0).cast("bigint").alias("policy"),
        F.lit(0).cast("bigint").alias("receipt"), "amount")), _path(out, "receipt_lines"))
    if settle_orders:
        io.append(billing.mark_orders_settled(lines, as_of), _path(out, "settled_orders"))
    io.append(invoices, _path(out, "invoices"))
    return invoices


def _append_unstored(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append the rows of payments that an earlier, stopped run hasn't stored yet."""
    stored = io.read_or_empty(spark, path, rows.schema).select("payment_seq").distinct()
    io.append(rows.join(stored, "payment_seq", "left_anti").select(*rows.columns), path)


def settlement_run(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Write the settlement statement header and detail, replacing each file's rows."""
    t = Tables(spark, base)
    txns = services.service_transactions(ingest.parse_service_records(t.commission_records), t.brokers)
    header = services.settlement_statement(txns, t.brokers, t.classifiers)
    detail = services.settlement_detail(txns, t.classifiers, t.portfolio)
    paths = {"header": _path(out, "settlement_header"), "detail": _path(out, "settlement_detail")}
    io.replace_partitions(header, paths["header"], "batchname")
    io.replace_partitions(detail, paths["detail"], "batchname")
    return paths


def snapshot_run(spark: SparkSession, base: str, out: str, as_of: dt.date = AS_OF,
                 unit: str = "months", keep: int = 3) -> DataFrame:
    """Write today's portfolio copy (once per day) and list copies past retention."""
    t = Tables(spark, base)
    path = _path(out, "portfolio_snapshots")
    io.replace_partitions(pf.portfolio_snapshot(t.portfolio, as_of), path, "snapshot_date")
    dates = spark.read.parquet(path).select("snapshot_date").distinct()
    return pf.expired_snapshots(dates, as_of, unit, keep)


REQUEST_SCHEMA = "request string, batchname string, requested_at timestamp_ntz"


def _request(spark: SparkSession, out: str, request: str, batches: DataFrame) -> None:
    """Record a hand-over to another process (one row per file and request)."""
    io.append(batches.select(F.lit(request).alias("request"), "batchname",
                             F.current_timestamp().cast("timestamp_ntz").alias("requested_at")),
              _path(out, "requests"))


def service_load_run(spark: SparkSession, base: str, out: str, revision: int = 1) -> dict[str, str]:
    """Load the service-commission files: records, staged transactions, registry, statement.

    Only files named for service commissions are read.  Each output is
    replaced file by file, so a replayed file replaces its earlier rows.
    Staged lines advance to sent or not applicable, and a commission
    calculation is requested for the loaded files.
    """
    t = Tables(spark, base)
    records = ingest.parse_service_records(t.commission_records)
    staged = ingest.advance_status(records)
    registry = (records.groupBy("batchname").agg(F.count(F.lit(1)).alias("lines"))
                .withColumn("revision", F.lit(revision)).withColumn("status", F.lit("SUCCESS")))
    paths = {"records": _path(out, "service_records"), "staged": _path(out, "service_staged"),
             "registry": _path(out, "service_registry")}
    io.replace_partitions(records, paths["records"], "batchname")
    io.replace_partitions(staged.select("batchname", "line_no", "status"), paths["staged"], "batchname")
    io.replace_partitions(registry, paths["registry"], "batchname")
    paths.update(settlement_run(spark, base, out))
    _request(spark, out, "COMMISSION_CALCULATION", registry.select("batchname"))
    return paths


def instalment_run(spark: SparkSession, base: str, out: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Stage the transactions of due instalments and move them to ``PTE_LIQ``.

    Staged rows of the same (instalment, month, sub-line 0) are replaced.
    Returns the instalments with their new status.
    """
    t = Tables(spark, base)
    due = services.due_instalments(t.instalments, as_of)
    new = services.instalment_transactions(due, as_of)
    stage_path = _path(out, "instalment_stage")
    stage = io.read_or_empty(spark, stage_path, new.schema)
    restaged = _materialise_to(spark, services.restage_instalments(stage, new), out, "instalments")
    io.overwrite(restaged, stage_path)
    loaded = new.select("instalment_id").distinct().withColumn("_loaded", F.lit(True))
    return (t.instalments.join(loaded, "instalment_id", "left")
            .withColumn("status", F.when(F.col("_loaded"), F.lit("PTE_LIQ")).otherwise(F.col("status")))
            .drop("_loaded"))


def _materialise_to(spark: SparkSession, df: DataFrame, out: str, name: str) -> DataFrame:
    """Write ``df`` once to a fresh staging folder of this run and read it back."""
    staging = _path(out, f"_staging/{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(staging)
    return spark.read.parquet(staging)


def correction_run_requests(spark: SparkSession, base: str, out: str,
                            as_of: dt.date = CORRECTIONS_AS_OF) -> DataFrame:
    """Write the month's correction legs and the requests marked as sent.

    Also stores the movements selected for replay, one row each, and their number.
    """
    from brokerledger.operators import corrections
    t = Tables(spark, base)
    legs = corrections.correction_batch(t.corrections, t.txns, t.brokers, as_of)
    io.overwrite(legs, _path(out, "correction_legs"))
    io.overwrite(corrections.mark_sent(t.corrections), _path(out, "corrections_after"))
    replay = receipts.select_replay_movements(
        ingest.receipt_history(receipts.landing_of_requested(t.receipt_moves, t.corrections)),
        t.corrections)
    io.overwrite(replay.select("batchname", "cod_operacion", "num_recibo", "num_mvto"), _path(out, "replay_movements"))
    io.overwrite(spark.read.parquet(_path(out, "replay_movements")).agg(F.count(F.lit(1)).alias("movements")), _path(out, "replay_report"))
    return legs


def policyholder_run(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the merged holder register and return the counts of inserts and updates."""
    t = Tables(spark, base)
    merged = pf.policyholder_merge(t.credit_moves, t.portfolio)
    io.overwrite(merged, _path(out, "policy_holders"))
    counts = (spark.read.parquet(_path(out, "policy_holders")).groupBy("action")
              .agg(F.count(F.lit(1)).alias("policies")))
    io.overwrite(counts, _path(out, "policy_holder_counts"))
    return counts


def transfer_stage_run(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Stage transferred policies for registration and request their import."""
    t = Tables(spark, base)
    staged = pf.transferred_policy_stage(t.credit_moves, t.portfolio)
    io.overwrite(staged, _path(out, "transferred_policies"))
    _request(spark, out, "TRANSFERRED_POLICY_IMPORT",
             t.credit_moves.select("batchname").distinct().where(F.col("batchname").contains("MVCAR")))
    return staged


def bulk_delivery_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load the bulk policy deliveries that aren't registered yet; returns their registry rows.

    The registry row is written last and every other output is replaced
    delivery by delivery, so a run that stopped halfway is simply repeated.
    """
    out = _output_folder(spark, out)
    registry_path = _path(out, "bulk_registry")
    registry = io.read_or_empty(spark, registry_path, deliveries.REGISTRY_SCHEMA)
    landed = Tables(spark, base).bulk_policies
    new = _materialise_to(spark, deliveries.register_deliveries(landed, registry), out, "bulk_registry")
    revisions = new.select(*deliveries.DELIVERY, "revision")
    lines = landed.join(revisions, list(deliveries.DELIVERY))
    io.replace_partitions(deliveries.newest_deliveries(lines), _path(out, "bulk_landing"), "batchname")
    io.replace_partitions(deliveries.rejected_lines(lines), _path(out, "bulk_quarantine"), "batchname", "revision")
    io.replace_partitions(deliveries.accepted_history(landed, new), _path(out, "bulk_history"), "batchname")
    io.append(new, registry_path)
    return new


PUBLISHED_KEY = ("batchname", "cod_operacion", "num_recibo", "num_mvto", "state", "position_name")


def receipt_staging_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stage the receipt history as orders and assigned transactions, and publish each transaction once per broker.

    Returns every staged row.  A transaction that gets its broker after others
    of its file were published is published by the next run.
    """
    out = _output_folder(spark, out)
    t = Tables(spark, base)
    history = _materialise_to(spark, ingest.receipt_history(t.receipt_moves), out, "receipt_history")
    staged = _materialise_to(spark, receipts.stage_receipts(history, t.portfolio), out, "receipt_stage")
    orders = receipts.receipt_orders(receipts.latest_receipt_state(history), t.classifiers)
    io.overwrite(orders, _path(out, "receipt_orders"))
    missing = F.col("status").isin(receipts.NO_BROKER, receipts.NO_POLICY)
    io.overwrite(staged.where(missing).groupBy("batchname", "status").agg(F.count(F.lit(1)).alias("rows")),
                 _path(out, "receipts_without_broker"))
    published_path = _path(out, "published_transactions")
    published = io.read_or_empty(spark, published_path, staged.schema).select(
        *[F.col(c).alias(f"_{c}") for c in PUBLISHED_KEY]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PUBLISHED_KEY]
    pending = staged.where(F.col("status") == receipts.ASSIGNED).join(published, same, "left_anti")
    io.append(_materialise_to(spark, pending.select(*staged.columns), out, "published"), published_path)
    return staged


MOVEMENT_RUN_SCHEMA = "run int, folder string, source string, batchname string, lines bigint, waiting bigint"


def portfolio_movement_run(spark: SparkSession, base: str, out: str | None = None,
                           as_of: dt.date = AS_OF) -> DataFrame:
    """Apply the movements no earlier run applied; returns every movement line with its status.

    Each run writes a new portfolio, its typed movements and the history of all
    lines to a folder of its own; the registry, written last, makes them count.
    So a run that stopped halfway changes nothing, and no movement is applied twice.
    """
    out = _output_folder(spark, out)
    t = Tables(spark, base)
    registry_path = _path(out, "movement_runs")
    registry = io.read_or_empty(spark, registry_path, MOVEMENT_RUN_SCHEMA)
    done = registry.select("run", "folder").distinct().orderBy("run").collect()  # one row per earlier run
    status = movements.movement_history(t.credit_moves, t.surety_moves, t.classifiers)
    moves = movements.applicable_movements(t.credit_moves, t.surety_moves, t.classifiers)
    book = t.portfolio
    if done:
        book = spark.read.parquet(_path(done[-1]["folder"], "portfolio"))
        applied = spark.read.parquet(*[_path(r["folder"], "movements") for r in done]).select(*movements.LINE_KEY)
        moves = moves.join(applied, movements.LINE_KEY, "left_anti")
    folder = _path(out, f"movement_run_{uuid.uuid4().hex}")
    moves.write.parquet(_path(folder, "movements"))
    moves = spark.read.parquet(_path(folder, "movements"))
    if done and moves.isEmpty():
        return status
    status.write.parquet(_path(folder, "history"))
    status = spark.read.parquet(_path(folder, "history"))
    snapshots = _path(out, "portfolio_snapshots")
    if not io.exists(spark, _path(snapshots, f"snapshot_date={as_of}")):  # the day's first state is the one kept
        io.replace_partitions(pf.portfolio_snapshot(book, as_of), snapshots, "snapshot_date")
    movements.apply_movements(book, moves.drop("source"), as_of).write.parquet(_path(folder, "portfolio"))
    transfer_stage_run(spark, base, out)
    per_file = status.groupBy("source", "batchname").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status") == movements.WAITING).alias("waiting"))
    if done:
        per_file = per_file.join(moves.select("source", "batchname").distinct(), ["source", "batchname"], "left_semi")
    io.append(per_file.select(F.lit(len(done) + 1).alias("run"), F.lit(folder).alias("folder"), "source",
                              "batchname", "lines", "waiting"), registry_path)
    return status
