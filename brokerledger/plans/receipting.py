"""Premium-receipt jobs over the accepted receipt history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerledger.operators import ingest, receipts
from brokerledger.sources import Tables


def _history(t: Tables) -> DataFrame:
    return ingest.receipt_history(t.receipt_moves)


def latest_receipt_state(spark: SparkSession, base: str) -> DataFrame:
    """Latest known state of each receipt."""
    df = receipts.latest_receipt_state(_history(Tables(spark, base)))
    return df.select("cod_operacion", "cod_aval", "num_recibo", "num_mvto", "tipo_mvto",
                     "situacion_recibo", "fecha_datos", "fecha_mvto", "fecha_efecto_anualidad",
                     "importe_total_recibo", "importe_cobrado", "iddivisa", "idpais",
                     "cod_riesgo", "num_recibo_real", "batchname")


def classify_receipt_events(spark: SparkSession, base: str) -> DataFrame:
    """Commission event of each receipt movement."""
    df = receipts.classify_receipt_events(_history(Tables(spark, base)))
    return df.select("batchname", "cod_operacion", "num_recibo", "num_mvto", "tipo_mvto",
                     "situacion_recibo", "state")


def release_early_collections(spark: SparkSession, base: str) -> DataFrame:
    """Collections parked before their issue, and the issue that releases each."""
    return receipts.release_early_collections(_history(Tables(spark, base)))


def receipt_orders(spark: SparkSession, base: str) -> DataFrame:
    """One sales order per receipt."""
    t = Tables(spark, base)
    return receipts.receipt_orders(receipts.latest_receipt_state(_history(t)), t.classifiers)


def dedupe_transactions(spark: SparkSession, base: str) -> DataFrame:
    """One transaction per batch and transaction key."""
    return (receipts.dedupe_transactions(Tables(spark, base).txns)
            .select("txn_seq", "batch_name", "order_id", "line_number", "sub_line_number",
                    "event_type", "value", "state"))


def select_replay_movements(spark: SparkSession, base: str) -> DataFrame:
    """History movements to run through the load again."""
    t = Tables(spark, base)
    narrowed = ingest.receipt_history(receipts.landing_of_requested(t.receipt_moves, t.corrections))
    return (receipts.select_replay_movements(narrowed, t.corrections)
            .select("batchname", "cod_operacion", "num_recibo", "num_mvto", "tipo_mvto",
                    "situacion_recibo"))
