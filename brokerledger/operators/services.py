"""Service commissions, other-concept instalments and the settlement statement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from brokerledger.functions.classifiers import live
from brokerledger.functions.lookups import dimension
from brokerledger.functions.parse import month_start, pad, yyyymm
from brokerledger.operators import dimensions as dims
from brokerledger.operators.ingest import PORTUGAL, SPAIN, commission_eligible

def full_share():
    return F.lit(1).cast("decimal(7,6)")


def positions_by_name(brokers: DataFrame) -> DataFrame:
    """One broker row per position name: the lowest position_seq."""
    best = F.min_by(F.struct(*[c for c in brokers.columns if c != "position_name"]),
                    F.col("position_seq"))
    return (brokers.groupBy("position_name").agg(best.alias("_b"))
            .select("position_name", "_b.*"))


def service_transactions(records: DataFrame, brokers: DataFrame) -> DataFrame:
    """Commissionable transactions of eligible service-commission records.

    Keeps commission types 014/015 on movements 2/3.  The broker's country
    replaces the record's when the broker is Spanish or Portuguese and they
    differ.  The sub-line joins movement type, movement number, commission
    type and a 3-digit sequence per (file, policy) in line order.
    """
    kept = records.where(commission_eligible())
    owners = dimension(positions_by_name(brokers).select(
        F.col("position_name").alias("_pos"), F.col("country_id").alias("_broker_country")))
    position = F.concat(F.col("idmediador"), F.lit("-"), F.col("idsubclave"))
    bc = F.col("_broker_country")
    country = (F.when(bc.isin(SPAIN, PORTUGAL) & (bc != F.col("idpais")), bc)
               .otherwise(F.col("idpais")))
    seq = F.row_number().over(Window.partitionBy("batchname", "num_poliza").orderBy("line_no"))
    joined = (kept.withColumn("position_name", position)
              .join(owners, F.col("position_name") == F.col("_pos"), "left"))
    sub_line = F.concat(F.col("tipo_mvto").cast("string"), F.col("num_mvto").cast("string"),
                        F.col("tipo_comision"), pad(seq.cast("string"), 3))
    return (joined
            .withColumn("country", country.cast("int"))
            .withColumn("order_id", F.col("num_poliza"))
            .withColumn("line_number", F.col("mes_cierre").try_cast("bigint"))
            .withColumn("sub_line_number", sub_line.try_cast("bigint"))
            .withColumn("state", F.when(F.col("tipo_mvto") == 3, F.lit("AC")).otherwise(F.lit("C")))
            .withColumn("value", F.col("importe_cobrada").cast("decimal(18,3)"))
            .withColumn("unit", F.lit("EUR"))
            .withColumn("share", full_share())
            .drop("_pos", "_broker_country"))


SERVICE_TXN_COLUMNS = ("batchname", "line_no", "order_id", "line_number", "sub_line_number",
                       "state", "value", "unit", "position_name", "share", "country")

STATEMENT_KEY = ("position_name", "country", "entity", "month", "batchname", "currency")


def _statement_rows(txns: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Service transactions with entity, currency and month of their statement."""
    ent = dimension(dims.company_entities(classifiers))
    cur = dimension(live(classifiers, "CURRENCY")
                    .select(F.col("item_id").alias("_cur_id"), F.col("attr1").alias("currency"))
                    .dropDuplicates(["_cur_id"]))
    return (txns
            .join(ent, (F.col("compania") == F.col("_company")) &
                  (F.col("country").cast("string") == F.col("_country")), "left")
            .join(cur, F.col("iddivisa").cast("string") == F.col("_cur_id"), "left")
            .withColumn("month", F.col("mes_cierre"))
            .drop("_company", "_country", "_cur_id"))


# Marker of a NULL key part in the text a statement id is derived from.
NULL_KEY_PART = "\\N"


def statement_id(*cols: str) -> Column:
    """Stable id of a statement: 60 bits of the MD5 of its full group key.

    The key parts are joined as text (NULL as ``\\N``), so the id is the
    same wherever and whenever the statement is rebuilt.
    """
    text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_KEY_PART)) for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def settlement_statement(txns: DataFrame, brokers: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Monthly statement header: collected premium and commission per group."""
    rows = _statement_rows(txns, classifiers)
    names = dimension(positions_by_name(brokers).select(
        F.col("position_name").alias("_pos"),
        F.concat_ws(" ", F.col("first_name"), F.col("last_name")).alias("broker_name")))
    periods = dimension(dims.main_calendar_periods(classifiers))
    header = (rows.groupBy(*STATEMENT_KEY)
              .agg(F.sum("importe_cobrada").cast("decimal(18,3)").alias("collected"),
                   F.sum("importe_com_cobrada").cast("decimal(18,3)").alias("commission"),
                   F.count(F.lit(1)).alias("lines")))
    return (header
            .join(names, F.col("position_name") == F.col("_pos"), "left")
            .join(periods, month_start(F.col("month")).isNotNull() & (F.col("month") == F.col("_month")), "left")
            .select("position_name", "broker_name", "country", "entity", "month", "batchname",
                    "currency", "collected", "commission", "lines",
                    F.last_day(month_start(F.col("month"))).alias("statement_date"),
                    "period_seq", statement_id(*STATEMENT_KEY).alias("statement_id")))


# Labels of commission types and of movement types on the statement detail.
COMMISSION_LABELS = {1: "EMISIÓN", 2: "RENOVACIÓN", 3: "PRESENTACIÓN"}
MOVEMENT_LABELS = {
    1: "Emisión automática", 2: "Cobro automático", 3: "Anulación cobro automático",
    4: "Anulación emisión automática",
    5: "Emisión manual", 6: "Cobro manual", 7: "Anulación cobro manual",
    8: "Anulación emisión manual",
}
UNKNOWN_LABEL = "Desconocido"


def _label(code: Column, labels: dict) -> Column:
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.create_map(*pairs)[code], F.lit(UNKNOWN_LABEL))


def latest_holders(portfolio: DataFrame) -> DataFrame:
    """Holder name per (modality, policy): the most recently modified row's."""
    latest = F.max(F.struct("modified_at", "holder_name"))
    return (portfolio.groupBy("modality", "policy_no").agg(latest.alias("_h"))
            .select("modality", "policy_no", F.col("_h.holder_name").alias("holder")))


def settlement_detail(txns: DataFrame, classifiers: DataFrame, portfolio: DataFrame) -> DataFrame:
    """One statement line per movement, with its header id and readable labels."""
    rows = _statement_rows(txns, classifiers)
    holders = latest_holders(portfolio).withColumnRenamed("modality", "_h_modality") \
        .withColumnRenamed("policy_no", "_h_policy")
    keyed = rows.select(
        "batchname", "line_no", statement_id(*STATEMENT_KEY).alias("statement_id"),
        "position_name",
        F.substring("num_poliza", 1, 3).alias("modality"),
        F.substring("num_poliza", 4, 8).alias("policy"),
        _label(F.col("tipo_comision").try_cast("int"), COMMISSION_LABELS).alias("commission_label"),
        _label(F.col("tipo_mvto"), MOVEMENT_LABELS).alias("movement_label"),
        F.col("importe_cobrada").cast("decimal(18,3)").alias("collected"),
        F.col("importe_com_cobrada").cast("decimal(18,3)").alias("commission"),
        F.last_day(month_start(F.col("mes_cierre"))).alias("invoice_date"))
    joined = keyed.join(holders, (F.col("modality") == F.col("_h_modality")) &
                        (F.col("policy").try_cast("bigint") == F.col("_h_policy")), "left")
    return joined.select("batchname", "line_no", "statement_id", "position_name", "modality",
                         "policy", "holder", "commission_label", "movement_label", "collected",
                         "commission", "invoice_date")


# Column sets of the read-only statement views.
HEADER_VIEW_COLUMNS = ("statement_id", "position_name", "broker_name", "country", "entity",
                       "month", "batchname", "currency", "collected", "commission", "lines",
                       "statement_date", "period_seq", "country_iso", "position_seq")
DETAIL_VIEW_COLUMNS = ("statement_id", "batchname", "line_no", "position_name", "modality",
                       "policy", "holder", "commission_label", "movement_label", "collected",
                       "commission", "invoice_date", "mes_cierre", "compania", "country",
                       "num_poliza", "fecha_efecto_anualidad", "fec_movimiento", "num_factura",
                       "tipo_comision", "tipo_mvto", "num_mvto", "iddivisa", "entity",
                       "position_seq")


def settlement_detail_rows(txns: DataFrame, classifiers: DataFrame, portfolio: DataFrame,
                           brokers: DataFrame) -> DataFrame:
    """Statement lines with the record fields the detail view exposes."""
    detail = settlement_detail(txns, classifiers, portfolio)
    extra = _statement_rows(txns, classifiers).select(
        "batchname", "line_no", "mes_cierre", "compania", "country", "num_poliza",
        "fecha_efecto_anualidad", "fec_movimiento", "num_factura", "tipo_comision", "tipo_mvto",
        "num_mvto", "iddivisa", "entity").dropDuplicates(["batchname", "line_no"])  # a repeated line is a copy
    seqs = dimension(positions_by_name(brokers).select("position_name", "position_seq"))
    return (detail.join(extra, ["batchname", "line_no"], "inner")
            .join(seqs, "position_name", "left")
            .select(*DETAIL_VIEW_COLUMNS))


def scope(rows: DataFrame, visible: DataFrame, user_id: str) -> DataFrame:
    """Rows whose position the user may see (``visible``: user_id, position_name)."""
    allowed = visible.where(F.col("user_id") == user_id).select("position_name").distinct()
    return rows.join(allowed, "position_name", "left_semi")


# ------------------------------------------------------------ instalments

# Transaction event of each other-concept instalment type.
INSTALMENT_EVENTS = {
    "GASTO_DE_AGENCIA": "GA",
    "MEDIOS_VINCULADOS_A_MEDIADORES": "MED",
    "GESTION_DE_BENEFICIOS_SOCIALES": "BS",
    "EMBARGO": "EMB",
}
# Concepts whose transactions carry their own validity window.
WINDOWED_EVENTS = ("MED", "BS")


def instalment_event(concept_type: Column, payment_type: Column, amount: Column) -> Column:
    expr = (F.when((concept_type == "SUBVENCION") & (payment_type == "fijo"), F.lit("SUBF"))
            .when((concept_type == "SUBVENCION") & (payment_type == "minimo_garantizado"), F.lit("SUBC"))
            .when((concept_type == "PRESTAMO") & (amount >= 0), F.lit("PRESP"))
            .when((concept_type == "PRESTAMO") & (amount < 0), F.lit("PRESC")))
    for concept, event in INSTALMENT_EVENTS.items():
        expr = expr.when(concept_type == concept, F.lit(event))
    return expr


def due_instalments(instalments: DataFrame, as_of: dt.date) -> DataFrame:
    """Eligible instalments due by ``as_of``.

    Eligible: ``PTE_PAGO``, or ``PENDIENTE`` loans and garnishments.  Negative
    loans and garnishments fall due on their scheduled date, the rest on
    their actual date (never when it is missing).
    """
    ct = F.col("concept_type")
    eligible = ((F.col("status") == "PTE_PAGO") |
                ((F.col("status") == "PENDIENTE") & ct.isin("PRESTAMO", "EMBARGO")))
    by_schedule = ((ct == "PRESTAMO") & (F.col("amount") < 0)) | (ct == "EMBARGO")
    due = F.when(by_schedule, F.col("scheduled_date") <= F.lit(as_of)) \
        .otherwise(F.coalesce(F.col("actual_date") <= F.lit(as_of), F.lit(False)))
    return instalments.where(eligible & due)


def instalment_transactions(due: DataFrame, as_of: dt.date) -> DataFrame:
    """Transactions of due instalments; value 0 with the amount carried apart."""
    event = instalment_event(F.col("concept_type"), F.col("payment_type"), F.col("amount"))
    comp = F.coalesce(F.col("actual_date"), F.lit(as_of))
    windowed = event.isin(*WINDOWED_EVENTS)
    return (due.withColumn("event_type", event).where(F.col("event_type").isNotNull())
            .select("instalment_id", "event_type", "position_name",
                    yyyymm(comp).cast("bigint").alias("line_number"),
                    F.lit(0).cast("bigint").alias("sub_line_number"),
                    F.lit(0).cast("decimal(18,3)").alias("value"),
                    F.col("amount").cast("decimal(18,3)").alias("amount"),
                    comp.alias("compensation_date"),
                    F.when(windowed, F.col("start_date")).alias("start_date"),
                    F.when(windowed, F.col("end_date")).alias("end_date")))


def restage_instalments(stage: DataFrame, new: DataFrame) -> DataFrame:
    """Replace staged rows with the same (instalment, month, sub-line 0), then add."""
    keys = ["instalment_id", "line_number", "sub_line_number"]
    kept = stage.join(new.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(new)
