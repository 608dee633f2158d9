"""Validation, typing and loading of the landing files.

Landing tables hold one row per file line with every field as text.  The
operators here check each line once (a single ordered rule chain instead of
one pass per rule), type the accepted ones defensively and keep history
free of lines an earlier file already delivered.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from brokerledger.functions.classifiers import live
from brokerledger.functions.lookups import dimension
from brokerledger.functions.parse import (OPEN_END, comma_decimal, digits_decimal, digits_int,
                                          is_blank, pad, single_run_date, ymd_date)

# ---------------------------------------------------------------- routing

# File-name markers and the loader each one routes to, in precedence order.
ROUTES = (("MVCAR", "credit"), ("MVFID", "surety"), ("COMRM", "service"))


def route_of(batchname: Column) -> Column:
    """Loader that takes a file, from its (case-sensitive) name; NULL for none."""
    expr = F.lit(None).cast("string")
    for marker, target in reversed(ROUTES):
        expr = F.when(batchname.contains(marker), F.lit(target)).otherwise(expr)
    return expr


def route_batches(*landings: DataFrame) -> DataFrame:
    """One row per landed file: its loader and its line count over all landings."""
    counts = [d.groupBy("batchname").agg(F.count(F.lit(1)).alias("lines")) for d in landings]
    merged = reduce(DataFrame.unionByName, counts)
    return (merged.groupBy("batchname").agg(F.sum("lines").cast("bigint").alias("lines"))
            .select("batchname", route_of(F.col("batchname")).alias("target"), "lines"))


# ------------------------------------------------------- premium receipts

RECEIPT_REQUIRED = ("fecha_datos", "cod_operacion", "num_recibo", "tipo_mvto", "fecha_mvto",
                    "tipo_recibo", "importe_cobrado", "situacion_recibo", "iddivisa",
                    "num_periodo", "cod_riesgo", "importe_mvto_riesgo")
RECEIPT_DATES = ("fecha_datos", "fecha_mvto", "fecha_efecto_anualidad", "fecha_situacion",
                 "fecha_pago", "fecha_cobro", "fecha_emision")
RECEIPT_AMOUNTS = ("importe_total_recibo", "importe_cobrado", "importe_mvto_riesgo")
# Fields written with a decimal comma and possibly leading blanks.
RECEIPT_COMMA_FIELDS = RECEIPT_AMOUNTS + ("tipo_cambio",)
RECEIPT_NUMERIC = ("num_recibo", "tipo_mvto", "num_mvto", "tipo_recibo", "situacion_recibo",
                   "iddivisa", "idpais", "num_periodo", "id_formapago", "tipo_cambio",
                   "cod_aval", "cod_riesgo", "cod_gravamen") + RECEIPT_AMOUNTS + ("num_recibo_real",)
RECEIPT_SIGNED = RECEIPT_AMOUNTS + ("num_recibo_real",)

# Rejection reasons, in the order the rules are checked.
REASON_NULL = "null key field"
REASON_DATE = "bad date format"
REASON_NUMBER = "invalid number"

# Columns of the typed receipt history, in order.
RECEIPT_HISTORY_COLUMNS = (
    "batchname", "fecha_datos", "cod_operacion", "num_recibo", "tipo_mvto", "num_mvto",
    "fecha_mvto", "tipo_recibo", "fecha_efecto_anualidad", "fecha_situacion", "fecha_pago",
    "fecha_cobro", "fecha_emision", "importe_total_recibo", "importe_cobrado",
    "situacion_recibo", "iddivisa", "idcompania", "idpais", "tipo_cambio",
    "idfiscal_asegurado", "nombre_empresa", "cod_riesgo", "cod_gravamen",
    "importe_mvto_riesgo", "cod_aval", "cod_garantia", "num_recibo_real")
# A movement already in history if an earlier file holds these values.
RECEIPT_MOVEMENT_KEY = ("cod_operacion", "cod_aval", "num_recibo", "num_mvto", "cod_gravamen",
                        "cod_riesgo", "tipo_mvto")


def _cleaned(name: str) -> Column:
    c = F.col(name)
    if name in RECEIPT_COMMA_FIELDS:
        return F.translate(F.ltrim(c), ",", ".")
    return c


# A number written with digits and an optional decimal point; signed fields
# may start with a minus.  One regular expression checks both the allowed
# characters and that the text parses.
UNSIGNED_NUMBER = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
SIGNED_NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _bad_number(name: str) -> Column:
    v = _cleaned(name)
    pattern = SIGNED_NUMBER if name in RECEIPT_SIGNED else UNSIGNED_NUMBER
    return v.isNotNull() & ~v.rlike(pattern)


def receipt_rejection(columns=None) -> Column:
    """First rule a receipt line breaks, NULL when it passes."""
    any_null = reduce(lambda a, b: a | b, [is_blank(c) for c in RECEIPT_REQUIRED])
    bad_date = reduce(lambda a, b: a | b,
                      [F.col(c).isNotNull() & ymd_date(c).isNull() for c in RECEIPT_DATES])
    bad_number = reduce(lambda a, b: a | b, [_bad_number(c) for c in RECEIPT_NUMERIC])
    return (F.when(any_null, F.lit(REASON_NULL))
            .when(bad_date, F.lit(REASON_DATE))
            .when(bad_number, F.lit(REASON_NUMBER)))


def check_receipts(raw: DataFrame) -> DataFrame:
    """Every landing line with ``reason`` (NULL when accepted)."""
    return raw.withColumn("reason", receipt_rejection())


def type_receipts(accepted: DataFrame, *others: str) -> DataFrame:
    """Typed history columns of accepted receipt lines (text fields and ``others`` pass through)."""
    typed = {c: ymd_date(c) for c in RECEIPT_DATES}
    for c in RECEIPT_AMOUNTS:
        typed[c] = _cleaned(c).try_cast("decimal(18,3)")
    typed["tipo_cambio"] = _cleaned("tipo_cambio").try_cast("decimal(11,6)")
    return accepted.select(*others, *[typed[c].alias(c) if c in typed else F.col(c)
                                      for c in RECEIPT_HISTORY_COLUMNS])


# Every field the rules read or the history keeps.
RECEIPT_CONTENT = RECEIPT_HISTORY_COLUMNS + ("num_periodo", "id_formapago")


def first_file_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines of each movement that its first file delivered.

    A movement (operation, bond, receipt, movement no., levy, risk, movement
    type) belongs to the first file that holds it; later files drop it.  A
    key with a NULL part never matches, so such lines always stay.
    """
    key_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in RECEIPT_MOVEMENT_KEY])
    first_file = F.min("batchname").over(Window.partitionBy(*RECEIPT_MOVEMENT_KEY))
    return (lines.withColumn("_first", first_file)
            .where(key_null | (F.col("batchname") == F.col("_first")))
            .drop("_first"))


def new_receipt_movements(typed: DataFrame) -> DataFrame:
    """Distinct lines per file that no earlier file already delivered."""
    return first_file_lines(typed).distinct()


def receipt_history(raw: DataFrame) -> DataFrame:
    """Accepted, typed, de-duplicated receipt history of every landed file.

    One exchange does the work: accepted lines are shuffled once on the
    movement key for the first-file window; typing runs after it, spread over
    every task, and the distinct that collapses repeated lines reuses the same
    partitioning (equal lines share their key, and key fields are not typed).
    """
    accepted = raw.select(*RECEIPT_CONTENT).where(receipt_rejection().isNull())
    return type_receipts(first_file_lines(accepted)).distinct()


def rejected_receipts(raw: DataFrame) -> DataFrame:
    """Quarantine rows: every raw field, the load time and the first broken rule."""
    return check_receipts(raw).where(F.col("reason").isNotNull())


def batch_audit(raw: DataFrame, portfolio: DataFrame, revision: int = 1) -> DataFrame:
    """One run-registry row per receipt file.

    Counts lines, distinct lines (ignoring the line number), rejected and
    accepted lines, and accepted lines whose policy has no portfolio row.
    Lines are first collapsed to distinct content so that a hot operation
    reaches the portfolio join as a handful of pre-counted rows.
    """
    content = [c for c in raw.columns if c != "line_no"]
    per_content = (raw.groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
                   .withColumn("_bad", receipt_rejection().isNotNull())
                   .withColumn("_modality", F.substring("cod_operacion", 1, 3))
                   .withColumn("_policy", digits_int(F.substring("cod_operacion", 4, 8), "bigint")))
    per_policy = (per_content.groupBy("batchname", "_modality", "_policy")
                  .agg(F.sum("_n").alias("lines"),
                       F.count(F.lit(1)).alias("distinct_lines"),
                       F.sum(F.when(F.col("_bad"), F.col("_n")).otherwise(0)).alias("rejected")))
    held = (portfolio.select(F.col("modality").alias("_modality"),
                             F.col("policy_no").alias("_policy"))
            .distinct().withColumn("_held", F.lit(True)))
    flagged = per_policy.join(held, ["_modality", "_policy"], "left")
    accepted = F.col("lines") - F.col("rejected")
    return (flagged.groupBy("batchname")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("distinct_lines").cast("bigint").alias("distinct_lines"),
                 F.sum("rejected").cast("bigint").alias("rejected"),
                 F.sum(F.when(F.col("_held").isNull(), accepted).otherwise(0))
                 .cast("bigint").alias("no_portfolio"))
            .select("batchname", F.lit(revision).cast("int").alias("revision"), "lines",
                    "distinct_lines", "rejected",
                    (F.col("lines") - F.col("rejected")).cast("bigint").alias("accepted"),
                    "no_portfolio", F.lit("SUCCESS").alias("status"),
                    F.lit(None).cast("string").alias("error")))


def archive_window(log: DataFrame, as_of: dt.date, days: int, time_col: str = "createdate") -> DataFrame:
    """Flag log rows at or after midnight of ``as_of - days`` as archived.

    This keeps the established direction: the newest rows are the ones moved.
    """
    start = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    return log.withColumn("archived", F.col(time_col) >= F.lit(start).cast("timestamp_ntz"))


# ---------------------------------------------------- service commissions

# 1-based start and width of each field of the 148-character record.
SERVICE_LAYOUT = (
    ("mes_cierre", 1, 6), ("compania", 7, 1), ("idpais", 8, 3), ("num_poliza", 11, 11),
    ("fecha_efecto_anualidad", 22, 8), ("cod_garantia", 30, 2), ("cue_riesgo", 32, 1),
    ("canal_distrib", 33, 1), ("idmediador", 34, 4), ("tipo_mediador", 38, 3),
    ("tipo_comision", 41, 3), ("tipo_factura", 44, 3), ("num_factura", 47, 8),
    ("iddivisa", 55, 3), ("fec_movimiento", 58, 8), ("num_mvto", 66, 4), ("tipo_mvto", 70, 3),
    ("idsubclave", 73, 4), ("importe_emitida", 77, 18), ("importe_com_emitida", 95, 18),
    ("importe_cobrada", 113, 18), ("importe_com_cobrada", 131, 18),
)
SERVICE_INTS = ("idpais", "iddivisa", "num_mvto", "tipo_mvto")
SERVICE_DATES = ("fecha_efecto_anualidad", "fec_movimiento")
SERVICE_AMOUNTS = ("importe_emitida", "importe_com_emitida", "importe_cobrada", "importe_com_cobrada")
SERVICE_MARKER = "COMRM"
# Commission types of service commissions, and the movement types they pay on.
SERVICE_COMMISSION_TYPES = ("014", "015")
SERVICE_MOVEMENT_TYPES = (2, 3)


def signed_cents(field: Column) -> Column:
    """17 digits of cents and a sign byte: ``0`` plus, ``p`` minus, else NULL."""
    body = F.substring(field, 1, 17)
    sign = F.substring(field, 18, 1)
    value = (body.try_cast("decimal(17,0)") / F.lit(100)).cast("decimal(17,2)")
    return (F.when(~body.rlike("^[0-9]{17}$"), F.lit(None))
            .when(sign == "0", value)
            .when(sign == "p", -value)
            .cast("decimal(17,2)"))


def parse_service_records(lines: DataFrame) -> DataFrame:
    """Cut each fixed-width service-commission line into typed fields."""
    fields = []
    for name, start, width in SERVICE_LAYOUT:
        text = F.substring(F.col("record"), start, width)
        if name in SERVICE_INTS:
            text = digits_int(text)
        elif name in SERVICE_DATES:
            text = ymd_date(text)
        elif name in SERVICE_AMOUNTS:
            text = signed_cents(text)
        fields.append(text.alias(name))
    return (lines.where(F.col("batchname").contains(SERVICE_MARKER))
            .select("batchname", "line_no", *fields))


def commission_eligible() -> Column:
    """Service commission types on collection movements; NULLs are not eligible."""
    return F.coalesce(F.col("tipo_comision").isin(*SERVICE_COMMISSION_TYPES) &
                      F.col("tipo_mvto").isin(*SERVICE_MOVEMENT_TYPES), F.lit(False))


def advance_status(records: DataFrame, eligible: Column | None = None,
                   sent: str = "ENVIADA", not_applicable: str = "NO_APLICA") -> DataFrame:
    """Move pending rows to ``sent`` when eligible, else to ``not_applicable``."""
    cond = commission_eligible() if eligible is None else eligible
    return records.withColumn("status", F.when(cond, F.lit(sent)).otherwise(F.lit(not_applicable)))


# ------------------------------------------------------- policy movements

def _distinct_lines(raw: DataFrame) -> DataFrame:
    """Lines equal in everything but the line number count once (smallest number)."""
    content = [c for c in raw.columns if c != "line_no"]
    return raw.groupBy(*content).agg(F.min("line_no").alias("line_no"))


def type_credit_movements(raw: DataFrame) -> DataFrame:
    """Typed credit-policy movement history, one row per distinct line."""
    lines = _distinct_lines(raw)
    sub = F.col("idsubclave")
    return lines.select(
        "batchname", "line_no",
        F.col("idmodalidad").alias("modality"),
        F.col("num_poliza").alias("policy_no"),
        digits_int("num_anualidad").alias("policy_year"),
        single_run_date("fecha_datos").alias("data_date"),
        single_run_date("fecha_emision").alias("issue_date"),
        F.coalesce(single_run_date("fecha_efecto"), single_run_date("fecha_emision")).alias("effective_date"),
        F.coalesce(single_run_date("fecha_vencimiento"), F.lit(OPEN_END)).alias("expiry_date"),
        single_run_date("fecha_ini").alias("start_raw"),
        single_run_date("fecha_fin").alias("end_raw"),
        pad("idmediador", 4).alias("broker_code"),
        F.when(is_blank(sub), F.lit("0000")).otherwise(pad(sub, 4)).alias("sub_code"),
        comma_decimal("porc_intermediacion").alias("share"),
        comma_decimal("prima_provisional_int").alias("prov_premium_int"),
        comma_decimal("prima_min_mercado_int").alias("min_premium_int"),
        comma_decimal("porc_tasa_int").alias("rate_int"),
        F.col("idfiscal_tomador").alias("holder_tax_id"),
        F.col("nombre_cliente").alias("holder_name"),
        digits_int("idtipo_mov").alias("movement_type"),
        digits_int("idpais").alias("country_id"),
    )


def derive_validity(moves: DataFrame) -> DataFrame:
    """Broker validity window of each typed credit movement.

    Start: the end date when no start is given; the expiry when there is no
    end and the start lies after the expiry; else the first of start,
    effective and issue dates.  End: the end date, else the expiry.
    """
    start = (F.when(F.col("start_raw").isNull(), F.col("end_raw"))
             .when(F.col("end_raw").isNull() & (F.col("start_raw") > F.col("expiry_date")),
                   F.col("expiry_date"))
             .otherwise(F.coalesce("start_raw", "effective_date", "issue_date")))
    end = F.coalesce("end_raw", "expiry_date")
    return moves.withColumns({"start_date": start, "end_date": end})


def position_from_code(code: Column) -> Column:
    """Free-form broker code to the padded ``MMMM-SSSS`` position.

    ``12-3`` and ``12_3`` give ``0012-0003``; ``12`` gives ``0012-0000``; a
    code longer than 4 characters without separator is the direct channel.
    """
    head = F.regexp_extract(code, "^([^_-]*)[_-](.*)$", 1)
    tail = F.regexp_extract(code, "^([^_-]*)[_-](.*)$", 2)
    with_sep = F.concat(F.lpad(head, 4, "0"), F.lit("-"), F.lpad(tail, 4, "0"))
    no_sep = F.when(F.length(code) > 4, F.lit("0000-0000")).otherwise(
        F.concat(F.lpad(code, 4, "0"), F.lit("-0000")))
    return F.when(code.isNull(), F.lit(None).cast("string")).when(
        code.rlike("[_-]"), with_sep).otherwise(no_sep)


def clean_holder_name(name: Column) -> Column:
    """Tabs become spaces, double quotes go, trailing blanks are cut."""
    return F.rtrim(F.regexp_replace(F.translate(name, "\t", " "), '"', ""))


def type_surety_movements(raw: DataFrame) -> DataFrame:
    """Typed surety-bond movement history, one row per distinct line."""
    lines = _distinct_lines(raw)
    return lines.select(
        "batchname", "line_no",
        F.col("idmodalidad").alias("modality"),
        F.col("num_poliza").alias("policy_no"),
        F.col("idsubmodalidad").alias("sub_modality"),
        digits_decimal("num_aval_fianza", 30).alias("bond_no"),
        digits_int("num_aval_host", "bigint").alias("host_bond_no"),
        digits_int("num_expediente", "bigint").alias("case_no"),
        single_run_date("fecha_datos").alias("data_date"),
        single_run_date("fecha_efecto").alias("effective_date"),
        single_run_date("fecha_vencimiento").alias("expiry_date"),
        comma_decimal("importe_aseg_aval").alias("insured_amount"),
        comma_decimal("importe_prima_emitida").alias("issued_premium"),
        position_from_code(F.col("idmediador")).alias("position_name"),
        F.col("idfiscal_tomador").alias("holder_tax_id"),
        clean_holder_name(F.col("nombre_tomador")).alias("holder_name"),
        digits_int("idtipo_mov").alias("movement_type"),
        digits_int("idpais").alias("country_id"),
    )


# Country ids of Spanish provinces; they stand for Spain.
PROVINCE_MIN, PROVINCE_MAX = 1, 52
SPAIN, PORTUGAL = 116, 151


def flag_unknown_country(lines: DataFrame, classifiers: DataFrame) -> DataFrame:
    """``PENDIENTE`` when the country is a province or a live country, else ``ERROR_PAIS``."""
    known = dimension(live(classifiers, "COUNTRY")
                      .select(F.col("item_id").try_cast("int").alias("_known"))
                      .where(F.col("_known").isNotNull()).distinct())
    with_id = lines.withColumn("country_id", digits_int("idpais"))
    joined = with_id.join(known, F.col("country_id") == F.col("_known"), "left")
    ok = F.col("country_id").between(PROVINCE_MIN, PROVINCE_MAX) | F.col("_known").isNotNull()
    return (joined.withColumn("status", F.when(ok, F.lit("PENDIENTE")).otherwise(F.lit("ERROR_PAIS")))
            .drop("_known"))


# ---------------------------------------------------------- bulk policies

# Fields every bulk policy line must carry, in file order.
BULK_REQUIRED = ("num_poliza", "client", "estado", "companyia", "efecto", "fecha_vencimiento",
                 "fecha_creacion", "tipologia", "fecha_contratacion", "prima_neta",
                 "riesgo_poliza", "colaborador", "cliente_colaborador")
# Date fields whose characters are checked (the effective date is not).
BULK_DATES = ("fecha_vencimiento", "fecha_creacion", "fecha_contratacion")
BULK_REASON_NULL = "null key field"
BULK_REASON_DATE = "bad date format"
PENDING = "PENDIENTE"


def bulk_rejection() -> Column:
    """First rule a bulk policy line breaks: a required field missing, then a bad date."""
    missing = reduce(lambda a, b: a | b, [is_blank(c) for c in BULK_REQUIRED])
    bad_date = reduce(lambda a, b: a | b, [F.col(c).rlike("[^0-9/-]") for c in BULK_DATES])
    return F.when(missing, F.lit(BULK_REASON_NULL)).when(bad_date, F.lit(BULK_REASON_DATE))


def validate_bulk_policies(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a bulk policy load into (accepted, rejected with reason) in one pass."""
    checked = raw.withColumn("reason", bulk_rejection())
    return (checked.where(F.col("reason").isNull()).drop("reason"),
            checked.where(F.col("reason").isNotNull()))
