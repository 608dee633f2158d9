"""Premium receipts: latest state, commission events, early collections, orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from brokerledger.functions.classifiers import live
from brokerledger.functions.lookups import dimension
from brokerledger.functions.parse import digits_int, pad
from brokerledger.operators import dimensions as dims
from brokerledger.operators.portfolio import ACTIVE

MOVEMENT_GROUP = ("cod_operacion", "cod_aval", "num_recibo", "num_mvto")
RECEIPT_KEY = ("cod_operacion", "cod_aval", "num_recibo")

# Commission event produced by each (movement type, receipt situation) pair:
# E issued, C collected, AE/AC their cancellations, CP part-collected.
RECEIPT_EVENTS = {
    ("15", "21"): "E", ("15", "22"): "E", ("21", "21"): "E", ("51", "21"): "E",
    ("70", "21"): "E",
    ("13", "22"): "C",
    ("12", "23"): "AE", ("53", "23"): "AE", ("55", "23"): "AE", ("62", "11"): "AE",
    ("16", "24"): "CP",
    ("60", "21"): "AC",
}
# A collection that arrived before its issue, and the issue that releases it.
EARLY_COLLECTION = ("13", "12")
RELEASING_ISSUE = ("15", "22")


def order_id(operation: Column, receipt: Column) -> Column:
    """Sales order id: operation followed by the receipt number padded to 6."""
    return F.concat(operation, pad(receipt, 6))


def as_number(c: Column) -> Column:
    return c.try_cast("decimal(38,6)")


def latest_receipt_state(history: DataFrame) -> DataFrame:
    """Latest state of each receipt.

    Per movement, every attribute is its own maximum (the real receipt
    number its minimum); per receipt the movement(s) with the highest
    movement number, read as a number, are kept.
    """
    per_movement = history.groupBy(*MOVEMENT_GROUP).agg(
        F.max("tipo_mvto").alias("tipo_mvto"),
        F.max("situacion_recibo").alias("situacion_recibo"),
        F.max("fecha_datos").alias("fecha_datos"),
        F.max("fecha_mvto").alias("fecha_mvto"),
        F.max("fecha_efecto_anualidad").alias("fecha_efecto_anualidad"),
        F.max("importe_total_recibo").alias("importe_total_recibo"),
        F.max("importe_cobrado").alias("importe_cobrado"),
        F.max("iddivisa").alias("iddivisa"),
        F.max("idpais").alias("idpais"),
        F.max("cod_riesgo").alias("cod_riesgo"),
        F.min("num_recibo_real").alias("num_recibo_real"),
        F.max("batchname").alias("batchname"))
    number = as_number(F.col("num_mvto"))
    top = F.max(number).over(Window.partitionBy(*RECEIPT_KEY))
    return (per_movement.withColumn("_top", top)
            .where(number.eqNullSafe(F.col("_top")))
            .drop("_top"))


def event_of(movement: Column, situation: Column) -> Column:
    """Commission event of a (movement type, situation) pair, NULL when none."""
    pairs = []
    for (mv, sit), state in RECEIPT_EVENTS.items():
        pairs += [F.lit(f"{mv}/{sit}"), F.lit(state)]
    return F.create_map(*pairs)[F.concat_ws("/", movement, situation)]


def classify_receipt_events(history: DataFrame) -> DataFrame:
    """History rows that produce a commission event, with that event."""
    return (history.withColumn("state", event_of(F.col("tipo_mvto"), F.col("situacion_recibo")))
            .where(F.col("state").isNotNull()))


def is_kind(kind: tuple[str, str]) -> Column:
    """Whether a history row is of a (movement type, situation) pair."""
    return (F.col("tipo_mvto") == kind[0]) & (F.col("situacion_recibo") == kind[1])


RELEASE_KEY = ["cod_operacion", "cod_riesgo", "batchname"]


def releasing_issues(history: DataFrame) -> DataFrame:
    """The issue that releases the collections parked by each operation, risk and file.

    It is the first issue (15/22) of the same operation and risk in the same
    or a later file: lowest file, then receipt and movement number.  One
    aggregate per (operation, risk, file) keeps that file's first issue and
    whether it parks collections, so the ordered search runs over files, not
    rows, and a hot operation cannot pile its rows into one task.
    """
    is_parked = is_kind(EARLY_COLLECTION)
    is_issue = is_kind(RELEASING_ISSUE)
    issue = F.struct(as_number(F.col("num_recibo")).alias("receipt_no_n"),
                     F.col("num_recibo").alias("receipt_no"),
                     as_number(F.col("num_mvto")).alias("movement_no_n"),
                     F.col("num_mvto").alias("movement_no"),
                     F.col("fecha_datos").alias("data_date"),
                     F.col("fecha_efecto_anualidad").alias("policy_year_date"),
                     F.col("batchname").alias("batch"))
    per_file = (history.where(is_parked | is_issue).groupBy(*RELEASE_KEY)
                .agg(F.min(F.when(is_issue, issue)).alias("_issue"),
                     F.max(is_parked).alias("_parks")))
    following = (Window.partitionBy("cod_operacion", "cod_riesgo").orderBy("batchname")
                 .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (per_file.withColumn("_release", F.first("_issue", ignorenulls=True).over(following))
            .where(F.col("_parks")).select(*RELEASE_KEY, "_release"))


def release_early_collections(history: DataFrame) -> DataFrame:
    """Collections (13/12) parked before their issue, each with the issue that releases it."""
    joined = history.where(is_kind(EARLY_COLLECTION)).join(releasing_issues(history), RELEASE_KEY, "left")
    rel = F.col("_release")
    released = rel.isNotNull()
    return joined.select(
        "batchname", "cod_operacion", "cod_riesgo", "num_recibo", "num_mvto",
        released.alias("released"),
        rel["batch"].alias("release_batch"),
        F.when(released, order_id(F.col("cod_operacion"), rel["receipt_no"])).alias("order_id"),
        rel["data_date"].alias("data_date"),
        rel["policy_year_date"].alias("policy_year_date"),
        F.when(released, F.lit("C")).alias("state"))


ASSIGNED, NO_BROKER, NO_POLICY = "ENVIADA", "SIN MEDIADOR", "NO_CARTERA"
WAITS_FOR_ISSUE, ORDER_ONLY = "PTE_EMIS", "ENV_ORDER"


def holders_on(policies: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Brokers holding each (modality, policy_no, day), as ``holders``.

    Policies that the portfolio lacks are left out; those without a broker on
    that day have an empty list.
    """
    day = ["modality", "policy_no", "day"]
    holds = (F.col("active") == ACTIVE) & F.col("day").between(F.col("start_date"), F.col("end_date"))
    book = portfolio.select("modality", "policy_no", "active", "start_date", "end_date", "share_pct",
                            F.concat("broker_code", F.lit("-"), "sub_code").alias("_position"))
    per_broker = (policies.select(*day).distinct().join(book, ["modality", "policy_no"])
                  .groupBy(*day, F.when(holds, F.col("_position")).alias("position_name"))
                  .agg((F.max("share_pct") / 100).cast("decimal(7,6)").alias("share")))
    holder = F.when(F.col("position_name").isNotNull(), F.struct("position_name", "share"))
    return per_broker.groupBy(*day).agg(F.collect_list(holder).alias("holders"))


def stage_receipts(history: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Every history row with its order, event and status, once per broker it is assigned to.

    Rows with a commission event, and parked collections whose issue has
    arrived, are transactions; they go to the brokers who hold the policy on
    the movement's date.  Other rows have no broker.
    """
    parked, rel = is_kind(EARLY_COLLECTION), F.when(is_kind(EARLY_COLLECTION), F.col("_release"))
    rows = (history.join(releasing_issues(history), RELEASE_KEY, "left")
            .select(F.coalesce(rel["batch"], F.col("batchname")).alias("batchname"),
                    "cod_operacion", "num_recibo", "num_mvto",
                    order_id(F.col("cod_operacion"), F.when(rel.isNotNull(), rel["receipt_no"])
                             .otherwise(F.col("num_recibo"))).alias("order_id"),
                    F.when(rel.isNotNull(), F.lit("C"))
                     .otherwise(event_of(F.col("tipo_mvto"), F.col("situacion_recibo"))).alias("state"),
                    F.col("importe_mvto_riesgo").alias("value"), parked.alias("_parked"),
                    F.substring("cod_operacion", 1, 3).alias("modality"),
                    digits_int(F.substring("cod_operacion", 4, 8), "bigint").alias("policy_no"),
                    F.col("fecha_mvto").alias("day")))
    is_txn = F.col("state").isNotNull()
    policies = history.select(F.substring("cod_operacion", 1, 3).alias("modality"),
                              digits_int(F.substring("cod_operacion", 4, 8), "bigint").alias("policy_no"),
                              F.col("fecha_mvto").alias("day"))
    status = (F.when(is_txn & (F.size("holders") > 0), F.lit(ASSIGNED))
              .when(is_txn & F.col("holders").isNotNull(), F.lit(NO_BROKER)).when(is_txn, F.lit(NO_POLICY))
              .when(F.col("_parked"), F.lit(WAITS_FOR_ISSUE)).otherwise(F.lit(ORDER_ONLY)))
    return (rows.join(holders_on(policies, portfolio), ["modality", "policy_no", "day"], "left")
            .withColumn("status", status)
            .withColumn("_holder", F.explode_outer(F.when(is_txn, F.col("holders"))))
            .select("batchname", "cod_operacion", "num_recibo", "num_mvto", "order_id", "state", "value",
                    "_holder.position_name", "_holder.share", "status"))


def receipt_orders(latest: DataFrame, classifiers: DataFrame) -> DataFrame:
    """One sales order per receipt with product, line and currency."""
    receipts = (latest.where(F.col("num_recibo").isNotNull())
                .groupBy("cod_operacion", "num_recibo")
                .agg(F.max("iddivisa").alias("_currency_id")))
    currencies = dimension(live(classifiers, "CURRENCY")
                           .select(F.col("item_id").alias("_cur_id"), F.col("attr1").alias("_cur_iso"))
                           .dropDuplicates(["_cur_id"]))
    keyed = receipts.select(
        order_id(F.col("cod_operacion"), F.col("num_recibo")).alias("order_id"),
        "cod_operacion", "num_recibo",
        F.substring("cod_operacion", 1, 3).alias("modality"),
        F.substring("cod_operacion", 4, 8).alias("policy_no"),
        "_currency_id")
    with_prod = dims.with_product(keyed, classifiers, policy="policy_no", sub_modality=None,
                                  unit=F.lit(1))
    return (with_prod.join(currencies, F.col("_currency_id") == F.col("_cur_id"), "left")
            .withColumn("currency", F.when(F.col("_cur_id").isNotNull(), F.col("_cur_iso"))
                        .otherwise(F.col("_currency_id")))
            .select("order_id", "cod_operacion", "num_recibo", "modality", "policy_no",
                    "product_id", "product_name", "line", "currency"))


TXN_KEY = ("batch_name", "order_id", "line_number", "sub_line_number", "event_type")


def dedupe_transactions(txns: DataFrame) -> DataFrame:
    """One transaction per batch and transaction key: the highest sequence.

    A max-by aggregate combines map-side, so a receipt repeated many times
    is reduced before the shuffle.  Assignments travel unchanged.
    """
    others = [c for c in txns.columns if c not in TXN_KEY]
    best = F.max_by(F.struct(*others), F.col("txn_seq"))
    return (txns.groupBy(*TXN_KEY).agg(best.alias("_t"))
            .select(*[F.col(f"_t.{c}") if c in others else F.col(c) for c in txns.columns]))


def requested_orders(corrections: DataFrame) -> DataFrame:
    """Order ids named by pending ``-NOCAR`` requests."""
    return (corrections.where((F.col("kind") == "-NOCAR") & (F.col("status") == "PENDIENTE"))
            .select(F.col("order_id").alias("_order")).distinct())


def select_replay_movements(history: DataFrame, corrections: DataFrame) -> DataFrame:
    """History movements of receipts a pending ``-NOCAR`` request names."""
    keyed = history.withColumn("_order", order_id(F.col("cod_operacion"), F.col("num_recibo")))
    return keyed.join(requested_orders(corrections), "_order", "left_semi").drop("_order")


def landing_of_requested(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Landing lines of the receipts pending requests name.

    A receipt's history depends only on lines of the same operation and
    receipt, so narrowing the landing table first gives the same history
    rows for those receipts at a fraction of the work.
    """
    keyed = raw.withColumn("_order", order_id(F.col("cod_operacion"), F.col("num_recibo")))
    return keyed.join(requested_orders(corrections), "_order", "left_semi").drop("_order")
