"""Vendor-master data of brokers: payment terms, bank details, vendor records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerledger.functions.classifiers import live
from brokerledger.functions.lookups import dimension
from brokerledger.functions.parse import pad
from brokerledger.operators.ingest import PORTUGAL, SPAIN

# Entities of the Spanish group and of the Portuguese branch.
SPANISH_ENTITIES = ("CE01", "CE14")
PORTUGUESE_ENTITY = "CE03"
SPAIN_NAME = "España"
PORTUGAL_NAME = "Portugal"
# Account groups: domestic, EU, non-EU, and every other entity.
GROUP_DOMESTIC, GROUP_EU, GROUP_FOREIGN, GROUP_OTHER = "PNAC", "PRUE", "PEXT", "PLAT"
# Payment routes of other entities by payment method 1, 2 and 3.
OTHER_ENTITY_ROUTES = {1: "C", 2: "T", 3: "P"}
TERMS_PREFIX = "000"


def broker_countries(brokers: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Brokers with their country's name and EU flag (unknown: not EU, no name)."""
    countries = dimension(live(classifiers, "COUNTRY").select(
        F.col("item_id").alias("_cid"), F.col("name").alias("country_name"),
        F.col("flag1").alias("_eu")).dropDuplicates(["_cid"]))
    return (brokers.join(countries, F.col("country_id").cast("string") == F.col("_cid"), "left")
            .withColumn("eu", F.coalesce(F.col("_eu"), F.lit(False))).drop("_cid", "_eu"))


def account_group(entity: Column, country_name: Column, eu: Column) -> Column:
    def by_home(home):
        return (F.when(country_name == home, F.lit(GROUP_DOMESTIC))
                .when(eu, F.lit(GROUP_EU)).otherwise(F.lit(GROUP_FOREIGN)))
    return (F.when(entity.isin(*SPANISH_ENTITIES), by_home(SPAIN_NAME))
            .when(entity == PORTUGUESE_ENTITY, by_home(PORTUGAL_NAME))
            .otherwise(F.lit(GROUP_OTHER)))


def payment_route(entity: Column, country_name: Column, eu: Column, method: Column,
                  own_invoicing: Column) -> Column:
    """Payment route letter of a broker for an entity; ``''`` when none applies."""
    own = F.coalesce(own_invoicing, F.lit(False))
    spanish = entity.isin(*SPANISH_ENTITIES) & F.coalesce(country_name == SPAIN_NAME, F.lit(False))
    spanish_route = (F.when(method == 1, F.lit("E"))
                     .when((method == 2) & ~eu, F.lit("O"))
                     .when((method == 2) & own, F.lit("X"))
                     .when(method == 2, F.lit("W")))
    other_route = F.lit(None).cast("string")
    for m, letter in OTHER_ENTITY_ROUTES.items():
        other_route = F.when(method == m, F.lit(letter)).otherwise(other_route)
    portuguese = (entity == PORTUGUESE_ENTITY) & F.coalesce(country_name == PORTUGAL_NAME, F.lit(False))
    other_entity = ~entity.isin(*SPANISH_ENTITIES, PORTUGUESE_ENTITY)
    route = (F.when(spanish, spanish_route)
             .when(portuguese, F.lit("V"))
             .when(other_entity, other_route))
    return F.coalesce(route, F.lit(""))


def entity_codes(classifiers: DataFrame) -> list[str]:
    """Live entity codes: a few values of a code table, read once."""
    rows = live(classifiers, "ENTITY").select("item_id").distinct().orderBy("item_id").collect()
    return [r[0] for r in rows]


def vendor_payment_terms(brokers: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Account group, payment route and terms of every broker for every entity.

    Each broker row fans out over the live entity codes (a short list from a
    code table) with an explode, so no join pairs brokers with entities.
    """
    b = broker_countries(brokers, classifiers)
    codes = entity_codes(classifiers)
    fanned = b.withColumn("entity", F.explode(F.array(*[F.lit(c) for c in codes]))) if codes \
        else b.withColumn("entity", F.lit(None).cast("string")).where(F.lit(False))
    route = payment_route(F.col("entity"), F.col("country_name"), F.col("eu"),
                          F.col("payment_method"), F.col("own_invoicing"))
    return (fanned.withColumn("route", route)
            .select("position_seq", "entity",
                    account_group(F.col("entity"), F.col("country_name"), F.col("eu")).alias("account_group"),
                    "route",
                    F.when(F.col("route") == "", F.lit("")).otherwise(
                        F.concat(F.lit(TERMS_PREFIX), F.col("route"))).alias("terms")))


# IBAN countries whose bank key is looked up, and the miss marker.
BANK_LOOKUP_COUNTRIES = ("ES", "PT")
BANK_NOT_FOUND = "NO_ENCONTRADO"


def vendor_bank_details(brokers: DataFrame, classifiers: DataFrame, payments: DataFrame) -> DataFrame:
    """Bank key, bank name and account cut from each broker's IBAN."""
    iban = F.col("iban")
    prefix = F.substring(iban, 1, 2)
    looked_up = prefix.isin(*BANK_LOOKUP_COUNTRIES)
    banks = dimension(live(classifiers, "BANK").select(
        F.col("item_id").alias("_bank"), F.col("name").alias("_bank_name")).dropDuplicates(["_bank"]))
    paid = payments.select(F.col("position_seq").alias("_paid")).distinct()
    keyed = brokers.select("position_seq", "iban",
                           F.when(looked_up, F.substring(iban, 5, 8)).alias("bank_key"))
    return (keyed.join(banks, F.col("bank_key") == F.col("_bank"), "left")
            .join(paid, F.col("position_seq") == F.col("_paid"), "left")
            .select("position_seq", "iban", "bank_key",
                    F.when(looked_up, F.coalesce(F.col("_bank_name"), F.lit(BANK_NOT_FOUND))).alias("bank_name"),
                    F.when(prefix == "PT", F.substring(iban, 13, 11))
                     .otherwise(F.expr("substring(iban, 15)")).alias("account"),
                    F.col("_paid").isNotNull().alias("has_payments")))


# What a request asks the vendor master for: a new vendor, or a change.
CREATE, CHANGE = "Alta", "Modificacion"
PENDING_SEND = "PTE_ENVIO"
CHILE = 63


def chilean_tax_id(tax_id: Column) -> Column:
    """Chilean tax ids without separator get ``-`` before the check character."""
    return F.regexp_replace(tax_id, "([^-])(.)$", "$1-$2")


NO_EMAIL = "noemail@noemail.com"


def vendor_records(brokers: DataFrame, requests: DataFrame, config: DataFrame, classifiers: DataFrame) -> DataFrame:
    """One vendor-master record per request and accounting configuration of the broker's unit and channel.

    Texts are trimmed and cut to the widths of the vendor master.
    """
    def cut(c, n):
        return F.substring(F.trim(c), 1, n)
    iso = dimension(live(classifiers, "COUNTRY").groupBy(F.col("item_id").try_cast("int").alias("country_id"))
                    .agg(F.max("attr1").alias("country_iso")))
    entities = dimension(config.select("business_unit", "channel", "entity", F.trim("line").alias("line"), *[
        cut(c, n).alias(c) for c, n in (("related_account", 10), ("treasury_group", 10), ("vendor_type", 25),
                                        ("company_type", 20), ("payment_type", 1))]))
    fanned = (requests.join(dimension(brokers), "position_seq").join(iso, "country_id", "left")
              .drop("line").join(entities, ["business_unit", "channel"]))
    tax = F.when(F.col("country_id") == CHILE, chilean_tax_id(cut("tax_id", 16))).otherwise(cut("tax_id", 16))
    records = fanned.select(
        "request_seq", "requested_at", "position_seq", "position_name", "entity", F.col("kind").alias("action"),
        F.concat("line", F.coalesce("host_id", F.lit(""))).alias("host_code"), tax.alias("tax_id"),
        cut(F.concat_ws(" ", "first_name", "last_name"), 40).alias("name"),
        cut("street", 60).alias("street"), cut("postcode", 10).alias("postcode"), cut("town", 40).alias("town"),
        cut("country_iso", 3).alias("country_iso"),
        F.when(F.col("country_id") == SPAIN, pad("province", 2)).otherwise(F.lit("")).alias("province"),
        F.when(F.col("country_id") == PORTUGAL, F.lit("P")).otherwise(F.lit("S")).alias("language"),
        cut("phone", 30).alias("phone"), F.coalesce("email", F.lit(NO_EMAIL)).alias("email"),
        F.when(F.col("nature") == "F", F.lit("X")).otherwise(F.lit("")).alias("natural_person"),
        F.floor(F.col("withholding") * 100).cast("int").alias("withholding"),
        cut("iban", 34).alias("iban"), cut("bic", 11).alias("bic"),
        "related_account", "treasury_group", "vendor_type", "company_type", "payment_type", "case_id", "requested_by")
    return (records.join(vendor_payment_terms(brokers, classifiers), ["position_seq", "entity"], "left")
            .withColumn("status", F.lit(PENDING_SEND)))


def latest_requests(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into those of each broker's earlier requests and those of the latest one of its kind."""
    asked = F.struct("requested_at", "request_seq")
    latest = asked == F.max(asked).over(Window.partitionBy("position_seq", "action"))
    marked = records.withColumn("_latest", latest)
    return marked.where(~F.col("_latest")).drop("_latest"), marked.where(F.col("_latest")).drop("_latest")


def replace_pending_vendors(outbox: DataFrame, new: DataFrame) -> DataFrame:
    """Supersede pending outbox records by newer ones.

    A pending creation is replaced by a new creation with the same tax id, or
    the same host code where there is none; a pending change by a new change
    with the same host code and entity.  Records already sent stay.
    """
    def vendor(action):
        return (F.when(action == CREATE, F.coalesce("tax_id", "host_code"))
                .when(action == CHANGE, F.concat_ws("/", "host_code", "entity")))
    newer = new.select("action", vendor(F.col("action")).alias("_vendor")).distinct()
    # Sent records have no key here, so nothing replaces them.
    keyed = outbox.withColumn("_vendor", F.when(F.col("status") == PENDING_SEND, vendor(F.col("action"))))
    return (keyed.join(newer, ["action", "_vendor"], "left_anti").select(*outbox.columns)
            .unionByName(new.select(*outbox.columns)))
