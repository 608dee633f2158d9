"""The effective-dated portfolio: who holds which policy, and how movements change it.

Every read and write of a movement is confined to one policy number, so the
operators below join movements to the book on the policy and never pair
rows across policies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerledger.functions.parse import BOND_OPEN_END, OPEN_END, digits_int, is_ymd_date, pad, ymd_date
from brokerledger.operators import dimensions as dims
from brokerledger.operators import ingest
from brokerledger.operators.ingest import PROVINCE_MAX, PROVINCE_MIN, SPAIN

# Portfolio row states.
VOID, ACTIVE, PENDING_TRANSFER = 0, 1, 2
# Credit movement types.
NEW_OR_UPDATE, RENEWAL, SHORTENING, OTHER = 1, 2, 3, 4
UPSERT_TYPES = (NEW_OR_UPDATE, OTHER)


def brokers_on_date(portfolio: DataFrame, on: dt.date) -> DataFrame:
    """Active broker rows of each policy on a date, with shares and principal."""
    live = portfolio.where((F.col("active") == ACTIVE) & (F.col("start_date") <= F.lit(on)) &
                           (F.lit(on) <= F.col("end_date")))
    code = F.concat(F.col("broker_code"), F.lit("-"), F.col("sub_code"))
    return (live.groupBy("modality", "policy_no")
            .agg(F.countDistinct("broker_code", "sub_code").alias("brokers"),
                 F.sum("share_pct").cast("decimal(15,2)").alias("total_share"),
                 F.min(F.when(F.col("principal_broker") == 1, code)).alias("principal")))


def policyholder_merge(credit_moves: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Merge holder names of the movement files into the holder register.

    Inserts policies only in the load; updates when both names exist and
    differ exactly; leaves the rest.
    """
    existing = (portfolio.groupBy("modality", "policy_no")
                .agg(F.max(F.struct("modified_at", "holder_name")).alias("_e"))
                .select("modality", "policy_no", F.col("_e.holder_name").alias("_old"),
                        F.lit(True).alias("_in_book")))
    load = (credit_moves
            .select(F.col("idmodalidad").alias("modality"),
                    digits_int("num_poliza", "bigint").alias("policy_no"),
                    F.struct("batchname", "line_no", "nombre_cliente").alias("_l"))
            .groupBy("modality", "policy_no").agg(F.max("_l").alias("_l"))
            .select("modality", "policy_no", F.col("_l.nombre_cliente").alias("_new"),
                    F.lit(True).alias("_in_load")))
    both = existing.join(load, ["modality", "policy_no"], "full_outer")
    in_book = F.coalesce(F.col("_in_book"), F.lit(False))
    in_load = F.coalesce(F.col("_in_load"), F.lit(False))
    changed = in_book & in_load & F.col("_old").isNotNull() & F.col("_new").isNotNull() & \
        (F.col("_old") != F.col("_new"))
    action = F.when(in_load & ~in_book, F.lit("insert")).when(changed, F.lit("update")) \
        .otherwise(F.lit("none"))
    return both.select("modality", "policy_no",
                       F.when(action.isin("insert", "update"), F.col("_new"))
                        .otherwise(F.col("_old")).alias("holder_name"),
                       action.alias("action"))


# Transfer states that make a policy transfer final.
FINAL_TRANSFER_STATES = ("FINALIZADO", "CONFIRMADO")
TRANSFER_VALID_FROM = dt.date(2022, 1, 1)


def transferred_policy_stage(credit_moves: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Policies transferred from another one, final, and not yet in the portfolio."""
    q = credit_moves.where(is_ymd_date("fecha_traspaso_pol_o") &
                           F.trim(F.col("desc_sit_pol_o")).isin(*FINAL_TRANSFER_STATES))
    keyed = q.select(
        pad("idmodalidad", 3).alias("modality"), pad("num_poliza", 8).alias("policy"),
        F.struct(ymd_date("fecha_traspaso_pol_o").alias("transfer_date"), "batchname", "line_no",
                 pad("idmodalidad_pol_o", 3).alias("origin_modality"),
                 pad("num_pol_o", 8).alias("origin_policy"),
                 pad("idmediador", 4).alias("broker_code")).alias("_t"))
    held = portfolio.select(F.col("modality").alias("_m"), F.col("policy_no").alias("_p")).distinct()
    fresh = keyed.join(held, (F.col("modality") == F.col("_m")) &
                       (F.col("policy").try_cast("bigint") == F.col("_p")), "left_anti")
    return (fresh.groupBy("modality", "policy").agg(F.max("_t").alias("_t"))
            .select("modality", "policy", "_t.origin_modality", "_t.origin_policy",
                    "_t.transfer_date", "_t.broker_code",
                    F.lit(TRANSFER_VALID_FROM).alias("valid_from"), F.lit(OPEN_END).alias("valid_to")))


def portfolio_snapshot(portfolio: DataFrame, as_of: dt.date) -> DataFrame:
    """The daily full copy of the portfolio, stamped with its date."""
    return portfolio.select(F.lit(as_of).alias("snapshot_date"), *portfolio.columns)


RETENTION_UNITS = ("years", "months", "days")


def retention_cutoff(as_of: dt.date, unit: str, n: int) -> dt.date:
    """Oldest snapshot date kept: ``as_of`` minus n years, months or days."""
    if unit not in RETENTION_UNITS:
        raise ValueError(f"retention unit must be one of {RETENTION_UNITS}, not {unit!r}")
    if unit == "days":
        return as_of - dt.timedelta(days=n)
    months = n * 12 if unit == "years" else n
    y, m = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    m += 1
    last = [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28, 31, 30, 31, 30,
            31, 31, 30, 31, 30, 31][m - 1]
    return dt.date(y, m, min(as_of.day, last))


def expired_snapshots(snapshot_dates: DataFrame, as_of: dt.date, unit: str = "months",
                      n: int = 3) -> DataFrame:
    """Snapshot dates past the retention, to be removed."""
    cutoff = retention_cutoff(as_of, unit, n)
    return snapshot_dates.where(F.col("snapshot_date") < F.lit(cutoff))


# ---------------------------------------------------------- credit policies

def credit_movements(credit_moves: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Typed credit movements with validity window and product (unit 1)."""
    typed = ingest.derive_validity(ingest.type_credit_movements(credit_moves))
    typed = typed.withColumn("policy_no", digits_int("policy_no", "bigint"))
    return dims.with_product(typed, classifiers, sub_modality=None, unit=F.lit(1))


def latest_per_policy(moves: DataFrame, keys=("modality", "policy_no")) -> DataFrame:
    """The latest movement (highest file, then line) per key."""
    others = [c for c in moves.columns if c not in keys]
    return (moves.groupBy(*keys)
            .agg(F.max(F.struct("batchname", "line_no", *[c for c in others
                                                          if c not in ("batchname", "line_no")])).alias("_m"))
            .select(*keys, "_m.*"))


def province_to_spain(country: Column) -> Column:
    return F.when(country.between(PROVINCE_MIN, PROVINCE_MAX), F.lit(SPAIN)).otherwise(country)


UPSERT_KEY = ("policy_no", "product_id", "broker_code", "sub_code", "effective_date", "start_date")


def upsert_credit_policies(moves: DataFrame, book: DataFrame) -> DataFrame:
    """Apply new-business and update movements: update the broker row or insert one.

    ``update`` when a row matches the key and the policy year, ``no_effect``
    when rows match the key only, else ``insert``.
    """
    m = latest_per_policy(moves.where(F.col("movement_type").isin(*UPSERT_TYPES) &
                                      F.col("policy_no").isNotNull() & F.col("modality").isNotNull()))
    rows = book.select(*UPSERT_KEY, F.col("policy_year").alias("_book_year"))
    matched = (m.join(rows, list(UPSERT_KEY), "left")
               .groupBy("modality", "policy_no")
               .agg(F.max(F.col("_book_year").isNotNull()).alias("_any"),
                    F.max(F.coalesce(F.col("_book_year") == F.col("policy_year"), F.lit(False))).alias("_year")))
    action = F.when(F.col("_year"), F.lit("update")).when(F.col("_any"), F.lit("no_effect")) \
        .otherwise(F.lit("insert"))
    return (m.join(matched, ["modality", "policy_no"], "inner")
            .select("modality", "policy_no", "policy_year", "product_id", "broker_code", "sub_code",
                    "effective_date", "start_date", "end_date", "expiry_date",
                    # A share of 1,000% or more can't be stored and stays unknown.
                    (F.col("share") * 100).try_cast("decimal(5,2)").alias("share_pct"),
                    F.when(F.col("start_date") == F.col("end_date"), F.lit(VOID))
                     .otherwise(F.lit(ACTIVE)).alias("active"),
                    province_to_spain(F.col("country_id")).cast("int").alias("country_id"),
                    action.alias("action")))


def inherit_special_rates(inserts: DataFrame, book: DataFrame) -> DataFrame:
    """Special rates of the latest-expiring book row of the same policy, product and broker."""
    keys = ["policy_no", "product_id", "broker_code", "sub_code"]
    # Ties beyond expiry, start and year prefer the row that carries rates.
    latest = (book.groupBy(*keys)
              .agg(F.max(F.struct("expiry_date", "start_date", "policy_year",
                                  F.coalesce("special_issue_rate", F.lit(-1)).alias("_i"),
                                  F.coalesce("special_renewal_rate", F.lit(-1)).alias("_r"),
                                  "special_issue_rate", "special_renewal_rate")).alias("_r")))
    return (inserts.join(latest, keys, "left")
            .select("modality", "policy_no", "product_id", "broker_code", "sub_code",
                    F.nullif(F.col("_r.special_issue_rate"), F.lit(0)).cast("decimal(4,3)").alias("special_issue_rate"),
                    F.nullif(F.col("_r.special_renewal_rate"), F.lit(0)).cast("decimal(4,3)").alias("special_renewal_rate")))


def shorten_policies(moves: DataFrame, book: DataFrame) -> DataFrame:
    """Pending transfers of shortened policies start the day after the new expiry."""
    m = latest_per_policy(moves.where(F.col("movement_type") == SHORTENING)) \
        .select("modality", "policy_no", F.col("expiry_date").alias("_new_expiry"))
    pending = book.where(F.col("active") == PENDING_TRANSFER)
    hit = pending.join(m, ["modality", "policy_no"], "inner") \
        .where(F.col("expiry_date") > F.col("_new_expiry"))
    start = F.date_add(F.col("_new_expiry"), 1)
    return hit.select("modality", "policy_no", "policy_year", "broker_code", "sub_code",
                      F.col("start_date").alias("old_start_date"), start.alias("start_date"),
                      start.alias("transfer_effective_date"))


def renew_policies(renewals: DataFrame, book: DataFrame, keys=("modality", "policy_no")) -> DataFrame:
    """Roll the latest policy year's brokers into the renewal's year.

    The brokers are the pending transfers of that year if any, else its
    active rows.  A transfer row is activated in place; otherwise the new
    year's row is updated when it exists, else inserted.  A renewal with
    no stored year has no effect.
    """
    k = list(keys)
    last_year = book.groupBy(*k).agg(F.max("policy_year").alias("_last"))
    latest_rows = (book.join(last_year, k, "inner").where(F.col("policy_year") == F.col("_last"))
                   .where(F.col("active").isin(ACTIVE, PENDING_TRANSFER)))
    has_pending = latest_rows.groupBy(*k).agg(
        F.max((F.col("active") == PENDING_TRANSFER).cast("int")).alias("_pending"))
    chosen = (latest_rows.join(has_pending, k, "inner")
              .where(F.when(F.col("_pending") == 1, F.col("active") == PENDING_TRANSFER)
                     .otherwise(F.col("active") == ACTIVE)))
    r = renewals.select(*k, F.col("policy_year").alias("_new_year"),
                        F.col("effective_date").alias("_eff"), F.col("expiry_date").alias("_exp"),
                        F.col("start_date").alias("_start"), F.col("end_date").alias("_end"))
    existing_new = book.select(*k, "broker_code", "sub_code", F.col("policy_year").alias("_new_year"),
                               F.lit(True).alias("_exists")).distinct()
    joined = (chosen.join(r, k, "inner")
              .join(existing_new, k + ["broker_code", "sub_code", "_new_year"], "left"))
    action = (F.when(F.col("active") == PENDING_TRANSFER, F.lit("activate"))
              .when(F.coalesce(F.col("_exists"), F.lit(False)), F.lit("update"))
              .otherwise(F.lit("insert")))
    later_start = F.col("start_date") > F.coalesce(F.col("_start"), F.col("_eff"))
    return joined.select(
        *k, F.col("_new_year").alias("policy_year"), "broker_code", "sub_code", "share_pct",
        F.col("policy_year").alias("from_policy_year"),
        F.coalesce(F.col("_eff"), F.col("effective_date")).alias("effective_date"),
        F.coalesce(F.col("_exp"), F.col("expiry_date")).alias("expiry_date"),
        F.when(later_start, F.col("start_date")).otherwise(F.coalesce(F.col("_start"), F.col("_eff"))).alias("start_date"),
        F.when(later_start, F.col("end_date")).otherwise(F.coalesce(F.col("_end"), F.col("_exp"))).alias("end_date"),
        F.lit(ACTIVE).alias("active"), action.alias("action"))


def renew_credit_policies(moves: DataFrame, book: DataFrame) -> DataFrame:
    keys = ("modality", "policy_no", "product_id")
    renewals = latest_per_policy(moves.where(F.col("movement_type") == RENEWAL), keys)
    return renew_policies(renewals, book.where(F.col("line") == "CREDITO"), keys)


# ----------------------------------------------------------- surety bonds

def surety_movements(surety_moves: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Typed surety movements with product (unit 1)."""
    typed = ingest.type_surety_movements(surety_moves).withColumn(
        "policy_no", digits_int("policy_no", "bigint"))
    return dims.with_product(typed, classifiers, sub_modality="sub_modality", unit=F.lit(1))


def bond_end(expiry: Column) -> Column:
    """Bond expiry as an end date: missing or the bond open end means open."""
    return F.when(expiry.isNull() | (expiry == F.lit(BOND_OPEN_END)), F.lit(OPEN_END)).otherwise(expiry)


def upsert_surety_bonds(moves: DataFrame, book: DataFrame) -> DataFrame:
    """Apply new and update movements to bonds, keyed also by bond and host bond."""
    keys = ["modality", "policy_no", "bond_no"]
    m = latest_per_policy(moves.where(F.col("movement_type").isin(*UPSERT_TYPES)), keys)
    b = book.select(F.col("policy_no").alias("_p"), F.col("product_id").alias("_prod"),
                    F.col("bond_no").alias("_bond"), F.col("host_bond_no").alias("_host"),
                    F.concat(F.col("broker_code"), F.lit("-"), F.col("sub_code")).alias("_pos"),
                    F.col("effective_date").alias("_eff"), F.col("start_date").alias("_start")).distinct()
    cond = ((F.col("policy_no") == F.col("_p")) & (F.col("product_id") == F.col("_prod")) &
            (F.col("bond_no") == F.col("_bond")) & (F.col("host_bond_no") == F.col("_host")) &
            (F.col("position_name") == F.col("_pos")) & (F.col("effective_date") == F.col("_eff")) &
            (F.col("effective_date") == F.col("_start")))
    matched = (m.join(b, cond, "left").groupBy(*keys)
               .agg(F.max(F.col("_p").isNotNull()).alias("_hit"))
               .select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_hit"))
    # Movement keys may hold NULLs (dirty lines); they still identify one movement.
    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    return (m.join(matched, same[0] & same[1] & same[2], "inner")
            .select("modality", "policy_no", "bond_no", "host_bond_no", "product_id",
                    "position_name", F.col("effective_date").alias("issue_date"), "effective_date",
                    bond_end(F.col("expiry_date")).alias("end_date"),
                    F.lit(100).cast("decimal(5,2)").alias("share_pct"), "country_id",
                    F.when(F.col("_hit"), F.lit("update")).otherwise(F.lit("insert")).alias("action")))


def renew_surety_bonds(moves: DataFrame, book: DataFrame) -> DataFrame:
    """Renewals of bonds, over book rows whose effective and start dates are equal.

    Surety lines carry no policy year: the renewal rolls the bond's latest
    stored year into the next one, and leaves the policy's other bonds alone.
    """
    keys = ["modality", "policy_no", "product_id", "bond_no", "host_bond_no"]
    renewals = latest_per_policy(moves.where(F.col("movement_type") == RENEWAL), tuple(keys))
    bonds = book.where((F.col("line") == "CAUCION") & (F.col("effective_date") == F.col("start_date")))
    last_year = bonds.groupBy(*keys).agg(F.max("policy_year").alias("_y"))
    renewals = (renewals.join(last_year, keys, "inner")
                .withColumn("policy_year", (F.col("_y") + 1).cast("int"))
                .withColumn("start_date", F.col("effective_date"))
                .withColumn("end_date", F.col("expiry_date"))
                .drop("_y"))
    return renew_policies(renewals, bonds, keys=tuple(keys))
