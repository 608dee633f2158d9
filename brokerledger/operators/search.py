"""Access scopes and searches over brokers, the portfolio and commission plans."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerledger.functions.lookups import dimension
from brokerledger.operators import dimensions as dims
from brokerledger.functions.parse import OPEN_END

# Territories the central Spain profile oversees.
CENTRAL_SPAIN_TERRITORIES = ("DT CENTRO", "DT NORTE", "DT SUR", "DT CATALUÑA-BALEARES",
                             "DT LEVANTE", "DT NOROESTE")
CENTRAL_SPAIN = "CENTRAL_ES"
CENTRAL = "CENTRAL"


def stand_in_visibility(brokers: DataFrame) -> DataFrame:
    """Positions each kind of user may see, as (user_id, position_seq, position_name).

    Territorial users (``T:<territory>``) see their territory; channel
    managers (``M:<manager>@<territory>``) their own brokers there; the
    central Spain profile six territories; other central users everything.
    Each user's rows are a filter of the broker table, never a pairing.
    """
    cols = ["position_seq", "position_name"]
    t = F.col("territory")
    m = F.col("channel_manager")
    territorial = brokers.where(t.isNotNull()).select(
        F.concat(F.lit("T:"), t).alias("user_id"), *cols)
    managers = brokers.where(t.isNotNull() & m.isNotNull()).select(
        F.concat(F.lit("M:"), m, F.lit("@"), t).alias("user_id"), *cols)
    central_es = brokers.where(t.isin(*CENTRAL_SPAIN_TERRITORIES)).select(
        F.lit(CENTRAL_SPAIN).alias("user_id"), *cols)
    central = brokers.select(F.lit(CENTRAL).alias("user_id"), *cols)
    return reduce(DataFrame.unionByName, [territorial, managers, central_es, central])


def search_brokers(brokers: DataFrame, visible: DataFrame, phrase: str, user_id: str) -> DataFrame:
    """Brokers whose code, host id or name contains ``phrase``, within the user's scope."""
    def part(c):
        return F.coalesce(F.col(c), F.lit(""))
    text = F.concat(part("broker_code"), F.lit("-"), part("sub_code"), F.lit(" "), part("host_id"),
                    F.lit(" "), part("first_name"), F.lit(" "), part("last_name"))
    allowed = visible.where(F.col("user_id") == user_id).select("position_seq").distinct()
    return (brokers.where(F.lower(text).contains(phrase.lower()))
            .join(allowed, "position_seq", "left_semi")
            .select("position_seq", "position_name", "host_id", "first_name", "last_name",
                    "territory", "channel_manager")
            .orderBy("position_name", "position_seq"))


# Broker code of the direct channel.
DIRECT_BROKER = "0000"


def search_portfolio(portfolio: DataFrame, brokers: DataFrame, visible: DataFrame, user_id: str,
                     line: str | None = None, policy_no: int | None = None,
                     bond_no: int | None = None, holder_tax_id: str | None = None,
                     active_on: dt.date | None = None, direct_channel: bool | None = None,
                     position_name: str | None = None) -> DataFrame:
    """Portfolio rows matching every given filter, each with its position.

    At least one filter is required.  The active date is strict on both
    ends.  A row's position is its broker's (lowest position_seq), else
    ``code-sub``.
    """
    conds = []
    if line is not None:
        conds.append(F.col("line") == line)
    if policy_no is not None:
        conds.append(F.col("policy_no") == policy_no)
    if bond_no is not None:
        conds.append(F.col("bond_no") == F.lit(bond_no).cast("decimal(30,0)"))
    if holder_tax_id is not None:
        conds.append(F.col("holder_tax_id") == holder_tax_id)
    if active_on is not None:
        conds.append((F.col("start_date") < F.lit(active_on)) & (F.lit(active_on) < F.col("end_date")))
    if direct_channel:
        conds.append(F.col("broker_code") == DIRECT_BROKER)
    if not conds and position_name is None:
        raise ValueError("the portfolio search needs at least one filter")
    rows = portfolio.where(reduce(lambda a, b: a & b, conds)) if conds else portfolio
    positions = dimension(dims.broker_positions(brokers.withColumn("remove_date", F.lit(OPEN_END)))
                          .select("broker_code", "sub_code", F.col("position_name").alias("_pos")))
    out = (rows.join(positions, ["broker_code", "sub_code"], "left")
           .withColumn("position_name", F.coalesce(
               F.col("_pos"), F.concat(F.col("broker_code"), F.lit("-"), F.col("sub_code")))))
    if position_name is not None:
        out = out.where(F.col("position_name") == position_name)
    if user_id != CENTRAL:
        allowed = visible.where(F.col("user_id") == user_id).select("position_name").distinct()
        out = out.join(allowed, "position_name", "left_semi")
    return out.select("policy_no", "modality", "policy_year", "broker_code", "sub_code",
                      "position_name", "start_date", "end_date", "active", "holder_name")


def commission_plans(plans: DataFrame, brokers: DataFrame) -> DataFrame:
    """Agreed plan rates with the unit, territory and manager of their position.

    Positions without a broker keep their plans; those fields are NULL.
    """
    positions = dimension(brokers.groupBy("position_name").agg(
        F.min_by(F.struct("business_unit", "territory", "channel_manager"), "position_seq").alias("_broker")))
    return plans.join(positions, "position_name", "left").select(*plans.columns, "_broker.*")


# Line filter value that selects both lines of business.
BOTH_LINES = "AMBOS"


def search_commission_plans(plans: DataFrame, on: dt.date, unit: int | None = None,
                            position_name: str | None = None, line: str = BOTH_LINES,
                            territory: str | None = None, manager: str | None = None,
                            product_id: str | None = None) -> DataFrame:
    """Plan rates valid strictly around ``on``, by position then line descending."""
    rows = plans.where((F.col("start_date") < F.lit(on)) & (F.lit(on) < F.col("end_date")))
    if unit is not None:
        rows = rows.where(F.col("business_unit") == unit)
    if position_name is not None:
        rows = rows.where(F.col("position_name") == position_name)
    if line != BOTH_LINES:
        rows = rows.where(F.col("line") == line)
    if territory is not None:
        rows = rows.where(F.col("territory") == territory)
    if manager is not None:
        rows = rows.where(F.col("channel_manager") == manager)
    if product_id is not None:
        rows = rows.where(F.col("product_id") == product_id)
    return (rows.select("position_name", "line", "product_id", "business_unit", "territory",
                        "channel_manager", "issue_rate", "renewal_rate",
                        F.date_format("start_date", "dd/MM/yyyy").alias("valid_from"),
                        F.date_format("end_date", "dd/MM/yyyy").alias("valid_to"))
            .orderBy(F.col("position_name"), F.col("line").desc(), "product_id", "valid_from"))
