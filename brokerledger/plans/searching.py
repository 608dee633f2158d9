"""Access-scope and search jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brokerledger.operators import search
from brokerledger.plans.params import PORTFOLIO_DATE
from brokerledger.sources import Tables


def scope_to_users(spark: SparkSession, base: str) -> DataFrame:
    """Broker positions each kind of user may see."""
    return search.stand_in_visibility(Tables(spark, base).brokers)


def search_brokers(spark: SparkSession, base: str, phrase: str = "ré",
                   user_id: str = search.CENTRAL_SPAIN) -> DataFrame:
    """Brokers matching a typed phrase, within the user's scope."""
    brokers = Tables(spark, base).brokers
    return search.search_brokers(brokers, search.stand_in_visibility(brokers), phrase, user_id)


def search_portfolio(spark: SparkSession, base: str, line: str = "CREDITO",
                     active_on: dt.date = PORTFOLIO_DATE,
                     user_id: str = search.CENTRAL) -> DataFrame:
    """Portfolio rows of a line active on a date, with their positions."""
    t = Tables(spark, base)
    return search.search_portfolio(t.portfolio, t.brokers, search.stand_in_visibility(t.brokers),
                                   user_id, line=line, active_on=active_on)


def search_commission_plans(spark: SparkSession, base: str, on: dt.date = PORTFOLIO_DATE,
                            unit: int | None = 1, line: str = search.BOTH_LINES) -> DataFrame:
    """Agreed commission rates valid around a date."""
    t = Tables(spark, base)
    plans = search.commission_plans(t.commission_plans, t.brokers)
    return search.search_commission_plans(plans, on, unit=unit, line=line)
