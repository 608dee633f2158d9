"""Management figures over calculated commission credits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerledger.functions.lookups import dimension
from brokerledger.functions.parse import yyyymm

MONEY_SUM = "decimal(28,3)"


def commission_by_broker_month(credits: DataFrame, brokers: DataFrame) -> DataFrame:
    """Commission per position, month and currency, with the broker's name.

    ``commission`` sums credit values (negative adjustments subtract, NULLs are
    ignored), ``credits`` counts rows and ``transactions`` distinct
    transactions.  Credits without a compensation date form month NULL.
    """
    names = dimension(brokers.select("position_seq",
                                     F.col("last_name").alias("broker_name"),
                                     "country_id"))
    return (credits
            .select("position_name", "position_seq", "txn_seq", "value", "unit",
                    yyyymm("compensation_date").alias("month"))
            .join(names, "position_seq", "left")
            .groupBy("position_name", "month", "unit")
            .agg(F.min("broker_name").alias("broker_name"),
                 F.min("country_id").alias("country_id"),
                 F.sum("value").cast(MONEY_SUM).alias("commission"),
                 F.count(F.lit(1)).alias("credits"),
                 F.countDistinct("txn_seq").alias("transactions")))


def commission_by_territory_month(credits: DataFrame, brokers: DataFrame) -> DataFrame:
    """Commission per sales territory, month and currency."""
    territories = dimension(brokers.select("position_seq", "territory"))
    return (credits
            .select("position_seq", "value", "unit",
                    yyyymm("compensation_date").alias("month"))
            .join(territories, "position_seq", "left")
            .groupBy("territory", "month", "unit")
            .agg(F.sum("value").cast(MONEY_SUM).alias("commission"),
                 F.countDistinct("position_seq").alias("positions"),
                 F.count(F.lit(1)).alias("credits")))


def unpaid_credits(credits: DataFrame, as_of: dt.date) -> DataFrame:
    """Credits not yet traced to a deposit, per position and currency.

    ``age_days`` counts the days from the oldest unpaid credit to ``as_of``.
    """
    return (credits.where(F.col("deposit_seq").isNull())
            .groupBy("position_name", "unit")
            .agg(F.sum("value").cast(MONEY_SUM).alias("unpaid"),
                 F.count(F.lit(1)).alias("credits"),
                 F.min("compensation_date").alias("oldest"))
            .withColumn("age_days", F.datediff(F.lit(as_of), F.col("oldest")).cast("int")))


# Independent statement of the report in SQL, over tables registered under
# their own names; used to check the DataFrame job.
BROKER_COMMISSION_BY_MONTH_SQL = """
SELECT c.position_name,
       strftime(c.compensation_date, '%Y%m') AS month,
       c.unit,
       min(b.last_name) AS broker_name,
       min(b.country_id) AS country_id,
       CAST(sum(c.value) AS DECIMAL(28,3)) AS commission,
       count(*) AS credits,
       count(DISTINCT c.txn_seq) AS transactions
FROM credits c LEFT JOIN brokers b ON b.position_seq = c.position_seq
GROUP BY 1, 2, 3
"""

TERRITORY_COMMISSION_BY_MONTH_SQL = """
SELECT b.territory,
       strftime(c.compensation_date, '%Y%m') AS month,
       c.unit,
       CAST(sum(c.value) AS DECIMAL(28,3)) AS commission,
       count(DISTINCT c.position_seq) AS positions,
       count(*) AS credits
FROM credits c LEFT JOIN brokers b ON b.position_seq = c.position_seq
GROUP BY 1, 2, 3
"""

UNPAID_CREDITS_BY_BROKER_SQL = """
SELECT position_name, unit,
       CAST(sum(value) AS DECIMAL(28,3)) AS unpaid,
       count(*) AS credits,
       min(compensation_date) AS oldest,
       CAST(DATE '2025-01-15' - min(compensation_date) AS INTEGER) AS age_days
FROM credits WHERE deposit_seq IS NULL
GROUP BY 1, 2
"""
