"""Bulk policy files, delivery by delivery.

A file may be delivered several times, each delivery told apart by its load
time.  Every delivery is registered; history takes a file once, from its
first delivery that could be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerledger.operators.ingest import BULK_REQUIRED, PENDING, bulk_rejection

DELIVERY = ("batchname", "createdate")
REGISTRY_SCHEMA = ("batchname string, createdate timestamp_ntz, revision int, lines bigint, distinct_lines bigint, "
                   "rejected bigint, appended bigint, status string, error string")
SUCCESS, FAILED = "SUCCESS", "FAILED"
ERROR_LENGTH = 1000


def unreadable_numbers() -> Column:
    """Whether the policy number or the premium can't be stored as a number."""
    policy, premium = F.trim("num_poliza"), F.trim("prima_neta")
    return ~policy.rlike(r"^[0-9]{1,18}\z") | ~premium.rlike(r"^-?[0-9]+(\.[0-9]+)?\z")


def register_deliveries(landed: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """One registry row per delivery that ``registry`` doesn't hold yet.

    Revisions count a file's deliveries in order of their load time.  A
    delivery fails when an accepted line holds a number that can't be read;
    ``appended`` is what it adds to history.
    """
    content = [c for c in landed.columns if c != "line_no"]
    rejected = F.col("reason").isNotNull()
    unreadable = F.col("reason").isNull() & unreadable_numbers()

    def lines_where(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))
    counted = (landed.groupBy(*content).agg(F.count(F.lit(1)).alias("n")).withColumn("reason", bulk_rejection())
               .groupBy(*DELIVERY).agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"),
                                       lines_where(rejected).alias("rejected"),
                                       lines_where(unreadable).alias("unreadable")))
    if registry is None:
        registry = landed.sparkSession.createDataFrame([], REGISTRY_SCHEMA)
    past = registry.groupBy("batchname").agg(F.max("revision").alias("last"),
                                             F.max(F.col("status") == SUCCESS).alias("stored"))
    in_order = Window.partitionBy("batchname").orderBy("createdate")
    readable = F.col("unreadable") == 0
    first_readable = readable & (F.sum(readable.cast("int")).over(in_order) == 1)
    appended = F.when(first_readable & ~F.coalesce("stored", F.lit(False)), F.col("lines") - F.col("rejected"))
    error = F.concat(F.lit("policy number or premium can't be read, lines: "), F.col("unreadable").cast("string"))
    return (counted.join(registry.select(*DELIVERY), list(DELIVERY), "left_anti").join(past, "batchname", "left")
            .select(*DELIVERY,
                    (F.row_number().over(in_order) + F.coalesce("last", F.lit(0))).cast("int").alias("revision"),
                    "lines", "distinct_lines", "rejected", F.coalesce(appended, F.lit(0)).alias("appended"),
                    F.when(readable, F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
                    F.when(~readable, F.substring(error, 1, ERROR_LENGTH)).alias("error")))


def rejected_lines(landed: DataFrame) -> DataFrame:
    """Quarantine: lines with a missing field or a bad date, and the reason."""
    return landed.withColumn("reason", bulk_rejection()).where(F.col("reason").isNotNull())


def accepted_history(landed: DataFrame, registered: DataFrame) -> DataFrame:
    """Typed pending history rows of the deliveries that history takes."""
    taken = registered.where(F.col("appended") > 0).select(*DELIVERY, "revision")
    return (landed.where(bulk_rejection().isNull()).join(taken, list(DELIVERY), "inner")
            .withColumn("num_poliza", F.trim("num_poliza").try_cast("bigint"))
            .withColumn("prima_neta", F.trim("prima_neta").try_cast("decimal(18,2)"))
            .withColumn("estadoreg", F.lit(PENDING)))


def newest_deliveries(landed: DataFrame) -> DataFrame:
    """The lines of each file's newest delivery; earlier ones are replaced."""
    newest = landed.groupBy("batchname").agg(F.max("createdate").alias("createdate"))
    return landed.join(newest, list(DELIVERY), "left_semi")


# What the registry holds after loading the table bulk_policies into an empty one (DuckDB).
REGISTER_DELIVERIES_SQL = f"""
WITH fields AS (
  SELECT *, {" OR ".join(f"coalesce(trim({c}, ' '), '') = ''" for c in BULK_REQUIRED)} AS missing
  FROM bulk_policies),
lines AS (
  SELECT *, missing OR regexp_matches(fecha_vencimiento || fecha_creacion || fecha_contratacion, '[^0-9/-]') AS bad
  FROM fields),
per_delivery AS (
  SELECT batchname, createdate, count(*) AS lines, count_if(bad) AS rejected,
         count_if(NOT bad AND NOT (regexp_full_match(trim(num_poliza, ' '), '[0-9]{{1,18}}')
                                   AND regexp_full_match(trim(prima_neta, ' '), '-?[0-9]+([.][0-9]+)?'))) AS unread
  FROM lines GROUP BY ALL),
different AS (
  SELECT batchname, createdate, count(*) AS distinct_lines
  FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM bulk_policies) GROUP BY ALL),
firsts AS (SELECT batchname, min(createdate) AS first_good FROM per_delivery WHERE unread = 0 GROUP BY ALL)
SELECT d.batchname, d.createdate,
       CAST(row_number() OVER (PARTITION BY d.batchname ORDER BY d.createdate) AS INTEGER) AS revision,
       lines, distinct_lines, rejected,
       CASE WHEN d.createdate = first_good THEN lines - rejected ELSE 0 END AS appended,
       CASE WHEN unread = 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN unread > 0 THEN 'policy number or premium can''t be read, lines: ' || unread END AS error
FROM per_delivery d JOIN different USING (batchname, createdate) LEFT JOIN firsts USING (batchname)
"""
