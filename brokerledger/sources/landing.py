"""Readers of landed files as the loaders receive them.

Landing files are delimited text (policy, bond and receipt movements) or
fixed-width text (service commissions).  Every field is read as text, as
the loaders validate and type it themselves, and each row carries the name
of its file, which identifies the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _with_batch(df: DataFrame) -> DataFrame:
    return df.withColumn("batchname", F.col("_metadata.file_name"))


def read_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = ";",
                   header: bool = False) -> DataFrame:
    """Delimited landing files, all fields as text, with the file name as batch."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    raw = (spark.read.schema(schema).option("sep", sep).option("header", header)
           .option("mode", "PERMISSIVE").csv(path))
    return _with_batch(raw)


def read_fixed_width(spark: SparkSession, path: str) -> DataFrame:
    """Fixed-width landing files: one ``record`` per line, with the file name as batch."""
    return _with_batch(spark.read.text(path).withColumnRenamed("value", "record"))


def land_batch(rows: DataFrame, user: str, loaded_at) -> DataFrame:
    """Stamp landed rows with the loading user and time (the file name is already there)."""
    return (rows.withColumn("modif_user", F.lit(user))
            .withColumn("createdate", F.lit(loaded_at).cast("timestamp_ntz")))
