"""The operators applied to the tables of a folder: functions of a session and the folder's path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger.llm import (chat, decontamination, exact_copies, language_id, mixing, near_duplicates, near_vectors,
                              secret_scan, sharding, source_divergence, token_alignment, toxicity)
from brokerledger.sources.tables import read_table


def _fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from each document."""
    return mixing.mix_listing(read_table(spark, sf_dir, "documents"))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in each document."""
    return secret_scan.secret_listing(read_table(spark, sf_dir, "documents"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of them."""
    return language_id.language_listing(read_table(spark, sf_dir, "documents"), held_out=_fold(3, 1))


def text_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near-duplicates of each document."""
    return near_duplicates.duplicate_groups(read_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of each document."""
    return sharding.shard_listing(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item."""
    return decontamination.benchmark_overlaps(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of each embedding."""
    return near_vectors.vector_links(read_table(spark, sf_dir, "embeddings"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labels."""
    return toxicity.toxicity_listing(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), held_out=_fold(4, 2))


def text_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of equal texts of each document."""
    return exact_copies.copy_groups(read_table(spark, sf_dir, "documents"))


def source_vocabularies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each source."""
    return source_divergence.source_divergence(read_table(spark, sf_dir, "documents"))


def token_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies meet in each document."""
    return token_alignment.alignment_listing(read_table(spark, sf_dir, "documents"))
