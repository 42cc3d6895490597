"""Readers for the corpus tables in a data directory, and the training/evaluation split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ledgermart import files
from ledgermart.operators.sizing import repartition_small_input
from ledgermart.sources.tables import table_path

LABEL_FOLDS = 4
HELD_OUT_FOLD = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table."""
    return spark.read.parquet(
        files.find_first_existing_path(spark, [table_path(data_dir, name)])
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few files to use all cores."""
    return repartition_small_input(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def is_held_out(num_folds: int = LABEL_FOLDS) -> Column:
    """Test whether the CRC32 of `doc_id` assigns a document to the fold excluded from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == HELD_OUT_FOLD


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
