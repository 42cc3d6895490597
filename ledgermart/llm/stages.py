"""Pipeline stages from a raw corpus to packed training sequences, with production settings.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except packing preserve the input columns, regardless of their names.

Every stage treats null text as empty, never truncates long text, and returns empty output for empty
input. Both filters drop empty texts and treat duplicate rows identically. Deduplication keeps one
row per group, the one with the smallest ID. Mixing treats a null source as its own source and drops
texts with no words. Packing produces separate pieces for every row, including duplicate and empty
ones. Rows with duplicate or null IDs are still treated as separate documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, log, octet_length

from ledgermart.llm import discriminant, mixing
from ledgermart.llm.corpus import read_documents, read_training_labels
from ledgermart.llm.divergence import filter_by_quality_rules
from ledgermart.llm.identity import with_unique_id
from ledgermart.llm.languages import PROSE_PROFILES
from ledgermart.llm.packing import pack_pieces
from ledgermart.llm.simhash import drop_near_duplicates
from ledgermart.llm.tokenizing import tokenize_documents
from ledgermart.operators.sizing import repartition_small_input

# Mixing weights, assigned cyclically to the sources sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are too short, are repetitive or diverge from typical prose."""
    return filter_by_quality_rules(repartition_small_input(docs, "doc_id"))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that the quality classifier rejects.

    Trains on the unfiltered documents in `data_dir`, since the rules leave few negative examples.
    """
    features = discriminant.extract_document_features(read_documents(spark, data_dir))
    model = discriminant.fit_quality_model(
        features, read_training_labels(spark, data_dir)
    )
    return discriminant.filter_by_quality_model(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep their `doc_id`."""
    indexed_docs = with_unique_id(docs)
    rekeyed_docs = indexed_docs.select(
        col("id").alias("doc_id"), "row.text", "row.lang", "row.source"
    )
    return mixing.apply_mix(
        indexed_docs, plan_source_mix(rekeyed_docs), key="id"
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row and pack the pieces, with their token IDs, into training sequences."""
    return pack_pieces(tokenize_documents(repartition_small_input(docs, "doc_id")))


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix that preserves the input's word count, language shares and typical text length."""
    languages = [col("lang") == language for language in PROSE_PROFILES]
    length_bucket = floor(log(4.0, octet_length("text")))
    doc_stats = mixing.measure_documents(docs, [*languages, length_bucket])
    weights = mixing.assign_cyclic_weights(doc_stats, SOURCE_WEIGHTS)
    return mixing.plan_mix(doc_stats, mixing.compute_source_targets(doc_stats, weights))
