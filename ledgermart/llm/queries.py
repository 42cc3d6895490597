"""Queries that run each corpus operator on a full table with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, format_string, lit, log, struct

from ledgermart.llm import discriminant, sharding
from ledgermart.llm.corpus import (
    is_held_out,
    read_corpus_table,
    read_documents,
    read_training_labels,
)
from ledgermart.llm.divergence import evaluate_quality_rules
from ledgermart.llm.hamming_search import find_nearest_neighbours, sign_code
from ledgermart.llm.licences import scan_licences
from ledgermart.llm.packing import pack_pieces
from ledgermart.llm.pitman_yor import score_documents
from ledgermart.llm.simhash import find_near_duplicate_groups
from ledgermart.llm.stages import plan_source_mix
from ledgermart.llm.tokenizing import tokenize_documents
from ledgermart.llm.url_rules import ALLOW, BLOCK, evaluate_url_rules
from ledgermart.operators.staging import stage

LANGUAGE_MODEL_FOLDS = 7
NUM_SHARDS = 40
QUERY_SAMPLE_INTERVAL = 100

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on length, repetition and divergence from typical prose."""
    return evaluate_quality_rules(read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into 2,048-token sequences, with a checksum of each piece's token IDs."""
    pieces = tokenize_documents(read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Pitman-Yor language model on six of seven folds and score all documents."""
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    scores = score_documents(read_documents(spark, data_dir), learn_from=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by sign-bit Hamming distance."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codes = vectors.select("vec_id", sign_code("embedding").alias("code"))
    return find_nearest_neighbours(
        codes.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), codes
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on 75% of the labels and score all documents."""
    features = stage(
        discriminant.extract_document_features(read_documents(spark, data_dir))
    )
    model = discriminant.fit_quality_model(
        features, read_training_labels(spark, data_dir)
    )
    scored = discriminant.classify_quality(features, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents by source, language and length into 40 shards of similar byte size."""
    dimensions = [
        *map(sharding.category, ("source", "lang")),
        log(sharding.stored_size("text")),
    ]
    docs = read_corpus_table(spark, data_dir, "documents")
    assignments = sharding.shard_documents(docs, dimensions, shards=NUM_SHARDS)
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes so every source meets its target share."""
    plan = plan_source_mix(read_documents(spark, data_dir)).withColumnRenamed(
        "id", "doc_id"
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule matching its URL."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_array).toDF("host", "path", "verdict")
    return evaluate_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences whose notice or text appears in each document."""
    return scan_licences(read_documents(spark, data_dir))
