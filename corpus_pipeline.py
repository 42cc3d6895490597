"""Prepares a text corpus for training: filter, deduplicate, mix and pack."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgermart.llm import stages
from ledgermart.llm.corpus import read_corpus_table
from ledgermart.operators.staging import release, stage_result

STAGES = [
    ("quality_rules", stages.apply_quality_rules),
    ("quality_classifier", stages.apply_quality_classifier),
    ("near_duplicates", stages.remove_near_duplicates),
    ("source_mix", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed output.

    Each stage's output is written as Parquet to shared storage and read back by the next, so
    losing an executor never recomputes an earlier stage.
    """
    source = docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        stage_input = docs
        docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
        if stage_input is not source:
            release(stage_input)
    return docs
