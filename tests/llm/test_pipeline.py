"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

from collections import Counter

import corpus_pipeline
from ledgermart.llm import stages
from ledgermart.operators.staging import stage
from tests.llm.samples import (
    ODD_TEXTS,
    documents,
    generate_junk,
    generate_prose,
    table,
    with_conflicting_columns,
    words,
)

CLEAN_TEXTS = [generate_prose(60 + 7 * seed, seed) for seed in range(60)]
JUNK_TEXTS = [generate_junk(12 + 9 * seed, seed) for seed in range(24)]


def write_data_folder(spark, data_dir, texts):
    with_conflicting_columns(documents(spark, texts)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (key, int(key < len(CLEAN_TEXTS)))
        for key in range(len(CLEAN_TEXTS) + len(JUNK_TEXTS))
    ]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    data_dir = write_data_folder(
        spark, tmp_path, [*CLEAN_TEXTS, *JUNK_TEXTS, *CLEAN_TEXTS[:5], *ODD_TEXTS]
    )
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(transform(spark, docs, data_dir))
        stage_outputs[name] = docs.collect()

    def get_doc_ids(name):
        return sorted(row.doc_id for row in stage_outputs[name])

    # The first junk texts are too short to trigger the quality rules, so the classifier removes them.
    assert (
        get_doc_ids("quality_rules")[:61] == list(range(61))
        and len(get_doc_ids("quality_rules")) < 70
    )
    assert get_doc_ids("quality_classifier") == [*range(60), *range(84, 89)]
    assert get_doc_ids("near_duplicates") == list(range(60))

    word_counts = Counter()
    for row in stage_outputs["source_mix"]:
        word_counts[row.source] += len(words(row.text))
    words_per_weight = sum(len(words(text)) for text in CLEAN_TEXTS) / 7
    for source_name, weight in {"books": 1, "news": 2, "web": 3, None: 1}.items():
        assert (
            abs(word_counts[source_name] - weight * words_per_weight)
            <= len(words(CLEAN_TEXTS[-1])) / 2
        )
    assert sorted(
        row.doc_id for row in stage_outputs["packing"] if row.piece == 0
    ) == get_doc_ids("source_mix")


def test_source_mix_meets_targets_with_duplicate_and_null_keys(spark):
    texts = [generate_prose(20, seed) for seed in range(140)]
    docs = with_conflicting_columns(documents(spark, texts, ids=[None] * 70 + [5] * 70))
    mixed_df = stages.mix_sources(spark, docs, "")
    assert mixed_df.dtypes == docs.dtypes
    doc_counts = Counter(row.source for row in mixed_df.collect())
    assert doc_counts == {"books": 20, "news": 40, "web": 60, None: 20}


def test_returns_no_sequences_when_all_documents_are_filtered_out(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, [None, ""])
    )
    assert packed_df.count() == 0 and {"sequence_id", "offset", "ids"} < set(
        packed_df.columns
    )
