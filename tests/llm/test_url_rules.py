"""Tests that Bloom filter cascades are exact over their universe and URL rules use the longest match."""

import pytest
from pyspark.sql.functions import col

from ledgermart.errors import SettingError
from ledgermart.llm import queries
from ledgermart.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascade
from ledgermart.llm.url_rules import evaluate_url_rules
from tests.compare import assert_matches_reference
from tests.llm.samples import table, with_conflicting_columns

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"

# The hosts and URLs are synthetic test data.
MORE_RULES = [
    ("Spam.Example", None, "block"),
    ("spam.example", "", "allow"),
    ("a.test", "/", "allow"),
    ("test", "/ab", "block"),
]
CASES = {
    "https://WWW.Example.NET/en/x?q=/de/": (
        "www.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.com/de/#top": ("example.com", "/de/", "example.com/de/", "block"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "x://org/fr/://net/": ("org", "/fr/://net/", "org/fr/", "allow"),
    "http://É.spam.example": ("É.spam.example", "", "spam.example", "block"),
    "http://a.test/abc": ("a.test", "/abc", "a.test/", "allow"),
    "http://" + "a." * 5_000 + "net/": ("a." * 5_000 + "net", "/", "net/", "block"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_multi_level_cascade_has_no_false_positives_or_negatives(spark):
    universe_df = spark.range(60_000).select(
        "id", col("id").cast("string").alias("key")
    )
    cascade = build_cascade(universe_df.where("id % 7 = 0"), universe_df)
    assert len(cascade.levels) >= 3
    assert sum(8 * len(level.words) for level in cascade.levels) < 2 * 60_000 / 7
    assert (
        universe_df.where(cascade.contains(col("key")) != (col("id") % 7 == 0)).count()
        == 0
    )


@pytest.mark.parametrize("room", [MAX_CASCADE_BYTES, 0])
def test_cascade_and_join_fallback_return_expected_verdicts(spark, room):
    rows = [*enumerate(CASES), (0, next(iter(CASES)))]
    pages_df = with_conflicting_columns(table(spark, rows, PAGES))
    rules_df = table(spark, [*queries.URL_RULES, *MORE_RULES], RULES)
    verdicts_df = evaluate_url_rules(pages_df, rules_df, max_cascade_bytes=room)
    assert sorted(verdicts_df.collect()) == [
        (key, *CASES[url]) for key, url in sorted(rows)
    ]
    assert ("Join" in verdicts_df._jdf.queryExecution().executedPlan().toString()) == (
        room == 0
    )


def test_handles_empty_inputs_and_rejects_invalid_verdict(spark):
    pages_df = table(spark, [(None, "http://net/")], PAGES)
    rules_df = table(spark, MORE_RULES, RULES)
    assert evaluate_url_rules(table(spark, [], PAGES), rules_df).count() == 0
    verdicts_df = evaluate_url_rules(
        pages_df, table(spark, [], RULES), unlisted="block"
    )
    assert verdicts_df.collect() == [(None, "net", "/", None, "block")]
    with pytest.raises(SettingError, match="maybe"):
        evaluate_url_rules(pages_df, table(spark, [("net", "/", "maybe")], RULES))


def test_url_verdicts_query_matches_reference(spark, data_root):
    data_dir = data_root / "sf0.01"
    verdicts_df = queries.url_verdicts(spark, str(data_dir))
    assert assert_matches_reference(verdicts_df, "url_verdicts", data_dir) > 0
