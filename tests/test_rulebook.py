"""Tests for default and file-based rules, keywords and regions, and for rule impact analysis."""

import json

import pytest

from ledgermart.cleaning.audited import settle
from ledgermart.cli import main
from ledgermart.default_tables import default_category_rules
from ledgermart.errors import SettingError
from ledgermart.plans.rule_impact import compute_rule_impact
from ledgermart.quality import flags
from ledgermart.rulebook import RuleBook
from ledgermart.rules import Rules
from ledgermart.sources.tables import read_export
from tests.compare import assert_same_rows


def write_file(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_default_keywords_include_plurals():
    keywords = [
        keyword
        for _, _, rule_keywords in default_category_rules()
        for keyword in rule_keywords
    ]
    assert len(keywords) == len(set(keywords)) == 299
    assert {
        "TOYS",
        "TEDDIES",
        "BOXES",
        "GLASSES",
        "KNIVES",
        "SCARVES",
        "SNOWMEN",
    } < set(keywords)


def test_custom_business_key_changes_duplicate_flags_but_not_dropped_rows(
    spark, worked_dir
):
    raw_df = read_export(spark, worked_dir)
    rules = Rules(business_key=("invoice", "rnd"))
    cleaned_rows = settle(raw_df, rules).collect()
    assert len(cleaned_rows) == 21
    assert sorted(
        row.source_row for row in cleaned_rows if row.is_business_duplicate
    ) == [4, 5]
    counts = dict(
        flags.findings(flags.aggregate_flag_totals(raw_df, rules))[
            "finding", "row_count"
        ].collect()
    )
    assert (counts["duplicate_rows"], counts["business_duplicate_rows"]) == (4, 6)


def test_invalid_rules_raise_errors_naming_the_invalid_value(spark, tmp_path):
    with pytest.raises(SettingError, match="no raw column: Invoice"):
        Rules.from_settings({"business_key": ["Invoice", "price"]})
    regions_path = write_file(
        tmp_path / "regions.csv", "country_name,region_name\nPeru,A\nPeru,B\n"
    )
    with pytest.raises(SettingError, match="several rows for Peru"):
        RuleBook.of(spark).overridden(regions=regions_path)


def test_rule_impact_reports_effect_of_proposed_files_on_sales(
    spark, worked_dir, tmp_path, capsys
):
    raw_df = read_export(spark, worked_dir)
    current = RuleBook.of(spark, worked_dir)
    regions = [row.asDict() for row in current.country_regions.collect()]
    regions.append({"country_name": "Atlantis", "region_name": "Myth"})
    keywords = "Kitchen,1,MUG\nLighting,2,LAMP | T-LIGHT\nStorage,3,POT\n"
    proposed = current.overridden(
        write_file(tmp_path / "rules.json", '{"test_codes": ["TEST001", "700"]}'),
        write_file(
            tmp_path / "keywords.csv", f"product_category,priority,keywords\n{keywords}"
        ),
        write_file(tmp_path / "regions.json", json.dumps(regions)),
    )
    assert_same_rows(
        compute_rule_impact(raw_df, current, proposed).collect(),
        [
            ("line_type", "sale", "test", 1, 1.0, 0.0),
            ("line_type", "return", "test", 1, 0.0, 0.0),
            ("product_category", "Other", "Service / Non-product", 2, 1.0, 0.0),
            ("product_category", "Seasonal", "Kitchen", 2, 0.0, 0.0),
            ("region", "Other", "Myth", 2, 6.0, 6.0),
        ],
    )
    assert compute_rule_impact(raw_df, current, current).count() == 0
    args = ["--data", worked_dir, "--new-regions", f"{tmp_path}/regions.json"]
    assert main(["impact", *args], spark) == 0 and "Myth" in capsys.readouterr().out
