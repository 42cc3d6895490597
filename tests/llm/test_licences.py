"""Tests that size-based pruning drops no matches and licences are detected at any position."""

import random
import re
from itertools import pairwise, product
from textwrap import fill

import pytest

from ledgermart.errors import SettingError
from ledgermart.llm.licence_texts import standard_templates
from ledgermart.llm.licences import (
    LONG_TEMPLATE_THRESHOLD,
    MAX_TEMPLATE_BYTES,
    read_templates,
    scan_licences,
)
from tests.llm.samples import (
    ODD_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def collect_licence_matches(spark, texts, *args, **kwargs):
    docs = with_conflicting_columns(documents(spark, texts))
    return sorted(scan_licences(docs, *args, **kwargs).collect())


def terms(text):
    return re.findall("[a-z0-9]+", text.lower())


def bigrams(text):
    return set(pairwise(terms(text)))


def dice_coefficient(a, b):
    return 2 * len(a & b) / (len(a) + len(b))


def find_matching_spans(text, template):
    text_terms = terms(text)
    template_terms = terms(template)
    spans = (
        text_terms[i : i + len(template_terms)]
        for i in range(len(text_terms) - len(template_terms) + 1)
    )
    candidates = (
        " ".join(span)
        for span in spans
        if span[:2] == template_terms[:2] or span[-2:] == template_terms[-2:]
    )
    return [
        span
        for span in candidates
        if dice_coefficient(bigrams(span), bigrams(template)) >= 0.8
    ]


def test_best_match_agrees_with_brute_force(spark):
    rng = random.Random(0)
    templates = standard_templates()
    # Perturb the templates so that scores fall on both sides of the threshold.
    texts = [
        " ".join(word for word in template.split() if rng.random() > drop_rate) + suffix
        for _, template in templates
        for drop_rate, suffix in ((0, ""), (0.1, ""), (0, " and so on"))
    ]
    template_bigrams = [(licence, bigrams(template)) for licence, template in templates]
    long_templates = [
        template
        for _, template in templates
        if len(terms(template)) >= LONG_TEMPLATE_THRESHOLD
    ]

    def find_best_match(text):
        spans = [
            span
            for template in long_templates
            for span in find_matching_spans(text, template)
        ]
        passage_bigrams = map(bigrams, [text, *re.split(r"(?<=[.!?]) ", text), *spans])
        neg_dice, licence = min(
            (-dice_coefficient(a, b), name)
            for a, (name, b) in product(passage_bigrams, template_bigrams)
        )
        return (licence, -neg_dice) if -neg_dice >= 0.8 else (None, None)

    expected = list(map(find_best_match, texts))
    assert [
        (row.licence, row.dice) for row in collect_licence_matches(spark, texts)
    ] == expected
    assert expected[::3] == [(licence, 1.0) for licence, _ in templates]
    assert (None, None) in expected


def test_detects_notices_and_wrapped_headers_in_long_texts(spark):
    grant = next(
        text for name, text in standard_templates() if name == "ISC" and "fee" in text
    )
    header = fill(grant, 60, initial_indent="# ", subsequent_indent="# ")
    notice = "RELEASED under the MIT licence!"
    notice_row, header_row, mention_row = collect_licence_matches(
        spark,
        [
            f"{generate_prose(30_000, 0)}\n{notice}\n(c) Some Firm. All rights reserved, 2024\nEnd.",
            f"# {generate_prose(40, 2)}\n#\n{header}\n\n{generate_prose(300, 3)}",
            "The MIT License is shorter than the Apache License, a lawyer said.",
        ],
    )
    assert notice_row[1:] == (
        "MIT",
        1.0,
        notice,
        ["LicenseRef-All-Rights-Reserved", "MIT"],
    )
    assert header_row[1:] == ("ISC", 1.0, header, ["ISC"])
    assert mention_row.licence is None


def test_detects_long_templates_without_surrounding_delimiters(spark):
    long_templates = [
        (name, text)
        for name, text in standard_templates()
        if len(terms(text)) >= LONG_TEMPLATE_THRESHOLD
    ]
    texts = [
        fill(f"{generate_prose(400, 1)[:-1]} {text[:-1]} {generate_prose(400, 2)}", 50)
        for _, text in long_templates
    ]
    assert [row.licences for row in collect_licence_matches(spark, texts)] == [
        [name] for name, _ in long_templates
    ]


def test_edge_case_texts_and_empty_inputs_have_no_matches(spark):
    assert [row[1:] for row in collect_licence_matches(spark, ODD_TEXTS)] == [
        (None, None, None, [])
    ] * len(ODD_TEXTS)
    assert collect_licence_matches(spark, []) == []
    assert (
        collect_licence_matches(spark, ["All rights reserved."], [])[0].licence is None
    )


def test_handles_custom_templates_ties_and_duplicate_texts(spark):
    templates = [
        ("Z", "free for all uses"),
        ("A", "free for all people"),
        ("empty", ""),
    ]
    rows = collect_licence_matches(spark, ["Free for all."] * 2, templates)
    assert [(row.licence, row.dice) for row in rows] == [("A", 0.8)] * 2


def test_detects_edited_full_licence_using_templates_from_directory(spark, tmp_path):
    # Both licences are synthetic test data.
    paragraphs = [generate_prose(100, seed) for seed in range(40)]
    (tmp_path / "Long-1.0.txt").write_text("\n\n".join(paragraphs[:30]))
    (tmp_path / "Other-2.0").write_text("\n\n".join(paragraphs[20:]))
    templates = read_templates(spark, str(tmp_path))
    assert [licence for licence, _ in templates] == ["Long-1.0", "Other-2.0"]

    body = [*paragraphs[1:12], generate_prose(30, 97), *paragraphs[12:30]]
    edited_paragraphs = [generate_prose(3_000, 98), *body, generate_prose(900, 99)]
    edited_row, truncated_row = collect_licence_matches(
        spark, ["\n\n".join(edited_paragraphs), "\n\n".join(paragraphs[:15])], templates
    )
    assert edited_row.licences == ["Long-1.0"] and 0.9 < edited_row.dice < 1
    assert truncated_row.licences == []


def test_rejects_templates_over_size_limit(spark):
    with pytest.raises(SettingError):
        collect_licence_matches(spark, [], [("huge", "a" * (MAX_TEMPLATE_BYTES + 1))])
