"""Test column expressions against plain Python equivalents and hand-picked edge cases."""

import re
import sys
from datetime import datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, struct

from ledgermart.functions import text
from ledgermart.functions.dates import hour_start, format_timestamp
from ledgermart.functions.money import money_sum, to_cents

FEW_EXAMPLES = settings(max_examples=10, deadline=None, database=None, derandomize=True)
WHITE_SPACE = [
    chr(code_point)
    for code_point in range(sys.maxunicode + 1)
    if chr(code_point).isspace()
]


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


@FEW_EXAMPLES
@given(
    st.lists(
        st.text([*WHITE_SPACE, *"aéß🎁\u200b\ufeff\x00" * 3], max_size=8), min_size=40
    )
)
def test_whitespace_handling_matches_python(spark, values):
    def apply_text_functions(column):
        functions = (
            text.squeeze_upper,
            text.strip,
            text.has_outer_space,
            text.has_repeated_space,
        )
        return struct(*(fn(column) for fn in functions))

    assert [tuple(row) for row in evaluate(spark, apply_text_functions, values)] == [
        (
            " ".join(value.split()).upper(),
            value.strip(),
            value != value.strip(),
            bool(re.search(r"\s\s", value)),
        )
        for value in values
    ]


def test_all_whitespace_characters_are_normalized(spark):
    values = [f"{space}a{space}b{space}" for space in WHITE_SPACE]
    assert evaluate(spark, text.squeeze, [*values, None]) == ["a b"] * len(values) + [
        None
    ]


def test_keywords_match_literally_and_as_whole_words(spark):
    pattern = text.whole_words_pattern(["ELF", "D.I.Y", "A\\E(", "", None])
    matching = ["ELF", "ELF-SHAPED", "SHELF, ELF", "(D.I.Y)", "A\\E( X"]
    non_matching = ["SHELF", "ELF_2", "ELF2", "ÉELF", "ELF割", "DXIXY", "", "- -"]
    actual = evaluate(
        spark, lambda column: column.rlike(pattern), [*matching, *non_matching]
    )
    assert actual == [True] * len(matching) + [False] * len(non_matching)


def test_to_cents_matches_numpy_rounding(spark):
    amounts = np.arange(-20_000, 20_001) / 1000
    rounded = np.array(evaluate(spark, to_cents, amounts))
    assert (rounded == np.round(amounts, 2)).all()
    assert not np.signbit(rounded[rounded == 0]).any()


def test_money_sum_is_exact_regardless_of_magnitude_and_partitioning(spark):
    amounts = [0.1, 0.2, 1e20, 0.000001, -1e20, 123456789012.345, None, -0.3, 3 * 2.675]
    expected = float(
        sum(round(Decimal(repr(amount)), 6) for amount in amounts if amount)
    )
    df = spark.createDataFrame([(amount,) for amount in amounts], "amount double")
    for partitioned_df in (df.coalesce(1), df.repartition(5)):
        assert partitioned_df.select(money_sum(col("amount"))).first()[0] == expected
    assert df.limit(0).select(money_sum(col("amount"))).first()[0] == 0


def test_timestamps_in_daylight_saving_gap_are_not_shifted(spark):
    timestamp = expr("TIMESTAMP_NTZ '2024-03-10 02:30:59.75'")
    row = (
        spark.range(1)
        .select(format_timestamp(timestamp), hour_start(timestamp))
        .first()
    )
    assert tuple(row) == ("2024-03-10 02:30:59", datetime(2024, 3, 10, 2))
