"""Measure the impact of a rule change before publishing with the new rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from ledgermart.cleaning.audited import settle
from ledgermart.cleaning.classify import is_line_type
from ledgermart.cleaning.names import PROFILE_INPUT_COLUMNS, get_product_names
from ledgermart.functions.money import cents_total, to_micros, to_cents
from ledgermart.marts.countries import COUNTRY, build_country_dimension, with_region
from ledgermart.marts.products import (
    CATEGORY,
    categorize,
    collect_categories_by_priority,
    with_category,
)
from ledgermart.operators.reshape import explode_labelled_rows
from ledgermart.operators.staging import stage, stage_result
from ledgermart.parallel import run_concurrently
from ledgermart.rulebook import RuleBook
from ledgermart.schema import ROW_ID, SALE

ATTRIBUTES = ("line_type", "is_business_duplicate", "country_norm", "region", CATEGORY)


def compute_rule_impact(
    raw: DataFrame, current: RuleBook, proposed: RuleBook
) -> DataFrame:
    """Return audited line counts and old/new sales amounts per attribute and value change.

    Rules do not affect which lines are retained, so both join sides contain the same lines.
    """

    def compare_rulebooks() -> DataFrame:
        old_df, new_df = run_concurrently(
            raw.sparkSession,
            lambda: _evaluate_rulebook(raw, current, "old"),
            lambda: _evaluate_rulebook(raw, proposed, "new"),
        )
        value_pairs = {
            name: [col(f"{prefix}_{name}").cast("string") for prefix in ("old", "new")]
            for name in ATTRIBUTES
        }
        return (
            old_df.join(new_df, ROW_ID)
            .select(
                "*",
                explode_labelled_rows(
                    "attribute", ["old_value", "new_value"], value_pairs
                ),
            )
            .where(~col("old_value").eqNullSafe(col("new_value")))
            .groupBy("attribute", "old_value", "new_value")
            .agg(
                count("*").alias("line_count"),
                cents_total(to_micros(col("old_sold"))).alias("old_sales_amount"),
                cents_total(to_micros(col("new_sold"))).alias("new_sales_amount"),
            )
        )

    return stage_result(raw.sparkSession, compare_rulebooks)


def _evaluate_rulebook(raw: DataFrame, rulebook: RuleBook, prefix: str) -> DataFrame:
    """Return each audited line's ID, plus its `ATTRIBUTES` and sales amount as prefixed columns."""
    required_columns = (
        ROW_ID,
        *PROFILE_INPUT_COLUMNS,
        "line_amount",
        "country_norm",
        "is_business_duplicate",
    )
    lines = stage(settle(raw, rulebook.rules).select(*required_columns), compact=True)
    rules = rulebook.rules
    categories = collect_categories_by_priority(rulebook.category_rules)
    products = stage(categorize(get_product_names(lines, rules), categories, rules))
    countries = stage(build_country_dimension(lines, rulebook.country_regions, rules))
    lines_with_region = with_region(
        lines.withColumn(COUNTRY, col("country_norm")), countries, ROW_ID
    )
    attribute_columns = (col(name).alias(f"{prefix}_{name}") for name in ATTRIBUTES)
    sales_amount = when(is_line_type(SALE), to_cents(col("line_amount"))).alias(
        f"{prefix}_sold"
    )
    return with_category(lines_with_region, products).select(
        ROW_ID, sales_amount, *attribute_columns
    )
