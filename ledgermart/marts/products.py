"""The product dimension and keyword-based product categorization."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ledgermart.cleaning.classify import is_service_code
from ledgermart.cleaning.names import CODE, NAME
from ledgermart.functions.text import whole_words_pattern
from ledgermart.operators.skew import lookup, lookup_with_partial_broadcast
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.schema import OTHER, ROW_ID, SERVICE_CATEGORY, UNKNOWN_PRODUCT
from ledgermart.sources.tables import read_table

CATEGORY = "product_category"

DIM_PRODUCT_COLUMNS = (
    CODE,
    "description_variant_count",
    "source_row_count",
    "first_seen_date",
    "last_seen_date",
    NAME,
    "is_service_code",
    CATEGORY,
)


class Category(NamedTuple):
    """A product category and the keywords used to match product names to it."""

    name: str
    keywords: Sequence[str | None]


def collect_categories_by_priority(category_rules: DataFrame) -> list[Category]:
    """Collect the manually maintained category rules, highest precedence first."""
    rows = category_rules.orderBy("priority", CATEGORY).collect()
    return [Category(row[CATEGORY], row["keywords"] or ()) for row in rows]


def read_categories(spark: SparkSession, data_dir: str) -> list[Category]:
    """Read the category rules from `data_dir` in priority order."""
    return collect_categories_by_priority(read_table(spark, data_dir, "category_rules"))


def categorize(
    products: DataFrame, categories: Sequence[Category], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add `is_service_code` and `product_category` to products with resolved names.

    Assigns the first category with a keyword in the product name, regardless of the keyword's
    length or position. Service codes get a dedicated category.
    """
    product_name = col(NAME)
    category_expr = when(col("is_service_code"), SERVICE_CATEGORY)
    category_expr = category_expr.when(product_name == UNKNOWN_PRODUCT, OTHER)
    for category in categories:
        category_expr = category_expr.when(
            product_name.rlike(whole_words_pattern(category.keywords)), category.name
        )
    flagged_products = products.withColumn(
        "is_service_code", is_service_code(col(CODE), rules)
    )
    return flagged_products.withColumn(CATEGORY, category_expr.otherwise(OTHER))


def build_product_dimension(
    profiles: DataFrame, categories: Sequence[Category], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per stock code in `profiles`, with its activity, name and category."""
    return categorize(profiles, categories, rules).select(*DIM_PRODUCT_COLUMNS)


def with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Join the product category onto each line. Unmatched stock codes default to Other."""
    if (count_col := "source_row_count") in products.columns:
        category_lookup = products.select(CODE, CATEGORY, count_col)
        joined = lookup_with_partial_broadcast(
            lines, category_lookup, [CODE], uses=count_col, spread_by=ROW_ID
        )
    else:
        joined = lookup(
            lines, products.select(CODE, CATEGORY), [CODE], spread_by=ROW_ID
        )
    return joined.fillna({CATEGORY: OTHER})
