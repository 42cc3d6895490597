"""Product analytics: best sellers, market basket analysis, and code and description matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    try_divide,
    when,
)

from ledgermart.cleaning.classify import is_line_type
from ledgermart.cleaning.names import CODE, NAME
from ledgermart.cleaning.normalize import with_clean_code, with_clean_description
from ledgermart.functions.money import cents_total, from_micros, to_cents
from ledgermart.marts.products import CATEGORY
from ledgermart.operators.components import connected_components
from ledgermart.operators.cooccurrence import find_frequent_pairs
from ledgermart.operators.edits import find_one_edit_pairs
from ledgermart.operators.skew import lookup, with_group_totals
from ledgermart.operators.staging import stage
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.schema import SALE, TRADE_TYPES

# Columns that `find_co_purchased_pairs` reads from the cleaned lines.
BASKET_INPUT_COLUMNS = ("invoice", CODE, "line_type")


def get_best_sellers(product_totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products per category by revenue net of returns.

    `product_totals` is the output of `build_product_trade_totals`.
    """
    sold, returned = col("sold"), col("returned")
    net_revenue = to_cents(from_micros(sold + returned))
    sold_products = stage(
        product_totals.where(col("sale_lines") > 0).withColumn(
            "net_revenue", net_revenue
        )
    )
    category_sales = sold_products.groupBy(CATEGORY).agg(
        cents_total(sold).alias("category_sales")
    )
    # Spark applies the per-category limit within each task before shuffling for this window.
    rank_window = Window.partitionBy(CATEGORY).orderBy(desc("net_revenue"), CODE)
    sales_amount = to_cents(from_micros(sold))
    return (
        sold_products.withColumn("ordinal", row_number().over(rank_window))
        .where(col("ordinal") <= top_n)
        .join(category_sales, CATEGORY)
        .select(
            CATEGORY,
            "ordinal",
            CODE,
            NAME,
            sales_amount.alias("sales_amount"),
            to_cents(from_micros(-returned)).alias("returns_amount"),
            "net_revenue",
            try_divide(sales_amount, "category_sales").alias("category_share"),
        )
    )


def find_co_purchased_pairs(cleaned: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return code pairs that co-occur on at least `min_baskets` sales invoices, with their lift."""
    basket_items = stage(
        cleaned.where(is_line_type(SALE) & col("invoice").isNotNull())
        .select(col("invoice").alias("basket"), col(CODE).alias("item"))
        .distinct(),
        compact=True,
    )
    total_baskets = basket_items.select(
        count_distinct("basket").cast("double")
    ).scalar()
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    return (
        find_frequent_pairs(basket_items, min_baskets)
        .withColumnsRenamed({"item_a": "code_a", "item_b": "code_b"})
        .withColumn("lift", col("pair_baskets") * total_baskets / lift_denominator)
    )


def group_related_codes(cleaned: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Group sold or returned codes into connected components linked by shared descriptions.

    `family_id` is the smallest code in the component. Each code has an edge only to the smallest
    code for each of its descriptions, which yields the same components as linking every pair.
    """
    code_descriptions = stage(
        _count_descriptions(cleaned.where(is_line_type(*TRADE_TYPES)), rules).dropna()
    )
    edges = with_group_totals(code_descriptions, ["description"], {"b": F.min(CODE)})
    components = connected_components(edges.select(col(CODE).alias("a"), "b"))
    families = with_group_totals(
        components,
        ["component"],
        {"family_id": F.min("node"), "family_size": count("*")},
    )
    codes = code_descriptions.select(CODE).distinct()
    return codes.join(families, col(CODE) == col("node"), "left").select(
        CODE,
        coalesce("family_id", CODE).alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )


def find_similar_descriptions(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find non-placeholder description pairs at edit distance 1 and flag those sharing a code."""
    code_descriptions = stage(_count_descriptions(lines, rules))
    descriptions = code_descriptions.groupBy("description").agg(
        F.sum("rows").alias("rows"), count(CODE).alias("codes")
    )
    pair_cols = ["description_a", "description_b", "rows_a", "rows_b"]

    # Expand the description with fewer codes, then look up those codes for the other description.
    a_has_fewer_codes = col("codes_a") <= col("codes_b")
    description_a = col("description_a")
    description_b = col("description_b")
    pairs = find_one_edit_pairs(descriptions, "description").select(
        *pair_cols,
        when(a_has_fewer_codes, description_a).otherwise(description_b).alias("rarer"),
        when(a_has_fewer_codes, description_b)
        .otherwise(description_a)
        .alias("commoner"),
    )
    return (
        lookup(
            code_descriptions.toDF("rarer", CODE, "rows"),
            pairs,
            ["rarer"],
            spread_by=CODE,
            how="inner",
        )
        .join(
            code_descriptions.toDF("commoner", CODE, "commoner_rows"),
            ["commoner", CODE],
            "left",
        )
        .groupBy(*pair_cols)
        .agg((count("commoner_rows") > 0).alias("share_code"))
    )


def _count_descriptions(lines: DataFrame, rules: Rules) -> DataFrame:
    """Count `rows` per normalized code and `description`, excluding placeholder descriptions."""
    variant_counts = with_clean_code(lines.groupBy("stock_code", "description").count())
    # Use a conditional sum: a placeholder filter would be pushed down and normalize every line.
    non_placeholder_count = F.sum(
        when(~col("is_description_placeholder"), col("count"))
    )
    return (
        with_clean_description(variant_counts, rules)
        .groupBy(col("description_norm").alias("description"), CODE)
        .agg(non_placeholder_count.alias("rows"))
        .where(col("rows") > 0)
    )
