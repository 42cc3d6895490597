"""The three line-level fact tables. Every audited line belongs to exactly one of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, rint, when, xxhash64

from ledgermart.cleaning.classify import is_line_type
from ledgermart.cleaning.names import CODE, NAME, apply_canonical_names
from ledgermart.cleaning.normalize import line_amount
from ledgermart.functions.counting import null_as_false
from ledgermart.functions.dates import invoice_day, year_month
from ledgermart.functions.money import cents_total, from_micros, to_micros, to_cents
from ledgermart.marts.countries import COUNTRY, with_region
from ledgermart.operators.batch_totals import with_batch_totals
from ledgermart.operators.sizing import fits_broadcast
from ledgermart.operators.skew import Transform, lookup_sparse, with_group_totals
from ledgermart.operators.staging import stage
from ledgermart.schema import RAW_COLUMNS, RETURN, ROW_ID, SALE, TRADE_TYPES

SALES_FACT = "fact_sales_lines"
RETURNS_FACT = "fact_return_lines"
SERVICE_FACT = "fact_service_lines"
LINE_FACTS = (SALES_FACT, RETURNS_FACT, SERVICE_FACT)

SUBTOTAL_COLUMNS = ("subtotal", "subtotal_lines")


def belongs_to_fact(fact_name: str) -> Column:
    """Return a predicate selecting the settled lines that belong to the given fact table."""
    return {
        SALES_FACT: is_line_type(SALE),
        RETURNS_FACT: is_line_type(RETURN),
        SERVICE_FACT: ~is_line_type(*TRADE_TYPES),
    }[fact_name]


def rounded_amount_micros() -> Column:
    """Return the line amount rounded to cents, as in the fact tables, in micros for exact sums."""
    return to_micros(to_cents(col("line_amount")))


def with_subtotals(typed: DataFrame) -> DataFrame:
    """Add per-batch `SUBTOTAL_COLUMNS` by invoice and fact, as a `stage_cleaning_outcomes` step.

    If an invoice's lines are in the same batch and none is cancelled, the subtotals equal its
    totals, which avoids shuffling its lines. `build_line_fact` verifies this for every invoice.
    """
    group_key = xxhash64("invoice", when(is_line_type(*TRADE_TYPES), col("line_type")))
    cents = rint(line_amount() * 100)
    subtotal_column = SUBTOTAL_COLUMNS[0]
    with_totals = with_batch_totals(
        typed, group_key, xxhash64(*RAW_COLUMNS), cents, SUBTOTAL_COLUMNS
    )
    return with_totals.withColumn(subtotal_column, to_cents(col(subtotal_column) / 100))


def build_line_fact(
    lines: DataFrame,
    fact_name: str,
    countries: DataFrame,
    products: DataFrame | None = None,
    *,
    hot: Sequence[int] | None = None,
    misnamed: DataFrame | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the given fact table, with one BI-ready row per line including its invoice totals.

    Totals cover only the invoice's lines in this fact table, and lines with a null invoice number
    are treated as one invoice. Pass `products` if the lines have no product names yet. If already
    known, pass the skewed invoice keys as `hot` and the non-canonical product spellings as
    `misnamed`. `extra_columns` lists additional columns to keep.
    """

    def add_product_names(df: DataFrame) -> DataFrame:
        return df if products is None else apply_canonical_names(df, products, misnamed)

    with_totals = _with_invoice_totals(
        lines.where(belongs_to_fact(fact_name)), add_product_names, hot
    )
    enriched = with_region(
        with_totals.withColumnRenamed("country_norm", COUNTRY), countries, ROW_ID
    )
    return enriched.select(
        col("invoice").alias("invoice_id"),
        invoice_day().alias("invoice_date"),
        col("customer_id_norm").alias("customer_id"),
        col("channel_norm").alias("channel"),
        COUNTRY,
        CODE,
        "description_norm",
        NAME,
        "quantity",
        to_cents(col("price")).alias("unit_price"),
        to_cents(col("line_amount")).alias("line_amount"),
        "line_type",
        "is_service_line",
        "is_anonymous_customer",
        year_month(invoice_day()).alias("year_month"),
        "is_uk",
        "region",
        "invoice_total",
        "invoice_item_count",
        *extra_columns,
    )


def sort_partitions_by_product(fact: DataFrame) -> DataFrame:
    """Sort a line fact table by product within each partition, without a shuffle.

    Product strings make up most of a row. Clustering them improves compression in a downstream
    column store, even when their cardinality is too high for dictionary encoding.
    """
    return fact.sortWithinPartitions(
        NAME, CODE, "description_norm", "unit_price", "quantity"
    )


def _with_invoice_totals(
    fact_lines: DataFrame, add_product_names: Transform, hot: Sequence[int] | None
) -> DataFrame:
    """Add product names and invoice totals to a fact's lines, reusing valid subtotals if possible."""
    if not set(SUBTOTAL_COLUMNS) <= set(fact_lines.columns) or fits_broadcast(
        fact_lines
    ):
        aggregations = {
            "invoice_total": F.sum(rounded_amount_micros()),
            "invoice_item_count": F.count("*"),
        }
        with_totals = with_group_totals(
            add_product_names(fact_lines), ["invoice"], aggregations, hot
        )
        return with_totals.withColumn(
            "invoice_total", to_cents(from_micros(col("invoice_total")))
        )

    subtotal, subtotal_lines = map(col, SUBTOTAL_COLUMNS)
    total = cents_total(rounded_amount_micros())
    count = F.count("*")
    invoices = fact_lines.groupBy("invoice").agg(
        total.alias("invoice_total"),
        count.alias("invoice_item_count"),
        count.alias("lines"),
        null_as_false(
            _all_equal(subtotal, total) & _all_equal(subtotal_lines, count)
        ).alias("is_whole"),
    )
    corrections = stage(invoices.where(~col("is_whole")).drop("is_whole"), compact=True)
    joined = lookup_sparse(
        add_product_names(fact_lines),
        corrections,
        ["invoice"],
        uses="lines",
        spread_by=ROW_ID,
    )
    subtotals = {"invoice_total": subtotal, "invoice_item_count": subtotal_lines}
    return joined.withColumns(
        {name: coalesce(name, fallback) for name, fallback in subtotals.items()}
    )


def _all_equal(value: Column, aggregate: Column) -> Column:
    return (F.min(value) == aggregate) & (F.max(value) == aggregate)
