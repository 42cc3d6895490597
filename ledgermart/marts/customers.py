"""The customer dimension: activity, revenue, primary country and revenue tier."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from ledgermart.cleaning.classify import is_line_type
from ledgermart.functions.counting import total
from ledgermart.functions.dates import invoice_day
from ledgermart.functions.money import from_micros, to_micros, money_sum, to_cents
from ledgermart.operators.quantiles import compute_exact_quantiles
from ledgermart.operators.staging import stage
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.schema import RETURN, ROW_ID, SALE

CUSTOMER = "customer_id"
ANONYMOUS_TIER = "Anonymous"
NO_COUNTRY = "UNKNOWN"

_ACTIVITY_COLUMNS = (
    CUSTOMER,
    "channel",
    "first_invoice_date",
    "last_invoice_date",
    "invoice_count",
    "country_count",
    "total_revenue",
    "total_quantity",
    "order_count",
    "avg_order_value",
)
_GROUPING_COLUMNS = ("invoice", "channel_norm", "country_norm")
ACTIVITY_KEY = ("invoice_day", "customer_id_norm", *_GROUPING_COLUMNS)
METRIC_COLUMNS = (*_ACTIVITY_COLUMNS, "has_returns")
DIM_CUSTOMER_COLUMNS = (
    *_ACTIVITY_COLUMNS,
    "is_anonymous_customer",
    "customer_tier",
    "primary_country",
    "is_uk_customer",
    "has_returns",
)

# At this accuracy, a quartile's relative rank error is at most 1/10,000.
_SKETCH_ACCURACY = 10_000


class Quartiles(NamedTuple):
    """Revenue thresholds for the Medium and Top tiers. Both are None if there are no customers."""

    q25: float | None
    q75: float | None


def build_customer_profiles(
    settled_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute every dimension column except the tier for each customer with at least one line.

    Activity covers all line types; revenue covers only sales. Anonymous customers share a single
    row with unrounded revenue and a placeholder channel and country.
    """
    return build_profiles_from_activity(
        aggregate_invoice_activity(settled_lines), rules
    )


def aggregate_invoice_activity(settled_lines: DataFrame) -> DataFrame:
    """Aggregate lines by `ACTIVITY_KEY`, producing roughly one row per invoice."""
    aggregations = (
        agg_func(value).alias(name)
        for name, (agg_func, value) in _get_measure_definitions().items()
    )
    return (
        settled_lines.withColumn("invoice_day", invoice_day())
        .groupBy(*ACTIVITY_KEY)
        .agg(*aggregations)
    )


def build_profiles_from_activity(
    activity: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build profiles from `aggregate_invoice_activity` rows, which must be complete per customer."""
    is_anonymous = col("is_anonymous_customer")
    has_sales = col("sale_lines") > 0
    # Channels are never null, so a customer's channel rows cover each line exactly once.
    is_channel_row = col("channel_norm").isNotNull()
    channel_sort_key = struct(-col("lines"), "channel_norm")
    country_sort_key = struct(
        ~has_sales,
        -when(has_sales, col("sale_lines")).otherwise(col("lines")),
        coalesce("first_sale_row", "first_row"),
        "country_norm",
    )
    primary_country = F.min(when(col("country_norm").isNotNull(), country_sort_key))
    customer_metrics = (
        _aggregate_grouping_sets(activity)
        .groupBy(col("customer_id_norm").alias(CUSTOMER))
        .agg(
            F.min(when(is_channel_row, channel_sort_key))["channel_norm"].alias(
                "channel"
            ),
            F.min("first_day").alias("first_invoice_date"),
            F.max("last_day").alias("last_invoice_date"),
            count("invoice").alias("invoice_count"),
            count("country_norm").alias("country_count"),
            from_micros(F.sum(when(is_channel_row, col("revenue")))).alias(
                "total_revenue"
            ),
            total("units", is_channel_row).alias("total_quantity"),
            count(when(has_sales, col("invoice"))).alias("order_count"),
            primary_country["country_norm"].alias("primary_country"),
            F.max("returned").cast("int").alias("has_returns"),
        )
        .withColumn("is_anonymous_customer", col(CUSTOMER) == rules.anonymous_customer)
    )

    revenue, order_count, country = map(
        col, ("total_revenue", "order_count", "primary_country")
    )
    divisor = when(is_anonymous, greatest(order_count, lit(1))).otherwise(order_count)
    return customer_metrics.withColumns(
        {
            "channel": when(is_anonymous, rules.unknown_channel).otherwise(
                col("channel")
            ),
            "total_revenue": when(is_anonymous, revenue).otherwise(to_cents(revenue)),
            "primary_country": coalesce(when(~is_anonymous, country), lit(NO_COUNTRY)),
        }
    ).withColumns(
        {
            "avg_order_value": coalesce(
                to_cents(try_divide(revenue, divisor)), lit(0.0)
            ),
            "is_uk_customer": (country == rules.home_country).cast("int"),
        }
    )


def _aggregate_grouping_sets(activity: DataFrame) -> DataFrame:
    """Aggregate each customer's activity over three grouping sets: invoice, channel and country.

    The two columns outside a row's grouping set are null. Invoices have high cardinality and are
    only counted, so their only measure is `sale_lines`. Every step uses partial aggregation, so a
    very large customer does not cause task skew.
    """
    grouping_set = col("_facet")
    measures = _get_measure_definitions()
    masked_keys = {
        name: when(grouping_set == name, col(name)) for name in _GROUPING_COLUMNS
    }
    non_invoice_measures = (name for name in measures if name != "sale_lines")
    masked_measures = {
        name: when(grouping_set != "invoice", col(name))
        for name in non_invoice_measures
    }
    return (
        activity.withColumn("_facet", explode(lit(list(_GROUPING_COLUMNS))))
        .withColumns({**masked_keys, **masked_measures})
        .groupBy("customer_id_norm", grouping_set, *_GROUPING_COLUMNS)
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()))
    )


def _get_measure_definitions() -> dict[str, tuple[Callable[..., Column], Column]]:
    """Map each measure name to its aggregate function and per-line expression."""
    is_sale = is_line_type(SALE)
    row_id = col(ROW_ID)
    return {
        "lines": (F.sum, lit(1)),
        "sale_lines": (F.sum, is_sale.cast("int")),
        "first_row": (F.min, row_id),
        "first_sale_row": (F.min, when(is_sale, row_id)),
        "first_day": (F.min, invoice_day()),
        "last_day": (F.max, invoice_day()),
        "revenue": (F.sum, when(is_sale, to_micros(col("line_amount")))),
        "units": (F.sum, when(is_sale, col("quantity"))),
        "returned": (F.max, is_line_type(RETURN)),
    }


def filter_identified_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null customer id."""
    return lines.where(col("customer_id").isNotNull())


def aggregate_customer_revenue(settled_lines: DataFrame) -> DataFrame:
    """Compute only `total_revenue` for each identified customer, in a single aggregation."""
    revenue = to_cents(money_sum(when(is_line_type(SALE), col("line_amount"))))
    return (
        settled_lines.where(~col("is_anonymous_customer"))
        .groupBy(col("customer_id_norm").alias(CUSTOMER))
        .agg(revenue.alias("total_revenue"))
    )


def compute_exact_quartiles(customers: DataFrame) -> Quartiles:
    """Compute interpolated revenue quartiles, including customers with no revenue."""
    probabilities = {"q25": 0.25, "q75": 0.75}
    return Quartiles(
        *compute_exact_quantiles(customers, "total_revenue", probabilities).first()
    )


def compute_approximate_quartiles(customers: DataFrame) -> Quartiles:
    """Estimate revenue quartiles in a single pass, using a mergeable sketch of bounded size."""
    percentiles = percentile_approx("total_revenue", [0.25, 0.75], _SKETCH_ACCURACY)
    return Quartiles(*customers.select(percentiles[0], percentiles[1]).first())


def assign_tier(quartiles: Quartiles) -> Column:
    """Return Top for revenue >= `q75`, Medium for revenue >= `q25`, and Low otherwise."""
    revenue = col("total_revenue")
    return (
        when(revenue >= lit(quartiles.q75), "Top")
        .when(revenue >= lit(quartiles.q25), "Medium")
        .otherwise("Low")
    )


def with_tiers(customers: DataFrame, quartiles: Quartiles) -> DataFrame:
    """Add the `q25` and `q75` thresholds and the resulting `customer_tier`."""
    thresholds = {
        name: lit(value).cast("double") for name, value in quartiles._asdict().items()
    }
    return customers.withColumns(
        {**thresholds, "customer_tier": assign_tier(quartiles)}
    )


def build_dimension_from_profiles(
    profiles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the dimension from the materialized output of `build_customer_profiles`."""
    is_anonymous = col("is_anonymous_customer")
    identified = profiles.where(~is_anonymous)
    tiered = identified.withColumn(
        "customer_tier", assign_tier(compute_exact_quartiles(identified))
    )
    anonymous_member = _build_anonymous_member(profiles.where(is_anonymous), rules)
    return tiered.select(*DIM_CUSTOMER_COLUMNS).unionByName(anonymous_member)


def build_customer_dimension(
    settled_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per identified customer, plus one row for all anonymous customers."""
    return build_dimension_from_profiles(
        stage(build_customer_profiles(settled_lines, rules)), rules
    )


def _build_anonymous_member(profile: DataFrame, rules: Rules) -> DataFrame:
    """Build the anonymous customer row. A global aggregate returns it even for empty input."""
    sum_columns = (
        "invoice_count",
        "country_count",
        "total_revenue",
        "total_quantity",
        "order_count",
        "avg_order_value",
    )
    return profile.agg(
        F.min("first_invoice_date").alias("first_invoice_date"),
        F.max("last_invoice_date").alias("last_invoice_date"),
        total("has_returns").cast("int").alias("has_returns"),
        *(total(name).alias(name) for name in sum_columns),
    ).withColumns(
        {
            CUSTOMER: lit(rules.anonymous_customer),
            "channel": lit(rules.unknown_channel),
            "is_anonymous_customer": lit(True),
            "customer_tier": lit(ANONYMOUS_TIER),
            "primary_country": lit(NO_COUNTRY),
            "is_uk_customer": lit(0),
        }
    )
