"""Reports on the undocumented quarantine flag. All of them require the unfiltered export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    trunc,
    try_divide,
    when,
)

from ledgermart.cleaning.classify import classify, is_line_type
from ledgermart.cleaning.duplicates import split_duplicate_candidates
from ledgermart.cleaning.normalize import line_amount, with_clean_code
from ledgermart.cleaning.quarantine import quarantined
from ledgermart.functions.counting import null_as_false, total
from ledgermart.functions.dates import invoice_day, year_month
from ledgermart.functions.money import from_micros, to_micros, round_half_even
from ledgermart.operators.reshape import explode_labelled_rows
from ledgermart.operators.skew import SkewAwareGroups, find_hot_keys, with_group_totals
from ledgermart.quality.slices import build_slice_conditions
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.schema import BUSINESS_KEY, FLAG

TOTAL_LABEL = "All"


def aggregate_flag_totals(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate row counts and amounts by flag, line type and slice membership.

    The result has a few hundred rows and feeds `findings`, `crosstabs` and `rates_by_anomaly`.
    Only duplicate candidates are grouped by business key. Each distinct line is classified
    once, and hot keys are spread across tasks to avoid skew.
    """
    flag_states = {"flagged": True, "unflagged": False, "unmarked": None}
    flag_conditions = {
        name: col(FLAG).eqNullSafe(value) for name, value in flag_states.items()
    }
    key_counts = _count_by_business_key(raw, {"copies": lit(True), **flag_conditions})
    conditions = {
        **build_slice_conditions(rules),
        "negative_price": col("price") < 0,
        "business_duplicate_rows": col("copies") > 1,
    }
    flag_entries = {
        name: [lit(value).cast("boolean"), col(name)]
        for name, value in flag_states.items()
    }
    classified_df = classify(with_clean_code(key_counts), rules)
    lines = classified_df.select(
        "*", explode_labelled_rows("state", [FLAG, "rows"], flag_entries)
    ).where("rows > 0")
    if set(key := rules.business_key) != set(BUSINESS_KEY):
        aggregations = {"copies": F.sum("rows")}
        lines = with_group_totals(
            lines.drop("copies"), key, aggregations, find_hot_keys(raw, key)
        )
    return (
        lines.withColumns(
            {name: null_as_false(condition) for name, condition in conditions.items()}
        )
        .groupBy(
            FLAG, "line_type", *conditions, (col("rows") > 1).alias("duplicate_rows")
        )
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(to_micros(line_amount()) * col("rows")).alias("sum"),
        )
    )


def findings(counted: DataFrame) -> DataFrame:
    """Return the row count, flagged count and amount overall, per slice and per line type.

    `counted` is the output of `aggregate_flag_totals`.
    """
    slice_names = (
        "duplicate_rows",
        "business_duplicate_rows",
        *build_slice_conditions(),
    )
    columns = ("row_count", "flagged_count", "line_amount_sum")

    def build_metrics(condition: Column) -> list[Column]:
        amount = from_micros(F.sum(when(condition, col("sum"))))
        return [total("rows", condition), total("rows", condition & col(FLAG)), amount]

    entries = {
        "all_rows": [lit("total"), *build_metrics(lit(True))],
        **{name: [lit("slice"), *build_metrics(col(name))] for name in slice_names},
    }
    slice_totals = counted.select(
        explode_labelled_rows("finding", ["section", *columns], entries)
    )
    type_totals = counted.groupBy(
        lit("line_type").alias("section"), col("line_type").alias("finding")
    ).agg(
        *(value.alias(name) for name, value in zip(columns, build_metrics(lit(True))))
    )
    return slice_totals.select(*type_totals.columns).unionByName(type_totals)


def crosstabs(counted: DataFrame) -> DataFrame:
    """Cross-tabulate the flag against each anomaly and the line type, with marginal totals.

    `counted` is the output of `aggregate_flag_totals`. Rows with a null flag are excluded.
    Zero-count cells are included when both their row and column values occur in the data.
    """
    subject_columns = {
        "exact_duplicate": "duplicate_rows",
        "negative_price": "negative_price",
        "zero_price": "zero_price_rows",
        "desc_missing": "missing_description_rows",
        "customer_missing": "anonymous_transactions",
        "line_type": "line_type",
    }
    entries = {
        subject: [col(column).cast("string")]
        for subject, column in subject_columns.items()
    }
    flag_conditions = {"true": col(FLAG), "false": ~col(FLAG), TOTAL_LABEL: lit(True)}
    cells = (
        counted.where(col(FLAG).isNotNull())
        .select(FLAG, "rows", explode_labelled_rows("subject", ["value"], entries))
        .withColumn("subject_value", explode(array("value", lit(TOTAL_LABEL))))
        .groupBy("subject", "subject_value")
        .agg(
            *(
                total("rows", condition).alias(name)
                for name, condition in flag_conditions.items()
            )
        )
        .unpivot(
            ["subject", "subject_value"],
            list(flag_conditions),
            "rnd_value",
            "row_count",
        )
    )
    flag_has_rows = (
        F.max("row_count").over(Window.partitionBy("subject", "rnd_value")) > 0
    )
    filtered_cells = cells.withColumn("occurs", flag_has_rows).where("occurs")
    return filtered_cells.select("subject", "rnd_value", "subject_value", "row_count")


def rates_by_anomaly(counted: DataFrame) -> DataFrame:
    """Return the flag rate per anomaly, with the overall rate as a baseline.

    `counted` is the output of `aggregate_flag_totals`.
    """
    anomalies = {
        "zero_price": col("zero_price_rows"),
        "negative_price": col("negative_price"),
        "missing_description": col("missing_description_rows"),
        "unknown_type": is_line_type("unknown"),
        "exact_duplicate": col("duplicate_rows"),
        "anonymous": col("anonymous_transactions"),
        "baseline": lit(True),
    }

    def build_metrics(condition: Column) -> list[Column]:
        flagged_count = total("rows", condition & col(FLAG))
        non_null_count = total("rows", condition & col(FLAG).isNotNull())
        return [
            total("rows", condition),
            flagged_count,
            try_divide(flagged_count, non_null_count),
        ]

    entries = {name: build_metrics(condition) for name, condition in anomalies.items()}
    return counted.select(
        explode_labelled_rows("anomaly", ["total", "rnd_true", "rnd_share"], entries)
    )


def distribution(raw: DataFrame) -> DataFrame:
    """Return the count and share of each flag value, ignoring null flags."""

    def build_metrics(value: bool) -> list[Column]:
        row_count = count_if(col(FLAG) == value)
        return [lit(value), row_count, try_divide(row_count, count(FLAG))]

    entries = {"unflagged": build_metrics(False), "flagged": build_metrics(True)}
    report = raw.select(
        explode_labelled_rows("state", [FLAG, "row_count", "share"], entries)
    )
    return report.where(col("row_count") > 0).drop("state")


def rates_by_month(raw: DataFrame) -> DataFrame:
    """Return the percentage of flagged rows per month.

    Similar rates across months suggest that the flags do not come from a single bad load.
    """
    monthly_rates = raw.groupBy(trunc(invoice_day(), "month").alias("month")).agg(
        round_half_even(avg(col(FLAG).cast("int")) * 100, 1).alias("pct_rnd_true")
    )
    return monthly_rates.select(year_month(col("month")).alias("ym"), "pct_rnd_true")


def composition(raw: DataFrame) -> DataFrame:
    """Return one row of anomaly counts for the quarantined rows. The counts may overlap."""
    return quarantined(raw).select(
        count("*").alias("flagged_rows"),
        count_if(col("price") == 0).alias("zero_price"),
        count_if(col("description").isNull()).alias("missing_description"),
        count_if(col("price") < 0).alias("negative_price"),
        count_if(col("customer_id").isNull()).alias("missing_customer"),
    )


def vanishing_codes(raw: DataFrame) -> DataFrame:
    """Return raw stock codes found only in flagged rows, which quarantine removes entirely."""
    codes = (
        raw.where(col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(count("*").alias("rows"), count_if(FLAG).alias("flagged_rows"))
        .where(col("flagged_rows") == col("rows"))
        .drop("rows")
    )
    return codes.withColumn("code_count", codes.select(count("*")).scalar())


def _count_by_business_key(raw: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Count the rows matching each condition per distinct `BUSINESS_KEY`."""
    candidates, unique_rows = split_duplicate_candidates(raw, BUSINESS_KEY)
    groups = SkewAwareGroups.of(
        candidates, BUSINESS_KEY, find_hot_keys(raw, BUSINESS_KEY)
    )
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    indicator_exprs = [
        condition.cast("bigint").alias(name) for name, condition in conditions.items()
    ]
    group_counts = groups.transform(
        lambda df: df.groupBy(*groups.columns).agg(*count_exprs)
    )
    return group_counts.rows().unionByName(
        unique_rows.select(*BUSINESS_KEY, *indicator_exprs)
    )
