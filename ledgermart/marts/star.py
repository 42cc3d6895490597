"""Builds the nine star schema marts from shared, staged intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from ledgermart.cleaning.audited import stage_cleaning_outcomes
from ledgermart.cleaning.names import (
    NAME,
    PROFILE_INPUT_COLUMNS,
    stage_product_profiles,
)
from ledgermart.cleaning.normalize import line_amount, with_clean_description
from ledgermart.functions.dates import invoice_day
from ledgermart.marts.calendar import build_date_dimension
from ledgermart.marts.countries import build_country_dimension, require_known_countries
from ledgermart.marts.customers import build_customer_dimension
from ledgermart.marts.facts import (
    LINE_FACTS,
    SUBTOTAL_COLUMNS,
    build_line_fact,
    with_subtotals,
)
from ledgermart.marts.products import Category, build_product_dimension
from ledgermart.marts.summaries import (
    compute_category_metrics,
    build_daily_summary,
    join_trade_totals,
)
from ledgermart.operators.skew import find_hot_keys
from ledgermart.operators.staging import stage
from ledgermart.parallel import map_concurrently, run_concurrently
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.schema import ROW_ID

MART_NAMES = (
    *LINE_FACTS,
    "fact_daily_summary",
    "dim_product",
    "dim_customer",
    "dim_date",
    "dim_country",
    "dim_category_metrics",
)

# Columns that the marts read from settled lines.
MART_INPUTS = (
    ROW_ID,
    *PROFILE_INPUT_COLUMNS,
    "invoice",
    "quantity",
    "price",
    "line_amount",
    "customer_id_norm",
    "country_norm",
    "channel_norm",
    "is_anonymous_customer",
    "is_service_line",
)


@dataclass(frozen=True)
class StarSchema:
    """Staged lines, plus the staged product and country dimensions that other marts join to.

    Construction raises an error listing any countries in `lines` that are missing from `countries`.
    """

    lines: DataFrame
    products: DataFrame
    countries: DataFrame
    rules: Rules = DEFAULT_RULES
    # Optionally precomputed from `lines`: distinct (date, country) pairs and hot invoice keys.
    coverage: DataFrame | None = None
    hot_invoices: Sequence[int] | None = None
    # Optional precomputed result of `find_name_corrections`.
    misnamed: DataFrame | None = None

    def __post_init__(self) -> None:
        require_known_countries(self._covered, self.countries)

    @property
    def _covered(self) -> DataFrame:
        return self.lines if self.coverage is None else self.coverage

    @classmethod
    def from_raw(
        cls,
        raw_lines: DataFrame,
        country_regions: DataFrame,
        categories: Sequence[Category] = (),
        rules: Rules = DEFAULT_RULES,
    ) -> StarSchema:
        """Build the schema by cleaning a raw export, staging only the columns the marts read."""
        columns = [name for name in MART_INPUTS if name != "line_amount"]
        staged_lines = stage_cleaning_outcomes(
            raw_lines, columns, rules, also=with_subtotals
        )
        lines = with_clean_description(staged_lines, rules).withColumn(
            "line_amount", line_amount()
        )
        profiles, name_corrections = stage_product_profiles(lines, rules)
        return cls.from_lines(
            lines, profiles, country_regions, categories, rules, name_corrections
        )

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        profiles: DataFrame,
        country_regions: DataFrame,
        categories: Sequence[Category] = (),
        rules: Rules = DEFAULT_RULES,
        name_corrections: DataFrame | None = None,
    ) -> StarSchema:
        """Build the schema from staged lines (settled or audited) and their product profiles."""

        def stage_coverage_and_countries() -> tuple[DataFrame, DataFrame]:
            date_country_pairs = lines.select(
                invoice_day().alias("invoice_date"), "country_norm"
            )
            coverage = stage(date_country_pairs.distinct())
            return coverage, stage(
                build_country_dimension(coverage, country_regions, rules)
            )

        products, (coverage, countries), hot_invoices = run_concurrently(
            lines.sparkSession,
            lambda: stage(build_product_dimension(profiles, categories, rules)),
            stage_coverage_and_countries,
            lambda: find_hot_keys(lines, ["invoice"]),
        )
        return cls(
            lines, products, countries, rules, coverage, hot_invoices, name_corrections
        )

    def mart(self, name: str) -> DataFrame:
        """Build the named mart without writing it. `name` must be one of `MART_NAMES`."""
        if name in LINE_FACTS:
            product_names = None if NAME in self.lines.columns else self.products
            precomputed = {"hot": self.hot_invoices, "misnamed": self.misnamed}
            return build_line_fact(
                self.lines, name, self.countries, product_names, **precomputed
            )
        builders = {
            "fact_daily_summary": lambda: build_daily_summary(
                self.lines, self.products, self.countries
            ),
            "dim_product": lambda: self.products,
            "dim_customer": lambda: build_customer_dimension(self.lines, self.rules),
            "dim_date": lambda: build_date_dimension(self._covered),
            "dim_country": lambda: self.countries,
            "dim_category_metrics": lambda: compute_category_metrics(
                join_trade_totals(self.products, self.lines)
            ),
        }
        return builders[name]()

    def builders(
        self, names: Sequence[str] = MART_NAMES
    ) -> dict[str, Callable[[], DataFrame]]:
        """Return a builder function per mart, so that the marts can be built concurrently."""
        return {name: partial(self.mart, name) for name in names}

    def marts(self, names: Sequence[str] = MART_NAMES) -> dict[str, DataFrame]:
        """Build the named marts concurrently without writing them."""
        return map_concurrently(
            self.lines.sparkSession, self.builders(names), lambda _, build: build()
        )

    def line_facts(self) -> dict[str, DataFrame]:
        """Build the three line-level fact tables."""
        return self.marts(LINE_FACTS)
