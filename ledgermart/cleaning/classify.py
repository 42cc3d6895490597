"""Computes business rule flags and derives a single line type from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, upper, when

from ledgermart.functions.counting import null_as_false
from ledgermart.functions.text import strip
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.schema import RETURN, SALE, TRADE_TYPES

RULE_FLAGS = (
    "is_anonymous_customer",
    "is_return_candidate",
    "is_bad_debt",
    "is_shipping",
    "is_discount",
    "is_manual_adjustment",
    "is_commission_fee",
    "is_gift_voucher",
    "is_test",
)

# In precedence order: flags may overlap, so the first type whose `is_TYPE` flag is set applies.
SERVICE_TYPES = (
    "bad_debt",
    "shipping",
    "discount",
    "commission_fee",
    "manual_adjustment",
    "gift_voucher",
    "test",
)


def classify(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `RULE_FLAGS`, `line_type` and `is_service_line` to lines with a normalized stock code.

    Service types take precedence over returns, and returns over sales. Any other line, such as
    free goods, is `unknown`. Each row is classified independently.
    """
    is_sale = (col("quantity") > 0) & (col("price") > 0) & col("stock_code").isNotNull()
    line_type = coalesce(
        *(when(col(f"is_{name}"), name) for name in SERVICE_TYPES),
        when(col("is_return_candidate"), RETURN)
        .when(is_sale, SALE)
        .otherwise("unknown"),
    )
    return with_line_type(with_rule_flags(lines, rules), line_type)


def with_line_type(lines: DataFrame, line_type: Column) -> DataFrame:
    """Set `line_type` and derive `is_service_line` from it."""
    return lines.withColumn("line_type", line_type).withColumn(
        "is_service_line", ~is_line_type(*TRADE_TYPES)
    )


def with_rule_flags(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the `RULE_FLAGS`. Predicates that evaluate to null become false, so no flag is null."""
    code = col("stock_code_norm")
    invoice = col("_invoice")
    flags = {
        "is_anonymous_customer": col("customer_id").isNull(),
        "is_return_candidate": (
            (col("quantity") < 0) | invoice.startswith(rules.credit_note_prefix)
        ),
        "is_bad_debt": (
            invoice.startswith(rules.bad_debt_prefix)
            | (col("price") < 0)
            | code.isin(*rules.bad_debt_codes)
        ),
        "is_shipping": code.isin(*rules.shipping_codes),
        "is_discount": code.isin(*rules.discount_codes),
        "is_manual_adjustment": code.isin(*rules.manual_adjustment_codes),
        "is_commission_fee": code.isin(*rules.commission_codes),
        "is_gift_voucher": code.isin(*rules.gift_codes)
        | code.startswith(rules.gift_prefix),
        "is_test": code.isin(*rules.test_codes),
    }
    return (
        lines.withColumn("_invoice", upper(strip("invoice")))
        .withColumns({name: null_as_false(flags[name]) for name in RULE_FLAGS})
        .drop("_invoice")
    )


def is_service_code(code: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether an upper-case stock code represents a non-product entry."""
    return null_as_false(
        code.isin(*rules.service_codes) | code.startswith(rules.gift_prefix)
    )


def is_line_type(*line_types: str) -> Column:
    """Return whether a classified line has one of the given types."""
    return col("line_type").isin(*line_types)
