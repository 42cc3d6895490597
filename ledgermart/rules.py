"""Business rules: service codes, invoice prefixes, aliases and labels."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from typing import Any

from ledgermart.errors import SettingError
from ledgermart.schema import BUSINESS_KEY, RAW_COLUMNS

# Notes that operators type in place of a product name.
OPERATOR_NOTES = (
    "?",
    "ADJUSTMENT",
    "AMAZON",
    "AMENDMENT",
    "BROKEN",
    "CHECK",
    "CHECKED",
    "DAMAGED",
    "DAMAGES",
    "DOTCOM",
    "FAULTY",
    "FOUND",
    "LOST",
    "LOST?",
    "MIA",
    "MISSING",
    "SHORT",
    "SMASHED",
    "SOLD AS SET ON DOTCOM",
    "TEMP ADJUSTMENT",
    "THROWN AWAY",
    "UPDATE",
    "WEBSITE FIXED",
    "WET",
)

# Maps country spellings found in the exports to their canonical names.
COUNTRY_ALIASES = {
    "EIRE": "Ireland",
    "USA": "United States",
    "RSA": "South Africa",
    "UNSPECIFIED": "Unknown",
    "EUROPEAN COMMUNITY": "European Community / Other",
}


@dataclass(frozen=True)
class Rules:
    """Business rules that can be configured without code changes.

    Codes, prefixes, notes and alias keys are compared with normalized, uppercased text, so they
    must be uppercase. Category keywords and regions are configured separately as lookup tables.
    """

    shipping_codes: tuple[str, ...] = ("POST", "DOT")
    discount_codes: tuple[str, ...] = ("D",)
    manual_adjustment_codes: tuple[str, ...] = ("M", "ADJUST", "S")
    commission_codes: tuple[str, ...] = ("AMAZONFEE", "CRUK", "BANK CHARGES")
    test_codes: tuple[str, ...] = ("TEST001", "TEST002")
    bad_debt_codes: tuple[str, ...] = ("B",)
    gift_codes: tuple[str, ...] = ("GIFT",)
    gift_prefix: str = "GIFT_"
    credit_note_prefix: str = "C"
    bad_debt_prefix: str = "A"
    operator_notes: tuple[str, ...] = OPERATOR_NOTES
    country_aliases: Mapping[str, str] = field(default_factory=COUNTRY_ALIASES.copy)
    home_country: str = "United Kingdom"
    anonymous_customer: str = "ANONYMOUS"
    unknown_channel: str = "unknown"
    # Raw columns used to identify business duplicates, which are reported but never dropped.
    business_key: tuple[str, ...] = BUSINESS_KEY

    def __post_init__(self) -> None:
        key = self.business_key
        if unknown_columns := [str(name) for name in key if name not in RAW_COLUMNS]:
            raise SettingError(
                f"The business key names no raw column: {', '.join(unknown_columns)}"
            )
        if not key or len(set(key)) < len(key):
            raise SettingError(
                "The business key must name at least one column, and each once"
            )

    @property
    def service_codes(self) -> tuple[str, ...]:
        """All non-product stock codes that are matched exactly rather than by prefix."""
        return (
            *self.shipping_codes,
            *self.discount_codes,
            *self.manual_adjustment_codes,
            *self.commission_codes,
            *self.test_codes,
            *self.bad_debt_codes,
            *self.gift_codes,
        )

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Rules:
        """Return the default rules with overrides from a parsed JSON document."""
        return cls().overridden(settings)

    def overridden(self, settings: Mapping[str, Any]) -> Rules:
        """Return a copy with overrides from parsed JSON. Omitted rules keep their values."""
        unknown_rules = sorted(set(settings) - {rule.name for rule in fields(self)})
        if unknown_rules:
            raise SettingError(f"Unknown rules: {', '.join(unknown_rules)}")
        overrides = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
        for name, value in overrides.items():
            current_value = getattr(self, name)
            if not isinstance(value, type(current_value)):
                raise SettingError(
                    f"Rule {name} must have the shape of {current_value!r}"
                )
        return replace(self, **overrides)


DEFAULT_RULES = Rules()
