"""Exceptions raised when a job rejects its input."""


class LedgerError(Exception):
    """Base class for all library-specific errors."""


class SourceNotFoundError(LedgerError, FileNotFoundError):
    """None of the candidate source paths exists."""


class MissingColumnError(LedgerError, ValueError):
    """An input table lacks a required column."""


class RejectedInputError(LedgerError, ValueError):
    """A workbook or row was rejected while loading in strict mode."""


class UnknownKeyError(LedgerError, ValueError):
    """Lines reference keys that are missing from a dimension table."""


class InconsistentMartsError(LedgerError, ValueError):
    """The published marts failed a consistency check."""


class SheetOverflowError(LedgerError, ValueError):
    """A table that must fit in a single worksheet exceeds the row limit."""


class SettingError(LedgerError, ValueError):
    """A rule or session setting is missing or invalid."""
