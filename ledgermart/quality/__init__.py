"""Data-quality reports: suspicious rows, profiles, the quarantine flag and reconciliation."""
