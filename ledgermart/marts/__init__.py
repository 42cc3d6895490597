"""The star schema: three line-level fact tables, a daily summary and five dimensions."""
