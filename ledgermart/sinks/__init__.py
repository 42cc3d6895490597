"""Output writers: Parquet, CSV for BI tools, bundles of both, and keyed tables."""
