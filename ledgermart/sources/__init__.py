"""Input readers: typed Parquet tables, tables of raw cell strings, and workbooks."""
