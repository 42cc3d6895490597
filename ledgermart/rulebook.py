"""Business configuration: rules, category keywords and country regions."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split

from ledgermart import files
from ledgermart.default_tables import default_category_rules, default_country_regions
from ledgermart.errors import SettingError
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.sources.tables import TABLE_TYPES, conform_to_schema

log = logging.getLogger(__name__)

_DEFAULTS = {
    "category_rules": default_category_rules,
    "country_regions": default_country_regions,
}
_FORMATS = ("parquet", "json", "csv")


@dataclass(frozen=True)
class RuleBook:
    """The category and region lookup tables, together with the business rules."""

    category_rules: DataFrame
    country_regions: DataFrame
    rules: Rules = DEFAULT_RULES

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str | None = None) -> RuleBook:
        """Load rule tables from `data_dir` in any supported format, falling back to defaults."""
        return cls(*(_find_table(spark, data_dir, name) for name in _DEFAULTS))

    def overridden(
        self,
        rules: str | None = None,
        categories: str | None = None,
        regions: str | None = None,
    ) -> RuleBook:
        """Return a copy with overrides loaded from the given files.

        Tables are replaced entirely; omitted rules keep their current values.
        """
        spark = self.country_regions.sparkSession
        table_paths = {
            name: path for name, path in zip(_DEFAULTS, (categories, regions)) if path
        }
        tables = {
            name: read_rule_table(spark, path, name)
            for name, path in table_paths.items()
        }
        settings = (
            files.read_json(spark, files.find_first_existing_path(spark, [rules]))
            if rules
            else {}
        )
        return replace(self, **tables, rules=self.rules.overridden(settings))


def read_rule_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a rule table from Parquet, a JSON array of objects, or CSV with a header.

    In CSV, a category's keywords are separated by "|". The key (first column) must be unique.
    """
    path = files.find_first_existing_path(spark, [path])
    reader = spark.read.option("mode", "FAILFAST")
    if path.lower().endswith(".json"):
        source_df = reader.json(path, multiLine=True)
    elif path.lower().endswith(".csv"):
        source_df = reader.csv(path, header=True, escape='"')
        if "keywords" in source_df.columns:
            source_df = source_df.withColumn("keywords", split("keywords", r"\s*\|\s*"))
    else:
        source_df = reader.parquet(path)
    table = conform_to_schema(source_df, TABLE_TYPES[name])
    if duplicate := table.groupBy(table.columns[0]).count().where("count > 1").first():
        raise SettingError(f"{path} has several rows for {duplicate[0]}")
    return table


def _find_table(spark: SparkSession, data_dir: str | None, name: str) -> DataFrame:
    candidate_paths = (
        [files.join(data_dir, f"{name}.{ext}") for ext in _FORMATS] if data_dir else []
    )
    for path in candidate_paths:
        if files.exists(spark, path):
            return read_rule_table(spark, path, name)
    if data_dir:
        log.warning("%s has no %s; the built-in table is the default", data_dir, name)
    columns = map(list, zip(*_DEFAULTS[name]()))
    return spark.createDataFrame(pa.table(dict(zip(TABLE_TYPES[name], columns))))
