"""Output directory layout for a pipeline run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from ledgermart import files
from ledgermart.operators.staging import create_scratch_folder

AUDITED_TABLE = "retail_audited_lines"
QUARANTINE_TABLE = "rnd_filtered_rows"


@dataclass(frozen=True)
class Layout:
    """Output root and the relative directory of each layer."""

    root: str
    raw: str = "data/raw"
    interim: str = "data/interim"
    processed: str = "data/processed"
    qa: str = "data/qa"
    audit: str = "data/audit"
    sheets: str = "data/sheets"
    summary: str = "reports/run_summary.json"
    # Maps each partitioned Parquet table to its partition column.
    partitions: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Layout:
        """Return the default layout under `root`, or in a scratch directory for a trial run."""
        return cls(str(root) if root else create_scratch_folder(spark))

    def folder(self, layer: str) -> str:
        """Return the full path of a layer."""
        return files.join(self.root, getattr(self, layer))

    def relative_path(
        self, layer: str, table_name: str, file_format: str = "parquet"
    ) -> str:
        """Return the path of a table relative to the root."""
        return files.join(getattr(self, layer), f"{table_name}.{file_format}")

    def path(self, layer: str, table_name: str, file_format: str = "parquet") -> str:
        """Return the full path of a table."""
        return files.join(self.root, self.relative_path(layer, table_name, file_format))

    @property
    def summary_path(self) -> str:
        """The full path of the run summary."""
        return files.join(self.root, self.summary)
