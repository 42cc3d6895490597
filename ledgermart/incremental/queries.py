"""Query entry points for running the incremental jobs on a data directory.

Each query writes its table from the main export, applies the delivery batches and returns the
persisted result. Rerunning with the same `output` applies only newly delivered rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart.cleaning.names import CODE, NAME
from ledgermart.functions.dates import invoice_day
from ledgermart.incremental.reconciliation import reconcile_deliveries
from ledgermart.marts.products import read_categories
from ledgermart.operators.staging import create_scratch_folder
from ledgermart.sources.tables import read_export, read_table
