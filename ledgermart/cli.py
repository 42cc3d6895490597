"""The command line. It exits with 0 on success and with 1 if the job fails."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from ledgermart.catalog import all_queries
from ledgermart.errors import InconsistentMartsError, LedgerError, SettingError
from ledgermart.incremental.ledger import Ledger
from ledgermart.incremental.star import MaintainedStar
from ledgermart.marts.consistency import build_consistency_report
from ledgermart.marts.facts import LINE_FACTS
from ledgermart.marts.products import collect_categories_by_priority
from ledgermart.marts.star import MART_NAMES
from ledgermart.plans.raw_audit import FINDINGS_TABLE, audit_export
from ledgermart.plans.rule_impact import compute_rule_impact
from ledgermart.plans.star_run import StarRun
from ledgermart.rulebook import RuleBook
from ledgermart.session import build_session
from ledgermart.sinks.bundle import open_tables
from ledgermart.sinks.layout import Layout
from ledgermart.sinks.parquet import write_parquet
from ledgermart.sources.tables import read_export, read_table, table_path
from ledgermart.sources.workbooks import SHEET_NAME

log = logging.getLogger("ledgermart")

Job = Callable[[SparkSession, argparse.Namespace], None]

_LAYERS = ("raw", "interim", "processed", "qa", "audit")
_RULE_FILES = {
    "rules": "JSON file that overrides business rules",
    "categories": "JSON or CSV file of category keywords",
    "regions": "JSON or CSV file of the countries' regions",
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    if options.command == "list":
        _list_queries()
        return 0
    try:
        options.job(spark or build_session(options.master), options)
    except LedgerError as refusal:
        log.error("%s", refusal)
        return 1
    except Exception:
        log.exception("The job failed")
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgermart",
        description="Audit retail invoice exports and publish a star schema.",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument("--data", required=True, help="folder of the input tables")
    rules = argparse.ArgumentParser(add_help=False)
    for name, meaning in _RULE_FILES.items():
        rules.add_argument(f"--{name}", metavar="FILE", help=meaning)
    outputs = argparse.ArgumentParser(add_help=False)
    outputs.add_argument("--output", required=True, help="root folder of the outputs")
    for layer in _LAYERS:
        outputs.add_argument(
            f"--{layer}-dir",
            dest=layer,
            default=getattr(Layout, layer),
            help=f"folder of the {layer} layer below the root (default: %(default)s)",
        )

    def command(job: Job, *groups: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = job.__name__.lstrip("_")
        purpose = inspect.getdoc(job)
        added = commands.add_parser(name, parents=[session, *groups], help=purpose)
        added.set_defaults(job=job)
        return added

    run = command(_run, outputs, rules)
    run.add_argument(
        "--data", help="folder of the input tables; optional with --workbooks"
    )
    run.add_argument(
        "--workbooks",
        nargs="+",
        metavar="SOURCE",
        help="read the workbooks at the first SOURCE that exists, not the typed export",
    )
    run.add_argument("--sheet", default=SHEET_NAME, help="sheet that holds the lines")
    run.add_argument(
        "--strict", action="store_true", help="fail on a rejected workbook or row"
    )
    run.add_argument("--no-csv", action="store_true", help="write Parquet only")
    run.add_argument(
        "--by-month", action="store_true", help="partition the line facts by month"
    )

    command(_audit, inputs, outputs, rules)
    impact = command(_impact, inputs, rules)
    for name, meaning in _RULE_FILES.items():
        impact.add_argument(f"--new-{name}", metavar="FILE", help=f"proposed {meaning}")
    command(_check, outputs)
    command(_sql, outputs).add_argument(
        "statement", help="Spark SQL that names marts as tables"
    )
    merge = command(_merge, inputs, rules)
    merge.add_argument(
        "--output", required=True, help="folder of the ledger and its marts"
    )

    query = command(_query, inputs)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--output", help="folder that keeps what the query writes or returns"
    )
    query.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    commands.add_parser("list", help="List the queries.")
    return parser


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the audited layer, the marts, the QA tables and a summary."""
    partitions = dict.fromkeys(LINE_FACTS, "year_month") if options.by_month else {}
    if not (options.data or options.workbooks):
        raise SettingError("Name the input with --data or --workbooks")
    book = _load_rule_book(spark, options)
    run = StarRun(
        category_rules=book.category_rules,
        country_regions=book.country_regions,
        layout=replace(_build_layout(options), partitions=partitions),
        rules=book.rules,
        csv=not options.no_csv,
    )
    if options.workbooks:
        run.from_workbooks(options.workbooks, options.sheet, options.strict)
    else:
        run.from_lines(
            read_export(spark, options.data), table_path(options.data, "invoice_lines")
        )


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Audit the untouched export."""
    raw = read_export(spark, options.data)
    rules = _load_rule_book(spark, options).rules
    audit_export(raw, _build_layout(options), rules, csv=True)[
        FINDINGS_TABLE
    ].rows.show(truncate=False)


def _impact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the lines and revenue that proposed rule files would move. Nothing is published."""
    current = _load_rule_book(spark, options)
    proposed = current.overridden(
        options.new_rules, options.new_categories, options.new_regions
    )
    moves = compute_rule_impact(read_export(spark, options.data), current, proposed)
    moves.orderBy("attribute", "old_value", "new_value").show(
        moves.count(), truncate=False
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check the keys and totals of the published marts against each other."""
    report = build_consistency_report(
        open_tables(spark, _build_layout(options), "processed", MART_NAMES)
    )
    if failed := report.where("violations > 0").collect():
        raise InconsistentMartsError(f"Failed checks: {sorted(map(tuple, failed))}")
    log.info("The marts agree with each other")


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement over the published marts."""
    for name, mart in open_tables(
        spark, _build_layout(options), "processed", MART_NAMES
    ).items():
        mart.createOrReplaceTempView(name)
    spark.sql(options.statement).show(truncate=False)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply new deliveries to the audited layer and to all nine marts."""
    book = _load_rule_book(spark, options)
    ledger = Ledger(spark, options.output, book.rules)
    star = MaintainedStar(
        ledger,
        collect_categories_by_priority(book.category_rules),
        book.country_regions,
    )
    deliveries = read_table(spark, options.data, "delivered_lines")
    merged = star.refresh(read_export(spark, options.data), deliveries)
    log.info("Merged deliveries: %s", merged or "none")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query and show its first rows."""
    query = all_queries()[options.name]
    if "output" in inspect.signature(query).parameters:
        result = query(spark, options.data, output=options.output)
    else:
        result = query(spark, options.data)
        if options.output:
            result = write_parquet(result, table_path(options.output, options.name))
    result.show(options.show, truncate=40)


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")


def _build_layout(options: argparse.Namespace) -> Layout:
    return Layout(
        options.output, **{layer: getattr(options, layer) for layer in _LAYERS}
    )


def _load_rule_book(spark: SparkSession, options: argparse.Namespace) -> RuleBook:
    found = RuleBook.of(spark, options.data)
    return found.overridden(options.rules, options.categories, options.regions)
