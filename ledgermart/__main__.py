"""CLI entry point. Run `python -m ledgermart` or pass this file to spark-submit."""

from ledgermart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
