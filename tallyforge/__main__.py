"""CLI entry point for ``python -m tallyforge`` and spark-submit."""

from tallyforge.cli import main

main()
