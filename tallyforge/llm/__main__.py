"""CLI entry point for ``python -m tallyforge.llm`` and spark-submit."""

from tallyforge.llm.cli import main

main()
