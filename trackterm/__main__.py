"""CLI entry point for ``python -m trackterm`` and ``spark-submit``."""

from trackterm.cli import main

main()
