"""Entry point for ``python -m lakemill`` and ``spark-submit``."""

from lakemill.cli import main

main()
