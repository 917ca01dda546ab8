"""CLI entry point for `python -m wattshed` and spark-submit."""

import sys

from wattshed.cli import main

if __name__ == "__main__":
    sys.exit(main())
