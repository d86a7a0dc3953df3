"""CLI entry point. Run with ``python -m wattshed`` or pass this file to ``spark-submit``."""

import sys

from wattshed.cli import main

if __name__ == "__main__":
    sys.exit(main())
