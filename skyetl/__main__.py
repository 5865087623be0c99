"""CLI entry point for ``python -m skyetl`` and ``spark-submit``."""

import sys

from skyetl.cli import main

if __name__ == "__main__":
    sys.exit(main())
