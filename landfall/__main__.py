"""CLI entry point for ``python -m landfall`` and ``spark-submit``."""

import sys

from landfall.cli import main

if __name__ == "__main__":
    sys.exit(main())
