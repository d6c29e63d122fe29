"""CLI entry point for ``python -m herdflow`` and ``spark-submit``."""

import sys

from herdflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
