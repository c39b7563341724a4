"""CLI entry point for ``python -m pitchledger`` and ``spark-submit``."""

import sys

from pitchledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
