"""CLI entry point. Run ``python -m reelwright``, or pass this file to ``spark-submit``."""

import sys

from reelwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
