"""Entry point for ``python -m trackside`` and ``spark-submit``."""

import sys

from trackside.cli import main

if __name__ == "__main__":
    sys.exit(main())
