"""Entry point for ``python -m lakequay`` and ``spark-submit``."""

import sys

from lakequay.cli import main

if __name__ == "__main__":
    sys.exit(main())
