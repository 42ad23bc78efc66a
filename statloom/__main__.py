"""Entry point for ``python -m statloom`` and ``spark-submit``."""

import sys

from statloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
