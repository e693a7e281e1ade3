"""Entry point for `python -m econlake` and spark-submit."""

import sys

from econlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
