"""Entry point for `python -m econlake.llm` and spark-submit."""

import sys

from econlake.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
