"""Entry point for ``python -m understudy`` and ``spark-submit``."""

import sys

from understudy.cli import main

if __name__ == "__main__":
    sys.exit(main())
