"""Entry point for ``python -m hourmill`` and ``spark-submit``."""

import sys

from hourmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
