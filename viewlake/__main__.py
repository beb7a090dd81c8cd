"""Entry point for ``python -m viewlake`` and for ``spark-submit``."""

import sys

from viewlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
