"""CLI entry point for ``python -m changelake`` and ``spark-submit``."""

import sys

from changelake.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
