"""CLI entry point for ``python -m jobmart`` and ``spark-submit jobmart/__main__.py``."""

import sys

from jobmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
