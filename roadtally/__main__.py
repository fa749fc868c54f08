"""CLI entry point. Run with ``python -m roadtally`` or pass this file to spark-submit."""

import sys

from roadtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
