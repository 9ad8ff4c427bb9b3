"""CLI entry point for `python -m martlet` and `spark-submit`."""

import sys

from martlet.cli import main

if __name__ == "__main__":
    sys.exit(main())
