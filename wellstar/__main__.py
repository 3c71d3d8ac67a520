"""Entry point for `python -m wellstar` and `spark-submit`."""

import sys

from wellstar.cli import main

if __name__ == "__main__":
    sys.exit(main())
