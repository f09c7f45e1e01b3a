"""Entry point for `python -m indexwarden` and `spark-submit`."""

import sys

from indexwarden.cli import main

if __name__ == "__main__":
    sys.exit(main())
