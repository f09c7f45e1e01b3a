"""`python -m indexwarden.llm QUERY --data-dir FOLDER` runs one of the corpus queries."""

import sys

from indexwarden.cli import main
from indexwarden.registry import get_area_queries

if __name__ == "__main__":
    sys.exit(main(offered=get_area_queries("llm")))
