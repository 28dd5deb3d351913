"""CLI entry point for the corpus jobs: `python -m ratewright.llm JOB SOURCE_DIR`."""

import sys

from ratewright.cli import main
from ratewright.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
