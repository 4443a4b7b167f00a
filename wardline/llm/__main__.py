"""CLI entry point: `python -m wardline.llm <job> <input folder> [options]`."""

import sys

from wardline.cli import main
from wardline.jobs import discover_jobs
from wardline.llm import queries

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs([queries])))
