"""The corpus jobs on the command line: `python -m wellstar.llm JOB FOLDER`."""

import sys

from wellstar.cli import main
from wellstar.jobs import discover_jobs
from wellstar.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
