"""CLI entry point for corpus jobs: ``python -m tradebook.llm <job> <data_dir> [options]``."""

from tradebook.command_line import main
from tradebook.llm import jobs
from tradebook.plans.catalog import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
