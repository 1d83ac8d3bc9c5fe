"""CLI entry point for the corpus jobs: `python -m demoyard.llm JOB DATA_DIR [options]`."""

from demoyard.__main__ import main
from demoyard.jobs import get_module_jobs
from demoyard.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
