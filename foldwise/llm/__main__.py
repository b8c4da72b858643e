"""CLI entry point for the corpus jobs: ``python -m foldwise.llm JOB --data FOLDER [--result FOLDER]``."""

from foldwise.__main__ import main
from foldwise.catalog import get_module_jobs
from foldwise.llm import jobs

if __name__ == "__main__":
    main(available=get_module_jobs(jobs))
