"""Command-line entry point for corpus reports."""

from tickshelf.cli import main
from tickshelf.jobs import get_module_jobs
from tickshelf.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
