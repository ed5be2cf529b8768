"""Run a corpus job from the command line."""

from tillhouse.cli import main
from tillhouse.jobs import get_module_jobs
from tillhouse.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
