"""Run one corpus job: ``python -m voltlake.llm JOB --data-dir FOLDER``."""

from voltlake.catalog import get_module_jobs
from voltlake.cli import main
from voltlake.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
