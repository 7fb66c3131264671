"""Run a corpus job: ``python -m tallywick.llm [JOB] --input DIR --output DIR``."""

from tallywick.__main__ import main
from tallywick.llm import jobs

if __name__ == "__main__":
    main(
        jobs={name: getattr(jobs, name) for name in jobs.__all__},
        default_job="near_duplicate_classes",
    )
