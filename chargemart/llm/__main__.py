"""Entry point for running corpus jobs with ``python -m chargemart.llm`` or ``spark-submit``."""

from chargemart.cli import discover_jobs, main
from chargemart.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
