"""Command-line entry point for corpus jobs: `python -m reelmart.llm JOB DATA_DIR`."""

from reelmart import cli
from reelmart.llm import queries

if __name__ == "__main__":
    cli.main(jobs=cli.collect_module_jobs([queries]))
