"""Run one corpus job and write its result as Parquet: ``python -m patronage.llm JOB --data DIR --output DIR``."""

import argparse

from patronage.llm.jobs import JOBS
from patronage.session import build_session

parser = argparse.ArgumentParser(
    prog="python -m patronage.llm", description="Run one corpus job."
)
parser.add_argument("job", choices=JOBS)
parser.add_argument("--data", required=True, help="the folder with the input tables")
parser.add_argument("--output", required=True, help="a new folder for the result")
arguments = parser.parse_args()
JOBS[arguments.job](build_session(), arguments.data).write.parquet(arguments.output)
