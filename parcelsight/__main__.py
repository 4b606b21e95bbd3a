"""Run one job from the command line and write its result as Parquet.

    python -m parcelsight JOB WAREHOUSE_FOLDER OUTPUT_FOLDER [--master local[8]]

``JOB`` is any function of :mod:`parcelsight.jobs` taking (spark, warehouse).
"""

from __future__ import annotations

import argparse
import inspect

from parcelsight import jobs
from parcelsight.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="parcelsight")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("warehouse")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    known[args.job](spark, args.warehouse).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
