"""Run one job from the command line and store its result.

    python -m shelfwise plans.scorecard.sales_scorecard /data/tables /data/out/scorecard [--master local[8]]

The job is named by its module path under ``shelfwise`` and function; it is called as
``job(spark, tables)`` and its result is written as Parquet to the output folder, which
must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from shelfwise.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise", description="Run a shelfwise job and store its result.")
    parser.add_argument("job", help="module.function under shelfwise, e.g. plans.scorecard.sales_scorecard")
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("out", help="new folder to write the result to (Parquet); an existing folder is refused")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"shelfwise.{module_name}"), func_name)
    spark = build_session(args.master)
    job(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
