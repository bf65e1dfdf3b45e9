"""Run one job from the command line and write its result as Parquet.

    python -m recspark weighted_ratings /data/tables /data/out/weighted_ratings
    python -m recspark --list

The session comes from ``spark-submit`` or a local default; the job's side
outputs (dictionaries, models, line files) go under ``spark.checkpoint.dir``
as usual, and the returned table is written to the output folder, which must
not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from recspark.plans import als, build, factors, holdout, ingest, lists, news, streams
from recspark.session import configure

MODULES = (news, lists, build, factors, holdout, als, ingest, streams)


def jobs() -> dict:
    """Every public function of the job modules that takes (spark, folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            takes_tables = [p.name for p in params[:2]] == ["spark", "folder"]
            if takes_tables and all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recspark", description="Run one recspark job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="new folder for the result table")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if args.job not in available or not args.tables or not args.output:
        parser.error("give a known job, the tables folder and an output folder")
    spark = configure(SparkSession.builder.appName(f"recspark-{args.job}").getOrCreate())
    available[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
