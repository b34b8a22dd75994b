"""Run one job over a folder of input tables and store its result as Parquet.

    python -m actionlake JOB INPUT_FOLDER OUTPUT_PATH [--conf key=value ...]
    python -m actionlake --list

With ``spark-submit``, pass ``actionlake/__main__.py`` as the application.  The
session gets :data:`actionlake.session.SCALE_CONF`; ``--conf`` adds or overrides
settings.  The output path must not exist yet.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from actionlake.plans import activity, clickstream, dataflow, io, streams, text
from actionlake.session import build_session
from actionlake.sources.files import write_parquet

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every ready-made job that reads a folder of tables, by name."""
    found: dict[str, Job] = {}
    for module in (clickstream, activity, streams, dataflow, io, text):
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__:
                params = list(getattr(fn, "__code__").co_varnames[: fn.__code__.co_argcount])
                if params == ["spark", "folder"]:
                    found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="actionlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("input_folder", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name, fn in registry.items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not (args.job and args.input_folder and args.output_path):
        parser.error("JOB, INPUT_FOLDER and OUTPUT_PATH are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"actionlake-{args.job}", **conf)
    run(spark, args.job, args.input_folder, args.output_path)
    return 0


def run(spark: SparkSession, job: str, input_folder: str, output_path: str) -> None:
    """Run ``job`` on ``spark`` and write its result to ``output_path`` as Parquet."""
    write_parquet(jobs()[job](spark, input_folder), output_path)


if __name__ == "__main__":
    sys.exit(main())
