"""Run one job from the command line.

    python -m implicit_recs reports.artist_report_job /data/recs --output /data/out/artist_report
    python -m implicit_recs evaluation.mean_auc /data/recs

The job is ``<module>.<function>`` from ``implicit_recs.plans``; it reads the
tables in the given folder.  With ``--output`` the result is written as
Parquet, otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import ast
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ("accounts", "artists", "backtest", "discovery", "evaluation", "ingest", "listening", "modeling", "reports", "views")


def _resolve(name: str):
    module_name, _, function = name.partition(".")
    if module_name not in PLAN_MODULES or not function:
        raise SystemExit(f"job must be one of {', '.join(PLAN_MODULES)} followed by .<function>")
    module = importlib.import_module(f"implicit_recs.plans.{module_name}")
    job = getattr(module, function, None)
    if job is None or function.startswith("_"):
        raise SystemExit(f"no job {name}")
    return job


def _parameters(settings: list[str]) -> dict[str, object]:
    """``name=value`` settings as keyword arguments; numbers, booleans and lists are read as such."""
    parameters: dict[str, object] = {}
    for setting in settings:
        name, equals, text = setting.partition("=")
        if not equals:
            raise SystemExit(f"--set takes NAME=VALUE, not {setting}")
        try:
            parameters[name] = ast.literal_eval(text)
        except (SyntaxError, ValueError):
            parameters[name] = text
    return parameters


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m implicit_recs", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function>, for example reports.artist_report_job")
    parser.add_argument("tables", help="folder holding the input Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet; the folder must not exist yet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, for example user=1000000")
    args = parser.parse_args()

    spark = SparkSession.builder.appName(f"implicit-recs {args.job}").getOrCreate()
    result = _resolve(args.job)(spark, args.tables, **_parameters(args.set))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
