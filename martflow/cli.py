"""Run one job from the command line, as a scheduled step would.

    python -m martflow list                      # every job with its purpose
    spark-submit --py-files martflow.zip martflow/__main__.py JOB DATA_DIR [--store ROOT]
        [--until 2024-07-01] [--mode palavras] [--run-id ID] [--output PATH]

Jobs that store tables write them under ``--store`` (a shared folder); the
job's result is written as Parquet to ``--output`` when given, otherwise a
row count is printed.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from datetime import datetime

from pyspark.sql import SparkSession

from martflow.plans import models, quality, removal, replies, sales, social, star, steps, workbooks
from martflow.sources.tables import TableStore

MODULES = (sales, workbooks, quality, social, replies, models, removal, star, steps)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def jobs() -> dict[str, str]:
    """Every job name with the first line of its description."""
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                sig = inspect.signature(fn)
                if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation == "DataFrame":
                    out[name] = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="martflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job")
    ap.add_argument("data_dir")
    ap.add_argument("--store", help="root folder of stored tables")
    ap.add_argument("--until", help="run time of searches, e.g. 2024-07-01")
    ap.add_argument("--mode", help="search mode for search_mode_dispatch")
    ap.add_argument("--run-id", help="run id of a resumable sales refresh")
    ap.add_argument("--output", help="write the result as Parquet here")
    if (argv if argv is not None else sys.argv[1:])[:1] == ["list"]:
        for name, doc in jobs().items():
            print(f"{name:36s} {doc}")
        return 0
    args = ap.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")

    spark = SparkSession.builder.appName(f"martflow {args.job}").getOrCreate()
    fn = find_job(args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if "store" in params and args.store:
        kwargs["store"] = TableStore(spark, args.store)
    if "until" in params and args.until:
        kwargs["until"] = datetime.fromisoformat(args.until)
    if "mode" in params and args.mode:
        kwargs["mode"] = args.mode
    if "run_id" in params and args.run_id:
        kwargs["run_id"] = args.run_id
    result = fn(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0
