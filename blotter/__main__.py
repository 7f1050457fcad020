"""Run one job from the command line.

    python -m blotter JOB TABLES_DIR [--out PATH] [--mode errorifexists|overwrite] [--show N]
    python -m blotter csv_batch_run CSV_PATH --out FOLDER [--mode errorifexists|overwrite]

TABLES_DIR holds ``incident_reports.parquet``, ``export_lines.parquet`` and
``report_feed.parquet``. With ``--out`` the result is written as Parquet;
with ``--show`` its first rows are printed. Jobs that keep state or write
folders of their own use ``spark.checkpoint.dir``. The second form reads export
CSV files and writes the six result folders below FOLDER.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from blotter.plans import jobs
from blotter.plans.batch import csv_batch_run
from blotter.session import build_session


def available_jobs() -> dict[str, object]:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "tables_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    names = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m blotter", description="Run one incident analytics job.")
    parser.add_argument("job", choices=sorted([*names, csv_batch_run.__name__]))
    parser.add_argument("tables_dir", help="folder of input tables, or the CSV files of csv_batch_run")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--mode", default="errorifexists", help="save mode for --out")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    if args.job == csv_batch_run.__name__ and not args.out:
        parser.error("csv_batch_run needs --out")

    spark = build_session(app=f"blotter-{args.job}", master=args.master)
    if args.job == csv_batch_run.__name__:
        df = csv_batch_run(spark, args.tables_dir, args.out, args.mode)
    else:
        df = names[args.job](spark, args.tables_dir)
    if args.out and args.job in names:
        df.write.mode(args.mode).parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
