"""Command line: ``python -m tessera list`` or
``python -m tessera run <job> <table_dir> [--master local[8]] [--show 20]``.

``table_dir`` holds one ``<table>.parquet`` per input table. Output of jobs
that write goes under the session's ``spark.checkpoint.dir`` (or the
warehouse folder), one new run folder per run.
"""

from __future__ import annotations

import argparse

from tessera.plans import block_jobs, monitoring_jobs, search_jobs, text_jobs, tweet_jobs
from tessera.streaming import alarm_streams, metric_streams, rule_streams, tweet_streams

JOB_SIGNATURES = {("spark", "base_dir"), ("spark", "sf_dir")}
MODULES = [tweet_jobs, text_jobs, search_jobs, monitoring_jobs, block_jobs,
           tweet_streams, metric_streams, rule_streams, alarm_streams]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_argcount >= 2 and code.co_varnames[:2] in JOB_SIGNATURES:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("table_dir")
    run.add_argument("--master", default=None)
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            print(name)
        return
    from tessera.session import build_session

    spark = build_session(args.master)
    df = available[args.job](spark, args.table_dir)
    df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
