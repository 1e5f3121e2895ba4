"""Run one job from the command line and write its result as Parquet (or show it).

    python -m delayline dashboard_hourly_delay /data/delay --out /data/reports/hourly
    python -m delayline --list

Jobs are the functions of ``delayline.jobs`` taking ``(spark, data_dir)``.  The master
comes from the launcher (spark-submit) unless ``--master`` is given; on a cluster set
``spark.checkpoint.dir`` to a shared folder for jobs that write topics or tables.
"""

from __future__ import annotations

import argparse
import inspect

from delayline.jobs import audits, flows, reports, streams
from delayline.session import CLUSTER_SETTINGS, build_session


def available_jobs() -> dict:
    jobs = {}
    for module in (reports, audits, flows, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and len(params) == 2:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="delayline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", default=None, help="Spark master (default: the launcher's)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--cluster", action="store_true",
                        help="apply the large-cluster settings (AQE sizing, RocksDB state store)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    extra = {k: v for k, v in CLUSTER_SETTINGS.items() if k != "spark.sql.shuffle.partitions"} if args.cluster else None
    spark = build_session(args.master, f"delayline-{args.job}",
                          shuffle_partitions=int(CLUSTER_SETTINGS["spark.sql.shuffle.partitions"]) if args.cluster else 8,
                          extra=extra)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
