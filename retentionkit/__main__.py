"""Run one job from the command line.

    python -m retentionkit reports.sanity_audit /data/feeds
    python -m retentionkit landing.warehouse_build /data/feeds --master local[8]
    python -m retentionkit modeling.churn_model_comparison /data/feeds --output /data/out/metrics

A job is ``<module>.<function>`` of ``retentionkit.plans``, called with the session and
the folder of raw feeds. Its result is shown, or written as Parquet with ``--output``.
"""

from __future__ import annotations

import argparse
import importlib

from retentionkit.session import build_session

MODULES = ("tables", "reports", "landing", "lifecycle", "modeling", "streams")


def resolve(job: str):
    module, _, name = job.partition(".")
    if module not in MODULES or not name:
        raise SystemExit(f"job must be one of {', '.join(m + '.<name>' for m in MODULES)}")
    fn = getattr(importlib.import_module(f"retentionkit.plans.{module}"), name, None)
    if fn is None or name.startswith("_"):
        raise SystemExit(f"no job {job}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m retentionkit")
    parser.add_argument("job", help="<module>.<function>, for example reports.churn_overview")
    parser.add_argument("folder", help="folder holding the raw feeds as <feed>.parquet")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--output", default=None, help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=50, help="rows to show without --output")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(master=args.master)
    result = job(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
