"""Run one job over a folder of export tables from the command line.

    python -m revlens JOB DATA_FOLDER [--out PATH] [--show N]

JOB is a function name of ``revlens.plans.jobs`` without its ``_job`` suffix, for example
``category_ratings`` or ``annotate_reviews``; ``--list`` prints them. The result is shown, or
written as Parquet to ``--out`` (which must not exist yet).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from revlens.plans import jobs


def available() -> list[str]:
    return sorted(n[:-4] for n in dir(jobs) if n.endswith("_job") and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m revlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(available()))
        return
    if args.job not in available() or not args.folder:
        parser.error(f"unknown job or missing folder; choose from: {', '.join(available())}")
    spark = SparkSession.builder.appName(f"revlens-{args.job}").getOrCreate()
    result = getattr(jobs, f"{args.job}_job")(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
