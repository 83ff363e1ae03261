"""Run one job from the command line.

    spark-submit --py-files nearscore.zip -m nearscore listing_scores /data/inputs
    python -m nearscore top_listings /data/inputs --city "Port Alder" --category Pubs --show 5

The session comes from ``spark-submit`` (or a local one); the job reads the
raw input tables of DATA_DIR and writes its tables to the warehouse.  With
``--show`` the first rows of the result are printed; otherwise the result is
only computed (and stored, for jobs that store it).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from nearscore import jobs

def _is_job(fn) -> bool:
    """A job takes (spark, data_dir) and only optional parameters after them."""
    params = list(inspect.signature(fn).parameters.values())[2:]
    return all(p.default is not inspect.Parameter.empty for p in params)


JOBS = {
    name: fn
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__ and _is_job(fn)
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="nearscore", description="Run one nearscore job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder with the raw input tables")
    parser.add_argument("--city", help="city for single-city jobs")
    parser.add_argument("--category", help="category for single-pair jobs")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    fn = JOBS[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {k: v for k, v in (("city", args.city), ("category", args.category)) if v is not None}
    unknown = [k for k in kwargs if k not in params]
    if unknown:
        parser.error(f"{args.job} takes no --{' --'.join(unknown)}")

    spark = SparkSession.builder.appName(f"nearscore {args.job}").getOrCreate()
    result = fn(spark, args.data_dir, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
