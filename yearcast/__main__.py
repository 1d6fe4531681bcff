"""Run one job: ``python -m yearcast <job> <tables folder> [options]``.

Examples::

    python -m yearcast song_profile /data/tables
    python -m yearcast elastic_net_grid_cv /data/tables --state /shared/runs/cv-1
    python -m yearcast bank_age_histogram /data/tables --show 20
    python -m yearcast elastic_net_holdout /data/tables --output /shared/out/holdout

``--state`` (or ``--out`` for writing jobs) names the folder a job keeps its
outputs and restart state in; rerun with the same folder to resume.  Under
``spark-submit`` the cluster's session settings are used; otherwise a local
session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from yearcast.plans.catalog import JOBS
from yearcast.session import local_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m yearcast", description="Run one yearcast job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding the Parquet tables")
    parser.add_argument("--state", help="state / output folder for jobs that write or resume")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="write the result table here as Parquet")
    parser.add_argument("--cores", type=int, help="local cores when not under spark-submit")
    args = parser.parse_args(argv)

    active = SparkSession.getActiveSession()
    spark = active or local_session(f"yearcast {args.job}", args.cores)
    job = JOBS[args.job]
    kwargs = {}
    params = inspect.signature(job).parameters
    if args.state:
        for name in ("state", "out"):
            if name in params:
                kwargs[name] = args.state
    result = job(spark, args.root, **kwargs)
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
