"""Run one job from the command line or with spark-submit.

    python -m hazardgeo <job> --tables <folder of Parquet tables> --out <folder>
    python -m hazardgeo --list

<job> is a ``run_*`` function of ``hazardgeo.plans.jobs`` without the prefix,
for example ``country_type_breakdown`` or ``ingest_corpus_batch``. The result
is written as Parquet to --out (or shown when --out is omitted). Writing jobs
put their tables below the session's ``spark.checkpoint.dir``, which
--checkpoint-dir sets when the cluster configuration does not.
"""

from __future__ import annotations

import argparse
import sys

from hazardgeo.plans import jobs
from hazardgeo.session import build_session


def job_names() -> list[str]:
    return sorted(name[len("run_"):] for name in dir(jobs) if name.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hazardgeo", description="Run one hazardgeo job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("--tables", help="folder holding one Parquet table per name")
    parser.add_argument("--out", help="folder to write the result to as Parquet")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints when none is configured")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables:
        parser.error("a known job name and --tables are required")
    spark = build_session(master=args.master)
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None) or args.checkpoint_dir
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
    result = getattr(jobs, f"run_{args.job}")(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
