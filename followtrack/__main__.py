"""Run one job from the command line.

    python -m followtrack <job> <data-root> [--out PATH] [--state PATH] [--batch NAME]
        [--lists PATH] [--show N]

``job`` is the name of a function in ``followtrack.plans`` (for example ``leaderboard``,
``sweep_ingest`` or ``account_upsert``).  With ``--out`` the result is written as Parquet;
otherwise the first rows are shown.  The session must name a shared
``spark.checkpoint.dir`` (pass it with ``--conf`` to spark-submit) for jobs that write.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from followtrack.plans import registry_jobs, replay_jobs, reports, storage_jobs, sweep_jobs
from followtrack.session import build_session


def _jobs():
    found = {}
    for module in (reports, registry_jobs, replay_jobs, storage_jobs, sweep_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found.setdefault(name, fn)
    return found


def main(argv=None) -> int:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="python -m followtrack")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--state", help="folder in which jobs keep the registry and history for later jobs")
    parser.add_argument("--batch", help="name of a sweep's batch; the same name replaces its rows")
    parser.add_argument("--lists", help="submitted account lists as JSON files, in place of the stored submissions")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(f"followtrack-{args.job}")
    if args.state:
        spark.conf.set("spark.followtrack.state", args.state)
    named = {k: v for k, v in {"batch_id": args.batch, "lists": args.lists}.items() if v}
    result = jobs[args.job](spark, args.root, **named)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
