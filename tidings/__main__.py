"""Run one job over a folder of tables.

    python -m tidings <job> <tables_dir> [--out PATH] [--work PATH] [--show N] [--master URL]

With ``--out`` the result is written as Parquet to the new folder ``PATH``;
otherwise the first ``--show`` rows are printed. Jobs that append, send or
stream continue in the folder given by ``--work``, so a rerun adds nothing twice. ``python -m tidings --list``
lists the jobs. Under ``spark-submit``, pass this file as the application.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidings.plans import alerts, coverage, discovery, feeds, log, reports, streams, subscribers

MODULES = (alerts, reports, coverage, discovery, feeds, log, streams, subscribers)


def jobs() -> dict:
    """Every public function of the plan modules that takes
    ``(spark, tables_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidings", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--work", help="folder that a rerun of the job continues in")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error("give a job from --list and a tables folder")
    from tidings.session import build_session

    spark = build_session(f"tidings-{args.job}", master=args.master)
    job = registry[args.job]
    if args.work and "work" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps nothing between runs")
    result = job(spark, args.tables_dir, **({"work": args.work} if args.work else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
