"""Run one job from the command line.

    python -m cabtrail list
    python -m cabtrail run prepare_trips --tables /data/tables [--show 20] [--write /data/out/trips]

``--tables`` is a folder holding ``trip_records.parquet``, ``taxi_zones.parquet``,
``hourly_weather.parquet``, ``weather_payloads.parquet`` and
``traffic_speeds.parquet``.  Jobs that write tables put them under the
session's ``spark.checkpoint.dir``, which must name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from cabtrail.plans import demand, fares, feeds, models, preparation_jobs, reports, step_jobs

MODULES = [preparation_jobs, step_jobs, reports, feeds, models, demand, fares]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", None) == module.__name__
                and fn.__code__.co_varnames[:2] == ("spark", "root")
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cabtrail", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--write", help="also write the result as Parquet to this path (replaced)")
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        for name, fn in sorted(table.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'python -m cabtrail list'")
    from cabtrail.session import build_session

    spark = build_session()
    result = table[args.job](spark, args.tables)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
