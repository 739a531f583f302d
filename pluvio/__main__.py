"""Run a plan over a data folder from the command line.

    python -m pluvio list
    python -m pluvio <plan> <data_folder> [--output PATH] [--format parquet|csv|json] [--show N]

Without ``--output`` the first rows are printed; with it the result is written
(failing if the path exists). Jobs that write their own files (reports,
exports, merges, models) put them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pluvio.plans import dashboard, exports, lines, modelling, monthly, rankings

MODULES = (monthly, rankings, dashboard, lines, exports, modelling)


def available_plans() -> dict:
    plans = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                plans[name] = fn
    return plans


def main(argv: list[str] | None = None) -> int:
    plans = available_plans()
    parser = argparse.ArgumentParser(prog="pluvio", description=__doc__.splitlines()[0])
    parser.add_argument("plan", help="plan name, or 'list'")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.plan == "list":
        for name in sorted(plans):
            doc = (plans[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.plan not in plans or not args.data_folder:
        parser.error("unknown plan or missing data folder (see 'list')")

    from pluvio.session import build_session

    spark = build_session()
    df = plans[args.plan](spark, args.data_folder)
    if args.output:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            getattr(writer, args.format)(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
