"""Run one monitoring job from the command line.

    python -m tallyspark <job> <tables folder> [--out PATH] [--master local[8]] [--show N]

With ``--out`` the result is written as Parquet to a new folder; otherwise
the first ``--show`` rows are printed. ``python -m tallyspark --list`` lists
the jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ("agents", "coverage", "feeds", "geocodes", "model", "open_houses", "portal", "predictions", "repairs", "replica",
           "requests", "serving", "stages", "summary", "tracking", "vocabulary", "warehouse")
STREAMING = ("feed_reconcile", "incremental", "landing_lag", "stage_latency")


def jobs() -> dict:
    found = {}
    mods = [importlib.import_module(f"tallyspark.plans.{m}") for m in MODULES]
    mods += [importlib.import_module(f"tallyspark.streaming.{m}") for m in STREAMING]
    for mod in mods:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="tallyspark", description="Run one reconciliation or data-quality job.")
    p.add_argument("job", nargs="?")
    p.add_argument("root", nargs="?", help="folder holding the tables as <name>.parquet")
    p.add_argument("--out", help="write the result as Parquet to this new folder")
    p.add_argument("--master", default=None)
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    table = jobs()
    if a.list or not a.job:
        print("\n".join(sorted(table)))
        return
    from .session import build_session

    spark = build_session(master=a.master)
    df = table[a.job](spark, a.root)
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
