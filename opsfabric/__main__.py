"""Run one job from the command line and write its result as Parquet.

    python -m opsfabric cases.claims_journey /data/tables /data/out/claims_journey
    python -m opsfabric --list

A job is ``<module>.<function>`` of ``opsfabric.plans``, a function of
``(spark, folder)``.  Session settings come from ``spark-submit`` or the
environment; the package defaults (UTC, adaptive execution) are added.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from opsfabric import plans
from opsfabric.session import build_session


def jobs() -> dict[str, object]:
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"opsfabric.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            runnable = (fn.__module__ == module.__name__ and not name.startswith("_")
                        and [p.name for p in params[:2]] == ["spark", "folder"]
                        and all(p.default is not p.empty for p in params[2:])
                        and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame"))
            if runnable:
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="opsfabric", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. cases.claims_journey")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.folder or not args.output:
        parser.error(f"unknown job {args.job!r} or missing folder/output; see --list")
    spark = build_session(f"opsfabric-{args.job}")
    available[args.job](spark, args.folder).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
