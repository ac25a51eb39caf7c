"""Run a job from the command line (also through ``spark-submit``).

    python -m tallyloom list
    python -m tallyloom <job> <input-folder> <output-path> [--format parquet|orc|json]

The input folder holds the job's tables as ``<name>.parquet``; the result is
written to the output path, replacing what was there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tallyloom.plans import archive_reports, feed_reports, hr_reports, warehouse

_MODULES = (warehouse, hr_reports, archive_reports, feed_reports)


def jobs() -> dict:
    """Every plan function taking ``(spark, folder)``, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyloom")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("input", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "orc", "json"))
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.input or not args.output:
        parser.error("give a known job, an input folder and an output path")
    from tallyloom.session import build_session

    spark = build_session(app_name=f"tallyloom-{args.job}")
    registry[args.job](spark, args.input).write.mode("overwrite").format(args.format).save(
        args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
