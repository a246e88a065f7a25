"""Run one job from the command line and print its first rows.

    python -m mercato sales.top_products /path/to/landed --rows 20
    python -m mercato customers.build_customer_summary /path/to/landed

The job is ``<area>.<name>`` in ``mercato.plans`` (ads, competitors, customers,
fulfilment, messages, nightly, sales) or ``streaming.<name>``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

AREAS = ("ads", "competitors", "customers", "fulfilment", "messages", "nightly", "sales", "streaming")


def resolve(job: str):
    """The job function named ``<area>.<name>``."""
    area, _, name = job.partition(".")
    if area not in AREAS or not name:
        raise SystemExit(f"unknown job {job!r}: use <area>.<name> with area one of {', '.join(AREAS)}")
    module = importlib.import_module("mercato.streaming.jobs" if area == "streaming" else f"mercato.plans.{area}")
    fn = getattr(module, name, None)
    # Only functions defined in the area's module are jobs (not helpers it imports).
    if fn is None or name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
        raise SystemExit(f"no job {name!r} in {area}")
    return fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m mercato", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<area>.<name>, e.g. sales.top_products")
    parser.add_argument("data_dir", help="folder holding the landed tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    spark = SparkSession.builder.appName(f"mercato {args.job}").getOrCreate()
    fn(spark, args.data_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
