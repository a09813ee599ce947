"""Command line: run one job over a folder of input tables and store or show its rows.

    python -m daytally reconcile_all_days /data/recon --out /data/results/recon
    python -m daytally line_item_diff /data/recon --show 20
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from daytally.plans import analytics, feed, lineitems, reconcile, requests, sketches

MODULES = (reconcile, lineitems, analytics, feed, requests, sketches)


def jobs() -> dict:
    """Every public job of the plan modules that needs only ``(spark, root)`` and
    returns a DataFrame, by name."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if name.startswith("_") or code is None or fn.__module__ != module.__name__:
                continue
            required = code.co_argcount - len(fn.__defaults__ or ())
            if code.co_varnames[:2] == ("spark", "root") and required == 2 and fn.__annotations__.get("return") == "DataFrame":
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="daytally", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root", help="folder holding sales_feed, feed_files, settled_data, recon_requests (Parquet)")
    parser.add_argument("--out", help="store the rows as Parquet here (overwritten)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"daytally-{args.job}").getOrCreate()
    df = available[args.job](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
