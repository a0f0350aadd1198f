"""Run one job over a table folder and store its result.

    spark-submit -m reelscope JOB TABLES_DIR OUT_DIR [--csv]
    python -m reelscope release_features /data/portal /out/release_features --csv
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from reelscope.plans import (
    analytics, annotations, catalog, coverage, features, learning, pages, reviews, streams, text,
)
from reelscope.sources.csv_io import write_csv

MODULES = (features, reviews, pages, catalog, analytics, text, annotations, coverage, learning, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--csv", action="store_true", help="write UTF-8 CSV with a header instead of Parquet")
    parser.add_argument("--replace", action="store_true", help="replace existing output at OUT_DIR")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"reelscope {args.job}").getOrCreate()
    df = find_job(args.job)(spark, args.tables_dir)
    mode = "overwrite" if args.replace else "errorifexists"
    if args.csv:
        write_csv(df, args.out_dir, mode=mode)
    else:
        df.write.mode(mode).parquet(args.out_dir)


if __name__ == "__main__":
    main()
