"""Run one job from the command line.

    python -m tallyhouse JOB INPUT_FOLDER [--out PATH] [--param NAME=VALUE ...]

The result is written as Parquet to ``--out`` when given, otherwise its first
rows are shown.  Session settings come from ``spark-submit`` / the
environment, with the recommended settings filled in where unset.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from . import jobs
from .config import RECOMMENDED_CONF


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n, f in vars(jobs).items()
                   if inspect.isfunction(f) and f.__module__ == jobs.__name__
                   and not n.startswith("_") and "folder" in inspect.signature(f).parameters)
    parser = argparse.ArgumentParser(prog="python -m tallyhouse")
    parser.add_argument("job", choices=names)
    parser.add_argument("input_folder")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter NAME=VALUE")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"tallyhouse {args.job}")
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        # Only SQL settings can change on a running session.
        if key.startswith("spark.sql.") and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    params = dict(p.split("=", 1) for p in args.param)
    result = getattr(jobs, args.job)(spark, args.input_folder,
                                     **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
