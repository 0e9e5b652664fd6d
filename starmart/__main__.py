"""Run one job from the command line and write its result.

    python -m starmart plans.reports:report_genre_sales_job --root /data/store \\
        --out /data/out/genre_sales --checkpoint-dir /shared/checkpoints

Any ``job(spark, root)`` function of the package can be named as
``<module>:<function>`` relative to ``starmart``. The result is written as
Parquet to ``--out`` (failing if it exists), or shown with ``--show N``.
Under ``spark-submit`` the cluster's own settings apply; ``--checkpoint-dir``
is only needed where the session names no shared checkpoint folder.
"""

from __future__ import annotations

import argparse
import importlib

from starmart.session import build_session


def resolve(target: str):
    module, _, name = target.partition(":")
    if not name:
        raise SystemExit("name the job as <module>:<function>, e.g. plans.reports:report_genre_sales_job")
    return getattr(importlib.import_module(f"starmart.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>:<function>, relative to the starmart package")
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet sources")
    parser.add_argument("--out", help="Parquet folder for the result (must not exist)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead")
    parser.add_argument("--master", help="Spark master, when not run under spark-submit")
    parser.add_argument("--checkpoint-dir", help="shared checkpoint folder, if the session names none")
    args = parser.parse_args(argv)
    if not args.out and not args.show:
        parser.error("give --out or --show")

    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(args.master, extra=extra)
    df = resolve(args.job)(spark, args.root)
    if args.show:
        df.show(args.show, truncate=False)
    else:
        df.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
