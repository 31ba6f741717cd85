"""Run one job from the command line and store its result as Parquet.

    python -m cinder invoices.invoice_average_all /data/tables /data/out/averages \\
        --checkpoint-dir hdfs:///shared/checkpoints

The job is named ``<plans module>.<function>``; it reads the tables of the
given folder and its result is written to a new output folder (an
existing folder is an error, so earlier results are never overwritten).
"""

from __future__ import annotations

import argparse
import importlib

from cinder.session import build_session


def resolve(name: str):
    """The job function ``<module>.<function>`` of ``cinder.plans``."""
    module_name, _, func = name.rpartition(".")
    if not module_name or not func:
        raise SystemExit(f"job must look like <module>.<function>, got {name!r}")
    module = importlib.import_module(f"cinder.plans.{module_name}")
    job = getattr(module, func, None)
    if not callable(job):
        raise SystemExit(f"no job {func!r} in cinder.plans.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cinder", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<plans module>.<function>, e.g. words.running_word_count")
    parser.add_argument("tables", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and work tables")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="extra Spark settings")
    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    if args.checkpoint_dir:
        conf["spark.checkpoint.dir"] = args.checkpoint_dir
    spark = build_session("cinder", args.master, conf)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    resolve(args.job)(spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
