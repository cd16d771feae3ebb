"""Command line: run the pipeline for one delivery or one file, or only land a file.

    python -m strata.cli run --tables <folder> --load-id 42 --root <shared folder>
    python -m strata.cli run-file --path <file> --format csv --models employees --root <shared folder>
    python -m strata.cli ingest-file --path <file> --format csv --root <shared folder>

``--root`` becomes ``spark.checkpoint.dir`` when the session has none. The exit status is 0
when every stage succeeded and every error-severity data test passed, 1 otherwise.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys


def main(argv: list[str] | None = None) -> int:
    from pyspark.sql import SparkSession

    p = argparse.ArgumentParser(prog="strata")
    sub = p.add_subparsers(dest="cmd", required=True)
    run = sub.add_parser("run", help="ingest, transform, build models and test one delivery")
    run.add_argument("--tables", required=True, help="folder of the feed's Parquet tables")
    run.add_argument("--load-id", type=int, default=None)
    run.add_argument("--run-ts", default=None)
    run.add_argument("--root", default=None)
    ing = sub.add_parser("ingest-file", help="land one file as a raw snapshot")
    whole = sub.add_parser("run-file", help="land one file, transform it and build models")
    whole.add_argument("--models", nargs="*", default=None, help="models to build; all by default")
    for cmd in (ing, whole):
        cmd.add_argument("--path", required=True)
        cmd.add_argument("--format", default="csv")
        cmd.add_argument("--options", default="{}", help="reader options as a JSON object")
        cmd.add_argument("--root", default=None)
    args = p.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName("strata").getOrCreate()
    if args.root and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", args.root)
        spark.sparkContext.setCheckpointDir(args.root)
    try:
        if args.cmd == "run":
            from .jobs.models import run_delivery

            from datetime import datetime, timezone

            run_ts = args.run_ts or datetime.now(timezone.utc).isoformat()
            status = run_delivery(spark, args.tables, args.load_id, run_ts)
            print(json.dumps({"ok": status.ok, "seconds": round(status.seconds, 3), "message": status.message}))
            return 0 if status.ok else 1
        from .plans.ingest import ingest_file
        from .plans.lake import Lake
        from .session import run_folder

        lake = Lake(spark, run_folder(spark, args.cmd.replace("-", "_")))
        if args.cmd == "run-file":
            from .plans.run import run_file

            done = run_file(lake, args.path, args.format, json.loads(args.options), models=args.models)
            tables = {b.model: b.row_count for b in done.built}
            paths = {"raw": done.raw_path, "processed": done.processed_path}
            print(json.dumps({"ok": True, "seconds": round(done.seconds, 3), "paths": paths, "tables": tables}))
            return 0
        _, path = ingest_file(lake, args.path, args.format, json.loads(args.options))
        print(json.dumps({"ok": True, "path": path}))
        return 0
    except Exception as exc:
        logging.getLogger("strata").error("run failed: %s", exc)
        return 1


if __name__ == "__main__":
    sys.exit(main())
