"""Command line: run the scoring job on a data folder and write both reports.

    python -m parcelrank --data-dir DATA --output-dir OUT [--master local[8]] [--format parquet|csv]
                         [--checkpoint-dir SHARED_FOLDER] [--shuffle-partitions N]
"""

from __future__ import annotations

import argparse

from parcelrank.plans.report import run_report
from parcelrank.session import build_session


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="parcelrank", description=__doc__.splitlines()[0])
    ap.add_argument("--data-dir", required=True, help="folder holding contacts, registrations, lots, violations")
    ap.add_argument("--output-dir", required=True, help="folder receiving phase1/ and phase2/")
    ap.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    ap.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    ap.add_argument(
        "--checkpoint-dir",
        default=None,
        help="shared folder for intermediate tables, used only when the session sets no spark.checkpoint.dir",
    )
    ap.add_argument("--shuffle-partitions", default=None, help="partitions of each shuffle (default: the session's setting)")
    args = ap.parse_args(argv)
    conf = {"spark.sql.shuffle.partitions": args.shuffle_partitions} if args.shuffle_partitions else None
    spark = build_session(args.master, conf=conf)
    if not spark.conf.get("spark.checkpoint.dir", None) and spark.sparkContext.getCheckpointDir() is None:
        if args.checkpoint_dir:
            spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    scores, written = run_report(spark, args.data_dir, args.output_dir, fmt=args.format)
    for r in written.collect():
        print(f"{r['report']}/{r['table_name']}: {r['rows']} rows")
    print(f"managers scored: {scores.count()}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
