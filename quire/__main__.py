"""Command line: `python -m quire index ...` and `python -m quire stem ...`.

Run with `spark-submit` on a cluster (the session comes from the submit
settings) or directly with Python for a local session.

    python -m quire index --corpus dump-*.txt --stopwords stop.txt --output out [--shards 150]
    python -m quire stem --input notes/*.txt --output stemmed

`index` runs the whole indexing job and prints its statistics; it fails if
the output exists unless `--resume` is given. `stem` rewrites every line of
the input files with each run of letters lower-cased and stemmed, keeping all
other characters, and writes the lines as text under the output folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quire.operators.stemming import stemmed_text
from quire.plans.indexing_job import build_index


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quire", description="Text indexing on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    index = sub.add_parser("index", help="index [[Title]] text files")
    index.add_argument("--corpus", nargs="+", required=True, help="corpus text files or folders")
    index.add_argument("--stopwords", nargs="+", required=True, help="stop-list files, one word per line")
    index.add_argument("--output", required=True, help="output folder (must not exist)")
    index.add_argument("--shards", type=int, default=None, help="number of files per output")
    index.add_argument("--resume", action="store_true", help="finish a job that stopped part way")
    stem = sub.add_parser("stem", help="stem every line of text files")
    stem.add_argument("--input", nargs="+", required=True, help="text files or folders")
    stem.add_argument("--output", required=True, help="output folder (must not exist)")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"quire-{args.command}").getOrCreate()
    if args.command == "index":
        stats = build_index(spark, args.corpus, args.stopwords, args.output, args.shards, resume=args.resume).first()
        print(f"documents\t{stats.num_docs}")
        print(f"total length\t{stats.total_length}")
        print(f"average length\t{stats.avg_doc_length}")
    else:
        lines = spark.read.option("lineSep", "\n").text(args.input)
        lines.select(stemmed_text(F.col("value")).alias("value")).write.mode("errorifexists").text(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
