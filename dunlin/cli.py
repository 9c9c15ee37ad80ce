"""Command-line entry point: ``python -m dunlin <command> ...``.

Commands:

* ``relational TABLES OUT``: the selection, projection, set-operation and join
  jobs over ``TABLES/rel_lines.parquet``, or over the text files ``Ra.txt``,
  ``Rb.txt``, ``Ra1.txt`` and ``Ra2.txt`` there, into four folders under ``OUT``.
* ``load-log FILES OUT [--table NAME]``: comma-separated log files into a table
  stored under ``OUT``; rejected lines and product rankings go beside it.
* ``matrix-multiply M N OUT [--int32]``: the product of two coordinate text
  files whose base names carry their shapes (``M_3_4``, ``N_4_2``).
* ``inverted-index DOCS OUT [--chunk LENGTH]``: the index of a folder (or files)
  of text documents; with ``--chunk``, a line holds at most so many documents.
* ``file-changes OLD NEW OUT``: what changed between two files of people (lines
  ``id,name,age,weight``, each id once); a malformed line fails the job.
* ``sales-top-items``, ``attention-top-items``, ``shop-rankings`` ``TABLES OUT``:
  the shopping-log rankings.
* ``repeat-buyers TABLES OUT``: the classifier comparison and candidate scoring.

``--overwrite`` replaces existing output; without it a job refuses to write
into an existing folder. Any failure ends the process with a non-zero status.
"""

from __future__ import annotations

import argparse
import logging
import sys

from dunlin.session import build_session


def _matrix(spark, args) -> None:
    from dunlin.plans.matrix import multiply_text_files

    multiply_text_files(spark, args.m, args.n, args.out, args.mode, int32=args.int32)


def _index(spark, args) -> None:
    from dunlin.operators.text import inverted_index, inverted_index_chunks, render_postings, term_frequency
    from dunlin.sources import files

    tf = term_frequency(files.read_documents(spark, args.docs))
    if args.chunk:
        index = inverted_index_chunks(tf, args.chunk).withColumn("line", render_postings())
        files.write_index(index, args.out, args.mode, ["term", "chunk"])
    else:
        files.write_index(inverted_index(tf), args.out, args.mode)


def _file_changes(spark, args) -> None:
    from dunlin.plans.relational import PEOPLE, version_changes
    from dunlin.sources.files import read_relation

    version_changes(read_relation(spark, args.old, PEOPLE), read_relation(spark, args.new, PEOPLE), args.out).show(truncate=False)


def _load_log(spark, args) -> None:
    from pyspark.sql import functions as F

    from dunlin.plans.warehouse import load_log_lines

    lines = spark.read.text(args.files).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    load_log_lines(spark, lines, args.table, args.out)


def _tables_job(name: str):
    def run(spark, args) -> None:
        from dunlin.plans import commerce, relational, repeat_buyers

        jobs = {
            "relational": lambda: relational.relational_algebra_run(spark, args.tables, args.out, args.mode).show(
                truncate=False),
            "sales-top-items": lambda: commerce.sales_top_items_job(spark, args.tables, args.out, args.mode),
            "attention-top-items": lambda: commerce.attention_top_items_job(spark, args.tables, args.out, args.mode),
            "shop-rankings": lambda: commerce.shop_rankings_job(spark, args.tables, args.out, args.mode),
            "repeat-buyers": lambda: repeat_buyers.repeat_buyer_job(spark, args.tables, args.out, args.mode).count(),
        }
        jobs[name]()
    return run


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="dunlin", description="Spark analytics jobs")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the submit setting")
    sub = p.add_subparsers(dest="command", required=True)
    mm = sub.add_parser("matrix-multiply")
    mm.add_argument("m")
    mm.add_argument("n")
    mm.add_argument("out")
    mm.add_argument("--int32", action="store_true", help="cut the running sum to 32 bits after every term")
    mm.set_defaults(run=_matrix)
    ix = sub.add_parser("inverted-index")
    ix.add_argument("docs")
    ix.add_argument("out")
    ix.add_argument("--chunk", type=int, help="documents per line, so that a frequent term gets several lines")
    ix.set_defaults(run=_index)
    changed = sub.add_parser("file-changes")
    changed.add_argument("old")
    changed.add_argument("new")
    changed.add_argument("out")
    changed.set_defaults(run=_file_changes)
    load = sub.add_parser("load-log")
    load.add_argument("files")
    load.add_argument("out")
    load.add_argument("--table", default="landed_log")
    load.set_defaults(run=_load_log)
    for name in ("relational", "sales-top-items", "attention-top-items", "shop-rankings", "repeat-buyers"):
        job = sub.add_parser(name)
        job.add_argument("tables")
        job.add_argument("out")
        job.set_defaults(run=_tables_job(name))
    for child in sub.choices.values():
        child.add_argument("--overwrite", action="store_true", help="replace existing output instead of refusing")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    args.mode = "overwrite" if args.overwrite else "error"
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = build_session("dunlin-" + args.command, master=args.master)
    try:
        args.run(spark, args)
    except Exception as exc:
        logging.getLogger("dunlin").error("%s failed: %s", args.command, exc)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
