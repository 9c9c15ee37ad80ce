"""Command-line jobs, and laws the operators must keep on generated input."""

from __future__ import annotations

import glob
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dunlin.cli import parser
from dunlin.operators import matrix as X
from dunlin.operators import relational as R
from dunlin.operators import text as TX
from dunlin.plans import relational as RP


def run_cli(spark, argv):
    args = parser().parse_args(argv)
    args.mode = "overwrite" if args.overwrite else "error"
    args.run(spark, args)


def lines_of(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            out.extend(handle.read().split("\n")[:-1])
    return out


def test_cli_relational_run_writes_four_folders(spark, sf0001, scratch):
    run_cli(spark, ["relational", sf0001, f"{scratch}/rel"])
    assert sorted(os.listdir(f"{scratch}/rel")) == sorted(RP.RUN_JOBS)
    run_cli(spark, ["relational", sf0001, f"{scratch}/rel", "--overwrite"])
    joined = lines_of(f"{scratch}/rel/connection")
    assert len(joined) == RP.connection_job(spark, sf0001).count()
    ids = [int(line.split(",")[0]) for line in joined]
    assert ids == sorted(ids)


def test_cli_inverted_index_over_text_files(spark, scratch):
    docs = os.path.join(scratch, "docs")
    os.makedirs(docs)
    with open(os.path.join(docs, "a.txt"), "w", encoding="utf-8") as handle:
        handle.write("b a b\n")
    run_cli(spark, ["inverted-index", docs, f"{scratch}/idx"])
    assert lines_of(f"{scratch}/idx") == ["a\t<1,a.txt> ", "b\t<2,a.txt> "]


cells = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 6), st.integers(-5, 5)), min_size=1, max_size=30,
                 unique_by=lambda c: (c[0], c[1]))


@settings(max_examples=12, deadline=None)
@given(m=cells, n=cells)
def test_products_agree_on_small_integers(spark, m, n):
    mdf = spark.createDataFrame([(i, j, float(v)) for i, j, v in m], "i bigint, j bigint, v double")
    ndf = spark.createDataFrame([(i, j, float(v)) for i, j, v in n], "i bigint, j bigint, v double")
    exact = {(r.i, r.j): r.v for r in X.multiply(mdf, ndf).collect()}
    cut = {(r.i, r.j): r.v for r in X.multiply_int32(mdf, ndf).collect()}
    assert exact == {k: float(v) for k, v in cut.items()}
    identity = spark.createDataFrame([(k, k, 1.0) for k in range(1, 7)], "i bigint, j bigint, v double")
    assert {(r.i, r.j): r.v for r in X.multiply(mdf, identity).collect()} == {(i, j): float(v) for i, j, v in m}


words = st.lists(st.sampled_from(["x", "y", "Z", "x,", "é", "#t"]), max_size=8)


@settings(max_examples=12, deadline=None)
@given(a=st.lists(st.sampled_from("pqrs"), max_size=8), b=st.lists(st.sampled_from("pqrs"), max_size=8),
       docs=st.lists(st.tuples(st.sampled_from(["d1", "d2", "d3"]), words), max_size=8))
def test_set_and_count_laws(spark, a, b, docs):
    adf = spark.createDataFrame([(x,) for x in a], "line string")
    bdf = spark.createDataFrame([(x,) for x in b], "line string")
    union, inter = R.set_union(adf, bdf).count(), R.set_intersect(adf, bdf).count()
    assert union + inter == len(set(a)) + len(set(b))
    corpus = spark.createDataFrame([(d, k, " ".join(w)) for k, (d, w) in enumerate(docs)],
                                   "doc string, line_no int, text string")
    tf = TX.term_frequency(corpus)
    assert (tf.agg(F.sum("tf")).first()[0] or 0) == sum(len(w) for _, w in docs)
    moved = TX.term_frequency(corpus.repartition(3))
    assert sorted(tf.collect()) == sorted(moved.collect())


def test_cli_writes_chunks_and_file_changes(spark, scratch):
    docs = os.path.join(scratch, "chunked")
    os.makedirs(docs)
    for name in "abc":
        with open(os.path.join(docs, name), "w", encoding="utf-8") as handle:
            handle.write("w\n")
    run_cli(spark, ["inverted-index", docs, f"{scratch}/chunks", "--chunk", "2"])
    assert lines_of(f"{scratch}/chunks") == ["w\t<1,a> <1,b> ", "w\t<1,c> "]
    for name, text in (("old", "1,ann,30,60\n2,bo,40,70\n"), ("new", "1,ann,31,60\n3,cy,20,50\n")):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as handle:
            handle.write(text)
    run_cli(spark, ["file-changes", f"{scratch}/old", f"{scratch}/new", f"{scratch}/compared"])
    changed = spark.read.parquet(f"{scratch}/compared/changes").collect()
    assert sorted((row["id"], row["change"], row["old_age"], row["new_age"]) for row in changed) == [
        (1, "changed", 30, 31), (2, "removed", 40, None), (3, "added", None, 20)]
