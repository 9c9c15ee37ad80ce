"""Small exact cases built by the tests: relations, sets, matrices, a corpus and a log."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunlin.functions.numeric import int32_running_sum
from dunlin.operators import commerce as C
from dunlin.operators import matrix as X
from dunlin.operators import relational as R
from dunlin.operators import text as TX
from dunlin.plans.matrix import multiply_text_files
from dunlin.sources import files
from dunlin.sources.relations import parse_ra, parse_rb
from dunlin.sources.tables import USER_LOG_SCHEMA
from dunlin.sources.text_sinks import write_sections


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def read_text_output(path: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            lines.extend(handle.read().split("\n")[:-1])
    return lines


# Small relation files made up for the tests.
RA = "1,ann,18,50\n2,bo,17,60.50\n3,ann,19,55\n10,cy,18,70\n"
RB = "1,F,160\n2,M,175\n3,F,168\n010,M,180\n"


@pytest.fixture()
def relation_lines(spark, scratch):
    return files.read_relation_lines(spark, {"Ra": write(scratch, "Ra.txt", RA), "Rb": write(scratch, "Rb.txt", RB)})


def test_selection_projection_join(spark, relation_lines, scratch):
    ra, rb = parse_ra(relation_lines).rows, parse_rb(relation_lines).rows
    assert sorted(r.id for r in R.select_equal(ra, age=18).collect()) == [1, 10]
    assert [r.id for r in R.select_below(ra, "age", 18).collect()] == [2]
    cases = R.select_cases(ra, [("eq", F.col("age") == 18), ("lt", F.col("age") < 18)])
    assert sorted(r.id for r in cases.collect()) == [1, 2, 10]
    assert sorted(r.name for r in R.project(ra, ["name"]).collect()) == ["ann", "ann", "bo", "cy"]
    joined = R.natural_join(ra.drop("line_id"), rb.drop("line_id"), ["id"],
                            ["id", "name", "age", "gender", "weight", "height"])
    out = f"{scratch}/joined"
    files.write_relation(joined, out, order=["id"])
    assert read_text_output(out) == ["1,ann,18,F,50,160", "2,bo,17,M,60.50,175",
                                     "3,ann,19,F,55,168", "10,cy,18,M,70,180"]


def test_strict_merge_rejects_unmatched_and_latest_wins(spark, scratch):
    lines = files.read_relation_lines(spark, {"Ra": write(scratch, "Ra.txt", RA + "4,di,20,58\n"),
                                              "Rb": write(scratch, "Rb.txt", RB + "1,F,161\n")})
    ra, rb = parse_ra(lines).rows, parse_rb(lines).rows
    loose = R.natural_join(ra.drop("line_id"), rb.drop("line_id"), ["id"])
    assert loose.filter("id = 1").count() == 2 and loose.filter("id = 4").count() == 0
    merged = R.merge_latest(ra, rb, "id", "line_id", ["name", "age", "weight"], ["gender", "height"])
    assert merged.filter("id = 1").first().height == "161"
    with pytest.raises(Exception, match="one side only"):
        R.merge_latest(ra, rb, "id", "line_id", ["name", "age", "weight"], ["gender", "height"],
                       unmatched="error").collect()


def test_lines_of_a_folder_follow_the_names_of_its_files(spark, scratch):
    folder = os.path.join(scratch, "Ra.txt")
    os.mkdir(folder)
    write(folder, "b", "".join(f"{i},later,20,60\n" for i in range(50)))  # Spark reads larger files first
    write(folder, "a", "".join(f"{i},earlier,20,60\n" for i in range(9)))
    lines = sorted(files.read_relation_lines(spark, {"Ra": folder}).collect())
    assert [row.line_id for row in lines] == list(range(59))
    assert [row.line.split(",")[:2] for row in lines] == [[str(i), "earlier"] for i in range(9)] + [[str(i), "later"] for i in range(50)]


def test_malformed_lines_are_quarantined(spark, scratch):
    # Deliberately broken lines, made up for the test.
    text = "1,ann,18,50\n\n 2,bo,17,60\n3,cy,,55\n4;di;20;58\n5,ed,18,60,extra\n99999999999999999999,x,1,2\n6,fy,-3,40\n"
    parsed = parse_ra(files.read_relation_lines(spark, {"Ra": write(scratch, "Ra.txt", text)}))
    assert sorted(r.id for r in parsed.rows.collect()) == [1, 6]
    assert parsed.rejects.count() == 5


def test_set_operations_keep_distinct_rows(spark):
    a = spark.createDataFrame([("x",), ("y",), ("y",)], "line string")
    b = spark.createDataFrame([("x",), ("x",), ("z",), ("z",)], "line string")
    got = {(r.op, r.line) for r in R.set_operations(a, b).collect()}
    assert got == {("union", "x"), ("union", "y"), ("union", "z"), ("intersection", "x"), ("difference", "z")}
    assert [r.line for r in R.set_difference(b, a).collect()] == ["z"]
    assert b.exceptAll(a).count() == 3


def test_titled_sections(spark, scratch):
    rows = spark.createDataFrame([(2, "b"), (1, "a")], "line_id bigint, line string")
    out = f"{scratch}/sections"
    write_sections([("first", rows, "line", ["line_id"]), ("empty", rows.limit(0), "line", ["line_id"])], out)
    assert read_text_output(out) == ["first", "a", "b", " ", "empty", " "]


M_3_4 = "1,1\t1\n1,2\t2\n1,3\t3\n1,4\t4\n2,1\t0\n2,2\t-1\n2,3\t2\n2,4\t0\n3,1\t5\n3,2\t0\n3,3\t0\n3,4\t1\n"
N_4_2 = "1,1\t1\n1,2\t2\n2,1\t0\n2,2\t2\n3,1\t3\n3,2\t1\n4,1\t-2\n4,2\t4\n"


def test_matrix_files_product_and_format(spark, scratch):
    m = files.read_matrix(spark, write(scratch, "M_3_4", M_3_4))
    n = files.read_matrix(spark, write(scratch, "N_4_2", N_4_2))
    product = {(r.i, r.j): r.v for r in X.multiply(m.cells, n.cells).collect()}
    assert product == {(1, 1): 2, (1, 2): 25, (2, 1): 6, (2, 2): 0, (3, 1): 3, (3, 2): 14}
    out = f"{scratch}/product"
    files.write_matrix(X.multiply_int32(m.cells, n.cells), out)
    assert read_text_output(out)[0] == "(1,1) \t2"
    assert files.shape_from_name("/data/x_y/M_3_4") == (3, 4)
    # Made-up cells for the test: one outside the shape, one given two values.
    outside = files.read_matrix(spark, write(scratch, "M_2_2", "3,1\t1\n1,1\t2\n1,1\t2\n1,2\t1\n1,2\t5\n"))
    assert [(r.i, r.j) for r in outside.cells.collect()] == [(1, 1)]
    assert {r.reason for r in outside.rejects.collect()} == {"out of range", "conflicting values"}


@pytest.mark.parametrize("terms,want", [
    ([0.5, 0.5, 0.5, 0.5], 0), ([2.0, -0.5], 1), ([-0.5, 2.0], 2), ([-1.5, -1.5], -2),
    ([3e9, -1.0], 2147483646), ([5.0, float("nan"), 2.0], 2),
])
def test_int32_running_sum(spark, terms, want):
    df = spark.createDataFrame([([{"t": k, "p": p} for k, p in enumerate(terms)],)],
                               "terms array<struct<t:int,p:double>>")
    assert df.select(int32_running_sum("terms")).first()[0] == want


def test_corpus_index_lines(spark, scratch):
    folder = os.path.join(scratch, "docs")
    os.makedirs(folder)
    write(folder, "a.txt", "fig " * 10 + "pear\n")
    write(folder, "b.txt", "fig\tfig  Fig\npear, pear\n")
    write(folder, "c.txt", "été fig\n")
    write(folder, "d.txt", "")
    write(folder, "e.txt", "C#\x0bx\u00a0y #tag z\n")
    index = TX.inverted_index(TX.term_frequency(files.read_documents(spark, folder)))
    out = f"{scratch}/index"
    files.write_index(index, out)
    assert read_text_output(out) == [
        "#tag\t<1,e.txt> ", "C#\x0bx\u00a0y\t<1,e.txt> ", "Fig\t<1,b.txt> ",
        "fig\t<1,c.txt> <2,b.txt> <10,a.txt> ", "pear\t<1,a.txt> <1,b.txt> ",
        "pear,\t<1,b.txt> ", "z\t<1,e.txt> ", "été\t<1,c.txt> "]
    terms = [line.split("\t")[0] for line in read_text_output(out)]
    assert terms == sorted(terms, key=lambda t: [ord(c) for c in t])


LOG_ROWS = [  # Made-up activity rows for the test.
    (1, 10, 100, 1, 7, "east", "0", "2"), (1, 10, 100, 1, 7, "east", "0", "2"),
    (2, 11, 100, 1, 8, "east", "1", "2"), (3, 12, 101, 1, 8, "east", "2", "2"),
    (2, 11, 100, 1, 8, "east", "1", "0"), (2, 11, 100, 1, 8, "east", "1", "1"),
    (4, 11, 100, 1, 8, "east", "0", "3"), (5, 12, 101, 1, 8, "west", "1", "0"),
    (5, 10, 100, 1, 7, "west", "1", "0"), (6, 12, 101, 1, 8, "west", "1", " 2"),
]


@pytest.fixture()
def small_log(spark):
    import datetime as dt
    t = dt.datetime(2026, 11, 11, 8, tzinfo=dt.timezone.utc)
    rows = [(u, i, c, m, b, a, 1, g, p, t, t) for (u, i, c, m, b, p, g, a) in LOG_ROWS]
    return spark.createDataFrame(rows, USER_LOG_SCHEMA)


def test_log_rankings_and_counts(small_log):
    def rank(df, key):
        return [(r.province, r.rank, r[key], r.n) for r in df.orderBy("province", "rank").collect()]

    assert rank(C.top_items_by_attention(small_log, 2), "item_id") == [
        ("east", 1, 11, 4), ("east", 2, 10, 2), ("west", 1, 10, 1), ("west", 2, 12, 1)]
    assert rank(C.top_items_by_sales(small_log, 2), "item_id") == [("east", 1, 10, 2), ("east", 2, 11, 1)]
    assert rank(C.top_categories_by_sales(small_log, 10), "cat_id") == [("east", 1, 100, 3), ("east", 2, 101, 1)]
    assert C.distinct_buyers(small_log).first().buyers == 3
    g = C.gender_purchase_counts(small_log).first()
    assert (g.gender0_rows, g.gender1_rows, g.ratio) == (2, 1, 2.0)
    assert [(r.brand_id, r.n) for r in C.top_brands_by_views(small_log).orderBy("rank").collect()] == [(8, 2), (7, 1)]


def test_read_relation_types_and_fails_on_bad_value(spark, scratch):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("age", T.IntegerType()), T.StructField("weight", T.StringType())])
    good = files.read_relation(spark, write(scratch, "Ra.txt", RA), schema)
    assert [(r.id, r.weight) for r in good.orderBy("id").collect()][:2] == [(1, "50"), (2, "60.50")]
    bad = files.read_relation(spark, write(scratch, "bad.txt", "1,ann,x,50\n"), schema)
    with pytest.raises(Exception):
        bad.collect()


def test_upsert_is_idempotent_and_later_lines_win(spark, scratch):
    from dunlin.plans.relational import upsert_latest

    first = spark.createDataFrame([(1, "F", "160", 1), (2, "M", "170", 2)], "id bigint, gender string, height string, line_id bigint")
    later = spark.createDataFrame([(1, "F", "161", 5), (3, "M", "180", 6)], "id bigint, gender string, height string, line_id bigint")
    table = f"{scratch}/rb"
    upsert_latest(spark, table, first)
    upsert_latest(spark, table, later)
    once = sorted(tuple(r) for r in upsert_latest(spark, table, later).select("id", "height", "line_id").collect())
    assert once == [(1, "161", 5), (2, "170", 2), (3, "180", 6)]
    again = sorted(tuple(r) for r in upsert_latest(spark, table, first).select("id", "height", "line_id").collect())
    assert again == once


def test_a_line_terminator_makes_a_line_malformed(spark):
    # Made-up lines, each well-formed but for a trailing carriage return.
    from dunlin.sources.matrices import parse_cells

    lines = spark.createDataFrame([(1, "Ra", "7,ann,18\r,60"), (2, "Rb", "7\r,f,170"), (3, "Ra", "7\r,ann,18,60")],
                                  "line_id long, rel string, line string")
    assert parse_ra(lines).rows.count() == parse_rb(lines).rows.count() == 0
    assert parse_cells(spark.createDataFrame([("1,1\t3\r",), ("1,2\t3",)], "line string")).cells.count() == 1


def test_an_unfinished_version_is_not_read(spark, scratch):
    from dunlin.plans.relational import upsert_latest

    rows = lambda *ids: spark.createDataFrame([(i, i, "x") for i in ids], "id long, line_id long, height string")
    upsert_latest(spark, f"{scratch}/t", rows(1, 2, 3))
    rows(9).write.parquet(f"{scratch}/t/version-000002-stopped")  # as a stopped run leaves it
    assert upsert_latest(spark, f"{scratch}/t", rows(4)).count() == 4


def test_products_are_not_shuffled_after_the_join(spark):
    from dunlin.operators.matrix import multiply, multiply_int32

    cells = spark.createDataFrame([(1, 1, 2.0)], "i long, j long, v double")
    for product in (multiply, multiply_int32):
        plan = product(cells, cells, small_n=True)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1


def test_a_short_line_fails_a_read_of_its_first_column(spark, scratch):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("age", T.IntegerType())])
    path = write(scratch, "people.txt", "1,18\n2\n")  # made-up rows, the second without an age
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|Malformed"):
        files.read_relation(spark, path, schema).select("id").collect()


@pytest.mark.parametrize("m,n", [("M", "N_2_2"), ("M_1_3", "N_2_2")])
def test_matrix_files_need_shapes_that_chain(spark, scratch, m, n):
    with pytest.raises(ValueError, match="shape"):
        multiply_text_files(spark, f"{scratch}/{m}", f"{scratch}/{n}")


def test_matrix_files_are_multiplied_and_bad_lines_kept(spark, scratch):
    for name, lines in {"M_1_2": ["1,1\t2", "1,2\t3", "1,3\t9", "1,2\t3\r"], "N_2_1": ["1,1\t5", "2,1\t-1"]}.items():
        with open(f"{scratch}/{name}", "w", newline="") as out:
            out.write("\n".join(lines))
    product = multiply_text_files(spark, f"{scratch}/M_1_2", f"{scratch}/N_2_1", f"{scratch}/out")
    assert [tuple(row) for row in product.collect()] == [(1, 1, 7.0)]
    assert [row.value for row in spark.read.text(f"{scratch}/out").collect()] == ["(1,1) \t7.0"]
    assert {row.line for row in spark.read.parquet(f"{scratch}/out_rejects").collect()} == {"1,3\t9", "1,2\t3\r"}
