"""Text written by the jobs over the test tables: layout, order and save modes."""

from __future__ import annotations

import glob
import os

import pytest

from dunlin.plans import commerce, relational


def lines_of(path: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            out.extend(handle.read().split("\n")[:-1])
    return out


def sections(lines: list[str], titles: list[str]) -> dict[str, list[str]]:
    found, k = {}, 0
    for title in titles:
        assert lines[k] == title
        end = lines.index(" ", k + 1)
        found[title] = lines[k + 1:end]
        k = end + 1
    assert k == len(lines)
    return found


def test_selection_sections(spark, odd_dir, scratch):
    result = relational.ra_selection_job(spark, odd_dir, f"{scratch}/sel", quarantine_dir=f"{scratch}/q")
    got = sections(lines_of(f"{scratch}/sel"), list(relational.SELECTION_TITLES))
    for title in relational.SELECTION_TITLES:
        want = [r.line for r in result.filter(result.section == title).orderBy("line_id").collect()]
        assert got[title] == want
    assert spark.read.parquet(f"{scratch}/q").count() > 0


def test_projection_and_set_sections(spark, odd_dir, scratch):
    names = relational.ra_projection_job(spark, odd_dir, f"{scratch}/proj")
    got = sections(lines_of(f"{scratch}/proj"), [relational.PROJECTION_TITLE])
    assert got[relational.PROJECTION_TITLE] == [r.name for r in names.orderBy("line_id").collect()]
    ops = relational.set_operations_job(spark, odd_dir, f"{scratch}/sets")
    got = sections(lines_of(f"{scratch}/sets"), list(relational.SET_SECTIONS))
    for op in relational.SET_SECTIONS:
        assert got[op] == sorted((r.line for r in ops.filter(ops.op == op).collect()),
                                 key=lambda t: t.encode("utf-8"))


def test_existing_output_is_refused_unless_overwrite(spark, sf0001, scratch):
    commerce.attention_top_items_job(spark, sf0001, f"{scratch}/att")
    with pytest.raises(Exception, match="already exists"):
        commerce.attention_top_items_job(spark, sf0001, f"{scratch}/att")
    commerce.attention_top_items_job(spark, sf0001, f"{scratch}/att", mode="overwrite")
    assert len(lines_of(f"{scratch}/att")) == commerce.attention_top_items_job(spark, sf0001).count()


def test_relational_jobs_read_text_files(spark, sf0001, scratch):
    from dunlin.plans.relational import relational_algebra_run, rel_lines

    lines = rel_lines(spark, sf0001).orderBy("line_id").collect()
    os.makedirs(f"{scratch}/text")
    for rel in ("Ra", "Rb", "Ra1", "Ra2"):
        with open(f"{scratch}/text/{rel}.txt", "w", encoding="utf-8") as out:
            out.writelines(row["line"] + "\n" for row in lines if row["rel"] == rel)
    from_table = relational_algebra_run(spark, sf0001, f"{scratch}/a").collect()
    assert relational_algebra_run(spark, f"{scratch}/text", f"{scratch}/b").collect() == from_table
    ages = [row["line"].split(",")[2] for row in lines if row["rel"] == "Ra" and row["line"].count(",") == 3]
    young = sum(int(age) <= 18 for age in ages if age.lstrip("-").isascii() and age.lstrip("-").isdigit())
    assert from_table[0]["data_lines"] == young
    assert spark.read.parquet(f"{scratch}/b_rejects/selection").count() > 0
