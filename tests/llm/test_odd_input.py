"""Every operator on nulls, repeated rows, empty and very long texts, clashing column names and empty tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from dunlin.llm import (
    exact_dedup, fill_middle, hilbert_shards, merkle, packing, personal_data, quality_rules, secrets, simhash, source_mix,
    suffix_dedup,
)
from tests.llm.rows import documents, odd_documents

PER_ROW = {
    "secrets": secrets.scan,
    "personal data": personal_data.find_personal_data,
    "quality ledger": lambda df: quality_rules.with_ledger(df, "text", "measured", "bits"),
    "exact duplicates": exact_dedup.duplicate_report,
    "near duplicates": simhash.near_duplicates,
    "shards": lambda df: hilbert_shards.assign_shards(df, ["lang", "source", "n_chars"], "doc_id"),
    "mix": source_mix.mix,
    "manifest": lambda df: merkle.prove(df.withColumn("leaf", merkle.row_digest(df.columns))),
    "repeated passages": suffix_dedup.remove_repeats,
    "fill in the middle": fill_middle.fill_middle,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_row_per_input_row(spark, name):
    df = odd_documents(spark)
    assert len(PER_ROW[name](df).collect()) == df.count()


@pytest.mark.parametrize("name", PER_ROW)
def test_empty_table_gives_empty_table(spark, name):
    assert PER_ROW[name](documents(spark, [], clashing=True)).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_the_columns_they_got(spark, name, stage):
    df = odd_documents(spark)
    assert stage(spark, df, "").schema.names == df.schema.names
    assert stage(spark, df, "").count() > 0
    assert stage(spark, df.where("false"), "").collect() == []


def test_packing_takes_every_row(spark):
    df = odd_documents(spark)
    ranks = packing.default_ranks()
    rows = packing.pack(df, "doc_id", "text", ranks).collect()
    assert sum(row["start"] == 0 for row in rows) == df.count()
    assert packing.pack(df.where("false"), "doc_id", "text", ranks).collect() == []
    assert os.path.exists(ranks)


def test_exactly_one_row_of_each_text_stays(spark):
    df = odd_documents(spark)
    kept = exact_dedup.drop_duplicates(df)
    digests = [row[0] for row in kept.select(exact_dedup.text_digest("text")).collect()]
    assert len(digests) == len(set(digests)) == df.select(exact_dedup.text_digest("text")).distinct().count()
    report = exact_dedup.duplicate_report(df).where("kept")
    assert sorted(row["text_sha256"] for row in report.collect()) == sorted(digests)
    assert {row["doc_id"] for row in kept.collect()} == {1, 3, 4, None, 6, 7, 8, 9}
