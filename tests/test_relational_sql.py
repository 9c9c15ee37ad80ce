"""Relational-algebra queries against their SQL statements, at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from dunlin.plans import relational as R
from tests.oracle import assert_same_rows, duck

CASES = [
    (R.parse_ra_lines, R.PARSE_RA_LINES_SQL),
    (R.parse_rb_lines, R.PARSE_RB_LINES_SQL),
    (R.ra_selection_job, R.RA_SELECTION_JOB_SQL),
    (R.ra_projection_job, R.RA_PROJECTION_JOB_SQL),
    (R.set_operations_job, R.SET_OPERATIONS_JOB_SQL),
    (R.typed_set_operations, R.TYPED_SET_OPERATIONS_SQL),
    (R.connection_job, R.CONNECTION_JOB_SQL),
    (R.merge_latest_by_id, R.MERGE_LATEST_BY_ID_SQL),
    (R.unmatched_join_keys, R.UNMATCHED_JOIN_KEYS_SQL),
    (R.strict_merge_by_id, R.STRICT_MERGE_BY_ID_SQL),
    (R.rb_upsert_latest, R.RB_UPSERT_LATEST_SQL),
    (R.relational_sections, R.RELATIONAL_SECTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), duck(tables), sql)


def test_run_reports_how_many_lines_each_job_wrote(spark, odd_dir):
    sections = dict(duck(odd_dir).execute(f"SELECT section, sum(copies) FROM ({R.RELATIONAL_SECTIONS_SQL}) s GROUP BY section").fetchall())
    report = {row["job"]: row["data_lines"] for row in R.relational_algebra_run(spark, odd_dir).collect()}
    total = lambda names: sum(sections.get(name, 0) for name in names)
    assert report == {"selection": total(R.SELECTION_TITLES), "projection": total(["name"]),
                      "set_operations": total(R.SET_SECTIONS), "connection": total(["connection"])}
