"""Matrix jobs against their SQL statements, at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from dunlin.plans import matrix as X
from tests.oracle import assert_same_rows, duck

CASES = [
    (X.parse_matrix_cells, X.PARSE_MATRIX_CELLS_SQL),
    (X.matrix_multiply_job, X.MATRIX_MULTIPLY_JOB_SQL),
    (X.matrix_multiply_int32, X.MATRIX_MULTIPLY_INT32_SQL),
    (X.matrix_power_chain, X.MATRIX_POWER_CHAIN_SQL),
    (X.matrix_shape_check, X.MATRIX_SHAPE_CHECK_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), duck(tables), sql)
