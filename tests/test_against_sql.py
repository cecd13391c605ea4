"""Every query that has a SQL statement returns the same rows as DuckDB does.

Both engines read the same Parquet tables: the regular sample and the small
copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from flightmart.operators.sql import available, statement
from flightmart.plans import entrypoints
from tests.conftest import duck, rows_equal

NAMES = available()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    got = getattr(entrypoints, name)(spark, base)
    con = duck(base)
    want = con.execute(statement(name))
    want_cols = [d[0] for d in want.description]
    want_rows = want.fetchall()
    assert got.columns == want_cols
    rows_equal(got.collect(), want_rows)
