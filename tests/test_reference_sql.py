"""Each job with a reference SQL file beside its code matches that SQL run by DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

import stakelens.plans
from stakelens import jobs
from tests.conftest import assert_same_rows, duck

SQL_DIR = Path(stakelens.plans.__file__).parent
QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    result = getattr(jobs, name)(spark, folder)
    con = duck(folder)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    expected = con.execute(sql)
    columns = [d[0] for d in expected.description]
    assert columns == result.columns
    assert_same_rows(result, expected.fetchall())
