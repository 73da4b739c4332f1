"""Every query that has reference SQL returns exactly the rows DuckDB computes."""

from pathlib import Path

import pytest

from strongbox.queries import catalog, inspect, jobs, lifecycle, transfer

from oracle import duckdb_over, rows_of

SQL_DIR = Path(__file__).resolve().parents[1] / "strongbox" / "queries" / "sql"
MODULES = [inspect, catalog, jobs, lifecycle, transfer]


def query_function(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        path = data_root.parent / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, folder, name):
    got = rows_of(query_function(name)(spark, folder).collect())
    want = rows_of(duckdb_over(folder).sql((SQL_DIR / f"{name}.sql").read_text()).fetchall())
    assert got == want
