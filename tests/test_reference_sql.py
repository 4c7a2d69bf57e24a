"""Every dataset job against its reference SQL, on the small and the dirty tables."""

from __future__ import annotations

import decimal
import math

import duckdb
import pytest

from pluvia.plans import jobs
from pluvia.plans.reference_sql import REFERENCE_SQL

TABLES = ("obs_lines", "daily_lines", "corpus_lines", "weather_requests")
SCALES = ("sf0.001", "odd")
CASES = [name for name in REFERENCE_SQL if hasattr(jobs, name)]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def _rows(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=SCALES)
def dataset(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, dataset, name):
    root, con = dataset
    try:
        df = getattr(jobs, name)(spark, root)
        got, cols = _rows(df.collect()), df.columns
    except Exception as exc:
        # The strict cleaning refuses input with malformed lines.
        assert name == "clean_observations_strict", exc
        assert "malformed observation line" in str(exc)
        return
    res = con.execute(REFERENCE_SQL[name])
    want, want_cols = _rows(res.fetchall()), [d[0] for d in res.description]
    assert cols == want_cols
    assert got == want
