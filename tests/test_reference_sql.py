"""Each job compared with the SQL constant stating what it returns, run by DuckDB over the
same Parquet tables (sf0.001 and the table copy with nulls, repeats and repeated keys)."""

import datetime as dt
import math
import os

import duckdb
import pytest

from claimbench.plans import  measurement

TABLES = ["projects", "project_patents", "patents", "patent_claims", "jobs", "job_results", "claim_labels", "label_sheets", "label_manifests"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda row: tuple((x is None, str(x)) for x in row))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield path, con
    con.close()


def test_strict_parsing_fails_on_both_engines(spark, source):
    path, con = source
    with pytest.raises(Exception, match="invalid essentiality_likelihood text"):
        measurement.parse_score_strict_report(spark, path).collect()
    with pytest.raises(Exception, match="invalid essentiality_likelihood text"):
        con.execute(measurement.PARSE_SCORE_STRICT_SQL).fetchall()
