"""Jobs compared with the SQL that states what they return, run by DuckDB over the same tables."""

import os
from collections import Counter

import duckdb
import pytest

from claimbench.llm import exact_copies, neighbours


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql, table", [
    (exact_copies.exact_copies, exact_copies.EXACT_COPIES_SQL, "documents"),
    (neighbours.nearest_embeddings, neighbours.NEAREST_EMBEDDINGS_SQL, "embeddings"),
])
def test_job_matches_its_sql(spark, data_root, folder, job, sql, table):
    source = os.path.join(data_root, folder)
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}/{table}.parquet')")
        wanted = db.execute(sql).fetchall()
    assert Counter(tuple(row) for row in job(spark, source).collect()) == Counter(wanted) and wanted
