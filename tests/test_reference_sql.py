"""Every job with reference SQL returns the same bag of rows as that SQL run in DuckDB."""

import pytest

from tableferry.plans import jobs
from tests.compare import duckdb_rows, rows, same_bag

SQL = jobs.reference_sql()
ORDERED = {"catalog_base_columns"}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    from tests.conftest import data_dir
    import os

    d = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = getattr(jobs, name)(spark, d)
    got = df.collect()
    names, want = duckdb_rows(d, SQL[name])
    assert df.columns == names
    if name in ORDERED:
        key = [names.index(c) for c in ("table_schema", "table_name", "ordinal_position")]
        pick = lambda rs: [tuple(r[i] for i in key) for r in rows(rs)]
        assert pick(got) == pick(want)
    assert same_bag(got, want), f"{name}: {len(got)} rows against {len(want)}"
