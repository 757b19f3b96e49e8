"""Jobs with reference SQL return exactly what the SQL states, on clean and odd tables."""

import pytest

from creditreg.plans import lakes, register
from creditreg.plans.reference_sql import reference_sql
from tests.compare import diff, duckdb_rows, spark_rows

SQL = reference_sql()
JOBS = {name: getattr(module, name) for name in SQL for module in (register, lakes) if hasattr(module, name)}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    df = JOBS[name](spark, tables_dir)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duckdb_rows(tables_dir, SQL[name], cols)
    only_spark, only_sql = diff(got, want)
    assert got == want, f"{name}: spark-only {only_spark}; sql-only {only_sql}"
