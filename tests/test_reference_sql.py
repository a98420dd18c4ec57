"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_root
from thermohub.plans.catalog import JOBS
from thermohub.plans.sql import reference_sql

SQL = reference_sql()


def _datasets():
    out = ["sf0.01"]
    if (data_root() / "odd").exists():
        out.append("odd")
    return out


@pytest.mark.parametrize("dataset", _datasets())
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, name, dataset):
    data_dir = str(data_root() / dataset)
    result = JOBS[name](spark, data_dir)
    columns = result.columns
    spark_rows = [tuple(r) for r in result.collect()]
    con = duck(data_dir)
    ref = con.execute(SQL[name])
    ref_cols = [d[0] for d in ref.description]
    assert ref_cols == columns, f"{name}: columns {columns} vs reference {ref_cols}"
    assert_same(spark_rows, ref.fetchall(), columns, f"{name}/{dataset}")
