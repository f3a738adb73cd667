"""Every job with reference SQL returns exactly what DuckDB computes from it."""

import pytest

from almacen import jobs
from almacen.operators.reference_sql import names, reference_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark, same


@pytest.mark.parametrize("name", names())
def test_small_tables(spark, small_dir, name):
    cols, ref = rows_of_duck(duck(small_dir), reference_sql(name))
    df = getattr(jobs, name)(spark, small_dir)
    assert df.columns == cols
    got = rows_of_spark(df)
    assert same(got, ref), diff(got, ref)


@pytest.mark.parametrize("name", names())
def test_odd_rows(spark, odd_dir, name):
    cols, ref = rows_of_duck(duck(odd_dir), reference_sql(name))
    got = rows_of_spark(getattr(jobs, name)(spark, odd_dir))
    assert same(got, ref), diff(got, ref)
