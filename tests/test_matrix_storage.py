import os

import pytest
from pyspark.sql import functions as F

from wattlab.operators import matrix as M


@pytest.fixture()
def entries(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "matrix_entries.parquet"))


def test_products_leave_the_entries_where_they_are(spark, entries):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with M.StoredMatrix(spark, entries) as a:
            ones = M.saved(M.ones_vector(a.by("j")), "ones")
            plan = a.gram_multiply(ones)._jdf.queryExecution().executedPlan().toString()
            # The vector moves to the buckets, and partial sums do after each product.
            assert plan.count("Bucketed: true") == 2 and plan.count("Exchange") == 4, plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_sliced_rows_and_columns_give_the_same_norm(spark, entries):
    whole = {r.matrix_id: r.norm for r in M.spectral_norm(spark, entries, rounds=2).collect()}
    sliced = {r.matrix_id: r.norm for r in M.spectral_norm(spark, entries, rounds=2, slice_size=50).collect()}
    assert whole == pytest.approx(sliced, rel=1e-9) and len(whole) > 0
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("matrix_")]


def test_grid_refuses_a_cell_that_occurs_twice(spark):
    from wattlab.operators.compare import metric_matrix

    cells = spark.createDataFrame([("go", "fasta", 1.0), ("go", "fasta", 2.0)], "language string, benchmark string, x double")
    assert metric_matrix(cells.limit(1), "x").count() == 1
    with pytest.raises(Exception, match="more than one row"):
        metric_matrix(cells, "x").collect()
