"""Profiling figures of small logs."""

from apirisk import schemas
from apirisk.plans.profiling import table_shape


def test_shape_lists_every_column_with_the_row_count(spark):
    log = spark.createDataFrame([(1,), (2,), (2,)], "Seq long").selectExpr("Seq", "timestamp_ntz'2026-03-02' AS Timestamp", "'a' AS Username")
    assert [tuple(r) for r in table_shape(log).orderBy("position").collect()] == [
        (1, "Seq", "bigint", 3), (2, "Timestamp", "timestamp_ntz", 3), (3, "Username", "string", 3)]
    empty = table_shape(spark.createDataFrame([], schemas.CLEAN_LOG_SCHEMA)).collect()
    assert len(empty) == 11 and {r.n_rows for r in empty} == {0}
