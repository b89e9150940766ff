"""Publishing tables: failures keep the previous version readable."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitreport.plans import jobs
from pitreport.sources.sinks import VersionedTable, publish_view, refresh_table


def test_failed_refresh_keeps_old_rows(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/sink_test")
    table.publish(spark.createDataFrame([(1, dt.date(2022, 1, 1))], "id_ int, ref_date date"))
    # A replacement whose computation fails part way through the write.
    bad = spark.range(10).select(
        F.lit(1).alias("id_"), F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.current_date()).alias("ref_date")
    )
    result = refresh_table(bad, table)
    assert result.status is False and "boom" in result.error
    assert [tuple(r) for r in table.read().collect()] == [(1, dt.date(2022, 1, 1))]


def test_set_run_date_twice_leaves_one_row(spark, data_dir):
    source = str(data_dir / "sf0.001")
    new = dt.date(2023, 3, 31)
    for _ in range(2):
        status = jobs.set_run_date(spark, source, new).collect()
        assert [tuple(r) for r in status] == [(True, None)]
    view = spark.table(jobs.RUN_DATE_VIEW).collect()
    assert [tuple(r) for r in view] == [(1, new)]
    # The view follows later changes.
    jobs.set_run_date(spark, source, dt.date(2022, 8, 5))
    assert [tuple(r) for r in spark.table(jobs.RUN_DATE_VIEW).collect()] == [(1, dt.date(2022, 8, 5))]


def test_publish_view_projects_columns(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/view_test")
    table.publish(spark.createDataFrame([(1, dt.date(2022, 1, 1), "x")], "id_ int, ref_date date, extra string"))
    assert publish_view(spark, "view_test", table, ["id_", "ref_date"]).columns == ["id_", "ref_date"]


def test_export_table_keeps_row_order(spark, data_dir):
    rows = jobs.export_report(spark, str(data_dir / "sf0.01")).collect()
    keys = [(r.entityid2 is None, r.entityid2, r.publish_date is None, r.publish_date) for r in rows]
    assert keys == sorted(keys)


def test_uncommitted_version_is_ignored(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/interrupted_test")
    committed = table.publish(spark.createDataFrame([(1,)], "x int"))
    # Data written under a newer version name without a manifest row, as an
    # interrupted publish would leave it.
    spark.createDataFrame([(2,)], "x int").write.parquet(table.version_path("99999999999999999999-ffffffff"))
    assert table.current_version() == committed
    assert [r.x for r in table.read().collect()] == [1]
