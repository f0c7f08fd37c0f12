"""Streams and maintenance jobs against the batch jobs that must give the same rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from poolscope import jobs, schemas
from poolscope.operators import analysis as A
from poolscope.operators import reports as R

from tests.helpers import assert_same
from tests.test_snapshot_load import page, pool


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def parted(spark, tmp_path_factory):
    """Tables that are folders of part files: made-up pages of three polls, and an empty store."""
    root = str(tmp_path_factory.mktemp("parted"))
    pages = [page(60, 0, [pool("P1", "A-B")]), page(120, 0, [pool("P1", "A-B"), pool("P2", "A-B")]),
             page(180, 0, [pool("P1", "A-B")]), (180, 1, "<html>")]
    for name, rows, schema in (("api_pages", pages, schemas.API_PAGE), ("tokens", [], schemas.TOKENS),
                               ("pairs", [], schemas.PAIRS), ("pair_history", [], schemas.PAIR_HISTORY)):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{root}/{name}.parquet")
    return root


def test_the_streaming_load_reads_part_files(spark, parted):
    times = [r.created_at.minute for r in jobs.stream_refresh_load(spark, parted).collect()]
    assert sorted(times) == [1, 2, 2, 3]


def test_the_streamed_analysis_reads_part_files(spark, parted):
    streamed = jobs.stream_analysis_refresh(spark, parted).toPandas()
    assert len(streamed) > 0
    assert_same(streamed, jobs.minute_refresh(spark, parted).toPandas(), rtol=1e-6, atol=1e-6)


def test_the_archive_stream_reads_part_files(spark, parted):
    assert_same(jobs.stream_archive(spark, parted).toPandas(), jobs.archive_pages(spark, parted).toPandas())
    assert jobs.stream_archive(spark, parted).count() == 4


def test_the_streamed_quarantine_reads_part_files(spark, parted):
    assert [(r.created_at, r.page) for r in jobs.stream_page_rejects(spark, parted).collect()] == [(180, 1)]


def test_the_streamed_churn_reads_part_files(spark, parted):
    rows = jobs.stream_pool_churn(spark, parted).orderBy("created_at").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, None, None), (2, 1, 0), (1, 0, 1)]


def test_quarantine_of_the_stream_equals_the_batch(spark, folder):
    assert_same(jobs.stream_page_rejects(spark, folder).toPandas(), jobs.rejected_pairs(spark, folder).toPandas())


def test_churn_of_the_stream_equals_the_batch(spark, folder):
    expected = R.pool_churn(jobs.snapshot_from_pages(spark, folder))
    assert_same(jobs.stream_pool_churn(spark, folder).toPandas(), expected.toPandas())


def test_both_refreshes_store_the_analysis_of_the_final_history(spark, folder):
    streamed = jobs.stream_analysis_refresh(spark, folder).toPandas()
    assert len(streamed) > 0
    assert_same(streamed, jobs.minute_refresh(spark, folder).toPandas(), rtol=1e-6, atol=1e-6)


def test_compaction_keeps_every_row_of_its_day_and_no_other(spark, folder):
    day = dt.date(2026, 5, 5)
    got = jobs.compact_history_day(spark, folder, day)
    expected = jobs._history(spark, folder).where(F.to_date("created_at") == F.lit(day)).select(*got.columns)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).isEmpty()


def test_created_tables_are_listed_with_their_types(spark, folder):
    rows = {(r.table_name, r.column_name): r for r in jobs.create_store(spark, folder).collect()}
    assert len(rows) == 3 + 9 + 6 + 15
    assert {k for k, r in rows.items() if r.nullable} == {
        ("tokens", "symbol"), ("pair_history", "cumulative_fee_volume"), ("v_pair_history", "symbol_x"),
        ("v_pair_history", "symbol_y"), ("v_pair_history", "cumulative_fee_volume")}
    assert {k for k, r in rows.items() if r.column_default == "false"} == {("pairs", "hide"), ("pairs", "is_blacklisted")}
    assert rows["v_pair_history", "created_at"].data_type == "TIMESTAMP_NTZ"


def test_latest_rows_are_the_last_of_each_pool(spark):
    rows = spark.createDataFrame([(1, 0, "a"), (1, 2, "c"), (1, 1, "b"), (2, 0, "d")], "pair_id INT, _i INT, v STRING")
    assert sorted(r.v for r in A.latest_rows(rows).collect()) == ["c", "d"]
