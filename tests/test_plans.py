"""Physical plans: no Python in the hot path, no nested loops, filters reach the scan."""

import pytest

from twinstore.plans import reads, reports


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return f"{data_dir}/sf0.001"


REPORTS = [
    reports.key_diff_both_ways,
    reports.reconcile_station_summary,
    reports.changed_rows_by_key,
    reports.null_safe_compare_readings,
    reports.subtract_rows_query,
    reports.multiset_row_diff,
    reports.left_join_null_safe_query,
]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_stay_on_the_jvm_without_nested_loops(spark, sf_dir, job):
    plan = executed(job(spark, sf_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_partitioned_scan_uses_several_partitions_and_pushes_bounds(spark, sf_dir):
    df = reads.partitioned_table_scan(spark, sf_dir, slices=4)
    assert df.rdd.getNumPartitions() > 1
    assert "PushedFilters: [IsNotNull(id), GreaterThanOrEqual(id" in executed(df) or "GreaterThanOrEqual(id" in executed(df)


def test_typed_read_prunes_columns(spark, sf_dir):
    plan = executed(reads.read_table_typed(spark, sf_dir).select("id"))
    assert "ReadSchema: struct<id:bigint>" in plan


def test_null_key_filter_is_pushed_to_the_scan(spark, sf_dir):
    plan = executed(reports.null_key_rows(spark, sf_dir))
    assert "PushedFilters: [IsNull(date)]" in plan


def test_copy_and_sync_differences_stay_on_the_jvm(spark, sf_dir):
    from twinstore.plans.copy import from_documents, to_documents
    from twinstore.plans.inputs import documents, table_rows
    from twinstore.plans.sync import missing_documents_for_table, missing_rows_for_collection

    t, d = table_rows(spark, sf_dir), documents(spark, sf_dir)
    frames = [
        missing_rows_for_collection(t, d),
        missing_documents_for_table(d, t),
        to_documents(t.drop("id"), 1),
        from_documents(d).distinct(),
    ]
    for df in frames:
        plan = executed(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert bad not in plan


def test_copy_of_a_keyed_table_has_no_shuffle(spark, sf_dir):
    from twinstore.plans.copy import to_documents
    from twinstore.plans.inputs import table_rows

    plan = executed(to_documents(table_rows(spark, sf_dir).drop("id"), 1))
    assert "Exchange" not in plan


def test_row_counts_use_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(reports, "ROWS_AT_ONCE", 10)
    rows = spark.range(500).selectExpr("cast(id % 50 as string) as station", "date_add(date'2024-01-01', cast(id % 50 as int)) as date", "cast(id % 100 as double) as t")
    counted = reports.row_counts(rows, "table", payload=["station", "date", "t"])
    plan = executed(counted)
    assert plan.count(", 51), REPARTITION_BY_NUM") == 2 and "hashpartitioning(station#" in plan and ", 4)" not in plan
    assert tuple(counted.first()) == ("table", 500, 100, 50, 0)
