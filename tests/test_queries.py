"""Each job on the sf0.01 snapshot against its reference SQL, run in DuckDB over the same tables."""

import duckdb
import pytest

from helpers import rows
from twinstore.plans import copy, exports, imports, reads, reports, transform, tutorial

TABLES = ["daytemperature", "weather_archive", "archive_lines", "temperature_csv_lines", "movie_ratings",
          "rating_csv_lines", "user_lines"]

CASES = [
    (copy.copy_table_to_documents, copy.TABLE_ROWS_ONE_DAY_LATER_SQL),
    (copy.copy_table_to_documents_dedup_payload, copy.DISTINCT_TABLE_PAYLOADS_SQL),
    (copy.copy_ratings_to_documents, copy.DISTINCT_RATING_ROWS_SQL),
    (copy.roundtrip_table_through_documents, copy.DISTINCT_TABLE_PAYLOADS_SQL),
    (reads.read_table_typed, reads.TABLE_ROWS_SQL),
    (reads.read_documents_typed, reads.DOCUMENTS_AS_RECORDS_SQL),
    (reads.read_ratings_typed, reads.RATINGS_WITH_INSTANTS_SQL),
    (reads.partitioned_table_scan, reads.TABLE_ROWS_SQL),
    (exports.export_table_csv, exports.TABLE_ROWS_SQL),
    (exports.export_table_json, exports.TABLE_ROWS_SQL),
    (exports.export_documents_json, exports.DOCUMENTS_AS_STORED_SQL),
    (exports.export_ratings_csv, exports.RATING_ROWS_SQL),
    (imports.import_archive_json_lines, imports.VALID_ARCHIVE_DOCUMENTS_SQL),
    (imports.import_table_csv_export, imports.VALID_TABLE_CSV_ROWS_SQL),
    (imports.import_rating_csv, imports.VALID_RATING_LINES_SQL),
    (imports.archive_lines_unknown_fields, imports.ARCHIVE_LINES_WITH_UNDECLARED_FIELDS_SQL),
    (reports.null_safe_compare_readings, reports.READING_AGREEMENT_SQL),
    (reports.key_diff_both_ways, reports.KEYS_HELD_BY_ONE_STORE_SQL),
    (reports.changed_rows_by_key, reports.ROWS_CHANGED_UNDER_KEY_SQL),
    (reports.reconcile_station_summary, reports.STATION_KEY_AGREEMENT_SQL),
    (reports.duplicate_key_report, reports.REPEATED_TABLE_KEYS_SQL),
    (reports.duplicate_documents_ignoring_id, reports.DOCUMENTS_EQUAL_BUT_ID_SQL),
    (reports.multiset_row_diff, reports.PAYLOAD_EXCESS_IN_TABLE_SQL),
    (reports.distinct_row_diff, reports.TABLE_PAYLOADS_NO_DOCUMENT_CARRIES_SQL),
    (reports.store_row_counts, reports.ROWS_PAYLOADS_AND_KEYS_PER_STORE_SQL),
    (reports.null_key_rows, reports.ROWS_WITH_NULL_DATE_SQL),
    (reports.left_join_null_safe_query, reports.TABLE_ROWS_WITH_MATCHING_DOCUMENTS_SQL),
    (reports.subtract_rows_query, reports.TABLE_ROWS_EQUAL_TO_NO_DOCUMENT_SQL),
    (reports.repair_shifted_document_dates, reports.KYIV_WRITER_DATES_SQL),
    (reports.station_gap_report, reports.DAYS_NEITHER_STORE_HOLDS_SQL),
    (transform.apply_schema_query, transform.TABLE_WITH_TEXT_DATES_SQL),
    (transform.replace_columns_query, transform.TABLE_WITH_NEXT_DAY_SQL),
    (tutorial.distinct_ratings_sorted, tutorial.RATING_VALUES_ASCENDING_SQL),
    (tutorial.movie_ids_over_view, tutorial.MOVIE_IDS_SQL),
    (tutorial.count_user_lines, tutorial.LINES_PER_FILE_SQL),
    (tutorial.parse_user_lines, tutorial.LATEST_USER_RECORDS_SQL),
]


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf_dir, duck, job, sql):
    got = job(spark, sf_dir).collect()
    assert rows(got) == rows(duck.execute(sql).fetchall())


def test_distinct_ratings_order_is_part_of_the_result(spark, sf_dir, duck):
    got = [r[0] for r in tutorial.distinct_ratings_sorted(spark, sf_dir).collect()]
    want = [r[0] for r in duck.execute(tutorial.RATING_VALUES_ASCENDING_SQL).fetchall()]
    assert got == want
    assert None not in got or got[0] is None


def test_apply_schema_rejects_keep_id(spark, sf_dir, duck, scratch):
    transform.apply_schema_query(spark, sf_dir, rejects_path=scratch + "/rejects")
    rejected = sorted(r["id"] for r in spark.read.parquet(scratch + "/rejects").collect())
    assert rejected == sorted(r[0] for r in duck.execute("SELECT id FROM daytemperature WHERE date IS NULL").fetchall())


def test_imports_account_for_every_line(spark, sf_dir, scratch):
    imports.import_archive_json_lines(spark, sf_dir, out_path=scratch + "/a")
    landed = spark.read.parquet(scratch + "/a")
    total = spark.read.parquet(f"{sf_dir}/archive_lines.parquet").count()
    assert landed.count() == total
    assert landed.where("status = 'invalid'").where("value IS NULL").count() == 0


def test_sync_plan_preview(spark, sf_dir, duck):
    from twinstore.plans.sync import ROWS_EACH_SYNC_WOULD_WRITE_SQL, sync_plan_preview

    assert rows(sync_plan_preview(spark, sf_dir).collect()) == rows(duck.execute(ROWS_EACH_SYNC_WOULD_WRITE_SQL).fetchall())


def test_quarantine_summary_accounts_for_every_line(spark, sf_dir, duck):
    got = imports.import_quarantine_summary(spark, sf_dir).collect()
    for source in ("archive_lines", "temperature_csv_lines", "rating_csv_lines", "user_lines"):
        mine = [r for r in got if r["source"] == source]
        total = duck.execute(f"SELECT count(*) FROM {source}").fetchone()[0]
        assert sum(r["n_valid"] + r["n_invalid"] + r["n_skipped"] for r in mine) == total
    valid = sum(r["n_valid"] for r in got if r["source"] == "rating_csv_lines")
    assert valid == duck.execute(f"SELECT count(*) FROM ({imports.VALID_RATING_LINES_SQL})").fetchone()[0]


def test_conversion_queries(spark, sf_dir, duck):
    from pyspark.sql import functions as F

    from twinstore.plans import conversions
    from twinstore.records import DAILY_TEMPERATURE

    table = duck.execute(conversions.TABLE_ROWS_SQL).fetchall()
    assert rows(conversions.table_from_json(spark, sf_dir).collect()) == rows(table)
    lines = conversions.table_as_delimited(spark, sf_dir)
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DAILY_TEMPERATURE.fields)
    parsed = lines.select(F.from_csv("line", ddl, {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}).alias("r")).select("r.*")
    assert rows(parsed.collect()) == rows(table)
    for case in ["missing_by_key", "date_instant_roundtrip", "distinct_rows"]:
        job, sql = {
            "missing_by_key": (conversions.table_rows_missing_from_documents, conversions.TABLE_ROWS_WITHOUT_DOCUMENT_KEY_SQL),
            "date_instant_roundtrip": (conversions.day_instant_roundtrip, conversions.DAYS_AND_THEIR_INSTANTS_SQL),
            "distinct_rows": (conversions.distinct_documents, conversions.DISTINCT_DOCUMENT_PAYLOADS_SQL),
        }[case]
        assert rows(job(spark, sf_dir).collect()) == rows(duck.execute(sql).fetchall()), case


ODD_CASES = [c for c in CASES if c[0].__module__.endswith(("reports", "imports", "tutorial", "reads"))]


@pytest.fixture(scope="module")
def odd_duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/odd/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_on_odd_rows(spark, data_dir, odd_duck, job, sql):
    """The same jobs on a copy of the tables with extra nulls, repeated rows and repeated keys."""
    got = job(spark, f"{data_dir}/odd").collect()
    assert rows(got) == rows(odd_duck.execute(sql).fetchall())


def test_sketch_estimates_within_two_percent_at_larger_scale(spark, data_dir):
    from twinstore.plans import estimates

    sf = f"{data_dir}/sf0.1"
    con = duckdb.connect()
    for t in ("daytemperature", "weather_archive"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    exact_table = con.execute("SELECT count(*) FROM (SELECT DISTINCT station, date FROM daytemperature)").fetchone()[0]
    exact_docs = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT station, CAST(date AT TIME ZONE 'UTC' AS DATE) FROM weather_archive)"
    ).fetchone()[0]
    exact_missing = con.execute(
        """SELECT count(*) FROM (SELECT DISTINCT station, date FROM daytemperature) a
           WHERE NOT EXISTS (SELECT 1 FROM weather_archive b WHERE a.station IS NOT DISTINCT FROM b.station
                             AND a.date IS NOT DISTINCT FROM CAST(b.date AT TIME ZONE 'UTC' AS DATE))"""
    ).fetchone()[0]
    got = {r["store"]: r["n_keys_estimate"] for r in estimates.approx_distinct_keys(spark, sf).collect()}
    assert abs(got["table"] - exact_table) <= 0.02 * exact_table
    assert abs(got["documents"] - exact_docs) <= 0.02 * exact_docs
    m = estimates.approx_missing_key_count(spark, sf).first()
    assert abs(m["missing_estimate"] - exact_missing) <= 0.02 * exact_table
    assert abs(m["table_keys_estimate"] - exact_table) <= 0.02 * exact_table


def test_impute_matches_numpy_least_squares_on_the_table(spark, sf_dir):
    import numpy as np
    import pandas as pd

    from twinstore.plans.estimates import impute_missing_readings
    from twinstore.records import READINGS

    df = pd.read_parquet(f"{sf_dir}/daytemperature.parquet")
    expected = {}
    for station, g in df[df["station"].notna()].groupby("station"):
        full = g.dropna(subset=READINGS)
        gaps = g[g[READINGS].isna().sum(axis=1) == 1]
        for t, target in enumerate(READINGS):
            others = [r for r in READINGS if r != target]
            x = np.column_stack([np.ones(len(full)), full[others].to_numpy()])
            if len(full) < 10 or np.linalg.matrix_rank(x) < 4:
                continue
            coef = np.linalg.lstsq(x, full[target].to_numpy(), rcond=None)[0]
            for _, row in gaps[gaps[target].isna()].iterrows():
                expected[(int(row["id"]), target)] = coef[0] + coef[1:] @ row[others].to_numpy(dtype=float)
    got = {(r["id"], r["reading"]): r["imputed"] for r in impute_missing_readings(spark, sf_dir).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-6)


def test_review_sample_bound_and_repeatability(spark, data_dir):
    import math

    from twinstore.plans.estimates import sample_rows_for_review

    sf = f"{data_dir}/sf0.1"
    n = spark.read.parquet(f"{sf}/daytemperature.parquet").count()
    a = sorted(r["id"] for r in sample_rows_for_review(spark, sf).collect())
    b = sorted(r["id"] for r in sample_rows_for_review(spark, sf).collect())
    assert a == b and len(set(a)) == len(a)
    assert abs(len(a) - 0.001 * n) <= 4 * math.sqrt(0.001 * n) + 2


def test_apply_schema_strict_fails_naming_the_column(spark, sf_dir, duck):
    if duck.execute("SELECT count(*) FROM daytemperature WHERE date IS NULL").fetchone()[0] == 0:
        pytest.skip("no row breaks the requirement")
    with pytest.raises(Exception, match="date"):
        transform.apply_schema_query(spark, sf_dir, mode="strict").collect()
