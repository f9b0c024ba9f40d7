from twinstore.__main__ import main


def test_cli_writes_the_result(spark, data_dir, scratch):
    out = scratch + "/summary"
    assert main(["plans.reports:store_row_counts", f"{data_dir}/sf0.001", out]) == 0
    got = {r["store"]: r["n_rows"] for r in spark.read.parquet(out).collect()}
    assert got == {
        "table": spark.read.parquet(f"{data_dir}/sf0.001/daytemperature.parquet").count(),
        "documents": spark.read.parquet(f"{data_dir}/sf0.001/weather_archive.parquet").count(),
    }


def test_cli_csv_output(spark, data_dir, scratch):
    out = scratch + "/lines"
    assert main(["plans.tutorial:count_user_lines", f"{data_dir}/sf0.001", out, "--format", "csv"]) == 0
    got = {r["file"]: int(r["n_lines"]) for r in spark.read.option("header", "true").csv(out).collect()}
    lines = spark.read.parquet(f"{data_dir}/sf0.001/user_lines.parquet").groupBy("file").count().collect()
    assert got == {r["file"]: r["count"] for r in lines}
