"""The tutorial's text, CSV and SQL steps on the ratings and user files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinstore.functions.codecs import WHITE_SPACE
from twinstore.functions.lines import INTEGER
from twinstore.plans.inputs import ratings, text_lines
from twinstore.session import work_dir


def distinct_sorted(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column in ascending order, null first."""
    return df.select(column).distinct().orderBy(F.col(column).asc_nulls_first())


def sql_over(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over DataFrames named in the query as {name}.

    The names are private to this query, so concurrent jobs cannot see or
    replace each other's data the way a shared temporary view could.
    """
    return spark.sql(query, **frames)


def line_counts(lines: DataFrame) -> DataFrame:
    """Number of lines per file, blank and repeated lines included."""
    return lines.groupBy("file").agg(F.count(F.lit(1)).alias("n_lines"))


def parse_user_records(lines: DataFrame) -> DataFrame:
    """Pipe-separated user lines with a status and typed fields.

    The line is trimmed; empty lines are skipped.  A valid line has exactly
    five fields and an integer first field.  Age is kept when it is an
    integer above 0; an empty gender is null; the rest is kept as written.
    """
    line = F.btrim(F.col("value"), F.lit(WHITE_SPACE))
    f = F.split(line, r"\|", -1)
    uid_text = F.element_at(f, 1)
    uid = F.when(uid_text.rlike(INTEGER), uid_text.try_cast("long"))
    age_text = F.element_at(f, 2)
    age = F.when(age_text.rlike(INTEGER), age_text.try_cast("int"))
    gender = F.element_at(f, 3)
    valid = F.coalesce((F.size(f) == 5) & uid.isNotNull(), F.lit(False))
    status = F.when(line == "", "skipped").when(valid, "valid").otherwise("invalid")
    ok = status == "valid"
    return lines.select(
        "line_no",
        "file",
        "value",
        status.alias("status"),
        F.when(ok, uid).alias("user_id"),
        F.when(ok & (age > 0), age).alias("age"),
        F.when(ok & (gender != ""), gender).alias("gender"),
        F.when(ok, F.element_at(f, 4)).alias("occupation"),
        F.when(ok, F.element_at(f, 5)).alias("zip"),
    )


def current_users(parsed: DataFrame) -> DataFrame:
    """One record per user: the valid line with the largest line_no wins."""
    rec = F.struct("age", "gender", "occupation", "zip")
    latest = (
        parsed.where(F.col("status") == "valid")
        .groupBy("user_id")
        .agg(F.max_by(rec, F.col("line_no")).alias("r"))
    )
    return latest.select("user_id", "r.age", "r.gender", "r.occupation", "r.zip")


# ---------------------------------------------------------------- runners


def distinct_ratings_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rating values in ascending order, null first."""
    return distinct_sorted(ratings(spark, tables_dir), "rating")


def movie_ids_over_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings' movie ids selected with SQL over a query-private name."""
    return sql_over(spark, "SELECT movie_id FROM {ratings}", ratings=ratings(spark, tables_dir))


def count_user_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per user file."""
    return line_counts(text_lines(spark, tables_dir, "user_lines"))


def parse_user_lines(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """The user file as one current record per user; invalid lines quarantined."""
    parsed = parse_user_records(text_lines(spark, tables_dir, "user_lines"))
    target = rejects_path or work_dir(spark, "user-import")
    (
        parsed.withColumn("value", F.when(F.col("status") == "invalid", F.col("value")))
        .write.mode("overwrite")
        .partitionBy("status")
        .parquet(target)
    )
    landed = spark.read.parquet(target).where(F.col("status") == "valid")
    return current_users(landed)


# ---------------------------------------------------------------- reference SQL

RATING_VALUES_ASCENDING_SQL = "SELECT DISTINCT rating FROM movie_ratings ORDER BY rating NULLS FIRST"

MOVIE_IDS_SQL = "SELECT movie_id FROM movie_ratings"

LINES_PER_FILE_SQL = "SELECT file, CAST(count(*) AS BIGINT) AS n_lines FROM user_lines GROUP BY file"

LATEST_USER_RECORDS_SQL = r"""
WITH t AS (SELECT line_no, trim(value) AS line FROM user_lines),
f AS (SELECT line_no, string_split(line, '|') AS p FROM t WHERE line <> ''),
v AS (
  SELECT line_no, CAST(p[1] AS BIGINT) AS user_id,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS INTEGER) > 0
              THEN TRY_CAST(p[2] AS INTEGER) END AS age,
         nullif(p[3], '') AS gender, p[4] AS occupation, p[5] AS zip
  FROM f WHERE len(p) = 5 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL)
SELECT user_id, r.age, r.gender, r.occupation, r.zip
FROM (SELECT user_id, arg_max(struct_pack(age := age, gender := gender, occupation := occupation, zip := zip), line_no) AS r
      FROM v GROUP BY user_id)
"""
