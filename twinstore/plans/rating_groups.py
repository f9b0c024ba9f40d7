"""How users of each gender, age and occupation rate movies, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinstore.plans.inputs import ratings, text_lines
from twinstore.plans.tutorial import LATEST_USER_RECORDS_SQL, current_users, parse_user_records

GROUPS = {"gender": "all_genders", "age_decade": "all_ages", "occupation": "all_occupations"}


def ratings_by_group(rated: DataFrame, users: DataFrame) -> DataFrame:
    """Users, ratings and mean rating per gender, age decade and occupation, and for every total over them.

    Of a user's valid ratings (1 to 5) of a movie the latest counts, at equal times the highest.
    An attribute is null where it is unknown, and where the row totals over it; all_genders,
    all_ages and all_occupations tell the two apart.  A user has one value of each, so ratings are
    added up per user and per group first, and totals are made from the groups.
    """
    latest = rated.where("rating between 1 and 5").groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "rating"))["rating"].alias("rating"))
    per_user = latest.groupBy("user_id").agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    decade = F.expr("cast(age div 10 * 10 as int)").alias("age_decade")
    groups = per_user.join(users.select("user_id", F.upper("gender").alias("gender"), decade, "occupation"), "user_id", "left")
    groups = groups.groupBy(*GROUPS).agg(F.count("*").alias("users"), F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    flags = [(F.grouping(c) == 1).alias(flag) for c, flag in GROUPS.items()]
    totals = groups.cube(*GROUPS).agg(*flags, F.sum("users").alias("n_users"), F.sum("n").alias("n_ratings"), (F.sum("stars") / F.sum("n")).alias("mean_rating"))
    return totals.where("n_ratings > 0")


def ratings_by_user_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings table by the groups of the user file."""
    return ratings_by_group(ratings(spark, tables_dir), current_users(parse_user_records(text_lines(spark, tables_dir, "user_lines"))))


# ---------------------------------------------------------------- reference SQL

RATINGS_BY_GROUP_SQL = f"""
WITH users AS (SELECT user_id, upper(gender) AS gender, CAST(age // 10 * 10 AS INTEGER) AS age_decade, occupation FROM ({LATEST_USER_RECORDS_SQL})),
latest AS (SELECT user_id, rating FROM movie_ratings WHERE rating BETWEEN 1 AND 5
           QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1)
SELECT gender, age_decade, occupation, grouping(gender) = 1 AS all_genders, grouping(age_decade) = 1 AS all_ages,
       grouping(occupation) = 1 AS all_occupations, count(DISTINCT user_id) AS n_users, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM latest LEFT JOIN users USING (user_id)
GROUP BY CUBE (gender, age_decade, occupation) HAVING count(*) > 0
"""
