"""Movie recommendations from ratings.

A rating is predicted as the overall mean plus what the movie and the user
usually lie above or below it.  All users thus share one order of movies, and a
user with n seen movies finds the best unseen ones among the first n + top
places: the work grows with the ratings, not with users times movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinstore.plans.inputs import ratings
from twinstore.sources.stores import with_dense_ids

DAMPING = 5.0
"""Ratings at the mean that each user and movie is given, so that few ratings say little."""


def latest_ratings(rows: DataFrame) -> DataFrame:
    """The latest valid rating (1 to 5) of each movie by each user; at equal times the highest."""
    last = F.max(F.struct("rated_at", "rating")).alias("last")
    return rows.where("rating between 1 and 5").groupBy("user_id", "movie_id").agg(last).select("user_id", "movie_id", "last.rating")


def learn(known: DataFrame) -> tuple[float, DataFrame, DataFrame]:
    """Mean rating, (movie_id, movie_bias) and (user_id, user_bias)."""
    mean = known.agg(F.avg("rating")).first()[0] or 0.0
    n = F.count("*") + DAMPING
    movies = known.groupBy("movie_id").agg((F.sum(F.col("rating") - mean) / n).alias("movie_bias"))
    rest = F.sum(F.col("rating") - mean - F.col("movie_bias"))
    return mean, movies, known.join(movies, "movie_id").groupBy("user_id").agg((rest / n).alias("user_bias"))


def recommend(rows: DataFrame, top: int = 10) -> DataFrame:
    """The top unseen movies of every user with a valid rating: user_id, rank, movie_id, prediction."""
    mean, movies, users = learn(latest_ratings(rows))
    ordered = movies.orderBy(F.desc("movie_bias"), "movie_id").checkpoint(eager=True)
    placed, n_movies = with_dense_ids(ordered, 1, "place", ["place", "movie_id", "movie_bias"])
    seen = rows.select("user_id", "movie_id").distinct()
    reach = F.least(F.col("n_seen") + top, F.lit(n_movies))
    places = users.join(seen.groupBy("user_id").agg(F.count("*").alias("n_seen")), "user_id").select(
        "user_id", "user_bias", F.explode(F.sequence(F.lit(1).cast("long"), reach)).alias("place")
    )
    unseen = places.join(placed, "place").join(seen, ["user_id", "movie_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    prediction = F.lit(mean) + F.col("user_bias") + F.col("movie_bias")
    return unseen.withColumn("rank", rank).where(F.col("rank") <= top).select("user_id", "rank", "movie_id", prediction.alias("prediction"))


def prediction_error(rows: DataFrame) -> DataFrame:
    """Root mean square error on a held-out fifth of the ratings, beside that of always predicting the mean."""
    known = latest_ratings(rows)
    held_out = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(5)) == 0
    mean, movies, users = learn(known.where(~held_out))
    tested = known.where(held_out).join(movies, "movie_id", "left").join(users, "user_id", "left")
    off = F.col("rating") - mean
    error = off - F.coalesce("movie_bias", F.lit(0.0)) - F.coalesce("user_bias", F.lit(0.0))
    return tested.agg(F.count("*").alias("n_held_out"), F.sqrt(F.avg(error * error)).alias("error"), F.sqrt(F.avg(off * off)).alias("error_of_mean"))


def recommend_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unseen movies for every user of the ratings table."""
    return recommend(ratings(spark, tables_dir))


def rating_prediction_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well held-out ratings of the ratings table are predicted."""
    return prediction_error(ratings(spark, tables_dir))
