"""Ratings by user group against reference SQL."""

import duckdb
import pytest

from tests.helpers import rows
from twinstore.plans import rating_groups


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_groups_and_totals_match_sql(spark, data_dir, name):
    con = duckdb.connect()
    for table in ("movie_ratings", "user_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{name}/{table}.parquet')")
    got = rating_groups.ratings_by_user_group(spark, f"{data_dir}/{name}")
    assert rows(got.collect()) == rows(con.execute(rating_groups.RATINGS_BY_GROUP_SQL).fetchall())
    finest = got.where("not all_genders and not all_ages and not all_occupations").selectExpr("sum(n_users)", "sum(n_ratings)").first()
    assert tuple(got.where("all_genders and all_ages and all_occupations").select("n_users", "n_ratings").first()) == tuple(finest)


def test_no_ratings_give_no_rows(spark, data_dir):
    users = spark.createDataFrame([], "user_id long, age int, gender string, occupation string")
    rated = spark.createDataFrame([(1, 1, 0, 5), (1, 1, None, 6)], "user_id long, movie_id long, rating int, rated_at long")
    assert rating_groups.ratings_by_group(rated, users).count() == 0
