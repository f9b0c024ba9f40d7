"""Options the database stores pass to Spark's JDBC and MongoDB sources (no database is contacted)."""
from twinstore.sources.stores import MongoCollection


def test_mongo_options():
    # Made-up connection values.
    coll = MongoCollection(uri="mongodb://localhost:27017", database="test", collection="weather_archive")
    assert coll._opts() == {"connection.uri": "mongodb://localhost:27017", "database": "test", "collection": "weather_archive"}


def test_text_lines_carry_their_file_name(spark, scratch):
    import os

    from twinstore.sources import read_text_lines

    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("one\ntwo\n\nthree\n")
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write("four\n")
    got = sorted((r["file"], r["value"]) for r in read_text_lines(spark, folder).collect())
    assert got == [("a.txt", ""), ("a.txt", "one"), ("a.txt", "three"), ("a.txt", "two"), ("b.txt", "four")]
