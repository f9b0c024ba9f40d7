"""Properties of sync and export on generated rows, including nulls and repeated keys."""

import datetime as dt
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import rows
from twinstore.plans.copy import from_documents
from twinstore.plans.exports import read_csv, read_json_lines, write_csv, write_json_lines
from twinstore.plans.sync import sync_table_to_collection
from twinstore.records import DAILY_TEMPERATURE, DOCUMENT, KEY
from twinstore.sources.stores import JsonLinesCollection

stations = st.sampled_from(["S1", "S2", "s1 ", None])
days = st.one_of(st.none(), st.dates(min_value=dt.date(1950, 1, 1), max_value=dt.date(1950, 1, 4)))
readings = st.one_of(st.none(), st.sampled_from([-0.5, 0.0, 1.25, 20.0]))
table_rows = st.lists(st.tuples(stations, days, readings), max_size=8)
doc_rows = st.lists(st.tuples(stations, days, readings), max_size=6)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def table_frame(spark, data):
    return spark.createDataFrame([(i, s, d, m, None, None, None) for i, (s, d, m) in enumerate(data)], DAILY_TEMPERATURE)


def doc_frame(spark, data):
    out = []
    for i, (s, d, m) in enumerate(data):
        instant = None if d is None else dt.datetime(d.year, d.month, d.day)
        out.append((f"d{i}", s, m, None, None, None, instant))
    return spark.createDataFrame(out, DOCUMENT)


def payloads(df):
    return rows(df.select("station", "date", "morningTemperature").collect())


@SETTINGS
@given(source=table_rows, target=doc_rows)
def test_sync_laws(spark, tmp_path, source, target):
    coll = JsonLinesCollection(os.path.join(str(tmp_path), uuid.uuid4().hex))
    coll.insert_with_ids(doc_frame(spark, target))
    before = coll.read(spark).collect()
    sync_table_to_collection(table_frame(spark, source), coll, KEY)
    after = coll.read(spark)
    held = {(s, d) for s, d, _ in target}
    expected = [(s, d, m) for s, d, m in target] + [(s, d, m) for s, d, m in source if (s, d) not in held]
    assert payloads(from_documents(after)) == rows(expected)
    assert {r["_id"] for r in before} <= {r["_id"] for r in after.collect()}
    assert sync_table_to_collection(table_frame(spark, source), coll, KEY).rows == 0


@SETTINGS
@given(data=table_rows)
def test_export_then_import_is_identity(spark, tmp_path, data):
    df = table_frame(spark, data)
    base = os.path.join(str(tmp_path), uuid.uuid4().hex)
    write_csv(df, base + "-csv")
    write_json_lines(df, base + "-json")
    assert rows(read_csv(spark, base + "-csv", DAILY_TEMPERATURE).collect()) == rows(df.collect())
    assert rows(read_json_lines(spark, base + "-json", DAILY_TEMPERATURE).collect()) == rows(df.collect())
