"""The corpus pipeline as a whole, on small made-up tables."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, lang string, size string, copy long, n_lines string, id string, key long, item string, component string"


def _text(seed, n=60):
    """Made-up words, different for every seed."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n))


def _tables(spark, folder, rows, labels, items):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_keeps_clean_documents_and_every_column(spark, scratch):
    item = _text(999, 30)
    clean = {i: _text(i) for i in range(40)}
    texts = clean | {
        100: None, 101: "", 102: "too short", 103: " ".join(["the same eight words again and again now"] * 9),
        104: clean[3], 105: clean[4].replace(" ", "  ", 1), 106: f"{_text(106)} {item} {_text(107)}", 107: f"{clean[5]}\n{_text(108)}",
    }
    extra = ("en", "size", 7, "lines", "id", 8, "item", "component")
    rows = [(i, t, None if i % 5 == 0 else "ab"[i % 2], *extra) for i, t in texts.items()]
    _tables(spark, scratch, rows, [(i, 1, 0) for i in range(20)] + [(102, 0, 0)], [(1, item), (2, None)])
    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == [*(c.split()[0] for c in COLUMNS.split(", ")), "copy_", "copy_position"]
    found = {r.doc_id: r for r in result.collect()}
    assert all(tuple(r)[3:11] == extra for r in found.values())
    assert not found.keys() & {100, 101, 102, 103, 104, 105, 106}
    assert all(found[i].text == clean[i] for i in found.keys() & clean.keys())
    assert 107 not in found or found[107].text == _text(108)


def test_pipeline_of_no_documents(spark, scratch):
    _tables(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
