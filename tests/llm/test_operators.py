"""Training-text operators on small made-up rows, odd ones included."""

import itertools
import math
import os
import random
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from twinstore.llm import clusters, decontamination, language_id, line_dedup, link_trust, mixing
from twinstore.llm import near_dedup, quality_ranking, quality_rules, repeated_passages, toxicity, words
from twinstore.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, key string"


def sentence(seed, n):
    """Made-up words, different for every seed."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n))


def docs(spark, texts, lang="en", source="a"):
    """Documents with columns whose names clash with those the operators use inside."""
    return spark.createDataFrame([(i, t, lang, source, "x", "y") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "é" * 3000, sentence(1, 9000)]


def test_near_duplicates_equal_brute_force(spark):
    r = random.Random(3)
    texts = list(ODD)
    for g in range(6):
        base = sentence(g + 10, 60).split()
        for _ in range(5):
            copy = list(base)
            for _ in range(r.randint(0, 5)):
                copy[r.randrange(60)] = sentence(r.random(), 1)
            texts.append(" ".join(copy))
    texts += [texts[10], texts[10].upper()]
    sets = [set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set() for w in ((t or "").lower().split() for t in texts)]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {x.doc_id: x for x in near_dedup.near_duplicates(docs(spark, texts), shingle_words=2).collect()}
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_dedup.near_duplicates(docs(spark, [])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(100, i) for i in range(101, 120)] + [(5, 5)]
    got = {r.id: r.component for r in clusters.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 31)} | {i: 100 for i in range(100, 120)}


def test_repeated_and_similar_lines_go(spark):
    line = sentence(1, 12)
    similar = line[:-1] + "z"
    texts = [f"{line}\n\n{sentence(2, 9)}", f"{similar}\n{sentence(3, 9)}\n{sentence(3, 9)}", line, None, "", "xx\nyy", "xx"]
    got = {r.doc_id: r for r in line_dedup.dedup_lines(docs(spark, texts)).collect()}
    assert [got[i].text for i in range(7)] == [texts[0], sentence(3, 9), "", None, "", "xx\nyy", ""]
    assert [got[i].n_removed for i in range(7)] == [0, 2, 1, 0, 0, 0, 1]
    assert got[0].key == "y"
    assert line_dedup.dedup_lines(docs(spark, [])).count() == 0


def test_short_lines_are_compared_like_long_ones(spark):
    pairs = [("Read more about this!", "Read more about this."), ("x" * 12 + "abcdefghijk", "x" * 12 + "abcdefghijkl")]
    got = line_dedup.dedup_lines(docs(spark, [line for pair in pairs for line in pair])).collect()
    assert sorted(r.n_removed for r in got) == [0, 0, 1, 1]


def test_similar_lines_equal_brute_force(spark):
    r = random.Random(4)
    pairs = [("Read more about this!", "Read more about this."), ("x" * 12 + "abcdefghijk", "x" * 12 + "abcdefghijkl")]
    while len(pairs) < 1500:
        line = sentence(1000 + len(pairs), 18)[: r.randint(12, 120)].strip()
        similar = list(line)
        for _ in range(r.randint(1, 3)):
            similar[r.randrange(len(line))] = r.choice("qrstuvwxyz")
        pairs.append((line, "".join(similar)))
    parts = lambda line: {line[i : i + 5] for i in range(len(line) - 4)}
    linked = {i for i, (a, b) in enumerate(pairs) if 100 * len(parts(a) & parts(b)) >= 80 * len(parts(a) | parts(b))}
    texts = [line for pair in pairs for line in pair]
    removed = {row.doc_id // 2 for row in line_dedup.dedup_lines(docs(spark, texts)).where("n_removed = 1").collect()}
    assert {0, 1} <= removed <= linked and len(linked) > 500
    assert len(removed) >= 0.995 * len(linked)


def test_deduplication_leaves_only_the_tables_its_result_reads(spark):
    folder = urlparse(checkpoint_root(spark)).path
    line = sentence(1, 12)
    data = docs(spark, [line, line[:-1] + "z", sentence(2, 9)])
    for run, left in ((line_dedup.dedup_lines, {"kept_lines"}), (near_dedup.near_duplicates, {"signatures", "roots"})):
        before = set(os.listdir(folder))
        assert run(data).count() == 3
        assert {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before} == left


def test_rows_that_share_many_keys_are_compared_once(spark):
    shared = spark.createDataFrame([(k, i) for k in range(20) for i in range(10)], "key long, id long")
    items = spark.createDataFrame([(i, [i * 100 + j for j in range(9)] + [7]) for i in range(10)], "id long, item array<long>")
    drawn, found = clusters.sketches(items.withColumnRenamed("item", "shingles")), spark.createDataFrame([], "id long, component long")
    pairs, _, last = clusters._open_pairs(shared, drawn, found, 1, clusters.MAX_HUB_ROUNDS, None)
    assert last and sorted((r.a, r.b) for r in pairs.collect()) == [(a, b) for a in range(10) for b in range(a + 1, 10)]


def test_sketches_make_each_set_once_and_skip_empty_ones(spark):
    lines = spark.range(3).selectExpr("id", "repeat('abcdefg', cast(id as int)) as line")
    sets = lines.select("id", F.when(F.col("id") > 0, line_dedup.shingles(F.col("line"))).otherwise(F.array()).alias("shingles"))
    drawn = clusters.sketches(sets)
    assert drawn._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    assert {r.id: r.size for r in drawn.collect()} == {1: 3, 2: 7}


def test_benchmark_passages_are_found_with_replaced_words(spark):
    item = sentence(5, 40).split()
    changed = list(item)
    changed[7] = changed[20] = "other"
    texts = [f"{sentence(6, 30)} {' '.join(item)} {sentence(7, 30)}", f"{sentence(8, 5)} {' '.join(changed).upper()}", sentence(9, 200), *ODD]
    items = spark.createDataFrame([(1, " ".join(item)), (2, "six words are enough to match"), (3, None), (4, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_equal for r in decontamination.find_leaks(docs(spark, [*texts, "say six words are enough to match now"]), items).collect()}
    assert got == {(0, 1): 40, (1, 1): 38, (9, 2): 6}
    assert decontamination.find_leaks(docs(spark, texts), items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_wherever_a_fifth_is_replaced(spark):
    r = random.Random(5)
    items = {n: sentence(n, n).split() for n in (10, 15, 17, 20, 24)}
    texts, expected = [], set()
    for n, item in items.items():
        replaced = list(itertools.combinations(range(n), n // 5))
        for places in r.sample(replaced, min(len(replaced), 500)):
            words = ["other" if i in places else word for i, word in enumerate(item)]
            expected.add((len(texts), n))
            texts.append(f"before it {' '.join(words)} after it")
    known = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    got = {(row.doc_id, row.item_id) for row in decontamination.find_leaks(docs(spark, texts), known).collect()}
    assert got == expected


def test_repeated_passages_are_found_whole(spark):
    passage = sentence(20, 70)
    texts = [f"{sentence(21, 33)} {passage}", f"{passage} {sentence(22, 50)}", f"{sentence(23, 200)} {passage} {sentence(24, 3)}", sentence(25, 300), sentence(20, 40), *ODD]
    got = {r.doc_id: (r.first_word, r.n_words) for r in repeated_passages.find_repeats(docs(spark, texts)).collect()}
    assert got == {0: (33, 70), 1: (0, 70), 2: (200, 70)}


def test_whole_copies_are_found_among_many_partial_ones(spark):
    r = random.Random(6)
    texts, whole = [], {}
    for g in range(30):
        passage = sentence(3000 + g, 52).split()
        for k in range(22):
            n = 52 if k < 2 else r.randint(45, 49)
            part = passage[:n] if k % 2 else passage[-n:]
            if k < 2:
                whole[len(texts)] = (40, 52)
            texts.append(f"{sentence(10000 + 2 * len(texts), 40)} {' '.join(part)} {sentence(10001 + 2 * len(texts), 40)}")
    got = {row.doc_id: (row.first_word, row.n_words) for row in repeated_passages.find_repeats(docs(spark, texts)).collect()}
    assert got == whole


def test_mixing_meets_targets_and_keeps_documents_whole(spark):
    rows = [(i, sentence(i, 1 + i % 40), "en", s, "x", "y") for i, s in enumerate(["a"] * 200 + ["b"] * 20 + [None] * 5)] + [(999, None, None, "a", "", "")]
    data = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(data).collect()
    taken = {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    targets = {r.source: r.target for r in got}
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert math.isclose(sum(targets.values()), sum(r.size for r in got))
    copied = {r[0]: r[1] for r in mixing.training_order(data).groupBy("source").agg(F.sum(F.size(F.split("text", " ")))).collect()}
    assert all(abs(copied[s] - t) <= 20 for s, t in targets.items())
    assert mixing.mix_sources(data.limit(0)).count() == 0


def test_every_copy_follows_the_schedule_of_its_source(spark):
    rows = [(i, sentence(i, 10), "en", s, "x", "y") for i, s in enumerate(["a"] * 600 + ["b"] * 300 + ["c"] * 300)]
    copies = mixing.training_order(spark.createDataFrame(rows, SCHEMA)).where("source = 'c'").collect()
    assert max(row.copy for row in copies) == 2
    total = 10 * len(copies)
    for t in (0.1, 0.3, 0.5, 0.7, 0.9, 0.999):
        supplied = 10 * sum(row.copy_position <= t for row in copies)
        assert abs(supplied / total - (t + t * t) / 2) < 0.01


def test_training_copies_are_whole_and_keep_clashing_columns(spark):
    texts = {i: "\n\n".join(sentence(100 * i + k, 3) for k in range(20)) for i in range(9)}
    rows = [(i, text, "abc"[i % 3], i, "x", 0.5, -i) for i, text in texts.items()]
    data = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, Copy string, position double, id long")
    copies = mixing.training_order(data)
    assert copies.columns == [*data.columns, "copy_", "copy_position"]
    assert {tuple(row)[:7] for row in copies.collect()} <= set(rows)


def test_line_dedup_keeps_clashing_columns(spark):
    data = spark.createDataFrame([(1, "one line here", 7, "k"), (2, "one line here\nand another", 8, "l")], "doc_id long, text string, n_lines long, kept string")
    kept = line_dedup.dedup_lines(data)
    assert kept.columns == ["doc_id", "text", "n_lines", "kept", "n_lines_", "n_removed"]
    assert sorted(map(tuple, kept.collect())) == [(1, "one line here", 7, "k", 1, 0), (2, "and another", 8, "l", 2, 1)]
    assert sorted(map(tuple, line_dedup.drop_repeated_lines(data).collect())) == [(1, "one line here", 7, "k"), (2, "and another", 8, "l")]


def test_quality_counts_and_error_limit(spark):
    repeated = " ".join(["a b c d e f g h"] * 3)
    texts = ["x #1\ny\nx #1\n\n é", repeated, None, ""] + [sentence(i, 30) for i in range(600)] + [" ".join(w + "###" for w in sentence(i, 30).split()) for i in range(50)]
    labels = spark.createDataFrame([(i, 1 if i < 604 else 0) for i in range(4, 654)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs(spark, texts), labels, max_rejected=0.1).collect()}
    assert tuple(got[0])[1:6] == (6, 8, 2, 1, 0)
    assert got[1].n_repeat_words == 24 and got[1].base_failed
    assert (got[2].n_words, got[2].kept, got[3].base_failed) == (0, False, True)
    assert all(got[i].kept for i in range(4, 604)) and not any(got[i].kept for i in range(604, 654))


@pytest.mark.parametrize("k, n, p", [(0, 10, 0.1), (7, 500, 0.01), (40, 1000, 0.05), (9, 10, 0.5)])
def test_binomial_cdf_is_exact(k, n, p):
    assert math.isclose(quality_rules.binomial_cdf(k, n, p), sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel_tol=1e-9)


def test_quality_and_toxicity_are_learned(spark):
    texts = [*ODD] + [sentence(i, 40) + (" insultword" if i % 3 == 0 else "") + (" #!" * 30 if i % 4 == 0 else "") for i in range(6, 400)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 3 == 0)) for i in range(6, 400)], "doc_id long, quality int, toxic int")
    ranked = quality_ranking.score_documents(docs(spark, texts), labels).collect()
    assert len(ranked) == 400 and all(0 <= r.score <= 1 for r in ranked)
    assert sum(r.predicted == int(r.doc_id % 4 != 0) for r in ranked if r.doc_id > 5) > 380
    severe = toxicity.score_severity(docs(spark, texts), labels).collect()
    assert sum(r.toxic == (r.doc_id % 3 == 0) for r in severe if r.doc_id > 5) > 380
    none = labels.limit(0)
    assert quality_ranking.score_documents(docs(spark, ODD), none).count() == 6
    assert toxicity.score_severity(docs(spark, ODD), none).where("toxic").count() == 0


def test_quality_features_take_little_room():
    texts = pa.array([sentence(i, 400) for i in range(20)])
    x = np.vstack([quality_ranking.features(block) for block in words.blocks(texts)])
    column = quality_ranking.packed(x)
    assert (quality_ranking.unpacked(column) == x).all()
    assert column.nbytes < x.nbytes / 4


def test_quality_is_learned_from_every_label(spark):
    labelled = spark.createDataFrame([(i, int(i % 5 > 0), [float(i)]) for i in range(203)], "doc_id long, label int, x array<float>")
    for kinds in (labelled, labelled.withColumn("label", 1 - F.col("label"))):
        pairs = quality_ranking.training_pairs(kinds.checkpoint()).collect()
        assert len(pairs) == 162 and {p[side].doc_id for p in pairs for side in ("good", "bad")} == set(range(203))
        assert {p.good.doc_id for p in pairs} == {r.doc_id for r in kinds.where("label = 1").collect()}


def test_languages_by_nearest_centroid(spark):
    kinds = {"aa": "bada gada lada", "bb": "wixi zixi qixi"}
    rows = [(i, " ".join(random.Random(i).choices(kinds[k].split(), k=12)), k, k, "", "") for i in range(200) for k in [("aa", "bb")[i % 2]]]
    data = spark.createDataFrame([*rows, (900, None, "aa", "", "", ""), (901, "123 !", None, "", "", "")], SCHEMA)
    got = {r.doc_id: r.lang_pred for r in language_id.identify(data).collect()}
    assert all(got[i] == k for i, _, k, *_ in rows) and got[900] == got[901] == "und"
    assert {r.lang_pred for r in language_id.identify(data.withColumn("lang", F.lit(None))).collect()} == {"und"}


def test_pages_by_rule_and_by_links(spark):
    rows = [
        (1, "https://A.Example.org/es/1?q", ""), (2, "http://x.com/fr/2", '<a href="https://good.net/">'), (3, "http://x.com/de/", ""),
        (4, "http://good.net/a", ""), (5, "http://spam.net/", '<a href="http://a.example.org/es">'), (6, None, None), (7, "no host", ""), (8, "http://y.org", ""),
    ]
    got = {r.page_id: r for r in link_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: r.rule for i, r in got.items() if r.rule} == {1: "example.org/es/", 2: "com/fr/", 3: "com/de/"}
    assert {i: r.verdict for i, r in got.items()} == {1: "block", 2: "allow", 3: "block", 4: "allow", 5: "block", 6: "allow", 7: "allow", 8: "allow"}
    assert (got[1].host, got[1].path, got[6].host, got[7].path) == ("a.example.org", "/es/1", "", "")
