"""Repeated passages against a count of all runs of 50 words, and texts without the later copies."""

import random
from collections import Counter

from tests.llm.test_operators import ODD, docs, sentence
from twinstore.llm import repeated_passages


def brute_force(texts):
    """Ranges of words covered by runs of 50 words that occur twice or more."""
    split = [(t or "").lower().split() for t in texts]
    runs = [[tuple(w[i : i + 50]) for i in range(len(w) - 49)] for w in split]
    count = Counter(run for text in runs for run in text)
    found = set()
    for doc, text in enumerate(runs):
        first = end = None
        for i in [i for i, run in enumerate(text) if count[run] > 1]:
            if end is None or i > end:
                if end is not None:
                    found.add((doc, first, end - first))
                first = i
            end = i + 50
        if end is not None:
            found.add((doc, first, end - first))
    return found


def pieces(seed, n):
    """Texts made of whole, cut and changed copies of few passages."""
    r = random.Random(seed)
    passages = [sentence(100 * seed + k, 70).split() for k in range(4)]
    for i in range(n):
        text = []
        for _ in range(r.randint(1, 4)):
            part = list(r.choice(passages))
            if r.random() < 0.5:
                part[r.randrange(70)] = "changed"
            text += part[r.randint(0, 12) : 70 - r.randint(0, 12)] + sentence(f"{seed} {i}", r.randint(0, 30)).split()
        yield "\n".join(text)


def test_ranges_equal_brute_force(spark):
    texts = [*ODD, *pieces(1, 60), *pieces(2, 3), sentence(3, 60), sentence(3, 60)]
    got = {(r.doc_id, r.first_word, r.n_words) for r in repeated_passages.find_repeats(docs(spark, texts)).collect()}
    assert got == brute_force(texts) and len(got) > 50
    assert repeated_passages.find_repeats(docs(spark, texts).limit(0)).count() == 0


def test_each_passage_stays_once(spark):
    passage, other = sentence(7, 60), sentence(8, 55)
    texts = [None, f"é one\n{passage} end", f"two  {passage}", f"{passage}\nthree {other}\tfour", other, "short text"]
    data = docs(spark, texts)
    assert {(r.doc_id, r.kept) for r in repeated_passages.find_repeats(data).collect()} == {(1, True), (2, False), (3, False), (3, True), (4, False)}
    left = repeated_passages.drop_repeats(data)
    assert left.columns == data.columns
    assert {r.doc_id: r.text for r in left.collect()} == {0: None, 1: texts[1], 2: "two  ", 3: f"three {other}\tfour", 4: "", 5: "short text"}


def test_only_words_of_later_copies_go(spark):
    texts = [*ODD, *pieces(4, 60), " ".join([sentence(9, 52)] * 4)]
    seen, expected = set(), []
    for text in texts:
        split = (text or "").split()
        later = set()
        for i in range(len(split) - 49):
            run = tuple(split[i : i + 50])
            if run in seen:
                later |= set(range(i, i + 50))
            seen.add(run)
        expected.append([w for i, w in enumerate(split) if i not in later])
    left = {r.doc_id: (r.text or "").split() for r in repeated_passages.drop_repeats(docs(spark, texts)).collect()}
    assert [left[i] for i in range(len(texts))] == expected
    assert left[len(texts) - 1] == sentence(9, 52).split()


def test_suffixes_alone_in_their_partition_do_not_match_themselves(spark):
    texts = list(pieces(5, 12))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        got = {(r.doc_id, r.first_word, r.n_words) for r in repeated_passages.find_repeats(docs(spark, texts)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == brute_force(texts)
