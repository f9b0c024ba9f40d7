"""Token alignment and token files against plain versions, on small made-up texts."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from twinstore.llm import token_alignment, token_files, tokens

SCHEMA = "doc_id long, text string, pairs string, n string, start string"
TEXTS = [
    "Hello there, tokenizers!", None, "", " ", "  two  blanks \t\n here ", "non­breaking naïve façade — 漢字 🙂🙂",
    "a▁b has a piece's own blank mark", "<|endoftext|> and </s> <|startoftext|>", "word " * 3000, "x" * 5000, "Hello there, tokenizers!",
]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    words = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    return byte_level, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model"), words


def _docs(spark, texts):
    return spark.createDataFrame([(3 * i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@settings(max_examples=1000, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from(list("aB,) é's9\n\t  　▁<|漢.")) | st.characters(codec="utf-8"), max_size=30), min_size=1, max_size=4))
def test_piecewise_encoding_equals_whole_texts(vocabularies, texts):
    byte_level, pieces, words = vocabularies
    sources = tokens.vocabulary("byte_bpe_50k.json").decode(), tokens.vocabulary("piece_bpe_32k.model"), tokens.vocabulary("word_bpe_49k.json").decode()
    if not _ENCODERS:
        _ENCODERS.append(tokens.Encoder(tokens.byte_level_encoder(sources[0]), tokens.piece_encoder(sources[1]), tokens.word_encoder(sources[2])))
    found = _ENCODERS[0](texts)
    for k, t in enumerate(texts):
        whole = [byte_level.encode(" " + t, add_special_tokens=False).ids, pieces.encode(t), words.encode(" " + t, add_special_tokens=False).ids]
        for (ids, first), expected in zip(found, whole):
            assert expected is None or ids[first[k] : first[k + 1]].tolist() == expected


_ENCODERS: list[tokens.Encoder] = []


def test_plain_words_are_encoded_together(vocabularies, monkeypatch):
    """Only words with an apostrophe or of other scripts go through the whole tokenizer, one by one."""
    single, tokenizer = [], tokens._tokenizer

    def counted(vocabulary):
        made, encode = tokenizer(vocabulary)
        return made, lambda texts: (single.extend(texts) if len(texts) != 1 else None) or encode(texts)

    monkeypatch.setattr(tokens, "_tokenizer", counted)
    pieces = ["Straße,", "x2000$$", "A.\nÉté", "it's", "\n", "漢字", "", "ÀÖß9", "(<|endoftext|>", "~\"a\"~"] * 3
    ids, first = tokens.word_encoder(tokens.vocabulary("word_bpe_49k.json").decode())(pieces)
    found = [ids[a:b].tolist() for a, b in zip(first, first[1:])]
    assert found == [vocabularies[2].encode(p, add_special_tokens=False).ids for p in pieces]
    assert {*single} == {"it's", "漢字", "", "(<|endoftext|>"}


def test_common_ends_equal_the_intersection():
    r = random.Random(1)
    for _ in range(300):
        n = r.randint(1, 80)
        a, b = (sorted({*r.sample(range(n), r.randint(0, n)), n}) for _ in range(2))
        i, j = token_alignment.matched(np.array(a), np.array(b))
        both = sorted({*a} & {*b})
        assert [a[x] for x in i] == both == [b[x] for x in j]


@pytest.mark.parametrize("frequent", [1, token_alignment.FREQUENT_PAIRS])
def test_alignment_equals_a_plain_version(spark, vocabularies, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    byte_level, pieces, _ = vocabularies
    a_bytes = tokens.byte_level_tokens(tokens.vocabulary("byte_bpe_50k.json").decode())
    b_bytes = tokens.piece_tokens(tokens.vocabulary("piece_bpe_32k.model"))
    aligned = {}
    for i, t in enumerate(TEXTS):
        a, b = byte_level.encode(f" {t}", add_special_tokens=False).ids, pieces.encode(t or "")
        if not t or any(b"".join(v[x] for x in ids) != f" {t}".encode() for v, ids in ((a_bytes, a), (b_bytes, b))):
            aligned[3 * i] = None
            continue
        a_ends, b_ends = np.cumsum([len(a_bytes[x]) for x in a]), np.cumsum([len(b_bytes[x]) for x in b])
        groups, links, i0, j0 = [], [], 0, 0
        for end in sorted({*a_ends.tolist()} & {*b_ends.tolist()}):
            i1, j1 = int(np.searchsorted(a_ends, end)) + 1, int(np.searchsorted(b_ends, end)) + 1
            groups.append(",".join(map(str, a[i0:i1])) + "|" + ",".join(map(str, b[j0:j1])))
            links.append((a[i1 - 1], b[j1 - 1]))
            i0, j0 = i1, j1
        aligned[3 * i] = len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
    count = Counter(link for x in aligned.values() if x for link in x[2])
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    expected = {
        k: (x[0], x[1], len(x[2]), len(x[2]), sum(count[p] == most[p[1]] for p in x[2]), sum(count[p] for p in x[2]), x[3]) if x else (0,) * 6 + ("",)
        for k, x in aligned.items()
    }
    assert sum(x is None for x in aligned.values()) == 3
    args = tokens.vocabulary("byte_bpe_50k.json").decode(), tokens.vocabulary("piece_bpe_32k.model")
    rows = token_alignment.alignment_statistics(_docs(spark, TEXTS), *args).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected
    assert token_alignment.alignment_statistics(_docs(spark, []), *args).count() == 0


def test_token_files_give_back_every_document(spark, vocabularies, scratch):
    vocabulary = tokens.vocabulary("word_bpe_49k.json").decode()
    docs = _docs(spark, TEXTS)
    odd = spark.createDataFrame([(None, "no id", "", "", ""), (0, "the same id again", "", "", "")], SCHEMA)
    token_files.write_token_files(docs.union(odd), f"{scratch}/tokens", vocabulary, end_id=1)
    rows = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    encode = lambda t: np.array(vocabularies[2].encode(t or "", add_special_tokens=False).ids + [1], "<u4")
    texts = {3 * i: t for i, t in enumerate(TEXTS)}
    assert [r.doc_id for r in rows] == [None, 0, *texts]
    start = 0
    for r in rows:
        options = [encode("no id")] if r.doc_id is None else [encode(texts[r.doc_id]), encode("the same id again")][: 2 if r.doc_id == 0 else 1]
        assert bytes(r.ids) in [x.tobytes() for x in options]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(r.ids) // 4, zlib.crc32(r.ids))
        start += r.n_tokens

    dictionary = token_files.token_dictionary(spark, f"{scratch}/tokens")
    part = spark.read.parquet(f"{scratch}/tokens/manifest").where("first_doc_id <= 24 and last_doc_id >= 24").first()
    file = token_files.TokenFile(f"{scratch}/tokens", part["file"], dictionary)
    assert file.document(24).tolist() == encode(TEXTS[8]).tolist()
    with pytest.raises(KeyError):
        file.document(25)
    with pytest.raises(ValueError):
        token_files.TokenFile(f"{scratch}/tokens", part["file"], dictionary + b"x")


def test_token_files_of_no_documents(spark, scratch):
    token_files.write_token_files(_docs(spark, []), f"{scratch}/none", tokens.vocabulary("word_bpe_49k.json").decode(), end_id=1)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_a_trained_dictionary_shortens_short_documents():
    r = random.Random(2)
    samples = [np.array([r.choice([5, 9, 300, 4000]) + r.choice([0, 0, 1]) for _ in range(40)], "<u2").tobytes() for _ in range(2000)]
    import zstandard

    size = lambda **k: sum(len(zstandard.ZstdCompressor(**k).compress(x)) for x in samples)
    trained = token_files.trained_dictionary(samples)
    assert len(trained) <= token_files.DICTIONARY_BYTES
    assert size(dict_data=zstandard.ZstdCompressionDict(trained)) < size()
