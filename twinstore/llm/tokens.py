"""Texts to token ids with public tokenizer files, many texts at a time.

Tokens of the supported vocabularies never cross a blank between two other
characters, so texts are cut there and every distinct piece is encoded once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, compress, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

_CUT = re.compile(r"(?s)(?<=\S)(?= .)")
BLOCK_CHARS = 1 << 21
"""Texts are encoded in blocks of about this many characters; a longer text is a block of its own."""
CACHED_PIECES = 300_000
_MARKS = '.,;:!?)"'
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
"""How the supported word vocabulary parts a text."""
_PLAIN = re.compile(r"[\n!-&(-;=-~À-ÖØ-öø-ÿ]+")
"""ASCII and Latin letters: white space, case and parts are told by single bytes, there being no apostrophe or special token."""
_KINDS = np.full(256, 3, np.uint8)
"""Of every UTF-8 byte of a plain text: 0 white space, 1 letter, 2 digit, 3 other."""
_KINDS[[10, 32]], _KINDS[97:123], _KINDS[128:], _KINDS[48:58] = 0, 1, 1, 2


class Ids(NamedTuple):
    """ids: of all texts of a block; first: for each text the index of its first id, then their number."""

    ids: np.ndarray
    first: np.ndarray


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one range after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


class _Numbers(dict):
    """Numbers pieces as they are first looked up."""

    def __missing__(self, piece: str) -> int:
        self[piece] = n = len(self)
        return n


class Encoder:
    """Encodes texts piece by piece with one or more vocabularies, and remembers the pieces.

    Every text is read as if a blank stood before it; pieces are encoded with the blank before them.
    """

    def __init__(self, *encode: Callable[[list[str]], Ids]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._at = _Numbers()
        self._known = [Ids(np.empty(0, np.int32), np.zeros(1, np.int64)) for _ in self._encode]
        self._spaced = np.empty(0, bool)

    def _learn(self, cut: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all pieces, and for each text the index of its first one, then their number."""
        known = len(self._at)
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        at = np.fromiter(map(self._at.__getitem__, chain.from_iterable(cut)), np.int64, counts.sum())
        if new := list(islice(self._at, known, None)):
            self._known = [_extended(ids, encode(new)) for ids, encode in zip(self._known, self._encode)]
            self._spaced = np.concatenate([self._spaced, [not p or p[-1].isspace() for p in new]])
        return at, np.concatenate([[0], np.cumsum(counts)])

    def __call__(self, texts: list[str]) -> list[Ids]:
        """The texts' ids in each vocabulary."""
        if len(self._at) > CACHED_PIECES:
            self._forget()
        cut = [t.split(" ") for t in texts]
        at, first = self._learn(cut)
        spaced = np.unique(np.searchsorted(first, np.flatnonzero(self._spaced[at]), "right") - 1)
        if len(spaced):  # their white space may belong together
            for k in spaced:
                cut[k] = [p[1:] for p in _CUT.split(" " + texts[k])]
            at, first = self._learn(cut)
        out = []
        for ids, start in self._known:
            size = start[at + 1] - start[at]
            out.append(Ids(ids[ranges(start[at], size)], np.concatenate([[0], np.cumsum(size)])[first]))
        return out


def _joined(found: list[list[int]]) -> Ids:
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return Ids(np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), np.concatenate([[0], np.cumsum(sizes)]))


def _extended(known: Ids, found: Ids) -> Ids:
    return Ids(np.concatenate([known.ids, found.ids]), np.concatenate([known.first, known.first[-1] + found.first[1:]]))


def _tokenizer(vocabulary: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    return tokenizer, lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def byte_level_encoder(vocabulary: str) -> Callable[[list[str]], Ids]:
    """Encode with a byte-level tokenizers JSON file's content; the strings of special tokens are ordinary text."""
    tokenizer, encode = _tokenizer(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda pieces: _joined(encode([" " + p for p in pieces]))


def _plain_encoder(vocabulary: str) -> Callable[[list[str]], Ids] | None:
    """Encode _PLAIN pieces many at a time, already parted; None if the vocabulary parts words in another way.

    The tokenizer then only has to look up tokens, which takes a third of the time.
    """
    content = json.loads(vocabulary)
    model = content["model"]
    first = ((content["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0]
    if model.get("end_of_word_suffix") != "</w>" or first.get("pattern") != {"Regex": _PARTS}:
        return None
    blanks = {"type": "CharDelimiterSplit", "delimiter": " "}
    _, encode = _tokenizer(json.dumps(content | {"normalizer": None, "pre_tokenizer": blanks, "added_tokens": []}))
    closes = np.zeros(max(model["vocab"].values()) + 1, bool)
    closes[[i for token, i in model["vocab"].items() if token.endswith("</w>")]] = True
    letters = np.array([ord(c) for c in _byte_characters()], "<u4")
    letters[[10, 32]] = 32

    def run(pieces: list[str]) -> Ids:
        data = np.frombuffer(" ".join(pieces).lower().encode(), np.uint8)
        kinds = _KINDS[data]
        starts = kinds > 0
        starts[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == 2)
        starts = np.flatnonzero(starts)
        parts = np.searchsorted(starts, np.append(np.flatnonzero(data == 32), len(data)))
        [found] = encode([letters[np.insert(data, starts, 32)].tobytes().decode("utf-32-le")])
        ids = np.array(found, np.int32)
        ends = np.append(0, np.flatnonzero(closes[ids]) + 1)
        return Ids(ids, ends[np.append(0, parts)])

    return run


def word_encoder(vocabulary: str) -> Callable[[list[str]], Ids]:
    """Encode with the content of a tokenizers JSON file that ignores case and white space and parts words from closing marks."""
    _, encode = _tokenizer(vocabulary)
    encode_plain = _plain_encoder(vocabulary)

    def parts(piece: str) -> tuple[str, str]:
        word = piece.rstrip(_MARKS)
        if word and word[-1].isalnum():
            return word.lower() if word.isascii() else word, piece[len(word) :]
        return piece, ""

    def encode_any(pieces: list[str]) -> Ids:
        cut = [parts(p) for p in pieces]
        different = list(set(chain.from_iterable(cut)))
        ids = dict(zip(different, encode(different)))
        return _joined([ids[word] + ids[marks] for word, marks in cut])

    def run(pieces: list[str]) -> Ids:
        plain = np.fromiter((_PLAIN.fullmatch(p) is not None for p in pieces), bool, len(pieces))
        if encode_plain is None or not plain.any():
            return encode_any(pieces)
        found = encode_plain(list(compress(pieces, plain)))
        if plain.all():
            return found
        found = _extended(found, encode_any(list(compress(pieces, ~plain))))
        order = np.argsort(np.argsort(~plain, kind="stable"))
        size = np.diff(found.first)[order]
        return Ids(found.ids[ranges(found.first[order], size)], np.append(0, np.cumsum(size)))

    return run


def piece_encoder(model: bytes) -> Callable[[list[str]], Ids]:
    """Encode with a sentencepiece model, which adds the blank."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda pieces: _joined(processor.encode(pieces, num_threads=1))


def _byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


def byte_level_tokens(vocabulary: str) -> list[bytes]:
    """Bytes of every token of a byte-level vocabulary, whose entries write each byte as one printable character."""
    byte = {c: b for b, c in enumerate(_byte_characters())}
    tokens = {i: bytes(byte[c] for c in entry) for entry, i in json.loads(vocabulary)["model"]["vocab"].items()}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def piece_tokens(model: bytes) -> list[bytes]:
    """Bytes of every piece of a sentencepiece model."""
    import sentencepiece

    m = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [m.id_to_piece(i) for i in range(m.get_piece_size())]
    return [bytes([int(p[1:-1], 16)]) if m.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Cut a text column into blocks: the first row's index and the texts, null as empty."""
    rows, size, first = [], 0, 0
    for i, t in enumerate(texts):
        t = t.as_py() or ""
        if rows and size + len(t) > BLOCK_CHARS:
            yield first, rows
            rows, size, first = [], 0, i
        rows.append(t)
        size += len(t)
    if rows:
        yield first, rows


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, read on the driver and sent to the tasks; folder is $TOKENIZER_DIR by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def largest_id(vocabulary: str) -> int:
    """The largest id of a tokenizers JSON file's content."""
    content = json.loads(vocabulary)
    return max(*content["model"]["vocab"].values(), *(t["id"] for t in content["added_tokens"]))
