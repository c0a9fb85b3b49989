"""BPE encoding by backtracking, and decoding by an offset table.

The usual encoder merges pairs again and again.  This one takes the longest token
at each place, found for all places in one Aho-Corasick pass, and accepts it if it
is compatible with the token before: if merging the two tokens' symbols gives just
these two.  Where no token fits, it steps back and shortens the one before.  Each
place is left for good once it has failed, so time stays linear in a word's
length, and the tokens are exactly those of the merges.

A vocabulary file has the ``tokenizers`` format with word ends: BPE merges with an
``end_of_word_suffix`` and no decoder.  Its own normalizer and word splitter run
first.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

#: Words, and pieces of text between white space, whose ids are remembered at most.
REMEMBERED = 400_000
#: Added to a word's last character, which makes it a symbol of its own.
_LAST = 0x10000


class _Remembered(dict):
    """Results of a function; when they are too many, it starts anew."""

    def __init__(self, function):
        self._function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        made = self[key] = self._function(key)
        return made


class BytePairs:
    """Encoder and decoder of one vocabulary, given as the text of its file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self._suffix = model["end_of_word_suffix"]
        library = Tokenizer.from_str(vocabulary)
        self._normalize = library.normalizer.normalize_str
        self._split = library.pre_tokenizer.pre_tokenize_str
        self._special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self._specials = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None

        ids = {self._symbols(token): number for token, number in model["vocab"].items()}
        self._text = {number: text for text, number in ids.items()}
        self._merges = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = (model["vocab"][left], model["vocab"][right])
            self._merges.setdefault(pair, (rank, model["vocab"][left + right]))
        self._ids = ids
        self._matches = ahocorasick.Automaton()
        self._lengths, self._shorter = [0] * (max(ids.values()) + 1), [-1] * (max(ids.values()) + 1)
        for text, number in ids.items():
            self._matches.add_word(text, (len(text) - 1, number))
            self._lengths[number] = len(text)
            self._shorter[number] = next((ids[text[:k]] for k in range(len(text) - 1, 0, -1) if text[:k] in ids), -1)
        self._matches.make_automaton()
        self._fits: dict[int, bool] = {}
        self._words = _Remembered(self._encode_word)
        self._chunks = _Remembered(self._encode_chunk)

        names = {**{number: token for token, number in model["vocab"].items()}, **{v: k for k, v in self._special.items()}}
        pieces = [(names.get(k, "") + " ").encode() for k in range(max(names) + 1)]
        self._bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(x) for x in pieces])])

    def _symbols(self, token: str) -> str:
        if token.endswith(self._suffix) and len(token) > len(self._suffix):
            return self._ended(token[: -len(self._suffix)])
        return token

    @staticmethod
    def _ended(word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + _LAST)

    def _merged(self, text: str) -> list[int]:
        """Tokens of a short text by merging the best pair first."""
        parts = [self._ids[c] for c in text]
        while len(parts) > 1:
            found = [(self._merges[pair], k) for k, pair in enumerate(zip(parts, parts[1:])) if pair in self._merges]
            if not found:
                break
            (_, token), k = min(found)
            parts[k : k + 2] = [token]
        return parts

    def _compatible(self, before: int, token: int) -> bool:
        """Whether the two tokens stay as they are side by side; -1 is a word's start."""
        pair = [token] if before < 0 else [before, token]
        fits = self._fits[before << 32 | token] = self._merged("".join(self._text[x] for x in pair)) == pair
        return fits

    def _encode_word(self, word: str) -> bytes:
        text = self._ended(word)
        size, lengths, fitting = len(text), self._lengths, self._fits.get
        longest = [-1] * size
        for end, (back, token) in self._matches.iter(text):
            longest[end - back] = token  # matches come by their end, so the last one is the longest
        tokens, dead, place, before, token = [], set(), 0, -1, longest[0]
        while place < size:
            while token >= 0:
                end = place + lengths[token]
                if end not in dead:
                    fits = fitting(before << 32 | token)
                    if self._compatible(before, token) if fits is None else fits:
                        break
                token = self._shorter[token]
            if token >= 0:
                tokens.append(token)
                before, place = token, end
                token = longest[place] if place < size else -1
            else:  # nothing fits here: shorten the token before
                dead.add(place)
                last = tokens.pop()
                place -= lengths[last]
                before, token = tokens[-1] if tokens else -1, self._shorter[last]
        return np.array(tokens, "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        ids = []
        for part in self._specials.split(text) if self._specials else [text]:
            if part in self._special:
                ids.append(np.array([self._special[part]], "<u4").tobytes())
            else:
                ids.extend(map(self._chunks.__getitem__, part.encode().split()))
        return np.frombuffer(b"".join(ids), "<u4")

    def _encode_chunk(self, chunk: bytes) -> bytes:
        """Ids of text between white space, which neither normalizer nor splitter looks across."""
        words = self._split(self._normalize(chunk.decode()))
        return b"".join([self._words[word] for word, _ in words])

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts in UTF-8, separated by spaces, as for a vocabulary without decoder."""
        if not len(ids):
            return b""
        starts, ends = self._offsets[ids], self._offsets[ids.astype(np.int64) + 1]
        lengths = ends - starts
        shift = starts - np.concatenate([[0], np.cumsum(lengths)[:-1]])
        return self._bytes[np.arange(lengths.sum()) + np.repeat(shift, lengths)].tobytes()[:-1]


@lru_cache(maxsize=2)
def _shared(vocabulary: str) -> BytePairs:
    """One encoder for all tasks of a Python worker, so that what it remembers lasts."""
    return BytePairs(vocabulary)


def encoded(docs: DataFrame, vocabulary_path: str, keep: list[str], digests: bool = False) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the encoding of every whole ``text``.

    ``ids`` is an array of token ids; with ``digests`` there are ``n_tokens`` and
    the SHA-256 of the ids and of the decoded text instead.  NULL text counts as
    empty and has no tokens.  The vocabulary file is read once, here, and sent to
    the tasks.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _shared(vocabulary)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids = [pairs.encode(text.as_py() or "") for text in batch.column(batch.num_columns - 1)]
                if digests:
                    made = {
                        "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                        "ids_sha256": pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids]),
                        "decoded_sha256": pa.array([hashlib.sha256(pairs.decode(x)).hexdigest() for x in ids]),
                    }
                else:
                    made = {"ids": pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))}
                names = [*batch.schema.names[:-1], *made]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made.values()], names=names)

    kept = docs.select(*[F.col(f"`{name}`") for name in keep])
    made = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>"
    schema = ", ".join([*[f"`{name}` {kind}" for name, kind in kept.dtypes], made])
    return docs.select(*kept.columns, F.col("text").alias("whole text")).mapInArrow(run, schema)
