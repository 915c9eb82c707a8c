"""Byte-level BPE encoding by speculation, and decoding.

The longest token that fits is taken again and again, which proposes tokens
for a word at once. A proposal equals the result of merging by rank exactly if
every token can stand beside the next, and that is checked for all neighbours
of all words together. Only words that fail are merged pair by pair.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwise.code_path import send_package
from cartwise.llm.recent_words import RecentWords
from cartwise.llm.record_batches import small
from cartwise.llm.word_vocabulary import _byte_letters



def _word_pattern(letter: str, digit: str, space: str) -> str:
    """How texts are cut into words. Letters stand first, as they are the most common."""
    return (
        rf" ?[{letter}]++|'(?:[stmd]|re|ve|ll)| ?[{digit}]++| ?[^{letter}{digit}{space}]++|[{space}]+(?![^{space}])|[{space}]+"
    )


_WORDS = regex.compile(_word_pattern(r"\p{L}", r"\p{N}", r"\s"))
#: Latin letters and common punctuation. Texts of these alone are cut twice as fast by listed characters.
_COMMON = frozenset(map(chr, (*range(0x250), *range(0x2000, 0x2070))))
_COMMON_WORDS = re.compile(
    _word_pattern(*("".join(re.escape(c) for c in sorted(_COMMON) if regex.match(kind, c)) for kind in (r"\p{L}", r"\p{N}", r"\s")))
)
_NEVER = np.iinfo(np.int64).max


def byte_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Merges:
    """The merge table, and which tokens can stand side by side.

    Every merge makes the next id, so an id also says when its token is made:
    bytes first, then merges by rank, and equal ones from the left.
    """

    def __init__(self, pairs: np.ndarray, n_bytes: int = 256):
        made = np.arange(n_bytes, n_bytes + len(pairs))
        self._parts = np.r_[np.full((n_bytes, 2), -1), pairs]
        if (self._parts.max(axis=1) >= np.arange(len(self._parts))).any():
            raise ValueError("every merge must join tokens with smaller ids")
        self._n_bytes = n_bytes
        self._size = n_bytes + len(pairs)
        keys = pairs[:, 0] * self._size + pairs[:, 1]
        order = np.argsort(keys)
        self._keys, self._made = keys[order], made[order]

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What each pair merges into, or never."""
        keys = left * self._size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._made[at], _NEVER)

    def compatible(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the bytes of each pair leaves its two tokens as they are, at least ``until`` a merge.

        Goes back in time from the finished tokens. The token that was made
        last is undone first; its part at the border stood there before. If the
        two parts at the border would have been merged before either of them
        became part of a longer token, the pair cannot come about.
        """
        left, right = left.astype(np.int64), right.astype(np.int64)
        left_until = np.full(len(left), _NEVER) if until is None else until.astype(np.int64)
        right_until = left_until.copy()
        fine, open_ = np.ones(len(left), dtype=bool), np.arange(len(left))
        while len(open_):
            a, b = left[open_], right[open_]
            made = self._joined(a, b)
            # of equal merges the one further left comes first
            clash = (made < left_until[open_]) & (made <= right_until[open_]) & (made < _NEVER)
            fine[open_[clash]] = False
            on = ~clash & (np.maximum(a, b) >= self._n_bytes)
            open_, a, b = open_[on], a[on], b[on]
            undo_left = a > b
            x, y = open_[undo_left], open_[~undo_left]
            left_until[x], left[x] = a[undo_left], self._parts[a[undo_left], 1]
            right_until[y], right[y] = b[~undo_left], self._parts[b[~undo_left], 0]
        return fine

    def reachable(self) -> np.ndarray:
        """Which tokens come out when their own bytes are merged."""
        ids = np.arange(self._n_bytes, self._size)
        out = np.ones(self._size, dtype=bool)
        out[ids] = self.compatible(self._parts[ids, 0], self._parts[ids, 1], until=ids)
        while True:
            held = out[ids] & out[self._parts[ids]].all(axis=1)
            if (held == out[ids]).all():
                return out
            out[ids] = held


def _named_tokens(content: dict) -> list[str]:
    """The vocabulary in byte letters by id: 256 bytes, then one token for each merge."""
    ids = content["model"]["vocab"]
    merged = ("".join(m.split(" ") if isinstance(m, str) else m) for m in content["model"]["merges"])
    names = [*sorted((t for t in ids if len(t) == 1), key=ids.get), *merged]
    if len(names) != 256 + len(content["model"]["merges"]) or [ids[n] for n in names] != list(range(len(names))):
        raise ValueError("the vocabulary does not number its bytes and merges in order")
    return names


@cache
def token_bytes(path: str) -> list[bytes]:
    """What each token of a vocabulary file stands for, special ones included."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters = _byte_letters()
    table = [bytes(letters[c] for c in name) for name in _named_tokens(content)]
    special = {t["id"]: t["content"].encode() for t in content["added_tokens"]}
    return table + [special.get(n, b"") for n in range(len(table), max([-1, *special]) + 1)]


def decode(ids: list[int], table: list[bytes]) -> str:
    """The text of some tokens; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(table.__getitem__, ids)).decode("utf-8", errors="replace")


class ByteVocabulary:
    """Encodes with a byte-level vocabulary file. The ids are those of the file's own library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        names, ids = _named_tokens(content), content["model"]["vocab"]
        pairs = [[ids[part] for part in (m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
        self.merges = Merges(np.array(pairs, dtype=np.int64))
        self._trie = ahocorasick.Automaton()
        for number, possible in enumerate(self.merges.reachable().tolist()):
            if possible:
                self._trie.add_word(names[number], number)
        self._trie.make_automaton()
        self._as_letters = {b: c for c, b in _byte_letters().items()} | {255: "\n"}
        table = token_bytes(path)
        self._sizes = np.array(list(map(len, table)))
        ranks = {raw: number for number, raw in enumerate(table[: len(names)])}
        self._merger = tiktoken.Encoding("bytes", pat_str=r"[^\x00]+", mergeable_ranks=ranks, special_tokens={})
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._special_ids = {text: np.array([number], dtype="<i4").tobytes() for text, number in special.items()}
        self._known = RecentWords()
        self._alike: set[str] = set(map(chr, range(128)))

    def propose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The longest fitting tokens from the left, and where those of each word begin and end. Words are in byte letters."""
        found = np.fromiter(chain.from_iterable(self._trie.iter_long("\n".join(words))), dtype=np.int64).reshape(-1, 2)
        return found[:, 1], np.searchsorted(found[:, 0], np.cumsum([0, *(len(w) + 1 for w in words)]))

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The tokens of each word, merged pair by pair in the order of the ranks."""
        apart = [w for w in words if b"\0" not in w]
        ids = np.array(self._merger.encode_ordinary(b"\0".join(apart).decode()), dtype="<i4")
        stops = np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum([0, *map(len, apart)]), side="right")
        raw, stops = ids.tobytes(), (4 * stops).tolist()
        found = [raw[a:b] for a, b in zip(stops, stops[1:])]
        if len(apart) == len(words):
            return found
        rest = iter(found)
        return [self._merge_alone(w) if b"\0" in w else next(rest) for w in words]

    def _merge_alone(self, word: bytes) -> bytes:
        letters = word.decode("latin-1").translate(self._as_letters)
        return np.array([t.id for t in self.library.model.tokenize(letters)], dtype="<i4").tobytes()

    def _tokens_of(self, words: list[str]) -> list[bytes]:
        encoded = [w.encode() for w in words]
        # 0xff never occurs in UTF-8
        ids, stops = self.propose(b"\xff".join(encoded).decode("latin-1").translate(self._as_letters).split("\n"))
        follows = np.ones(len(ids), dtype=bool)
        follows[stops[:-1]] = False
        follows = np.flatnonzero(follows)
        unfit = follows[~self.merges.compatible(ids[follows - 1], ids[follows])]
        failed = np.unique(np.searchsorted(stops, unfit, side="right") - 1).tolist()
        raw, stops = ids.astype("<i4").tobytes(), (4 * stops).tolist()
        found = [raw[a:b] for a, b in zip(stops, stops[1:])]
        for at, merged in zip(failed, self.merge([encoded[at] for at in failed])):
            found[at] = merged
        return found

    def _pattern_for(self, text: str) -> re.Pattern | regex.Pattern | None:
        """What cuts the text as the library does; None if that knows another Unicode for one of the characters."""
        if text.isascii():
            return _COMMON_WORDS
        used = set(text)
        for c in used.difference(self._alike):
            probe = f"a{c}1{c}!{c} {c}{c}"
            if [s for _, s in self.library.pre_tokenizer.pre_tokenize_str(probe)] != [m.span() for m in _WORDS.finditer(probe)]:
                return None
            self._alike.add(c)
        return _COMMON_WORDS if used <= _COMMON else _WORDS

    def encode(self, texts: list[str], special_as_text: bool = False) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers, without added tokens.

        A special token's string in a text is that token, or with
        ``special_as_text`` plain text.
        """
        split = None if special_as_text else self._special
        # every second part of a text is a special token
        cut: list[list | None] = []
        for text in texts:
            pattern = self._pattern_for(text)
            parts = split.split(text) if split else [text]
            cut.append(pattern and [part if at % 2 else pattern.findall(part) for at, part in enumerate(parts)])
        if new := self._known.recall(set().union(*(part for words in cut if words for part in words[::2]))):
            new = list(new)
            self._known.learn(new, self._tokens_of(new))
        known = self._known.__getitem__
        out = []
        for text, words in zip(texts, cut):
            if words is None:
                self.library.encode_special_tokens = special_as_text
                out.append(np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<i4").tobytes())
            else:
                out.append(b"".join(self._special_ids[part] if at % 2 else b"".join(map(known, part)) for at, part in enumerate(words)))
        return out


@cache
def byte_tokens(path: str) -> ByteVocabulary:
    return ByteVocabulary(path)


def with_token_ids(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)`` for every row of ``docs``: its whole text as token ids.

    Null and empty texts have no ids. Repeated rows are encoded each, other
    columns are left out whatever their names, and an empty table gives an
    empty one. A very long text is held once, with its ids.
    """
    send_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(vocabulary_path)
        for batch in small(batches, 2 << 20):
            found = tokens.encode([t or "" for t in batch.column(1).to_pylist()])
            stops = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def with_decoded_text(encoded: DataFrame, vocabulary_path: str, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with one more column: the text of its token ids, special tokens included.

    Null ids give a null text and no ids an empty one. A column that is
    already called ``into`` is replaced.
    """
    send_package(encoded.sparkSession)
    kept = [c for c in encoded.columns if c != into]
    source = encoded.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{ids_col}`").alias("__ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(vocabulary_path)
        for batch in small(batches):
            texts = [None if ids is None else decode(ids, table) for ids in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*kept, into])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1])
    return source.mapInArrow(run, f"{kinds}, `{into}` string")
