"""Token counts from transducers compiled out of a vocabulary's rules.

Two deterministic machines stand in for the tokenizer. The first cuts text
into pieces: it has seven states and reads classes of characters, so each
chunk of a text has a map from the state it is entered in to the state it is
left in and the number of pieces begun. Those maps compose, and a parallel
prefix scan over them gives every chunk's entry state at once. The second
reads a piece byte by byte and says on each transition how the number of
tokens changes. Its states are made when they are first reached.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.code_path import send_package
from cartwise.llm.record_batches import small
from cartwise.llm.word_vocabulary import WordVocabulary, vocabulary

#: Classes of characters. The last two are apostrophes that open a contraction of one or two letters.
SPACE, LETTER, DIGIT, MARK, SHORT, LONG = range(6)
#: States: between pieces, in letters, after a digit, in marks, with two or one letters of a contraction to come, after one.
_BETWEEN, _LETTERS, _DIGIT, _MARKS, _TWO, _ONE, _CLOSED = range(7)
_NEXT = np.array(
    # SPACE, LETTER, DIGIT, MARK, SHORT, LONG
    [
        [_BETWEEN, _LETTERS, _DIGIT, _MARKS, _ONE, _TWO],
        [_BETWEEN, _LETTERS, _DIGIT, _MARKS, _ONE, _TWO],
        [_BETWEEN, _LETTERS, _DIGIT, _MARKS, _ONE, _TWO],
        [_BETWEEN, _LETTERS, _DIGIT, _MARKS, _MARKS, _MARKS],
        [_BETWEEN, _ONE, _DIGIT, _MARKS, _ONE, _TWO],
        [_BETWEEN, _CLOSED, _DIGIT, _MARKS, _ONE, _TWO],
        [_BETWEEN, _LETTERS, _DIGIT, _MARKS, _ONE, _TWO],
    ],
    dtype=np.uint8,
)
#: 1 where the transition begins a piece.
_BEGINS = np.array(
    [
        [0, 1, 1, 1, 1, 1],
        [0, 0, 1, 1, 1, 1],
        [0, 1, 1, 1, 1, 1],
        [0, 1, 1, 0, 0, 0],
        [0, 0, 1, 1, 1, 1],
        [0, 0, 1, 1, 1, 1],
        [0, 1, 1, 1, 1, 1],
    ],
    dtype=np.uint8,
)
CHUNK = 256


@cache
def _character_classes() -> np.ndarray:
    """The class of every code point; apostrophes count as marks here."""
    out = np.full(sys.maxunicode + 1, MARK, dtype=np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\s+", SPACE)):
        for run in regex.finditer(pattern, every):
            out[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    return out


def _classes(codes: np.ndarray) -> np.ndarray:
    out = _character_classes()[codes]
    at = np.flatnonzero(codes == ord("'"))
    if len(at):
        padded = np.r_[codes, 0, 0]
        first, second = padded[at + 1], padded[at + 2]
        out[at[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
        for a, b in ("re", "ve", "ll"):
            out[at[(first == ord(a)) & (second == ord(b))]] = LONG
    return out


def compose(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """The map of two neighbouring chunks, each row a map from entry to exit state."""
    return np.take_along_axis(then, first, axis=1)


def entry_states(maps: np.ndarray) -> np.ndarray:
    """The state in which every chunk is entered, by a prefix scan that doubles its reach each step."""
    total, reach = maps.copy(), 1
    while reach < len(total):
        total[reach:] = compose(total[:-reach], total[reach:])
        reach *= 2
    return np.r_[np.uint8(_BETWEEN), total[:-1, _BETWEEN]]


def piece_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of a text begin and end."""
    n_chunks = -(-len(codes) // CHUNK)
    table = np.full(n_chunks * CHUNK, SPACE, dtype=np.uint8)
    table[: len(codes)] = _classes(codes)
    columns = np.ascontiguousarray(table.reshape(n_chunks, CHUNK).T)
    maps = np.tile(np.arange(len(_NEXT), dtype=np.uint8), (n_chunks, 1))
    flat, begins = _NEXT.ravel(), _BEGINS.ravel()
    for column in columns:
        maps = flat[maps * np.uint8(6) + column[:, None]]
    state = entry_states(maps)
    begun = np.empty_like(columns)
    for row, column in enumerate(columns):
        step = state * np.uint8(6) + column
        begun[row], state = begins[step], flat[step]
    begun = begun.T.ravel()
    marks = np.flatnonzero(begun | (table == SPACE))
    opens = begun[marks] == 1
    return marks[opens], np.r_[marks[1:], len(table)][opens]


class TokenTransducer:
    """Reads a piece byte by byte and counts its tokens.

    After each byte the tokens so far end in one last token. A token can
    follow another if merging their bytes gives back these two. So the last
    token is the one suffix in the vocabulary that can follow the last token
    before it. A state holds what that needs: for each suffix that a longer
    token may still extend, the last token before it and how many tokens lie
    between.
    """

    def __init__(self, words: WordVocabulary):
        self._words = words
        self._prefixes: set[bytes] = {raw[:n] for raw in words.ranks for n in range(1, len(raw))}
        self._follows: dict[tuple[bytes, bytes], bool] = {}
        self._states: dict[tuple, int] = {}
        self._meaning: list[tuple] = []
        #: For each state, by symbol (a byte, plus 256 for the last of a piece): next state and change of the count.
        self.transitions: list[dict[int, tuple[int, int]]] = []
        self.start = self._state(((b"", b"", 0),))

    def _state(self, meaning: tuple) -> int:
        number = self._states.setdefault(meaning, len(self._meaning))
        if number == len(self._meaning):
            self._meaning.append(meaning)
            self.transitions.append({})
        return number

    def _can_follow(self, last: bytes, token: bytes) -> bool:
        if (known := self._follows.get((last, token))) is None:
            want = [self._words.ranks[t] for t in (last, token) if t]
            known = self._follows[last, token] = self._words.merge_bytes(last + token) == want
        return known

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        byte = bytes([symbol & 255]) + b"\0" * (symbol >> 8)
        open_suffixes, last, added = [], None, 0
        for suffix, before, count in self._meaning[state]:
            grown = suffix + byte
            if last is None and grown in self._words.ranks and self._can_follow(before, grown):
                last, added = grown, count + 1
            if grown in self._prefixes:
                open_suffixes.append((grown, before, count))
        # Counts are kept relative to the tokens read so far.
        meaning = tuple((s, b, c - added) for s, b, c in open_suffixes) + ((b"", last, 0),)
        found = self.transitions[state][symbol] = (self._state(meaning) if symbol < 256 else self.start, added)
        return found

    def count(self, piece: bytes) -> int:
        state, total, end = self.start, 0, len(piece) - 1
        for at, symbol in enumerate(piece):
            if at == end:
                symbol += 256
            step = self.transitions[state].get(symbol) or self._compile(state, symbol)
            state, total = step[0], total + step[1]
        return total

    @property
    def size(self) -> int:
        return len(self._meaning)


#: States and pieces remembered by a worker; beyond them the machine is compiled anew.
MOST_STATES, MOST_PIECES = 120_000, 300_000


class TokenCounter:
    def __init__(self, path: str):
        self.words = vocabulary(path)
        self._reset()

    def _reset(self) -> None:
        self.machine, self.known = TokenTransducer(self.words), {}

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text. White space resets the first machine, so it reads them all as one."""
        out = np.zeros(len(texts), dtype=np.int64)
        usual = []
        for at, text in enumerate(texts):
            if self.words.is_unusual(text):
                out[at] = len(self.words.library.encode(text, add_special_tokens=False).ids)
            else:
                usual.append(at)
        plain = [self.words.normalise(texts[at]) for at in usual]
        joined = "\n".join([*plain, ""])
        if not joined:
            return out
        starts, ends = piece_bounds(np.frombuffer(joined.encode("utf-32-le"), dtype="<u4"))
        if self.machine.size > MOST_STATES or len(self.known) > MOST_PIECES:
            self._reset()
        known, read = self.known, self.machine.count
        pieces = [joined[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        known.update((p, read(p.encode())) for p in set(pieces).difference(known))
        total = np.cumsum([0, *map(known.__getitem__, pieces)])
        stops = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in plain]))
        out[usual] = np.diff(total[np.r_[0, stops]])
        return out


def batches_of(texts: list[str], most_chars: int = 1_000_000) -> Iterator[list[str]]:
    """Neighbouring texts of about ``most_chars`` together, and longer ones alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > most_chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


@cache
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def with_token_counts(
    docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048
) -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    Counts are those of the vocabulary's library without added tokens. Null
    and empty texts have none; repeated rows are counted each.
    """
    send_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(vocabulary_path)
        for batch in small(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            counts = np.concatenate([np.empty(0, np.int64), *map(tokens.count, batches_of(texts))])
            sizes = np.array([len(t.encode()) for t in texts], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(counts), pa.array(counts > limit)],
                ["id", "n_bytes", "n_tokens", "over_limit"],
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
    return found.withColumnRenamed("id", id_col)
