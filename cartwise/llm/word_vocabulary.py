"""Word-level BPE vocabularies with an end-of-word mark, at the speed a corpus needs.

The vocabulary file's own library spends most of its time on normalising and
on offsets. Here a text is cut at white space, and each distinct chunk is cut
into pieces and merged once per worker. Merging goes by rank: every merge of
such a vocabulary makes the next id, so the rank of a token is its id and the
result equals the library's. Texts with characters on which the two
normalisers could differ, or with a special token in them, go to the library
itself.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from cartwise.llm.recent_words import RecentWords

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_END = "\0"


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown}
    hidden = (b for b in range(256) if b not in set(shown))
    return letters | {chr(256 + n): b for n, b in enumerate(hidden)}


class WordVocabulary:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        suffix = content["model"]["end_of_word_suffix"]
        letters = _byte_letters()
        self.ranks: dict[bytes, int] = {}
        for token, rank in content["model"]["vocab"].items():
            ends = len(token) > len(suffix) and token.endswith(suffix)
            raw = bytes(letters[c] for c in (token[: -len(suffix)] if ends else token))
            self.ranks[raw + b"\0" * ends] = rank
        self.library = Tokenizer.from_file(path)
        self._merger = tiktoken.Encoding(
            "words", pat_str=r"[^\x00]+\x00", mergeable_ranks=self.ranks, special_tokens={}
        )
        self._ends = np.zeros(max(self.ranks.values()) + 1, dtype=bool)
        for raw, rank in self.ranks.items():
            self._ends[rank] = len(raw) > 1 and raw.endswith(b"\0")
        special = "|".join(re.escape(t["content"]) for t in content["added_tokens"])
        self._unusual = re.compile(f"[\x00\x1c-\x1fΣİ]|{special}" if special else "[\x00\x1c-\x1fΣİ]")
        self._known = RecentWords()

    def is_unusual(self, text: str) -> bool:
        """Whether the library itself must read the text."""
        return self._unusual.search(text) is not None

    @staticmethod
    def normalise(text: str) -> str:
        return (text if text.isascii() else unicodedata.normalize("NFC", text)).lower()

    def chunks(self, text: str) -> list[str] | None:
        """Lower-case chunks between white space, or None for an unusual text."""
        return None if self.is_unusual(text) else self.normalise(text).split()

    @staticmethod
    def pieces(chunk: str) -> list[str]:
        return [chunk] if chunk.isalpha() else _PIECES.findall(chunk)

    def merge(self, pieces: list[str]) -> np.ndarray:
        """Token ids of whole pieces, one after another."""
        return np.array(self._merger.encode_ordinary(_END.join([*pieces, ""])), dtype="<u4")

    def merge_bytes(self, raw: bytes) -> list[int]:
        return self._merger._core_bpe.encode_single_piece(raw)

    def _learn(self, chunks: set[str]) -> None:
        chunks = list(chunks)
        cut = [self.pieces(c) for c in chunks]
        ids = self.merge([p for pieces in cut for p in pieces])
        ends = np.r_[0, np.flatnonzero(self._ends[ids]) + 1] * 4
        stops = ends[np.cumsum([0, *map(len, cut)])].tolist()
        raw = ids.tobytes()
        self._known.learn(chunks, [raw[a:b] for a, b in zip(stops, stops[1:])])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers, without added tokens."""
        out: list[bytes] = []
        for at in range(0, len(texts), 64):
            cut = [self.chunks(t) for t in texts[at : at + 64]]
            if new := self._known.recall(set().union(*filter(None, cut))):
                self._learn(new)
            for text, chunks in zip(texts[at : at + 64], cut):
                if chunks is None:
                    ids = self.library.encode(text, add_special_tokens=False).ids
                    out.append(np.array(ids, dtype="<u4").tobytes())
                else:
                    out.append(b"".join(map(self._known.__getitem__, chunks)))
        return out


@cache
def vocabulary(path: str) -> WordVocabulary:
    return WordVocabulary(path)
