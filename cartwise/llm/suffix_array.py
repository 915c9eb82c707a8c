"""Suffix arrays in numpy, sorted to a fixed depth, and their common prefixes."""

from __future__ import annotations

import numpy as np


def first_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a big-endian number, zeros past the end."""
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    out = np.zeros(len(data), dtype=np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k : k + len(data)]
    return out


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their next ``depth`` bytes (at least eight), and each position's group.

    Larsson and Sadakane's refinement: positions that agree so far form a
    group, numbered by its first place. Each round doubles the length compared
    and sorts again only the groups of two or more, by the group of what
    follows. Positions that agree in all ``depth`` bytes stay one group, in any order.
    """
    words = first_words(data)
    order = np.argsort(words)
    group = np.empty(len(data) + depth, dtype=np.int64)
    group[len(data) :] = -1

    def number(places: np.ndarray, at: np.ndarray, differs: np.ndarray) -> None:
        group[at] = np.maximum.accumulate(np.where(differs, places, 0))

    if len(data):
        number(np.arange(len(data)), order, np.r_[True, np.diff(words[order]) != 0])
    places, length = np.arange(len(data)), 8
    while length < depth and len(places):
        at = order[places]
        own = group[at]
        shared = np.r_[False, own[1:] == own[:-1]]
        shared[:-1] |= shared[1:]
        places, at, own = places[shared], at[shared], own[shared]
        step = min(length, depth - length)
        key = (own << 32) | (group[at + step] + 1)
        sorting = np.argsort(key, kind="stable")
        at, key = at[sorting], key[sorting]
        order[places] = at
        if len(places):
            number(places, at, np.r_[True, key[1:] != key[:-1]])
        length += step
    return order, group[: len(data)]


def common_prefixes(
    data: np.ndarray, order: np.ndarray, group: np.ndarray, most: int, lane: int = 64
) -> np.ndarray:
    """How many bytes each entry of ``order`` shares with the entry before it, up to ``most``, its depth.

    Kasai's rule: the prefix at one position is at most one byte shorter than
    at the position before. It does not hold behind a position of an unsorted
    group, where counting starts anew; inside one the answer is known. Stretches of ``lane`` positions go through the
    text side by side, so that every step is one numpy operation.
    """
    n = len(data)
    if not n:
        return np.empty(0, dtype=np.int64)
    words = np.r_[first_words(data), np.zeros(most + 8, np.uint64)]
    before = np.full(-(-n // lane) * lane, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    before = before.reshape(-1, lane)
    own_group = np.full(before.size, -1, dtype=np.int64)
    own_group[:n] = group
    own_group = own_group.reshape(-1, lane)
    shared = np.zeros_like(before)
    length = np.zeros(len(before), dtype=np.int64)
    for k in range(lane):
        at, other = np.arange(len(before)) * lane + k, before[:, k]
        length = np.where((other >= 0) & (length < most), np.maximum(length - 1, 0), 0)
        length[(other >= 0) & (own_group[:, k] == group[other])] = most
        going = np.flatnonzero((other >= 0) & (length < most))
        while len(going):
            differs = words[at[going] + length[going]] ^ words[other[going] + length[going]]
            # whole equal bytes at the front of the word
            equal = np.full(len(going), 8)
            some = differs > 0
            equal[some] = (63 - np.floor(np.log2(differs[some].astype(np.float64))).astype(np.int64).clip(0, 63)) // 8
            length[going] += equal
            going = going[(equal == 8) & (length[going] < most)]
        length = np.minimum(length, np.minimum(most, n - np.maximum(at, other)).clip(0))
        shared[:, k] = length
    return shared.ravel()[order]


def merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """One sorted array of the rows of many, each sorted by its first column, merged in pairs by binary search."""
    while len(runs) > 1:
        merged = []
        for left, right in zip(runs[::2], runs[1::2]):
            out = np.empty((len(left) + len(right), left.shape[1]), dtype=left.dtype)
            place = np.searchsorted(left[:, 0], right[:, 0], side="right") + np.arange(len(right))
            from_left = np.ones(len(out), dtype=bool)
            from_left[place] = False
            out[place], out[from_left] = right, left
            merged.append(out)
        runs = merged + runs[len(merged) * 2 :]
    return runs[0]
