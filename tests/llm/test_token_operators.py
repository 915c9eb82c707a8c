"""Encoding, decoding and aligning tokens against the vocabularies' own libraries and brute force."""

import collections
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cartwise.llm import byte_bpe, token_alignment
from cartwise.llm.recent_words import RecentWords

SCHEMA = "doc_id long, text string, ids string, id string, links int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: nulls, runs of one letter, control strings, cut characters, letters that are new in Unicode."""
    rng = random.Random(3)
    texts = [None, "", " ", "\n\n x\r\n", "a" * 5001, "<|endoftext|>x <|endoftext|> <s></s>", "naïve 日本語 😀 é՘ᲊ", "x\0yz \0\0"]
    texts += ["".join(rng.choices("aaab st'rein\n  1é日", k=rng.randint(1, 90))) for _ in range(300)]
    texts += [" ".join("".join(rng.choices("etaoinshrd", k=rng.randint(1, 12))) for _ in range(20_000))]
    out = [(i, t, "clash", "clash", 1) for i, t in enumerate(texts)]
    return [*out, out[5], out[1]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(byte_bpe.byte_vocabulary())


def test_ids_and_decoded_texts_are_the_library_s(docs, rows, library):
    path = byte_bpe.byte_vocabulary()
    found = byte_bpe.with_decoded_text(byte_bpe.with_token_ids(docs, path), path).collect()
    want = collections.Counter()
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    assert collections.Counter((r.doc_id, tuple(r.ids), r.decoded) for r in found) == want


def test_cut_characters_decode_like_the_library(library):
    table = byte_bpe.token_bytes(byte_bpe.byte_vocabulary())
    ids = library.encode("日本語 😀 é", add_special_tokens=False).ids
    for at in range(len(ids)):
        assert byte_bpe.decode(ids[at:], table) == library.decode(ids[at:], skip_special_tokens=False)


def test_neighbours_are_compatible_exactly_if_merging_keeps_them(library):
    tokens = byte_bpe.byte_tokens(byte_bpe.byte_vocabulary())
    rng = random.Random(7)
    letters = {i: name for name, i in library.get_vocab(with_added_tokens=False).items()}
    repeating = [i for i, name in letters.items() if len(set(name)) == 1]
    pairs = [rng.choices(list(ids), k=2) for ids in (letters, repeating) for _ in range(5000)]
    want = [[t.id for t in library.model.tokenize(letters[a] + letters[b])] == [a, b] for a, b in pairs]
    assert tokens.merges.compatible(*np.array(pairs).T).tolist() == want
    assert any(want) and not all(want)


def test_forgotten_words_are_asked_for_again():
    memory = RecentWords(most_bytes=2000)
    for at in range(0, 60, 5):
        words = {f"w{n}" for n in range(at, at + 5)} | {"often"}
        new = memory.recall(words)
        assert at == 0 or "often" not in new
        memory.learn(list(new), [w.encode() for w in new])
        assert all(memory[w] == w.encode() for w in words)
        assert len(memory) + len(memory._older) < 20
    assert "w0" in memory.recall({"w0"})


def _aligned_by_brute_force(text, ids_a, ids_b, bytes_a, bytes_b):
    """Owner of every byte on both sides; groups end where both owners end."""
    raw = (" " + text).encode()
    own = []
    for ids, table in ((ids_a, bytes_a), (ids_b, bytes_b)):
        if b"".join(table[i] for i in ids) != raw:
            return 0, 0, 0, [], ""
        own.append([at for at, i in enumerate(ids) for _ in table[i]])
    links = sorted(set(zip(*own)))
    ends = [n for n in range(len(raw)) if n + 1 == len(raw) or all(o[n] != o[n + 1] for o in own)]
    groups, at = [], [0, 0]
    for n in ends:
        sides = []
        for side, ids in enumerate((ids_a, ids_b)):
            stop = own[side][n] + 1
            sides.append(",".join(map(str, ids[at[side] : stop])))
            at[side] = stop
        groups.append("|".join(sides))
    return len(ids_a), len(ids_b), len(groups), [(ids_a[a], ids_b[b]) for a, b in links], ";".join(groups)


def test_alignment_equals_brute_force(docs, rows, library, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT", 50)
    pieces = sentencepiece.SentencePieceProcessor(model_file=token_alignment.piece_vocabulary())
    bytes_a = byte_bpe.token_bytes(byte_bpe.byte_vocabulary())
    bytes_b = token_alignment.piece_tokens(token_alignment.piece_vocabulary()).token_bytes
    library.encode_special_tokens = True
    want = []
    for doc_id, text, *_ in rows:
        ids = library.encode(" " + text, add_special_tokens=False).ids if text else []
        found = _aligned_by_brute_force(text, ids, pieces.encode(text), bytes_a, bytes_b) if text else (0, 0, 0, [], "")
        want.append((doc_id, *found))
    library.encode_special_tokens = False
    counts = collections.Counter(link for w in want for link in w[4])
    best = collections.defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    expected = [
        (doc_id, n_a, n_b, n_groups, len(links), groups, sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        for doc_id, n_a, n_b, n_groups, links, groups in want
    ]
    found = token_alignment.aligned(docs, byte_bpe.byte_vocabulary(), token_alignment.piece_vocabulary())
    got = token_alignment.with_link_counts(found).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert sum(w[4] > 0 for w in expected) > 250


def test_empty_tables_give_empty_results(spark):
    empty, path = spark.createDataFrame([], SCHEMA), byte_bpe.byte_vocabulary()
    assert byte_bpe.with_decoded_text(byte_bpe.with_token_ids(empty, path), path).count() == 0
    assert token_alignment.with_link_counts(token_alignment.aligned(empty, path, token_alignment.piece_vocabulary())).count() == 0
