"""The text operators against brute force on small made-up rows."""

import collections
import gc
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwise.llm import chat, html_text, mixing, packing, quality, repeats, simhash, suffix_array, token_counts
from cartwise.llm.scratch import Scratch
from cartwise.llm.word_vocabulary import default_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, id string, t int"


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, nulls, repeated rows, periodic and odd characters."""
    rng = random.Random(5)
    base, passage = _words(rng, 300), _words(rng, 60)
    texts = [None, "", " \n\t ", "one", "Two Words", base, base, base + " end", base.upper(), "ab" * 400, "x y " * 300]
    texts += [_words(rng, 40 + i) + " " + passage[i:] + " " + _words(rng, 9) for i in range(12)]
    texts += ["it's 'll don''t x²y 12 İ ΣΑΣ a<|endoftext|>b\x1cz", "日本語 テスト 😀 é", _words(rng, 9000), "the and of is " * 5 + base]
    out = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", "clash", 1) for i, t in enumerate(texts)]
    return [*out, out[5], out[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def test_packing_places_every_token_once(docs, rows, library, empty):
    found = packing.pack_documents(docs, default_vocabulary()).collect()
    want = collections.Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at : at + 2048]
            want[doc_id, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert collections.Counter(tuple(r)[:5] for r in found) == want
    sequences = collections.defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack_documents(empty, default_vocabulary()).count() == 0


def test_packing_plan_is_near_the_lower_bound():
    rng = np.random.default_rng(1)
    for capacity, n in ((20, 50), (100, 400), (2048, 5000)):
        counts = np.bincount(rng.integers(1, capacity + 1, n), minlength=capacity + 1)
        plan = packing.packing_plan(counts)
        assert (np.bincount(plan[:, 0], minlength=capacity + 1) > 0).tolist() == (counts > 0).tolist()
        left = counts.copy()
        patterns = [*packing.fixed_patterns(left), *packing.best_fit_patterns(left)]
        used = sum(times for _, times in patterns)
        total = (counts * np.arange(capacity + 1)).sum()
        large = counts[capacity // 2 + 1 :].sum()
        assert max(-(-total // capacity), large) <= used <= 1.05 * max(-(-total // capacity), large) + 1


def test_fixed_sets_belong_to_a_best_packing():
    rng = random.Random(2)

    def fewest(sizes, capacity):
        best = len(sizes)

        def place(at, bins):
            nonlocal best
            if len(bins) >= best:
                return
            if at == len(sizes):
                best = len(bins)
                return
            for i in range(len(bins)):
                if bins[i] + sizes[at] <= capacity:
                    place(at + 1, [*bins[:i], bins[i] + sizes[at], *bins[i + 1 :]])
            place(at + 1, [*bins, sizes[at]])

        place(0, [])
        return best

    for _ in range(150):
        sizes = sorted((rng.randint(2, 12) for _ in range(rng.randint(1, 8))), reverse=True)
        counts = np.bincount(sizes, minlength=13)
        fixed = sum(times for _, times in packing.fixed_patterns(counts))
        rest = [n for n in range(12, 0, -1) for _ in range(counts[n])]
        assert fixed + fewest(rest, 12) == fewest(sizes, 12)


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _smallest_reachable(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_simhash_groups(docs, rows, empty):
    prints = {r[0]: _simhash(r[1]) for r in rows}
    linked = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
    group = _smallest_reachable(prints, linked)
    want = collections.Counter((r[0], f"{prints[r[0]]:016x}", group[r[0]]) for r in rows)
    assert collections.Counter(map(tuple, simhash.near_duplicates(docs).collect())) == want
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())
    assert simhash.near_duplicates(empty).count() == 0


def test_one_row_stays_of_each_group(spark):
    rows = [(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (9, "a b c d"), (None, "other words stand here"), (None, "other words stand here")]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert collections.Counter(map(tuple, kept.collect())) == {(7, "a b c d"): 1, (None, "other words stand here"): 1}


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_ball_hashing_misses_no_link(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for _ in range(rng.choice([0, 1, 30])):
            prints.add(p := p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    table = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fp long")
    found = [(r.a % 2**64, r.b % 2**64) for r in simhash.links_within(table, max_bits).collect()]
    assert all((a ^ b).bit_count() <= max_bits for a, b in found)
    every = [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= max_bits]
    assert _smallest_reachable(prints, found) == _smallest_reachable(prints, every)


def test_token_counts_equal_the_library(docs, rows, library, empty):
    want = collections.Counter()
    for doc_id, text, *_ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want[doc_id, len((text or "").encode()), n, n > 2048] += 1
    assert collections.Counter(map(tuple, token_counts.with_token_counts(docs, default_vocabulary()).collect())) == want
    assert token_counts.with_token_counts(empty, default_vocabulary()).count() == 0


def test_chunk_maps_compose_like_one_scan():
    maps = np.random.default_rng(3).integers(0, 7, (37, 7)).astype(np.uint8)
    state, want = 0, []
    for m in maps:
        want.append(state)
        state = m[state]
    assert token_counts.entry_states(maps).tolist() == want


def test_suffix_array_and_prefixes():
    rng = random.Random(4)
    for weight in (1, 1, 30, 30):
        text = bytes(rng.choices(b"ab", weights=[1, weight], k=300))
        data = np.frombuffer(text, np.uint8)
        order, group = suffix_array.suffix_array(data, 40)
        heads = [text[i : i + 40] for i in order]
        assert heads == sorted(heads) and sorted(order) == list(range(300))
        want = [0] + [len(os.path.commonprefix([a, b])) for a, b in zip(heads, heads[1:])]
        assert suffix_array.common_prefixes(data, order, group, 40).tolist() == want


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1200])
def test_repeats_are_removed_exactly(docs, rows, empty, shard_bytes):
    texts = [(r[1] or "").encode() for r in rows]
    seen = collections.Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = collections.Counter()
    for (doc_id, *_), text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        want[doc_id, bytes(np.frombuffer(text, np.uint8)[~gone]), int(gone.sum())] += 1
    found = repeats.without_repeats(docs, shard_bytes=shard_bytes, carried=["id", "t"])
    assert {"id", "t"} <= set(found.columns)
    got = collections.Counter((r.doc_id, bytes(r.kept), sum(s.stop - s.start for s in r.removed)) for r in found.select("doc_id", "kept", "removed").collect())
    assert got == want
    assert repeats.without_repeats(empty).count() == 0


def test_greatest_window_of_a_shard_keeps_its_partner():
    passage = b"y" + b"a" * 18 + b"z"  # only its own last byte sorts behind it, and runs over the segment's end
    order, repeated, leads = repeats.repeated_in_shard([b"a" + passage, b"b" + passage], 20)
    assert sorted(order[repeated]) == [1, 22]
    assert leads.sum() == 3


def test_quality_measures(docs, rows, empty):
    want = collections.Counter()
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
        want[doc_id, len(words), len("".join(words)), len(lines) - len(set(lines)), len(again)] += 1
    found = quality.judged(docs).select("doc_id", "q_n_words", "q_word_chars", "q_n_dup_lines", "q_n_repeat_words")
    assert collections.Counter(map(tuple, found.collect())) == want
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < len(rows)
    assert quality.keep_good(empty).count() == 0


def test_raking_meets_the_targets(docs, empty):
    codes = np.array([[a, b] for a in range(3) for b in range(4)])
    cells = np.arange(1.0, 13)
    targets = [np.array([0.2, 0.5, 0.3]), np.array([0.1, 0.2, 0.3, 0.4])]
    factors = mixing.rake(cells, codes, targets)
    mass = cells * factors[0][codes[:, 0]] * factors[1][codes[:, 1]]
    for d, target in enumerate(targets):
        assert np.allclose(np.bincount(codes[:, d], weights=mass) / mass.sum(), target)
    taken = mixing.sampled(docs)
    assert taken.columns == docs.columns and taken.count() > 0
    assert mixing.sampled(empty).count() == 0


@pytest.mark.parametrize("most_in_memory", [50_000, 0])
def test_every_rare_source_has_its_own_target(spark, most_in_memory):
    sources = ["hot"] * 500 + [f"s{i}" for i in range(999)] + [None]
    docs = spark.createDataFrame([(i, "one two", s, "en") for i, s in enumerate(sources)], "doc_id long, text string, source string, lang string")

    def chances(**settings):
        found = mixing.with_chances(docs, most_in_memory=most_in_memory, **settings).collect()
        assert len(found) == len(sources)
        return {r.source: r.mix_chance for r in found}

    tempered = chances(temper=0.8)
    assert tempered["s7"] == tempered[None] == 1
    assert tempered["hot"] == pytest.approx(500**-0.2, rel=1e-3)
    named = chances(targets={"source": {"hot": 0.5, "s7": 0.3, None: 0.2}})
    assert named["s7"] == 1 and named["s8"] == 0
    assert {s for s, chance in chances(targets={"source": {"s7": 1}}).items() if chance} == {"s7"}
    assert named[None] == pytest.approx(2 / 3, rel=1e-3) and named["hot"] == pytest.approx(1 / 300, rel=1e-3)


@pytest.mark.parametrize("most_in_memory", [50_000, 0])
def test_skewed_sources_reach_equal_shares(spark, most_in_memory):
    # the small source has two languages and the others one each, so its chances can't follow from one property alone
    names = ["big"] * 18_000 + ["middle"] * 1800 + ["small"] * 200
    rows = [(i, "one two three", s, "de" if s == "middle" or i % 5 == 0 else "en", -5) for i, s in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, mix_tokens int")
    targets = {"source": {"big": 1, "middle": 1, "small": 1}, "lang": {"en": 0.5, "de": 0.5}}
    found = mixing.with_chances(docs.drop("mix_tokens"), targets=targets, most_in_memory=most_in_memory)
    whole = found.agg(F.sum("mix_chance")).first()[0]
    for name, wanted in (("source", 1 / 3), ("lang", 1 / 2)):
        for r in found.groupBy(name).agg(F.sum("mix_chance").alias("n")).collect():
            assert r.n / whole == pytest.approx(wanted, abs=0.01)
    assert whole > 300 and found.agg(F.max("mix_chance")).first()[0] <= 1
    if most_in_memory:
        assert {r.mix_tokens for r in mixing.sampled(docs, targets=targets).collect()} == {-5}


def test_chat_round_trip(spark):
    rng = random.Random(6)
    marks = ["<", "|", "\\", "[", "INST]", "/", "s>", "x", "\n", chat.END, "<|image 1|>"]
    # made-up turns with control strings, a null role, a null text, a tie and a repeated row
    turns = [(c, t, rng.choice(["user", "assistant"]), "".join(rng.choices(marks, k=8))) for c in range(20) for t in range(5)]
    turns += [(50, 0, None, None), (50, 1, "assistant", "a"), (50, 1, "assistant", "b"), (50, 1, "assistant", "b")]
    found = chat.conversation_digests(chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")))
    want = set()
    for conv in {t[0] for t in turns}:
        own = [(r or "", x or "") for c, _, r, x in turns if c == conv]
        learned = "".join(x for r, x in own if r == "assistant")
        every = "".join(f"{r}\n{x}\n" for r, x in own)
        want.add((conv, len(own), hashlib.sha256(every.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()))
    assert {tuple(r)[:5] for r in found.collect()} == want


def test_chat_attachments_become_placeholders():
    parts = [{"type": "text", "text": "see <"}, {"type": "text", "text": "|end|>"}, {"type": "image", "ref": "a.png", "units": 2}]
    turn = chat.format_turn("assistant", parts, learned=True)
    assert turn["attachments"] == [{"type": "image", "ref": "a.png", "tokens": 512}] and turn["attachment_tokens"] == 512
    assert chat.read_turn(turn["formatted"]) == ("assistant", "see <|end|>")
    assert turn["formatted"].endswith("<|image 1|><|end|>")


def test_main_text_without_template(spark):
    page = "<html><head><title>t</title></head><nav>menu</nav><div>Join {h}</div><div>{own}</div><script>if (a<b) '</p>'</script>"
    pages = [(i, f"http://a.example/{i}", page.format(h="us", own=f"Story&nbsp;{i} &amp; more<br>text<p>end {i}")) for i in range(8)]
    # made-up article with a notice, a comment section, an advert and an unfinished tag
    article = "<article><h1>Head</h1><p>One <b>two</b>\n three<p>Four</p><div class='comment-list'><p>me too</p></div></article><p>out</p><"
    pages += [(100, "http://b.example/", article), (101, None, None), (102, "x", "")]
    found = {r.page_id: r.text for r in html_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3 & more text\nend 3"
    assert found[100] == "Head\nOne two three\nFour"
    assert found[101] == found[102] == ""


@pytest.mark.parametrize(
    "page",
    [
        "<html class='menu-closed'><body class='single no-sidebar'><p>Story</p></body></html>",
        "<body><main id='main-widget'><article class='post comments-open'><p>Story</p></article></main>",
        "<html><head><title>t</title><meta charset='utf-8'><body><p>Story</p></body></html>",
        "<head><link rel='icon' href='i'><div><p>Story</p></div>",
        "<head><title>t</title>\n<b>Story</b>",
        "<head><title>t</title>Story",
    ],
)
def test_page_classes_and_open_heads_lose_no_text(page):
    assert [b.text for b in html_text.page_blocks(page)] == ["Story"]


def test_notices_inside_articles_go_and_table_cells_stay(spark):
    # made-up pages: a notice in a plain paragraph of every article, a table whose cells recur, and copies of one article
    page = "<main><h1>Head {i}</h1><p>We use <b>Acme</b> mail.</p><table><tr><td>yes<td>12<tr><td>row {i}</table></main>"
    pages = [(i, f"http://a.example/{i}", page.format(i=i)) for i in range(8)]
    pages += [(i, f"http://b.example/{i}", f"<div>Visit {i}</div><article><p>Same story</p></article>") for i in range(8, 16)]
    found = {r.page_id: r.text for r in html_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Head {i}\nyes\n12\nrow {i}" if i < 8 else "Same story" for i in range(16)}


def test_a_rare_notice_goes_from_a_large_host(spark):
    pages = [(i, "http://a.example/", f"<div>Story {i}</div>" + "<div>Closed on Monday</div>" * (i < 5)) for i in range(400)]
    found = html_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" for i in range(400)}


def _texts(spark, pages):
    table = spark.createDataFrame(pages, "page_id long, url string, html string, text string, host int")
    return {r.page_id: r.text for r in html_text.main_texts(table).collect()}


def test_headings_and_passages_that_articles_share_stay(spark):
    # made-up recipes of one site; six of them quote the same tip
    page = "<article><h1>Dish {i}</h1><h2>Ingredients</h2><p>{i} eggs</p><h2>Method</h2><p>Stir {i} times</p>{tip}</article>"
    pages = [(i, "http://a.example/", page.format(i=i, tip="<p>Serve warm</p>" * (i < 6)), "clash", 1) for i in range(14)]
    want = {i: f"Dish {i}\nIngredients\n{i} eggs\nMethod\nStir {i} times" + "\nServe warm" * (i < 6) for i in range(14)}
    assert _texts(spark, pages) == want


@pytest.mark.parametrize(
    ("page", "want"),
    [
        ("<article><section id='related-work'>A</section><div class='search-results-study'>B</div></article>", ["A", "B"]),
        ("<article><p>A <span class='advert'>Buy <span>now</span></span> B<a class='share-button'>Share</a></p><p>C</article>", ["A B", "C"]),
        ("<article><p><b class=ad>Buy<p>A</article>", ["A"]),
        ("<article><div class='AdBanner'>Buy</div><p title=it's>More</p></article>", ["More"]),
        ("<p>A<!-- > <p>B", ["A"]),
        ("<p>A<!-- x --> < b > 2<a", ["A < b > 2<a"]),
    ],
)
def test_names_and_tags_are_read_whole(page, want):
    assert [b.text for b in html_text.page_blocks(page)] == want


@pytest.mark.parametrize("part", ["<a", "<a =\"", "<a ='x' ", "<!--", "<p ='\">", "<b class=ad>"])
def test_long_pages_take_linear_time(part):
    start = time.process_time()
    html_text.page_blocks(part * (1_000_000 // len(part)) + ">")
    html_text.page_blocks(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 6


def test_no_pages_give_no_texts(spark):
    assert _texts(spark, []) == {}


def test_kept_tables_never_share_a_path(spark):
    scratch = Scratch(spark, "test")
    for n in range(20):
        assert scratch.keep(spark.range(n)).count() == n
        gc.collect()
