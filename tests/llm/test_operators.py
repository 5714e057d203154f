"""Each operator against a plain, quadratic version of its rule, on small made-up tables with odd rows."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from carepath.llm import chat, html_text, language, packing, paragraphs, phrases, quality, simhash, suffixes, urls
from carepath.llm.components import components


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def split(text):
    return [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]


def classes(n, linked):
    """The smallest member of each item's class, from a test of every pair."""
    root = list(range(n))
    find = lambda x: x if root[x] == x else find(root[x])
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def test_components_of_a_chain_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (100, 101), (None, 3), (-5, 200)]
    found = dict(components(spark.createDataFrame(links, "x long, y long")).collect())
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}, 200: -5}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_simhash_components(docs, texts):
    def fingerprint(text):
        w = split(lowered(text))
        shingles = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = [fingerprint(t) for _, t in texts]
    roots = classes(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    ids = {r: min((texts[i][0] for i, x in enumerate(roots) if x == r and texts[i][0] is not None), default=None) for r in roots}
    want = Counter((i, p, ids[r]) for (i, _), p, r in zip(texts, prints, roots))
    got = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in got) == want
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        simhash.fingerprint_links(docs, 3)


@pytest.mark.parametrize("max_bits", [0, 2, 4])
@pytest.mark.parametrize("crowd", [2, 1000])
def test_fingerprint_links_connect_what_all_pairs_do(spark, max_bits, crowd):
    # Changes within one half, in both halves and at the sign bit; some share a half with many others.
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = {0, 2 ** 64 - 1, 1 << 63, *centres}
    for c in centres:
        values |= {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 8))) for _ in range(12)}
        values |= {c ^ 1 << rng.randrange(64), c ^ 1 << 63 ^ 1, c ^ rng.getrandbits(32)}
    values = sorted(values, key=lambda v: v - (v >> 63 << 64))
    rows = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    links = {(r.a % 2 ** 64, r.b % 2 ** 64) for r in simhash.fingerprint_links(rows, max_bits, crowd).collect()}
    assert all((a ^ b).bit_count() <= max_bits for a, b in links)
    linked = links | {(b, a) for a, b in links}
    assert classes(len(values), lambda i, j: (values[i], values[j]) in linked) == \
        classes(len(values), lambda i, j: (values[i] ^ values[j]).bit_count() <= max_bits)


def test_phrases_exact_and_near(spark, docs, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, texts[0][1]), (2, "la la"), (3, None), (4, "!?"), (None, texts[1][1]), (2, "x"), (5, " ".join((texts[20 - 8][1]).split()[50:75]))]
    windows = defaultdict(set)
    for item, text in items:
        w = word.findall(lowered(text))
        for k in range(len(w) - min(10, len(w)) + 1 if w and item is not None else 0):
            windows[tuple(w[k:k + 10])].add(item)
    want = Counter()
    for doc, text in texts:
        w, hit, found = word.findall(lowered(text)), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        want[doc, len(w), len(hit), tuple(sorted(found))] += 1
    table = spark.createDataFrame(items, "item_id long, text string")
    got = phrases.phrase_overlap(docs, table).collect()
    assert Counter((r.doc_id, r.n_words, sum(b - a for a, b in r.spans), tuple(r["items"])) for r in got) == want

    shuffled = spark.createDataFrame([(1, "one two extra three four"), (2, "four three and one so two")], "doc_id long, text string")
    item = spark.createDataFrame([(9, "one two three four")], "item_id long, text string")
    near = lambda slack: {r.doc_id for r in phrases.phrase_overlap(shuffled, item, slack=slack).where("size(spans) > 0").collect()}
    assert near(0) == set() and near(1) == {1}


def test_phrases_in_blocks_of_items(spark, docs, monkeypatch):
    items = docs.where("doc_id < 12").select(F.col("doc_id").alias("item_id"), "text")
    whole = phrases.phrase_overlap(docs, items).collect()
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 2000)
    assert Counter(map(str, phrases.phrase_overlap(docs, items).collect())) == Counter(map(str, whole))


def test_quality_counts_and_limits(spark, docs, texts):
    want = Counter()
    for doc, text in texts:
        w = split(text)
        runs = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        hit = {i + k for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if split(x)]
        want[doc, len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(hit), len(w) < 10 or 100 * len(hit) > 20 * len(w)] += 1
    got = quality.judged(docs).collect()
    assert Counter((r["row"].doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == want
    assert all(r["row"].kept == "own" for r in got)
    usual = [(i, texts[i % 12][1], "xx", "a") for i in range(300)]
    loud = [(900, texts[3][1].upper(), "xx", "a"), (901, texts[4][1].replace(" ", " ### "), "xx", "a")]
    table = spark.createDataFrame(usual + loud, "doc_id long, text string, lang string, source string")
    assert {r["row"].doc_id for r in quality.judged(table).where("not kept").collect()} == {900, 901}


def test_quality_limits_hold_in_a_source_full_of_junk(spark):
    rng = np.random.default_rng(6)
    text = lambda: " ".join(map(str, rng.integers(10 ** 5, 10 ** 6, 60)))
    # Made-up table debris: two of five texts have bars between their words.
    rows = [(i, text().replace(" ", " | ") if i % 5 < 2 else text(), "xx", "a") for i in range(400)]
    got = quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("kept").collect()
    assert {r["row"].doc_id for r in got} == {i for i in range(400) if i % 5 >= 2}


def test_url_rules(spark):
    rows = ["http://Example.COM/en/x?q#f", "https://www.example.com/en/", "http://a.example.com/de", "http://x.net/fr/1", "x.net/fr/",
            None, "", "http://com", "http://notexample.com/en/", "ftp://free-bets.example.org/", "a://b://example.com/en/", "http://x.net/frx"]
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.url_verdicts(
        spark.createDataFrame([(u,) for u in rows], "url string"), urls.default_rules(spark)).collect()}
    assert got["http://Example.COM/en/x?q#f"] == ("example.com", "/en/x", "example.com/en/", "block")
    assert got["https://www.example.com/en/"][2:] == ("www.example.com/en/", "allow")
    assert got["http://a.example.com/de"][2:] == got["http://notexample.com/en/"][2:] == ("com/", "allow")
    assert got["http://x.net/fr/1"][2:] == ("net/fr/", "block") and got["http://x.net/frx"][2:] == (None, "allow")
    assert got[None] == got[""] == got["x.net/fr/"] == ("", "", None, "allow") and got["http://com"] == ("com", "", None, "allow")
    assert got["ftp://free-bets.example.org/"][2:] == (None, "block") and got["a://b://example.com/en/"][0] == "b:"


def test_chat_round_trip(spark):
    # Invented turns that quote the template's own markers.
    texts = ["</s>[INST] ok [/INST]", "<\\/s> [\\\\INST]", "<</s", "", "\\", "é\n</s></s>"]
    events = [(1, i, 2, "message", "assistant" if i % 2 else "user", "draft") for i in range(len(texts))]
    events += [(1, i, 3, "regenerate", None, None) for i in range(len(texts))]
    events += [(1, i, s, "delta", None, part) for i, t in enumerate(texts) for s, part in ((5, t[2:]), (4, t[:2]))]
    events += [(2, 0, 1, "message", None, "a"), (2, 0, 2, "edit", None, "b"), (2, 0, 3, "delta", None, "c"), (None, 0, 1, "message", "[INST]", None)]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    out = chat.rendered(chat.final_messages(log)).select(
        "conv_id", chat.read_back(F.col("formatted")).alias("turns"), chat.under_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {r.conv_id: r for r in out.collect()}
    assert [tuple(t) for t in got[1].turns] == [("assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    assert got[1].loss == "".join(texts[1::2])
    assert [tuple(t) for t in got[2].turns] == [("", "bc")] and [tuple(t) for t in got[None].turns] == [("[INST]", "")]


def test_main_text_leaves_page_furniture(spark):
    page = """<html><head><title>no</title><style>p{}</style></head><body class="with-sidebar"><header>Top</header>
        <nav><a href=/>Home</a></nav><div class="cookie-notice"><p>We use, well, cookies, yes, and more of them, too.</div>
        <div><h1>Head&nbsp;line</h1><p>First, <b>bold</b>\n text &amp; more, with commas, and length.<p>Second<br>part.<form><p>Mail</form>
        <script>var p = "</p>";</script></div><aside>Side</aside><div id="comments"><p>I, for one, agree, and so on, and on.</div><footer>End"""
    assert html_text.main_text(page) == "Head line\nFirst, bold text & more, with commas, and length.\nSecond part."
    assert html_text.main_text("<article><section><p>One.</section><section><p>Two, long, longer.</section></article><p>Out") == "One.\nTwo, long, longer."
    table = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (3, "plain", "old"), (4, "<p" * 9999, "old")], "page_id long, html string, text string")
    assert [r.text for r in html_text.extracted(table).orderBy("page_id").collect()][:3] == ["", "", "plain"]


def test_main_text_keeps_short_parts_beside_the_best_container():
    long = "<p>" + "Long, with commas, and words. " * 9 + "</p>"
    parts = "<div>" + long * 3 + "</div><div><p>Short closing part.</p></div><h4>Sources</h4><ul><li>One</li><li><a href=/b>Two</a> b</li></ul>"
    menu = "<div><a href=/>Home</a> <a href=/x>More</a></div>"
    for page in (f"<div id=content>{menu}{parts}</div>", f"<body>{menu}{parts}</body>", f"<body><div><div>{parts}</div>{menu}</div></body>"):
        assert html_text.main_text(page).split("\n")[3:] == ["Short closing part.", "Sources", "One", "Two b"]


def test_languages_of_texts_not_learnt_from(spark):
    # Two invented languages with their own syllables.
    sounds = {"aa": "ka to mi re su", "bb": "zur blen och tief grau"}
    rng = np.random.default_rng(1)
    text = lambda lang, n: " ".join("".join(rng.choice(sounds[lang].split(), 3)) for _ in range(n))
    rows = [(i, text(("aa", "bb")[i % 2], 1 + i % 30), ("aa", "bb")[i % 2]) for i in range(200)]
    filters = language.fit_filters(spark.createDataFrame(rows[:100] + [(0, None, "aa"), (0, "x", None)], "doc_id long, text string, lang string"))
    odd = [(900, None, "und"), (901, " 12 !", "und"), (902, "", "und")]
    got = language.identified(spark.createDataFrame(rows[100:] + odd, "doc_id long, text string, lang string"), filters).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {i: lang for i, _, lang in rows[100:] + odd}
    assert all(0 <= r.score <= 1 for r in got)


def test_repeated_strings_by_bytes(docs, texts):
    seen, want = set(), {}
    for doc, text in sorted({(-1 if i is None else i, t or "") for i, t in texts}):
        data = text.encode()
        hit = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            hit[i:i + 100] |= data[i:i + 100] in seen
            seen.add(data[i:i + 100])
        want[doc, text] = len(data), int(hit.sum()), int((np.diff(np.append(0, hit.astype(int))) > 0).sum()), bytes(np.frombuffer(data, np.uint8)[~hit])
    got = suffixes.without_repeated_strings(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == \
        Counter((i, *want[-1 if i is None else i, t or ""]) for i, t in texts)


def test_runs_that_nothing_can_equal_are_not_shuffled(spark):
    rng = np.random.default_rng(3)
    text = lambda: " ".join(map(str, rng.integers(0, 10 ** 9, 40)))
    shared = text()
    rows = spark.createDataFrame([(i, 0, text() if i > 1 else shared) for i in range(200)], "id long, doc int, text string")
    filed = suffixes._filed_runs(rows, suffixes._shared_grams(rows))
    assert {r.id for r in filed.select("id").distinct().collect()} == {0, 1}


def test_suffixes_of_very_common_grams_are_split(spark, monkeypatch, docs):
    plain = Counter(map(str, suffixes.without_repeated_strings(docs).drop("kept").collect()))
    monkeypatch.setattr(suffixes, "GROUP_RUNS", 1)
    assert Counter(map(str, suffixes.without_repeated_strings(docs).drop("kept").collect())) == plain


def test_a_very_common_string_is_not_gathered_in_one_group(spark, monkeypatch):
    rng = np.random.default_rng(7)
    words = lambda n: " ".join(map(str, rng.integers(0, 10 ** 9, n)))
    passage, around = words(15), [(words(12), words(12)) for _ in range(60)]
    docs = spark.createDataFrame([(i, f"{a} {passage} {b}") for i, (a, b) in enumerate(around)], "doc_id long, text string")
    monkeypatch.setattr(suffixes, "GROUP_RUNS", 20)

    whole = suffixes._sorted_group

    def bounded(group):
        assert max(Counter(group["gram"].to_pylist()).values()) <= 20
        return whole(group)
    monkeypatch.setattr(suffixes, "_sorted_group", bounded)
    got = {r.doc_id: bytes(r.kept).decode() for r in suffixes.without_repeated_strings(docs).collect()}
    assert passage in got[0] and all(len(got[i]) <= len(a) + len(b) for i, (a, b) in enumerate(around) if i)


def test_trie_finds_equal_strings():
    rng = np.random.default_rng(2)
    strings = [bytes(rng.integers(97, 99, 8).astype(np.uint8)) for _ in range(400)]
    assert suffixes.trie_repeats(strings) == [s in strings[:i] for i, s in enumerate(strings)]


def test_repeated_paragraphs(docs, texts):
    found = []
    for doc, text in sorted({(-1 if i is None else i, t or "") for i, t in texts}):
        for n, line in enumerate(text.split("\n")):
            w = split(lowered(line))
            if len(w) >= 20:
                found.append((doc, text, n, {tuple(w[i:i + 5]) for i in range(len(w) - 4)}))
    alike = lambda i, j: len(found[i][3] & found[j][3]) >= 0.8 * len(found[i][3] | found[j][3])
    gone = {found[i][:3] for i, root in enumerate(classes(len(found), alike)) if root != i}
    left = lambda i, t: t if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (-1 if i is None else i, t, n) not in gone)
    got = paragraphs.repeated_paragraphs(docs).collect()
    assert gone and Counter((r["row"].doc_id, r.text) for r in got) == Counter((i, left(i, t)) for i, t in texts)


def test_repeated_passages_need_no_line_breaks(spark):
    rng = np.random.default_rng(4)
    words = lambda n: " ".join(map(str, rng.integers(0, 10 ** 9, n)))
    inner, short_lines, tail = words(51), "\n".join(words(9) for _ in range(6)), words(25)
    around = [words(90) for _ in range(12)]
    rows = [(1, f"{around[0]} {inner} {around[1]}"), (2, f"{around[2]} {inner.title()} {tail} {around[3]}"),
            (3, f"{around[4]}\n{short_lines}\n{around[5]}"), (4, f"{around[6]}\n{short_lines}\n{around[7]}"),
            (5, f"{around[8]} {inner} {tail}\n{around[9]}"), (6, "so it goes " * 40), (7, f"{around[10]} {words(19)}")]
    got = {r["row"].doc_id: r for r in paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].text == rows[i - 1][1] and not got[i].n_removed for i in (1, 3, 7))
    assert got[2].text == f"{around[2]} {tail} {around[3]}" and got[2].kept_in == [1]
    assert got[4].text == f"{around[6]}\n{around[7]}" and got[4].kept_in == [3]
    assert got[5].text == f"{around[8]}\n{around[9]}" and got[5].kept_in == [1, 2] and got[5].n_removed == 1
    assert 20 <= len(got[6].text.split()) < 30


def test_paragraph_buckets_in_blocks(monkeypatch, docs):
    whole = Counter(str(r.asDict()) for r in paragraphs.repeated_paragraphs(docs).collect())
    monkeypatch.setattr(paragraphs, "BLOCK", 1)
    assert Counter(str(r.asDict()) for r in paragraphs.repeated_paragraphs(docs).collect()) == whole


def test_packing_keeps_every_token(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    rows = packing.packed(docs, path).toPandas()
    fill = rows.groupby("sequence_id").length.sum()
    assert fill.max() <= 2048 and fill.sum() > 0.9 * 2048 * (len(fill) - 1)
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    want = Counter()
    for doc, text in texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = [*packing.cuts(len(ids)), len(ids)]
        want.update((doc, a, b - a, zlib.crc32(ids[a:b].tobytes()), len(ids)) for a, b in zip(at, at[1:]))
    got = packing.packed(docs, path).select("doc_id", "start", "length", "ids_crc32", "doc_tokens").collect()
    assert Counter(map(tuple, got)) == want


def test_differencing_balances_windows():
    lengths = np.random.default_rng(3).integers(1, 700, 500)
    place = packing.balanced(lengths, 90)
    fill = np.bincount(place, lengths, minlength=90)
    assert fill.sum() == lengths.sum() and fill.max() - fill.min() < 60
    assert np.bincount(packing.windows(lengths), lengths).max() <= 2048
