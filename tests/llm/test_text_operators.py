"""Corpus operators against brute-force versions on small texts made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fieldops.llm import (decontaminate, language, packing, perplexity, personal_data, quality, repeated_text,
                          simhash, wordpiece)

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _words(rng, n, letters=LETTERS):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages, and null, empty and repeated rows."""
    rng = random.Random(5)
    base = [_words(rng, rng.randint(5, 200)) for _ in range(40)]
    passage = _words(rng, 60)
    near = [base[0] + " " + w for w in ("x", "y", "x y")]
    texts = [*base, *near, base[1], base[1], f"{base[2]} {passage} end", f"start {passage}. {base[3]}",
             "a", "", None, None, "\n \t", "aaaa " * 300, "Çà été 12,5 " * 40, passage.upper()]
    return [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns bear names that the operators add themselves.
    data = [(i, t, "x", 1.5, [2]) for i, t in rows]
    return spark.createDataFrame(data, "doc_id long, text string, fp string, score double, hits array<int>").repartition(3)


def test_near_duplicates(docs, rows):
    got = simhash.near_duplicates(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    prints = {}
    for i, t in rows:
        prints.setdefault(simhash.fingerprint(t) & (1 << 64) - 1, []).append(i)
    group = {p: {p} for p in prints}
    for p in prints:
        for q in prints:
            if (p ^ q).bit_count() <= 2 and group[p] is not group[q]:
                group[p] |= group[q]
                for m in group[p]:
                    group[m] = group[p]
    first = {f"{p:016x}": min((i for m in g for i in prints[m] if i is not None), default=None)
             for p, g in group.items()}
    assert all(r.component_id == first[r.fingerprint] for r in got)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert Counter(i for i in ids if i is not None) == Counter(set(first.values()) - {None}) and ids.count(None) == 2


def test_many_near_copies_form_one_group(spark, monkeypatch):
    """Large grid cells are linked through one-bit neighbours and give the same groups as pairs."""
    rng = random.Random(1)
    center = rng.getrandbits(63)
    fps = {center ^ 1 << rng.randrange(60) ^ 1 << rng.randrange(60) for _ in range(150)}
    df = spark.createDataFrame([(f,) for f in fps], "fp long")
    links = {}
    for limit in (10_000, 3):
        monkeypatch.setattr(simhash, "PAIRED_CELL", limit)
        comp = simhash.connected_components(simhash.close_fingerprints(df)).collect()
        links[limit] = sorted(tuple(r) for r in comp)
    assert links[3] == links[10_000] and len(links[3]) > 100


def test_benchmark_windows(spark, docs, rows):
    passage = re.search("start (.*)\\. ", dict(r for r in rows if r[0] is not None)[46])[1]
    items = [(1, " ".join(passage.split()[5:30])), (2, "x y"), (3, None), (2, "x y"), (None, "aaaa aaaa"), (4, "..")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_benchmark(docs, bench).collect()
    want = Counter()
    for i, t in rows:
        w, hit, found = decontaminate.as_words(t).split(), set(), set()
        for item, text in items:
            p = decontaminate.as_words(text).split()
            n = min(10, len(p))
            for a in range(len(p) - n + 1) if p else ():
                for b in range(len(w) - n + 1):
                    if w[b:b + n] == p[a:a + n]:
                        hit |= set(range(b, b + n))
                        found |= {str(item)} if item else set()
        want[i, len(w), tuple(sorted(hit)), tuple(sorted(found))] += 1
    assert Counter((r.doc_id, r.n_words, tuple(r.hits), tuple(r["items"])) for r in got) == want
    clean = decontaminate.remove_benchmark(docs, bench)
    assert clean.columns == docs.columns
    assert clean.filter("doc_id = 0").first().text == dict(rows[:1])[0]
    assert not any(r.hits for r in decontaminate.find_benchmark(clean, bench).collect())


def test_repeated_text(docs, rows):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[a:a + 200] for _, b in data for a in range(len(b) - 199))
    want = Counter()
    for i, b in data:
        gone = [False] * len(b)
        for a in range(len(b) - 199):
            if seen[b[a:a + 200]] > 1:
                gone[a:a + 200] = [True] * 200
        spans = sum(g and not (a and gone[a - 1]) for a, g in enumerate(gone))
        want[i, len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)] += 1
    got = repeated_text.remove_repeated_text(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want
    assert sum(r.n_removed for r in got) > 1000


def test_repeats_around_a_very_frequent_phrase(spark, monkeypatch):
    """Segments that share one anchor are not all sorted in one task, and the result is exact."""
    rng = random.Random(11)
    phrase = _words(rng, 40)[:150]
    around = [(_words(rng, 40), _words(rng, 40)) for _ in range(120)]
    # Every fourth text shares up to 150 bytes before the phrase, or after it, with the one before.
    for i in range(4, 120, 4):
        before, after = around[i - 1]
        around[i] = (around[i][0] + before[-150:], around[i][1]) if i % 8 else (around[i][0], after[:150] + around[i][1])
    data = [(i, f"{a} {phrase} {b}") for i, (a, b) in enumerate(around)]
    data += [(200 + i, data[i][1]) for i in range(3)]
    df = spark.createDataFrame(data, "doc_id long, text string").repartition(4)
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", 5000)
    largest, sort = [], repeated_text._sorted_shards

    def watched(bodies):
        sizes = bodies.selectExpr("anchor", "length(body) as size").groupBy("anchor").sum("size").toDF("anchor", "size")
        largest.append(sizes.agg({"size": "max"}).first()[0])
        return sort(bodies)
    monkeypatch.setattr(repeated_text, "_sorted_shards", watched)
    seen = Counter(t[a:a + 200] for _, t in data for a in range(len(t) - 199))
    for r in repeated_text.remove_repeated_text(df).collect():
        text = dict(data)[r.doc_id]
        gone = {a + k for a in range(len(text) - 199) if seen[text[a:a + 200]] > 1 for k in range(200)}
        assert r.kept.decode() == "".join(c for i, c in enumerate(text) if i not in gone)
    assert len(largest) > 1 and max(filter(None, largest)) <= 5000


@pytest.mark.parametrize("limit", [3, 10**6])
def test_suffix_order_with_and_without_spilling(limit):
    from fieldops.llm.induced_sorting import common_prefixes, sort_suffixes
    rng = random.Random(limit)
    for _ in range(60):
        parts = [bytes(rng.choices(range(1, rng.choice([3, 20])), k=rng.randrange(30))) for _ in range(6)]
        text = b"".join(p + b"\0" for p in parts + parts[:2])
        key = {i: (text[i:text.index(0, i)], text.index(0, i)) for i in range(len(text))}
        order = sort_suffixes(np.frombuffer(text, np.uint8), limit)
        assert [i for i in order.tolist() if text[i]] == sorted((i for i in key if text[i]), key=key.get)
        previous, shared = common_prefixes(np.frombuffer(text, np.uint8), order)
        for i in order.tolist()[1:]:
            if text[i]:
                assert shared[i] == len(os.path.commonprefix([key[i][0], key[int(previous[i])][0]]))


def test_packing(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(path)
    want = Counter((i, *whole.encode(t or "", add_special_tokens=False).ids, 1) for i, t in rows)
    got, sequences, ids, key = packing.pack_documents(docs, path).collect(), {}, Counter(), {}
    for r in sorted(got, key=lambda r: (r.doc_id is None, r.doc_id, r.doc_tokens, r.start)):
        assert r.length == len(r.ids) and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    for r in got:
        if r.length == r.doc_tokens:
            ids[(r.doc_id, *r.ids)] += 1
        else:
            key.setdefault((r.doc_id, r.doc_tokens), []).append(r)
    for (doc_id, n), pieces in key.items():
        copies = want[doc_id, *whole.encode(dict(rows)[doc_id], add_special_tokens=False).ids, 1]
        assert sum(p.length for p in pieces) == n * copies
        ids[doc_id, *whole.encode(dict(rows)[doc_id], add_special_tokens=False).ids, 1] += copies
    assert ids == want


def test_harmonic_classes_leave_little_padding():
    packer, lengths, used = packing.HarmonicPacker(0), random.Random(2).choices(range(1, 5000), k=3000), Counter()
    for i, n in enumerate(lengths):
        for piece in packing.cut(n):
            for placed in packer.add((i, 0, piece)):
                used[placed[3]] += placed[2]
    for placed in packer.finish():
        used[placed[3]] += placed[2]
    assert sum(used.values()) == sum(lengths) and max(used.values()) <= packing.CAPACITY
    assert len(used) * packing.CAPACITY < 1.02 * sum(lengths)


def test_longest_match_counts(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = set(wordpiece.read_pieces(path))

    def greedy(word):
        n = 0
        while word:
            word = word[max(k for k in range(1, len(word) + 1) if word[:k] in pieces):]
            n += 1
        return n
    got = Counter((r.doc_id, r.n_words, r.n_tokens) for r in wordpiece.count_tokens(docs, path).collect())
    assert got == Counter((i, len((t or "").encode().split()), sum(greedy(b" " + w) for w in (t or "").encode().split()))
                          for i, t in rows)


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
            "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def _valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        doubled = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and doubled % 10 == 0
    return {"email": True, "ip": all(int(p) < 256 for p in value.split(".")) if kind == "ip" else 0,
            "phone": 9 <= len(digits) <= 15}[kind]


def test_many_addresses_in_one_text(spark):
    """Spans and masks of a long text with very many matches, at the borders of the parts it is read in."""
    rng = random.Random(8)
    words = [f"a{i}@b.de" if rng.random() < 0.7 else rng.choice(["é\n", "10.0.0.1", "x" * rng.randrange(9000)])
             for i in range(6000)]
    text, at, spans = " ".join(words), 0, {"email": [], "ip": []}
    for w in words:
        if "@" in w or w[0] == "1":
            kind = "email" if "@" in w else "ip"
            spans[kind].append(f"{kind}:{at}:{at + len(w)}")
        at += len(w) + 1
    df = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(df).collect()}
    assert got[1].base_spans == got[1].spans == ",".join(spans["email"] + spans["ip"]) and got[2].spans == ""
    masked = " ".join("[EMAIL]" if "@" in w else "[IP]" if w[:1] == "1" else w for w in words)
    assert {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()} == {1: masked, 2: None}


def test_personal_data(spark):
    # All identifiers are made up for the test.
    rng = random.Random(3)
    texts = ["a@b.c%d@e.f x", "a@b@c.com 1.2.3.4.5 256.1.1.1 001.2.3.4", "4111 1111 1111 1111 4111-1111-1111-1112",
             "+1 (555) 555-5555) ü😀 a@b.de", None, "", "a." * 3000 + "@b.c", "1 " * 5000, "9" * 20000]
    texts += ["".join(rng.choices("a1.@+ -9", k=60)) for _ in range(60)]
    df = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    got = personal_data.find_personal_data(df).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert r.base_spans == ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items()
                                        for m in re.finditer(p, texts[r.doc_id] or "") if _valid(k, m[0]))
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    assert masked[3] == "[PHONE]) ü😀 [EMAIL]" and masked[4] is None and masked[5] == ""


def test_context_reveals_unusual_numbers(spark):
    # Made-up phone numbers; one in ten lacks its country code, which no fixed pattern accepts.
    rng = random.Random(3)
    rows = []
    for i in range(60):
        number = f"{rng.randrange(200, 999)} 555-{rng.randrange(10**4):04}"
        rows.append((i, f"{_words(rng, 3)} hotline: {number if i % 10 == 0 else '+1 ' + number} {_words(rng, 3)}"))
    rows += [(100 + i, f"order {rng.randrange(10**9, 10**10)} {_words(rng, 3)}") for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id for r in personal_data.find_personal_data(df).collect() if r.spans != r.base_spans}
    assert found == set(range(0, 60, 10))


def test_context_reveals_numbers_and_addresses_that_are_mostly_unusual(spark):
    # Made-up phone numbers and addresses; two in three are in no fixed pattern.  The codes are made up too.
    rng = random.Random(4)
    rows = []
    for i in range(90):
        number = f"{rng.randrange(200, 999)} 555-{rng.randrange(10**4):04}"
        rows.append((i, f"{_words(rng, 3)} Tel. {number if i % 3 else '+1 ' + number} {_words(rng, 3)}"))
        name = _words(rng, 1) + str(i)
        rows.append((100 + i, f"{_words(rng, 3)} mail: {name}{' (at) ' if i % 3 else '@'}example.org {_words(rng, 3)}"))
        code = f"{rng.randrange(10**9, 10**10)}"
        rows.append((200 + i, f"{_words(rng, 3)} code {code + 'f' if i % 3 else '+1' + code} {_words(rng, 3)}"))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(df).collect() if r.spans != r.base_spans}
    assert set(found) == {k + i for k in (0, 100) for i in range(90) if i % 3}
    assert all(s.startswith("phone" if i < 100 else "email") for i, s in found.items())


def test_quality_rules(docs, rows):
    got = perplexity.apply_quality_rules(docs.withColumnRenamed("fp", "lang")).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {a + k for a in range(len(w) - 2) if windows[tuple(w[a:a + 3])] > 1 for k in range(3)}
        r = next(r for r in got if r.doc_id == i and r.n_words == len(w))
        assert (r.word_chars, r.n_repeat_words) == (sum(map(len, w)), len(covered))
        assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w)) and not (r.base_failed and r.kept)
    # Two equal lines, and the windows "a b a" and "b a b" twice each.
    assert perplexity.repetition("a b\n a b\n\n\na b\n#$") == (7, 8, 2, 1, 6)


def _kneser_ney(texts):
    """A plain version of the model: a function from n bytes to the probability of the last one."""
    order = perplexity.ORDER
    padded = [bytes(order - 1) + (t or "").encode() for t in texts]
    levels = [Counter(t[i:i + order] for t in padded for i in range(len(t) - order + 1))]
    while len(levels) < order:
        levels.append(Counter(g[1:] for g in levels[-1]))
    discounts, contexts = {}, {}
    for level in levels:
        c = [max(1, sum(n == i for n in level.values())) for i in range(1, 5)]
        y = c[0] / (c[0] + 2 * c[1])
        size = len(next(iter(level)))
        discounts[size] = [0] + [min(max(i - (i + 1) * y * c[i] / c[i - 1], 0.1), 0.9 * i) for i in (1, 2, 3)]
        for g, n in level.items():
            contexts.setdefault((size, g[:-1]), []).append(n)

    def probability(gram):
        if not gram:
            return 1 / 256
        size, shorter = len(gram), probability(gram[1:])
        if (size, gram[:-1]) not in contexts:
            return shorter
        seen, d, n = contexts[size, gram[:-1]], discounts[size], levels[order - size][gram]
        return (n - d[min(n, 3)] + sum(d[min(m, 3)] for m in seen) * shorter) / sum(seen)
    return probability


def test_kneser_ney_sums_to_one_and_knows_its_text(docs, rows):
    plain = _kneser_ney([t for _, t in rows])
    grams = perplexity.split_blocks(docs.select("text")).filter("gram is not null")
    model = {r.gram.to_bytes(perplexity.ORDER, "big"): r.p for r in perplexity.fit_perplexity(grams).collect()}
    assert {g[-1:] for g in model} == {bytes([b]) for _, t in rows for b in (t or "").encode()}
    for context in sorted({g[:-1] for g in model})[::50]:
        chances = {context + bytes([b]): plain(context + bytes([b])) for b in range(256)}
        assert abs(sum(chances.values()) - 1) < 1e-6
        assert all(abs(model[g] - p) < 1e-9 for g, p in chances.items() if g in model)


def test_every_letter_counts_in_perplexity(spark):
    """Made-up texts; in the last one half of the letters are replaced by others at random."""
    rng = random.Random(9)
    usual = [_words(rng, 150, "абвгд") for _ in range(60)]
    others = dict(zip("абвгд", "МНОПР"))
    odd = "".join(rng.choice((c, others.get(c, c))) for c in _words(rng, 150, "абвгд"))
    docs = spark.createDataFrame([*enumerate([*usual, odd])], "doc_id long, text string").selectExpr("*", "'x' as lang")
    kept = {r.doc_id: r.kept for r in perplexity.apply_quality_rules(docs).collect()}
    assert kept == {i: i < 60 for i in range(61)}


def test_quality_is_learned_from_all_parts_of_long_texts(spark):
    """Texts made up to begin alike; low quality shows only at the end of those labelled 0."""
    rng = random.Random(8)
    def long_text(good):
        return _words(rng, 1500) + " " + (_words(rng, 600, "aeiou") if good else _words(rng, 600, "xzqjk"))
    df = spark.createDataFrame([(i, long_text(i % 2), i % 2) for i in range(160)], "doc_id long, text string, quality int")
    model = quality.fit_quality(df.filter("doc_id < 120"), df.filter("doc_id < 120"))
    scores = {r.doc_id: r.score for r in quality.score_quality(df.filter("doc_id >= 120"), model).collect()}
    assert all((score > 0.5) == bool(i % 2) for i, score in scores.items())


def test_language_and_quality_on_held_out_texts(spark):
    """Two made-up languages with different letters, and tidy against symbol-ridden text."""
    rng = random.Random(7)
    texts = [(i, _words(rng, 60, "aeinrst" if i % 2 else "aoukmlp")) for i in range(400)]
    df = spark.createDataFrame([(i, t, "xx" if i % 2 else "yy") for i, t in texts], "doc_id long, text string, lang string")
    model = language.fit_language(df.filter("doc_id < 200"))
    odd = spark.createDataFrame([(1000, None, "xx"), (1001, "12 !?", None)], df.schema)
    got = {r.doc_id: r for r in language.predict_language(df.union(odd), model).collect()}
    assert all(got[i].lang_pred == ("xx" if i % 2 else "yy") and 0.5 < got[i].score <= 1 for i in range(200, 400))
    assert got[1000].lang_pred == got[1001].lang_pred == "und"
    marked = df.selectExpr("doc_id", "if(doc_id % 4 = 0, replace(text, ' ', '### '), text) as text")
    labels = df.selectExpr("doc_id", "if(doc_id % 4 = 0, 0, 1) as quality")
    scorer = quality.fit_quality(marked.filter("doc_id < 200"), labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(marked, scorer).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 4 > 0) for i in range(200, 400)]) > 0.95


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int, item_id long")
    frames = [simhash.near_duplicates(none), decontaminate.find_benchmark(none, none),
              repeated_text.remove_repeated_text(none), personal_data.find_personal_data(none),
              perplexity.apply_quality_rules(none), quality.score_quality(none, quality.fit_quality(none, none)),
              language.predict_language(none, language.fit_language(none))]
    assert [f.count() for f in frames] == [0] * 7


def test_every_language_is_learned(spark):
    """More languages than landmarks could be spent on freely; each has letters of its own."""
    rng = random.Random(6)
    letters = {f"l{k:03}": rng.sample([chr(c) for c in range(0x4E00, 0x9000)], 12) for k in range(201)}
    rows = [(lang, _words(rng, 60, own)) for lang, own in letters.items() for _ in range(5)]
    model = language.fit_language(spark.createDataFrame(rows, "lang string, text string"))
    assert len(model.languages) == 201
    fresh = {lang: _words(rng, 60, own) for lang, own in letters.items()}
    found = model.predict([*fresh.values(), "½ 12", "①", None])["lang_pred"]
    assert sum(f == lang for f, lang in zip(found, fresh)) > 195 and found[201:] == ["und"] * 3


def test_copies_do_not_narrow_what_is_usual(spark):
    """Texts beside one that makes up most of the corpus are kept."""
    rng = random.Random(7)
    usual = [_words(rng, 150, "aeinrst") for _ in range(41)]
    docs = [(i, usual[0] if i < 160 else usual[i - 159], "x") for i in range(200)]
    kept = perplexity.apply_quality_rules(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    assert kept.filter("kept and doc_id >= 160").count() == 40
