"""Each text operator against a plain brute-force version on small odd tables.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from orderlake.llm import personal_data as P
from orderlake.llm import repeated_text
from orderlake.llm.components import connected_components
from orderlake.llm.decontaminate import contaminated_documents
from orderlake.llm.fm_index import MatchIndex
from orderlake.llm.language import fit_languages, identify_languages
from orderlake.llm.licenses import NOTICES, scan_licenses
from orderlake.llm.main_text import extract_main_text, main_text
from orderlake.llm.mixing import mix_sources
from orderlake.llm.neighbours import nearest_neighbours
from orderlake.llm.repeated_text import remove_repeats
from orderlake.llm.simhash import near_duplicates
from orderlake.llm.suffix_tree import _probabilities, grow_tree, score_texts

SCHEMA = "doc_id long, text string, lang string, source string, words string, n_chars long"


def some_words(seed: int, n: int, vocabulary: int = 300) -> str:
    r = random.Random(seed)
    return " ".join(f"w{min(int(r.paretovariate(0.7)), vocabulary)}x{r.randrange(4)}" for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: null, empty, blank, very long, repeated and nearly repeated ones."""
    passage, base = some_words(1, 40), some_words(2, 120)
    texts = [
        (5, None), (6, ""), (7, " \t\n "), (8, "!!! ... 123"), (9, "Éa İx ẞ ça"), (10, base), (11, base), (11, base),
        (12, base.replace("w1x", "V1X", 1)), (13, some_words(3, 30) + "\n" + passage + " end"),
        (3, passage + " " + some_words(4, 25)), (14, some_words(5, 15000)), (15, (passage + " ") * 5),
        (None, passage), (16, "a"), (17, "x" * 40000), (18, "one two three four five\x0bsix"),
    ]
    return texts + [(100 + i, some_words(100 + i, 10 + i)) for i in range(30)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as a table with clashing column names."""
    langs, sources = ("en", "de", None), ("a", "b", None, "Z", "é")
    rows = [(i, t, langs[n % 3], sources[n % 5], "clash", n) for n, (i, t) in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

SPACES = re.compile(r"[^\x20\x09-\x0D]+")


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("size", [8_000_000, 20_000])
def test_removes_windows_of_earlier_documents(odd_docs, odd_texts, monkeypatch, size):
    monkeypatch.setattr(repeated_text, "BYTES_PER_BLOCK", size)
    monkeypatch.setattr(repeated_text, "BYTES_PER_SHARD", size)
    words = [(i if i is not None else 2**63 - 1, SPACES.findall(t or "")) for i, t in odd_texts]
    first = {}
    for i, w in words:
        for k in range(len(w) - 12):
            key = tuple(w[k:k + 13])
            first[key] = min(first.get(key, i), i)
    expected = Counter()
    for (i, w), (doc_id, _) in zip(words, odd_texts):
        drop = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        expected[doc_id, len(w), len(drop), " ".join(x for k, x in enumerate(w) if k not in drop)] += 1
    assert Counter(map(tuple, remove_repeats(odd_docs).collect())) == expected
    assert sum(n for _, _, n, _ in expected) > 200


def test_index_finds_every_passage():
    r = np.random.default_rng(0)
    text = r.integers(1, 4, 500)
    text[[60, 199, 499]] = 0
    index = MatchIndex(text, 4, 3)
    first = index.least(np.arange(500))
    ends, lengths = np.array([60, 199, 499]), np.array([60, 138, 299])
    for piece, offset, group in index.search(text, ends, lengths):
        for p, o, g in zip(piece, offset, group):
            at = ends[p] - lengths[p] + o
            assert first[g] == next(i for i in range(500) if (text[i:i + 3] == text[at:at + 3]).all())


def test_near_duplicates(odd_docs, odd_texts):
    def fingerprint(text):
        w = SPACES.findall(fold(text))
        s = [" ".join(w[i:i + 4]) for i in range(max(len(w) - 3, 1))] if w else []
        h = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in s]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [(i, fingerprint(t)) for i, t in odd_texts]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 4 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    lowest = {g: min((i for (i, _), x in zip(prints, group) if x == g and i is not None), default=None) for g in group}
    expected = Counter((i, f, lowest[g]) for (i, f), g in zip(prints, group))
    assert Counter((r[0], r[1] % 2**64, r[2]) for r in near_duplicates(odd_docs).collect()) == expected


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 80)] + [(7, 7), (300, 299)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 180), 100), 300: 299, 299: 299}


def test_contamination(spark, odd_docs, odd_texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    passage = odd_texts[10][1]
    items = [(1, passage.upper()), (2, "ONE, two-three"), (3, None), (4, ""), (5, " ".join(passage.split()[3:25])), (10, "éa"),
             (11, "Éa"), (2, "one two three"), (12, "never seen words")]
    windows = defaultdict(set)
    for i, t in items:
        w = word.findall(fold(t))
        for k in range(max(len(w) - 12, 1) if w else 0):
            windows[tuple(w[k:k + 13])].add(str(i))
    expected = Counter()
    for i, t in odd_texts:
        w, hit, found = word.findall(fold(t)), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        expected[i, len(w), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(w)] += 1
    found = contaminated_documents(odd_docs, spark.createDataFrame(items, "item_id long, text string"))
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in found.collect()) == expected


def test_mix_meets_targets(spark, odd_docs):
    docs = spark.createDataFrame([(i, "a " * (1 + i % 50), ["s1", "s2", "s3", None][min(i % 9, 3)]) for i in range(4000)],
                                 "doc_id long, text string, source string")
    for table in (docs, odd_docs):
        rows = mix_sources(table).collect()
        sizes, targets, taken = {}, {}, Counter()
        for r in rows:
            sizes[r.source], targets[r.source] = r.source_size, r.target
            taken[r.source] += r.taken
            assert r.taken <= 2 * r.size
        assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
        order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
        weights = dict(zip(order, [3, 1, 2] * 3))
        level = max(targets[s] / weights[s] for s in order)
        for s in order:
            assert targets[s] == pytest.approx(min(2 * sizes[s], level * weights[s]))
            assert table is odd_docs or abs(taken[s] - targets[s]) <= 50
        assert sorted(map(str, rows)) == sorted(map(str, mix_sources(table).collect()))


def test_nearest_neighbours(spark):
    r = np.random.default_rng(1)
    x = r.normal(size=(400, 8)).astype(np.float32)
    x[50:90] = x[50]
    rows = [(i, [float(v) for v in x[i]], "clash") for i in range(400)]
    bad = [(1000, None, ""), (1020, [0.0] * 8, ""), (1040, [float("nan")] * 8, ""), (1060, [1.0, None] + [0.0] * 6, ""),
           (1080, [1.0, 2.0], ""), (60, rows[60][1], "clash")]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, rank string")
    found = defaultdict(list)
    for row in nearest_neighbours(table.where("vec_id % 20 = 0"), table, 20).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.rank, row.vec_id, round(row.score, 9)))
    exact = x.astype(float)
    for q in range(0, 400, 20):
        scores = (exact * exact[q]).sum(axis=1)
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:20]
        assert found[q] == [(n, i, round(scores[i], 9)) for n, i in enumerate(best, 1)]
    assert set(found) == set(range(0, 400, 20))


def test_language_of_held_out_texts(spark):
    words = {"en": "the of and to in is that with for on", "de": "der die und das zu von mit ist nicht ein",
             "fr": "le la les des et en une dans pour que"}
    r = np.random.default_rng(2)
    text = lambda lang, n: " ".join(r.choice(words[lang].split(), n))
    labelled = spark.createDataFrame([(text(k, 30), k) for k in words for _ in range(20)] + [(None, "en"), ("the", None)],
                                     "text string, lang string")
    model = fit_languages(labelled)
    docs = [(i, text(k, 25), k) for i, k in enumerate(list(words) * 20)] + [(100, None, "und"), (101, "12 !?", "und"), (102, "", "und")]
    rows = identify_languages(spark.createDataFrame(docs, "doc_id long, text string, lang string"), model).collect()
    expected = {i: k for i, _, k in docs}
    assert all(row.lang_pred == expected[row.doc_id] and 0 <= row.score <= 1 for row in rows) and len(rows) == len(docs)
    shares = model.mixture(text("en", 120) + " " + text("de", 60))
    assert set(shares) == {"en", "de"} and shares["en"] == pytest.approx(2 / 3, abs=0.12)


def test_page_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header><nav><ul><li><a href=/a>Menu</a></ul></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>First <b>bold
    text</b> here.<p>Second&nbsp;one. <script>var x = "</p>";</script><div class=ad>Buy</div><p>Last</article>
    <section id="comments"><p>Nice article, thank you for writing all of this down for everybody to read.</p></section>
    <footer>&copy; Site</footer></body></html>"""
    assert main_text(page) == "A & B\n\nFirst bold text here.\n\nSecond one.\n\nLast"
    plain = "<div><a href=x>Home</a></div><br>" + "<p>" * 4 + "".join(f"<p>{'Long sentence of the text. ' * 5}</p>" for _ in range(3))
    assert main_text(plain).count("\n\n") == 2
    assert [main_text(p) for p in (None, "", "<p>", "<a", "<!-- x", "just text")] == ["", "", "", "", "", "just text"]
    assert main_text("<div>" * 5000 + "x" + "<p" * 5000).startswith("x")


def test_line_blocks_decide_beside_adverts_and_teasers():
    body = "".join(f"<p>{'Long sentence of the text. ' * 5}</p>" for _ in range(3))
    page = f"<div>Site</div><nav>Menu</nav><h1>Headline</h1><div class=share>Share</div>{body}<div class=ad>Buy</div><p>The end.</p><footer>c</footer><p>Imprint</p>"
    lines = main_text(page).split("\n\n")
    assert len(lines) == 5 and lines[0] == "Headline" and lines[-1] == "The end."
    assert main_text(f"<article><p>Teaser</p></article><div>{body}</div>").count("Long sentence") == 15
    assert main_text(f"<article>{body}</article><div>{'Imprint of the site. ' * 6}</div>").count("Imprint") == 0


def test_names_weigh_text_but_never_delete_the_article():
    # Made-up pages; C and S mark comments and sidebars.
    long = "Long sentence of the text. " * 5
    body = f"<p>{long}</p>" * 3
    whole = [f'<article class="widget-tutorial">{body}</article>', f'<main id="notice-of-change">{body}</main>',
             f'<div class="elementor-widget x">{body}</div><footer>End</footer>', f"<form id=page>{body}</form>",
             f'<div class="has-sidebar"><main>{body}</main><div class="sidebar">S {long}</div></div>',
             f'<article>{body}</article><article class="comment">C {long}</article><ul class="responses"><li>C {long * 3}</ul>',
             f'<article>{body}</article><section id="comments"><article>C {long * 9}</article></section><article>C {long}</article>']
    assert [main_text(page) for page in whole] == ["\n\n".join([long.strip()] * 3)] * len(whole)
    parts = f'<article>{body}<div class="share-price"><p>{long}</div><div class="share-buttons">Tweet</div></article>'
    assert main_text(parts).count("Long") == 20 and "Tweet" not in main_text(parts)
    unmarked = f"<div>Short text of its own.</div><nav>Menu</nav><div>{body}</div>"
    assert (main_text(unmarked).count("Short"), main_text(unmarked, surge=1).count("Short")) == (0, 1)


def test_more_labels_than_languages(spark):
    rows = [(i, "der die das und" if i % 2 else "the and of to", "de" if i % 2 else "en") for i in range(40)]
    rows += [(100 + i, "ab", f"typo {i}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs)
    assert len(model.languages) == 250 and {"de", "en"} <= set(model.languages)
    assert {r.lang_pred for r in identify_languages(docs.where("doc_id < 40"), model).collect()} == {"de", "en"}


def test_pages_keep_every_row(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a</p>", "x"), (1, "u", None, "y"), (None, None, "", "z")],
                                  "page_id long, url string, html string, text string")
    assert Counter(map(tuple, extract_main_text(pages).collect())) == Counter([(1, "u", "a"), (1, "u", ""), (None, None, "")])


def test_licenses(spark):
    padding = " ".join(f"filler{i}" for i in range(37))
    rows = [(i, f"{padding[:i * 9]}\n{t.upper()} {padding}", "x") for i, t in enumerate(NOTICES.values())]
    rows += [(90, None, ""), (91, "", ""), (92, "mit license", ""), (93, padding * 50, ""), (94, "the license of " * 40, "")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    assert {(r.doc_id, r.license) for r in found} == set(enumerate(NOTICES)) and all(r.containment == 1 for r in found)
    assert all(r.places == 1 for r in found)


def test_changed_licenses_by_exact_containment(spark):
    # Made-up edits: some words of each notice are replaced, few or many.
    r, rows = random.Random(6), []
    for i in range(150):
        words = re.findall(r"[A-Za-z0-9]+", r.choice(list(NOTICES.values())))
        for _ in range(r.choice([0, 1, 1, 2, 4])):
            words[r.randrange(len(words))] = "changed"
        rows.append((i, " ".join(["before"] * r.randrange(9) + words + ["after"] * r.randrange(9))))
    shingles = lambda w: {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))}
    expected = {}
    for i, text in rows:
        have = text.lower().split()
        for name, notice in NOTICES.items():
            wanted = re.findall(r"[a-z0-9]+", notice.lower())
            share = len(shingles(have) & shingles(wanted)) / len(shingles(wanted))
            if share >= 0.8:
                expected[i, name] = pytest.approx(share)
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(x.doc_id, x.license): x.containment for x in found} == expected and len(expected) > 30


def test_shortest_licenses(spark):
    notices = {f"l{i}": " ".join(f"term{i}x{k}" for k in range(5)) for i in range(60)}
    rows = [(i, f"some words before {t} and some more words after") for i, t in enumerate(notices.values())]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    assert {(r.doc_id, r.license) for r in found} == set(enumerate(notices))


def plain_spans(text):
    """The four patterns as they read, without any shortcut."""
    email = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ip = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    card = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
    phone = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(d[::-1])) % 10 == 0
    return ([(0, *m.span()) for m in email] + [(1, *m.span()) for m in ip if all(int(p) <= 255 for p in m[0].split("."))]
            + [(2, *m.span()) for m in card if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
            + [(3, *m.span()) for m in phone if 8 <= len(digits(m)) <= 15])


def test_personal_data_patterns():
    # Random strings over the patterns' own characters, made up for the test.
    r = np.random.default_rng(3)
    for alphabet in ("a1.@-", "0123456789.", "4111 -", "+12 ().-3", "1a@.b%5+ "):
        for _ in range(1500):
            text = "".join(r.choice(list(alphabet), r.integers(1, 45)))
            assert P.pattern_spans(text) == plain_spans(text), text
    assert P.pattern_spans("a" * 200000 + "1" * 200000 + "@") == []


def test_personal_data_is_consistent(spark, odd_docs):
    # Card, phone and address values are made up.
    card, other = "4111111111111111", "1234567890123456"
    docs = [(i, f"pay {card} now, call +1 (555) 010-{i:04d} or mail a{i}@example.com, ref {other}") for i in range(50)]
    docs += [(90, f"paid {card} with {other} {card} today"), (91, None), (92, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    field = P.fit_random_field(table)
    rows = {r.doc_id: r for r in P.find_personal_data(table, field).collect()}
    assert rows[0].spans == rows[0].base and rows[0].n_card == rows[0].n_phone == rows[0].n_email == 1
    text = docs[50][1]
    assert rows[90].base == f"card:5:21" and rows[90].spans == f"card:5:21,card:{text.rindex(card)}:{text.rindex(card) + 16}"
    assert rows[91].spans == rows[92].spans == ""
    clean = {r.doc_id: r.text for r in P.redact(table, field).collect()}
    assert clean[90] == f"paid <card> with {other} <card> today" and clean[91] is None
    assert P.redact(odd_docs, field).schema == odd_docs.schema and P.redact(odd_docs, field).count() == odd_docs.count()


def test_labels_reach_all_mentions_of_a_value():
    # A made-up card number, which the pattern misses next to another number.
    card = "4111111111111111"
    text = f"paid {card}" + f", then 1234567890123456 {card} again" * 40
    size = len(P.LABELS)
    field = P.RandomField({}, np.zeros(size), np.zeros((size, size)), 5 * np.eye(size))
    base, added = field.spans(text)
    assert len(base) == 1 and len(added) == 40 and all(text[a:b] == card for _, a, b in added)


def test_suffix_tree(spark, odd_docs, odd_texts):
    r = np.random.default_rng(4)
    make = lambda k: " ".join(f"{'mark' if i % 2 else ''}{k}{'' if i % 2 else r.integers(30)}" for i in range(60))
    rows = [(1000 + i, make("ab"[i % 2]), i % 5 == 0) for i in range(300)] + [(i, t, i == 12) for i, t in odd_texts if i != 11]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    tree = grow_tree(docs.where("NOT held_out"), min_share=0.01)
    assert tree.retained.sum() > 1
    words = lambda t: fold(t).split() if t and "\xa0" not in t else SPACES.findall(fold(t))
    seen = Counter(w for _, t, h in rows if not h for w in [*words(t), None])
    total = sum(seen.values())
    assert (tree.total, tree.distinct) == (total, len(seen))
    gain = 0
    found = score_texts(docs, tree).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, *_ in rows)
    texts = {i: t for i, t, _ in rows}
    for row in found:
        tokens = [*words(texts[row.doc_id]), None]
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens)
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(w in seen for w in tokens))
        assert row.base_score == pytest.approx(base)
        gain += (row.score - row.base_score) * row.held_out
    assert gain > 100


def test_next_word_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([("a b a c a b",), ("b a b c",), ("a b",) ] * 20, "text string")
    tree = grow_tree(docs, min_share=0.05, min_gain=-1e9)
    # Every word after every context once for each time it was seen there, and an unseen word.
    sequences, total = [["a", "b", "a", "c", "a", "b", None], ["b", "a", "b", "c", None], ["a", "b", None]] * 20, Counter()
    names = {w: i for i, w in enumerate([None, "a", "b", "c", "new"])}
    hashes = {0: None, **{xxhash.xxh3_64_intdigest(w.encode()): w for w in "abc"}}
    node_of = {(): 0}
    for depth, edges in enumerate(tree.edges):
        first = 1 + sum(map(len, tree.edges[:depth]))
        for i, code in enumerate(edges):
            parent = next(k for k, v in node_of.items() if v == code // len(tree.frequent))
            node_of[(hashes[int(tree.frequent[code % len(tree.frequent)])], *parent)] = first + i
    for s in sequences:
        for i, w in enumerate(s):
            context = max((tuple(s[j:i]) for j in range(i + 1) if tuple(s[j:i]) in node_of), key=len)
            total[names[w], node_of[context]] += 1
    nodes = np.arange(len(tree.parents))
    word, node = (np.array(x) for x in zip(*[(w, n) for w in names.values() for n in nodes]))
    p, *_ = _probabilities(tree, tree.chains(), word, len(names), node, np.array([total[k] for k in zip(word, node)]))
    sums = np.delete(np.bincount(node, p), node_of[None,])  # nothing follows the end mark
    assert len(sums) > 5 and sums == pytest.approx(np.ones(len(sums)))


def test_random_field_finds_what_patterns_miss(spark):
    # Made-up phone numbers: each is written with a country code first, a third of them again without it.
    r, rows, again = random.Random(1), [], set()
    digits = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    for i in range(300):
        a, b, c = r.choice("23456789") + digits(2), digits(3), digits(4)
        text = f"Call +1 {a} {b} {c} today. Order 2024-{digits(4)}-{digits(3)} has shipped. "
        if i % 3 == 0:
            again.add((i, 3, len(text) + 7, len(text) + 19))
            text += f"Again: {a}-{b}-{c} please."
        elif i % 3 == 1:
            text += f"Part {digits(3)}-{digits(3)}-{digits(4)} is missing."
        rows.append((i, text))
    field = P.fit_random_field(spark.createDataFrame(rows, "doc_id long, text string"))
    added = {(i, *span) for i, text in rows for span in field.spans(text)[1]}
    assert len(added & again) >= 0.95 * len(again) and len(added - again) <= 0.02 * len(again)


def test_marginals_equal_enumeration():
    # Random potentials over a tree of five mentions, one of them labelled.
    r, size = np.random.default_rng(4), len(P.LABELS)
    pairwise = [m + m.T for m in r.normal(size=(2, size, size))]
    field = P.RandomField({s: r.normal(size=size) for s in "xyz"}, np.zeros(size), *pairwise)
    doc = P.Mentions([(0, 1)] * 5, np.array([-1, 2, -1, -1, -1]), list("xyzxy"), np.array([(0, 1), (1, 2)]), np.array([(0, 3), (2, 4)]))
    exact = np.zeros((5, size))
    for labels in np.ndindex(*[size] * 5):
        if labels[1] == 2:
            score = sum(field.shapes[s][k] for n, (s, k) in enumerate(zip(doc.shapes, labels)) if n != 1)
            score += sum(t[labels[a], labels[b]] for t, edges in zip(pairwise, (doc.chain, doc.skips)) for a, b in edges)
            exact[range(5), labels] += np.exp(score)
    assert field.marginals(doc) == pytest.approx(exact / exact.sum(axis=1, keepdims=True), abs=0.02)


def test_scores_follow_from_counts(spark):
    # Made-up texts in which some pairs and triples of words predict the next one.
    r = random.Random(8)
    def text():
        words = ["a", "b"]
        while r.random() < 0.99:
            expected = {"b": "c", "c": "d" if words[-3:-1] == ["a", "b"] else "e" if words[-2] == "b" else "g"}.get(words[-1])
            words.append(expected if expected and r.random() < 0.7 else r.choice("abcdefgh") + r.choice(["", "", "x", "y"]))
        return words
    rows = [(i, text(), i % 6 == 0) for i in range(150)]
    share, back_off, min_gain = 0.004, 0.4, 1.0
    grams = Counter(tuple(w[i - d:i + 1]) for _, t, held in rows if not held for w in [[*t, None]] for i in range(len(w)) for d in range(min(i, 3) + 1))
    counts = {g[0]: n for g, n in grams.items() if len(g) == 1}
    total, once, twice = sum(counts.values()), *(list(counts.values()).count(k) for k in (1, 2))
    discount = (once + 1) / (once + 2 * twice + 2)
    candidates = {g for g, n in grams.items() if len(g) < 4 and n >= share * total and all(counts[w] >= share * total for w in g) and g[-1]}
    candidates = {g for g in candidates if all(g[k:] in candidates for k in range(len(g)))}

    def probability(context, word, retained):
        p = (counts[word] - discount) / total if word in counts else discount * len(counts) / total
        for k in range(1, len(context) + 1):
            if (suffix := context[-k:]) in retained:
                p = back_off * p + (1 - back_off) * grams[(*suffix, word)] / grams[suffix]
        return p

    gains = Counter()
    for gram, n in grams.items():
        if (context := gram[:-1]) in candidates:
            rest = (grams[gram] - 1) / max(grams[context] - 1, 1) / probability(context[1:], gram[-1], candidates)
            gains[context] += n * math.log(back_off + (1 - back_off) * rest)
    retained = {g for g in candidates if gains[g] > min_gain * math.log(max(grams[g], 2))}
    assert {len(g) for g in retained} == {1, 2, 3} and retained < candidates
    docs = spark.createDataFrame([(i, " ".join(t), h) for i, t, h in rows], "doc_id long, text string, held_out boolean").repartition(3)
    tree = grow_tree(docs.where("NOT held_out"), min_share=share, back_off=back_off, min_gain=min_gain)
    found = {row.doc_id: row.score for row in score_texts(docs, tree).collect()}
    for i, t, _ in rows:
        known = [*t, None]
        longest = lambda at: max((tuple(known[k:at]) for k in range(max(at - 3, 0), at + 1) if k == at or tuple(known[k:at]) in candidates), key=len)
        assert found[i] == pytest.approx(sum(math.log10(probability(longest(k), w, retained)) for k, w in enumerate(known)))


def test_empty_tables(spark, no_docs):
    none = no_docs.select("doc_id", "text")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    held = spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, held_out boolean")
    results = [remove_repeats(none), near_duplicates(no_docs), contaminated_documents(no_docs, none.withColumnRenamed("doc_id", "item_id")),
               mix_sources(no_docs), nearest_neighbours(vectors, vectors), extract_main_text(pages), scan_licenses(no_docs),
               identify_languages(no_docs, fit_languages(no_docs)), P.find_personal_data(none, P.fit_random_field(none)),
               score_texts(held.limit(0), grow_tree(none))]
    assert [r.count() for r in results] == [0] * len(results)
    unseen = score_texts(held, grow_tree(none)).first()
    assert (unseen.n_tokens, unseen.n_known, unseen.score) == (3, 0, 0.0)
    assert identify_languages(held, fit_languages(no_docs)).first().lang_pred == "und"


def test_odd_rows_keep_their_number(odd_docs):
    n, model = odd_docs.count(), fit_languages(odd_docs)
    assert identify_languages(odd_docs, model).count() == n
    assert P.find_personal_data(odd_docs, P.fit_random_field(odd_docs)).count() == n
    assert mix_sources(odd_docs).count() == n
    assert scan_licenses(odd_docs).count() == 0
