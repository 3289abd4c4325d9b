"""Line dedup, decontamination and near duplicates against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starkit.llm import jaccard_join
from starkit.llm.decontamination import find_passages, remove_passages
from starkit.llm.jaccard_join import keep_one_of_each_class, near_duplicates
from starkit.llm.line_dedup import remove_repeated_lines


def words(text):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)


def test_repeated_lines_go_but_the_first(documents, odd_rows):
    rows = [(1, "p\nq\nr\ns"), (2, "new\np\n\nq\nr\ns\nend"), (3, "p\nq"), (4, "x\nx\nx\nx\nx"), *odd_rows]
    found = {(r.row.doc_id, r.text, r.n_removed) for r in remove_repeated_lines(documents(rows)).collect()}
    # Of five equal lines, the first stays; the other text of that id is a copy.
    assert {(1, rows[0][1], 0), (2, "new\nend", 5), (3, "p\nq", 0)} <= found
    assert sorted((t, n) for i, t, n in found if i == 4) == [("", 1), ("x", 4)]
    # Short texts stay once, in the row without an id, and their copies go as a whole.
    assert {(i, t, 0) for i, t in odd_rows if i is None or t is None} <= found
    assert {(i, r, n) for i, r, n in found if i in (5, 6, 7)} == {(i, "", t.count("\n") + 1) for i, t in odd_rows if i in (5, 6, 7)}
    assert remove_repeated_lines(documents([])).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_passages_are_found_where_phrases_occur(spark, documents, odd_rows, seed):
    rng = random.Random(seed)
    letters = "a b c É 9 x!".split()[: rng.choice([3, 6])]
    text = lambda n: " ".join(rng.choice(letters) for _ in range(n))
    items = [(rng.choice([None, i]), text(rng.choice([0, 1, 3, 6]))) for i in range(4)] + [(9, None)]
    rows = [*odd_rows, *[(100 + i, text(rng.choice([2, 10, 60]))) for i in range(20)]]
    size = rng.choice([2, 3, 5])
    phrases = defaultdict(set)
    for item, t in items:
        w = words(t)
        for k in range(max(1, len(w) - size + 1) if w else 0):
            phrases[tuple(w[k : k + size])] |= {str(item)} if item is not None else set()
    expected = Counter()
    for i, t in rows:
        w, hit, held = words(t), set(), set()
        for p, own in phrases.items():
            for k in range(len(w) - len(p) + 1):
                if tuple(w[k : k + len(p)]) == p:
                    hit |= set(range(k, k + len(p)))
                    held |= own
        expected[i, len(w), tuple(sorted(hit)), tuple(sorted(held))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_passages(
        documents(rows), benchmark, F.col("text"), phrase_words=size,
        shard_bytes=rng.choice([40, 10_000]), block_bytes=rng.choice([5, 10_000]),
    )
    spans = lambda r: tuple(k for s in r.spans for k in range(s.first_word, s.first_word + s.n_words))
    assert Counter((r.row.doc_id, r.n_words, spans(r), tuple(sorted(r.items))) for r in found.collect()) == expected


def test_passages_are_cut_out(spark, documents):
    benchmark = spark.createDataFrame([(1, "ONE two three"), (2, "hello")], "item_id long, text string")
    docs = documents([(1, "Hello, World! one two   three. End"), (2, None), (3, "clean text")])
    found = remove_passages(docs, benchmark)
    assert found.columns == docs.columns
    assert {(r.doc_id, r.text, r.row) for r in found.collect()} == {(1, ", World! . End", "x"), (2, None, "x"), (3, "clean text", "x")}


def _classes(rows):
    sets = {t: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for t in {t for _, t in rows} if (w := words(t))}
    up, links = {t: t for t in sets}, Counter()

    def top(t):
        while up[t] != t:
            t = up[t]
        return t

    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            up[top(a)] = top(b)
            links[a] += 1
            links[b] += 1
    return {t: top(t) for t in sets}, links


@pytest.mark.parametrize("block", [500, 4])
def test_near_duplicates_equal_all_pairs(documents, odd_rows, monkeypatch, block):
    """Also with buckets that must be split and compared in blocks."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    rng = random.Random(5)
    base = [f"w{rng.randint(0, 10**6)}" for _ in range(120)]
    rows = [*odd_rows, *[(20 + i, " ".join([*base[:60], str(i), *base[61:]])) for i in range(12)]]
    rows += [(40 + i, " ".join([*base[:20], *[f"v{rng.randint(0, 10**6)}" for _ in range(80)]])) for i in range(10)]
    rows += [(60, rows[-1][1]), (61, rows[-1][1].upper())]
    classes, links = _classes(rows)
    found = near_duplicates(documents(rows)).collect()
    assert len(found) == len(rows)
    text = {i: t for i, t in rows if i is not None}
    by_class = defaultdict(set)
    for r in found:
        if r.doc_id is not None and text[r.doc_id] in classes:
            by_class[r.class_row].add(classes[text[r.doc_id]])
            assert r.n_links == links[text[r.doc_id]]
    assert all(len(c) == 1 for c in by_class.values()) and len(by_class) == len(set(classes.values()))


def test_one_row_of_each_class_stays(documents):
    text = " ".join(f"w{i}" for i in range(50))
    docs = documents([(1, text), (1, text), (2, text), (3, text + " more"), (4, "another text"), (5, None), (6, None)])
    kept = keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert Counter(r.text if r.text is None else r.text[:5] for r in kept.collect()) == {"w0 w1": 1, "anoth": 1, None: 2}
    assert keep_one_of_each_class(documents([])).count() == 0
