"""Quality, toxicity and language on made-up documents, and web archives."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from starkit.llm.language_id import UNDETERMINED, codewords, fit_languages, held_out, identify, labelled_sample
from starkit.llm.quality_rules import MEASURES, N_RULES, fit_votes, keep_good_documents, measure, score_measured
from starkit.llm.toxicity import ToxicityModel
from starkit.llm.warc import LARGE_PAGE_BYTES, CaptureIndex, index_archives, read_captures, url_key, write_archives
from starkit.session import run_folder, write_table


def _prose(rng, n=120, words="river stone window market garden letter winter silver morning quiet".split()):
    text = [rng.choice(words) + str(rng.randint(0, 99)) for _ in range(n)]
    return "\n".join(" ".join(text[i : i + 12]) + "." for i in range(0, n, 12))


def _measures(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams, covered = Counter(zip(w, w[1:], w[2:])), set()
    for i in range(len(w) - 2):
        if grams[tuple(w[i : i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count(documents, odd_rows):
    rng = random.Random(1)
    rows = odd_rows + [(50 + i, " \n"[i % 2].join(rng.choice("a b c # 😀é".split()) for _ in range(i * 3))) for i in range(12)]
    found = measure(documents(rows), F.col("text")).select("doc_id", *[f"measures.{m}" for m in MEASURES])
    assert Counter(map(tuple, found.collect())) == Counter((i, *_measures(t)) for i, t in rows)


def test_junk_goes_and_prose_stays(documents):
    rng = random.Random(3)
    good = [(i, _prose(rng)) for i in range(60)]
    junk = [(100, re.sub(r"(\w+)", r"\1###", _prose(rng))), (101, _prose(rng).upper().replace(" ", "!! ")), (102, "too short")]
    docs = documents([*good, *junk, (103, None)])
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))
    assert keep_good_documents(documents([])).count() == 0


@pytest.mark.parametrize("n_junk", [5, 15, 33])
def test_junk_goes_however_common_it_is(documents, n_junk):
    rng = random.Random(n_junk)
    good = [(i, _prose(rng)) for i in range(99 - n_junk)]
    # Prose with one long ruler: many symbols, but in one word.
    good.append((99, _prose(rng) + "\n" + "*" * 80))
    junk = [(100 + i, re.sub(r"(\w+)", r"\1###", _prose(rng))) for i in range(n_junk)]
    kept = keep_good_documents(documents([*good, *junk])).collect()
    assert sorted(r.doc_id for r in kept) == [i for i, _ in good]


@pytest.mark.parametrize("share", [0.001, 0.05, 0.15, 0.33, 0.9])
def test_two_rules_of_a_kind_reject_and_one_does_not(share):
    clean, n = "g" * N_RULES, 100_000
    for first in range(0, N_RULES, 2):
        cast = lambda votes: clean[:first] + votes + clean[first + 2 :]
        rows = []
        for common in ("bb", "b-", "bg"):
            model = fit_votes({clean: round(n * (1 - share)), cast(common): round(n * share)})
            of = model.votes[first : first + 2]
            rows += [(model.prior + of[0]["b"] + of[1]["b"], model.prior + of[0]["b"], model.prior + of[1]["b"])]
        assert all(both < 0 < min(one, other) for both, one, other in rows)


def test_vote_model_trusts_rules_that_agree():
    model = fit_votes({"-----gg": 900, "b----gg": 60, "---bb-g": 40})
    assert all(votes["b"] < 0 for votes in model.votes) and model.prior > 0
    assert fit_votes({}).prior > 0


def test_toxicity_on_documents_held_back(documents, odd_rows):
    rng = random.Random(4)
    # Insults made up for the test.
    insults = ["blorphead", "snagwit", "dribblefop"]

    def text(toxic):
        words = _prose(rng).split()
        for _ in range(6 * toxic):
            words.insert(rng.randrange(len(words)), "you " + rng.choice(insults))
        return " ".join(words)

    rows = [(i, text(i % 4 == 0)) for i in range(400)]
    labelled = documents(rows[:300]).select("text", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = ToxicityModel(write_table(labelled, run_folder(labelled.sparkSession, "test_toxicity")))
    scores = {r.doc_id: r.score for r in model.score(documents(rows[300:])).collect()}
    assert all((score >= 0.7) == (i % 4 == 0) for i, score in scores.items())
    assert all(0 <= r.score <= 1 for r in model.score(documents(odd_rows)).collect())
    unlabelled = ToxicityModel(labelled.limit(0))
    assert {r.score for r in unlabelled.score(documents(odd_rows)).collect()} == {0.0}


@pytest.mark.parametrize("n_texts", [1, 2, 5, 60])
def test_toxicity_learns_from_repeated_texts(spark, documents, odd_rows, n_texts):
    """Few different labelled texts, each many times: a defined score, never a failure."""
    labelled = spark.createDataFrame([(f"text {i % n_texts} blorphead", i % n_texts % 2) for i in range(120)], "text string, toxic int")
    found = ToxicityModel(write_table(labelled, run_folder(spark, "test_toxicity"))).score(documents(odd_rows)).collect()
    assert len(found) == len(odd_rows) and all(0 <= r.score <= 1 for r in found)


def test_languages_on_documents_held_back(spark, documents, odd_rows):
    rng = random.Random(5)
    # Syllables made up for the test, some shared by two languages.
    syllables = {"aa": "ka ti mo ra".split(), "bb": "sch ung ein ra".split(), "cc": "ción oso lla ti".split()}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40))
    labelled = spark.createDataFrame([(lang, text(lang)) for lang in syllables for _ in range(60)], "lang string, text string")
    model = fit_languages(write_table(labelled, run_folder(spark, "test_languages")))
    names = sorted(syllables)
    found = identify(documents([(i, text(names[i % 3])) for i in range(60)]), model).collect()
    assert all(r.lang_pred == names[r.doc_id % 3] and 0 <= r.score <= 1 for r in found)
    letterless = [(1, None), (2, ""), (3, "12 !?")]
    assert {r.lang_pred for r in identify(documents(letterless), model).collect()} == {UNDETERMINED}
    assert identify(documents(odd_rows), model).count() == len(odd_rows)
    assert fit_languages(labelled.limit(0)) is None
    assert {r.lang_pred for r in identify(documents(odd_rows), None).collect()} == {UNDETERMINED}


def test_language_sample_is_bounded_for_frequent_languages_only(spark):
    rows = [(i % 4_000, "often" if i % 4_000 > 60 else "rare", "some text") for i in range(5_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    usable = docs.filter(~held_out())
    sample = labelled_sample(docs.repartition(5), rows=200)
    found = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    assert found["rare"] == usable.filter("lang = 'rare'").count()
    # The 200 ids with the smallest hashes, some of which have two rows.
    smallest = usable.filter("lang = 'often'").groupBy("doc_id").count().orderBy(F.xxhash64("doc_id")).limit(200)
    assert 200 <= found["often"] <= sum(r["count"] for r in smallest.collect())


@pytest.mark.parametrize("n", [1, 2, 4, 12])
def test_codewords_differ(n):
    assert len({tuple(row) for row in codewords(n)}) == n


def test_archives_round_trip(spark):
    large, other = "<p>é\r\n\r\n" + "x" * 1500, "y" * 1000
    pages = [
        (1, "http://www.a.org/b", large), (2, "https://a.org", large), (3, "http://a.org/c?d=1#e", large), (3, None, large),
        (4, "http://b.org:80/x", "short"), (5, "http://b.org:80/x", "short"), (6, "http://c.org", None),
        (None, "line\nbreak", large), (7, "http://d.org", other), (None, "http://e.org", "z" * 1200),
    ]
    folder = run_folder(spark, "test_archive")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archives(table.repartition(3), f"{folder}/archives")
    index_archives(spark, f"{folder}/archives", f"{folder}/index")
    found = read_captures(spark, f"{folder}/index").collect()
    expected = Counter()
    for i, _, html in pages:
        data = (html or "").encode()
        refers = 3 if html == large and i != 3 else None
        expected[i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == expected
    index = CaptureIndex(spark, f"{folder}/index")
    captures = index.find("http://a.org/c?d=1#e")
    assert [c["page_id"] for c in captures] == [3] and index.record(captures[0]).endswith(large.encode())
    assert len(index.find("http://b.org:80/x")) == 2 and index.find("http://nowhere.org") == []
    write_archives(table.limit(0), f"{folder}/none")
    index_archives(spark, f"{folder}/none", f"{folder}/none_index")
    assert read_captures(spark, f"{folder}/none_index").count() == 0


def test_large_pages_have_archives_of_their_own(spark):
    large = "x" * (LARGE_PAGE_BYTES + 1)
    pages = [(1, large), (2, large), (3, large + "y"), (4, "small"), (5, "small too")]
    folder = run_folder(spark, "test_large_pages")
    table = spark.createDataFrame([(i, f"http://a.org/{i}", t) for i, t in pages], "page_id long, url string, html string")
    before = datetime.now(timezone.utc).replace(microsecond=0)
    write_archives(table.coalesce(1), f"{folder}/archives")
    index_archives(spark, f"{folder}/archives", f"{folder}/index")
    captures = read_captures(spark, f"{folder}/index")
    files = {r.page_id: r.file for r in captures.collect()}
    assert files[1] == files[4] == files[5]  # the first refers to the second, and is small itself
    assert len({files[2], files[3], files[4]}) == 3
    index = CaptureIndex(spark, f"{folder}/index")
    record = index.record(index.find("http://a.org/4")[0]).decode()
    date = datetime.strptime(record.split("WARC-Date: ")[1][:20], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
    assert before <= date <= datetime.now(timezone.utc)


def test_url_keys_put_a_site_together():
    assert url_key("http://www.A.org:8080/b?c") == "org,a,www:8080)/b?c"
    assert url_key("https://a.org") == "org,a)/"
