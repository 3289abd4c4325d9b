"""Document quality by weak supervision.

Several simple rules each call a document good or bad, or abstain. Each kind of
junk has two rules that look at it in different ways, such as how many
symbols a text has and how many of its words have one. For each kind,
expectation-maximisation over the votes of all documents estimates how often its
rules are right. A document's probability of being good follows from all its
votes: no rule rejects a document alone, two that agree on a kind of junk do, and how
common that junk is makes no difference.

Everything runs as built-in column functions.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.session import run_folder, write_table
from starkit.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Further measures that only the rules read.
RULE_MEASURES = [
    "n_lines", "n_capitals", "n_cries", "n_marked_words", "n_repeat_windows", "dup_line_chars", "n_loud_words",
    "n_cry_words", "n_joints", "n_single_chars",
]

#: For each kind of junk, its rules: (least, most) to vote good, and (least, most) beyond which they vote bad.
RULES = {
    "symbols": {
        "n_symbols / n_words": ((0.0, 0.1), (0.0, 0.2)),
        "n_marked_words / n_words": ((0.0, 0.05), (0.0, 0.1)),
    },
    "repeated words": {
        "n_repeat_words / n_words": ((0.0, 0.2), (0.0, 0.4)),
        "n_repeat_windows / n_words": ((0.0, 0.1), (0.0, 0.2)),
    },
    "repeated lines": {
        "n_dup_lines / n_lines": ((0.0, 0.3), (0.0, 0.6)),
        "dup_line_chars / word_chars": ((0.0, 0.2), (0.0, 0.4)),
    },
    "capitals": {
        "n_capitals / word_chars": ((0.0, 0.2), (0.0, 0.4)),
        "n_loud_words / n_words": ((0.0, 0.2), (0.0, 0.4)),
    },
    "cries": {
        "n_cries / n_words": ((0.0, 0.1), (0.0, 0.2)),
        "n_cry_words / n_words": ((0.0, 0.05), (0.0, 0.1)),
    },
    "codes": {
        "word_chars / n_words": ((0.0, 12.0), (0.0, 20.0)),
        "n_joints / n_words": ((0.0, 0.5), (0.0, 2.0)),
    },
    "fragments": {
        "word_chars / n_words": ((3.0, math.inf), (2.0, math.inf)),
        "n_single_chars / n_words": ((0.0, 0.3), (0.0, 0.6)),
    },
    "lists": {
        "n_words / n_lines": ((5.0, math.inf), (2.0, math.inf)),
        "word_chars / n_lines": ((25.0, math.inf), (15.0, math.inf)),
    },
}
N_RULES = sum(map(len, RULES.values()))


def _with(value: Column, body) -> Column:
    """``body`` of ``value``, computed once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeats(words: Column) -> Column:
    """(words, windows): words lying in three-word windows that occur twice or more, and windows that occurred before."""

    def hashes(w: Column) -> Column:
        starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda x, i: (F.coalesce(F.get(ordered, i - 1)["h"] == x["h"], F.lit(False)))
            | (F.coalesce(F.get(ordered, i + 1)["h"] == x["h"], F.lit(False))),
        )
        return _with(F.sort_array(F.transform(same, lambda x: x["i"])), covered)

    def count(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def both(again: Column) -> Column:
            covered_words = F.when(again == 0, F.lit(0)).otherwise(_with(ordered, repeated))
            return F.struct(covered_words.alias("words"), again.alias("windows"))

        return _with(F.size(h) - F.size(F.array_distinct(h)), both)

    return _with(hashes(words), count)


def measure(docs: DataFrame, text: Column) -> DataFrame:
    """Add the struct column ``measures`` with MEASURES and RULE_MEASURES of ``text`` (null: no words)."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")

    def of_lines(x: Column) -> Column:
        chars = lambda some: F.char_length(F.array_join(some, ""))
        return _with(
            F.array_distinct(x),
            lambda once: F.struct(
                F.size(x).alias("n"), (F.size(x) - F.size(once)).alias("again"), (chars(x) - chars(once)).alias("chars_again")
            ),
        )

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def of(w: Column, repeats: Column, of_line: Column) -> Column:
        found = {
            "n_words": F.size(w),
            "word_chars": F.char_length(F.array_join(w, "")),
            "n_symbols": count(r"[#*$%&|<>]"),
            "n_dup_lines": of_line["again"],
            "n_repeat_words": repeats["words"],
            "n_lines": of_line["n"],
            "n_capitals": count(r"\p{Lu}"),
            "n_cries": count("!"),
            "n_marked_words": count(rf"[#*$%&|<>][^{WHITE_SPACE}]*+"),
            "n_repeat_windows": repeats["windows"],
            "dup_line_chars": of_line["chars_again"],
            # Words with two capitals in a row.
            "n_loud_words": count(rf"\p{{Lu}}{{2}}[^{WHITE_SPACE}]*+"),
            "n_cry_words": count(rf"![^{WHITE_SPACE}]*+"),
            # ASCII digits and signs between letters of one word, as in addresses, keys and encoded data.
            "n_joints": count(r"\p{L}[!-@\[-`{-~]++(?=\p{L})"),
            "n_single_chars": F.size(F.filter(w, lambda word: F.char_length(word) == 1)),
        }
        return F.struct(*[value.cast("long").alias(name) for name, value in found.items()])

    measures = _with(words, lambda w: _with(_repeats(w), lambda r: _with(_with(lines, of_lines), lambda x: of(w, r, x))))
    return docs.withColumn("measures", measures)


def base_failed() -> Column:
    """Whether a measured text is too short or mostly repeats itself."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def votes() -> Column:
    """One letter for each rule: g (good), b (bad) or - (abstains; so do all rules on a text without words)."""
    cast = [
        F.when(F.expr(value).between(*good), "g").when(F.expr(value).between(*fair), "-").otherwise("b")
        for rules in RULES.values()
        for value, (good, fair) in rules.items()
    ]
    return F.when(F.col("n_words") == 0, "-" * N_RULES).otherwise(F.concat(*cast))


def _places() -> list[range]:
    """Where the votes of each kind's rules stand in a pattern."""
    ends = list(accumulate(map(len, RULES.values())))
    return [range(end - len(rules), end) for end, rules in zip(ends, RULES.values())]


@dataclass
class VoteModel:
    """Log odds against a kind of junk: of any document, and of each vote of the kind's rules."""

    prior: float
    votes: list[dict[str, float]]

    def probability(self, pattern: Column) -> Column:
        """Posterior probability that a document with this vote pattern is no junk of any kind."""
        good = F.lit(1.0)
        for places in _places():
            odds = F.lit(self.prior)
            for i in places:
                vote, of = F.substring(pattern, i + 1, 1), self.votes[i]
                odds = odds + F.when(vote == "g", of["g"]).when(vote == "b", of["b"]).otherwise(0.0)
            good = good / (1 + F.exp(-odds))
        return good


#: Expected share of documents without and with a kind of junk that one of its rules calls good, and bad.
EXPECTED = {"g": (0.9, 0.1), "b": (0.02, 0.9)}
#: Share of documents taken to have a kind of junk. It isn't estimated: a text is judged alike in any corpus.
EXPECTED_JUNK = 0.02
#: Least and most weight of a bad vote, as a share of what outweighs the prior: one vote never does, two of a kind do.
BAD_VOTE = (0.6, 0.9)


def fit_votes(patterns: dict[str, int], trust: float = 1.0, steps: int = 200) -> VoteModel:
    """Estimate the rules' accuracies from how many documents show each vote pattern.

    Each kind of junk is fitted by itself, from its own rules' votes. For each rule and
    vote there are two unknowns: how often the rule casts it on documents without and
    with that junk. Two rules can't settle who is right by votes alone, so the expected
    rates count like ``trust`` times the documents seen, and a bad vote's weight stays
    within BAD_VOTE. Abstaining is no evidence.
    """
    prior = math.log((1 - EXPECTED_JUNK) / EXPECTED_JUNK)
    weight = trust * sum(patterns.values()) + 1
    evidence = []
    for places in _places():
        seen = Counter()
        for pattern, n in patterns.items():
            seen[pattern[places.start : places.stop]] += n
        evidence += _fit_kind(seen, len(places), prior, weight, steps)
    return VoteModel(prior, evidence)


def _fit_kind(patterns: dict[str, int], n_rules: int, prior: float, weight: float, steps: int) -> list[dict[str, float]]:
    """Log odds against one kind of junk, for each of its rules and votes."""
    rates = [dict(EXPECTED) for _ in range(n_rules)]
    for _ in range(steps):
        before, now = rates, _evidence(rates, prior)
        without = {
            p: 1 / (1 + math.exp(-prior - sum(of.get(vote, 0.0) for of, vote in zip(now, p)))) for p in patterns
        }
        n_without = sum(n * without[p] for p, n in patterns.items())
        n_with = sum(patterns.values()) - n_without
        rates = []
        for i in range(n_rules):
            rates.append({})
            for vote, (on_clean, on_junk) in EXPECTED.items():
                cast = [(n, without[p]) for p, n in patterns.items() if p[i : i + 1] == vote]
                rates[i][vote] = (
                    (sum(n * q for n, q in cast) + on_clean * weight) / (n_without + weight),
                    (sum(n * (1 - q) for n, q in cast) + on_junk * weight) / (n_with + weight),
                )
        if all(abs(x - y) < 1e-9 for a, b in zip(before, rates) for v in a for x, y in zip(a[v], b[v])):
            break
    return _evidence(rates, prior)


def _evidence(rates: list[dict[str, tuple[float, float]]], prior: float) -> list[dict[str, float]]:
    least, most = (share * prior for share in BAD_VOTE)
    odds = [{vote: math.log(on_clean / on_junk) for vote, (on_clean, on_junk) in of.items()} for of in rates]
    return [{"g": of["g"], "b": -min(max(-of["b"], least), most)} for of in odds]


def score_measured(measured: DataFrame, least: float = 0.5) -> DataFrame:
    """Add ``votes``, ``good_probability``, ``base_failed`` and ``kept`` to a stored table with all measures.

    A text is kept if it passes the base checks and is good with probability ``least``
    or more. Texts without words fail. An empty table stays empty.
    """
    voted = measured.withColumn("votes", votes())
    patterns = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}  # a row for each pattern seen
    return (
        voted.withColumn("good_probability", fit_votes(patterns).probability(F.col("votes")))
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= least))
    )


def keep_good_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Documents that pass, with their columns as they were."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    measured = measure(docs.select(row.alias("row")), F.col("row")[text_column])
    stored = write_table(measured.select("row", "measures.*"), run_folder(docs.sparkSession, "measured_documents"))
    return score_measured(stored).filter("kept").select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document, and whether the rules together keep it."""
    docs = read_table(spark, sf_dir, "documents")
    measured = measure(docs.select("doc_id", "text"), F.col("text")).select("doc_id", "measures.*")
    scored = score_measured(write_table(measured, run_folder(spark, "document_measures")))
    return scored.select("doc_id", *MEASURES, "base_failed", "kept", "good_probability", "votes")
