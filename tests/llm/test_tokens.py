"""Token counts, token files and packing against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import Counter

import pytest

from starkit.llm.bin_completion import least_bins, pack_lengths
from starkit.llm.packing import pack_documents
from starkit.llm.token_counts import count_tokens
from starkit.llm.token_files import read_token_files, write_token_files
from starkit.session import run_folder

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def rows(odd_rows):
    rng = random.Random(2)
    long = " ".join(rng.choice(["alpha,", "Beta", "gamma!!", "it's", "8"]) for _ in range(3000))
    return [*odd_rows, (50, long), (51, "x" * 5000), (-3, "minus three")]


@pytest.fixture(scope="module")
def ids(rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORDS)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for _, t in rows]


def test_counts_equal_the_library(documents, rows):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    expected = Counter((i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in rows)
    assert Counter(map(tuple, count_tokens(documents(rows), PIECES).collect())) == expected
    assert count_tokens(documents([]), PIECES).count() == 0


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_round_trip(spark, documents, rows, ids, encoding):
    path = run_folder(spark, "test_tokens")
    write_token_files(documents(rows), path, WORDS, end_id=2, encoding=encoding)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == Counter((i, (*x, 2)) for (i, _), x in zip(rows, ids))
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:n]) for n in range(len(found))]
    known = [r.doc_id for r in found if r.doc_id is not None]
    assert known == sorted(known) and all(r.doc_id is None for r in found[: len(found) - len(known)])
    part = read_token_files(spark, path, first=50, last=51).collect()
    assert sorted((r.doc_id, r.start) for r in part) == [(r.doc_id, r.start) for r in found if r.doc_id in (50, 51)]


def test_packing_keeps_every_token(spark, documents, rows, ids):
    packed = pack_documents(documents(rows), WORDS, end_id=0, capacity=64)
    places, sequences = packed.places.collect(), {}
    expected = Counter()
    for (i, _), x in zip(rows, ids):
        x = [*x, 0]
        for n, start in enumerate(range(0, len(x), 64)):
            piece = x[start : start + 64]
            expected[i, n, start, len(piece), zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))] += 1
    assert Counter((p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in places) == expected
    for p in places:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    assert pack_documents(documents([]), WORDS, end_id=0).places.count() == 0


def test_bin_completion_is_nearly_optimal():
    def fewest(items, capacity):
        best = [len(items)]

        def place(n, bins):
            if len(bins) >= best[0]:
                return
            if n == len(items):
                best[0] = len(bins)
                return
            for b in {x: k for k, x in enumerate(bins) if x + items[n] <= capacity}.values():
                place(n + 1, [x + items[n] * (k == b) for k, x in enumerate(bins)])
            place(n + 1, [*bins, items[n]])

        place(0, [])
        return best[0]

    rng, worse = random.Random(1), 0
    for _ in range(200):
        capacity = rng.choice([10, 30, 100])
        items = sorted((rng.randint(1, capacity // rng.choice([1, 2])) for _ in range(rng.randint(0, 8))), reverse=True)
        packing = pack_lengths(Counter(items), capacity)
        held = Counter()
        for filling, times in packing:
            assert sum(k * n for k, n in filling) <= capacity
            for k, n in filling:
                held[k] += n * times
        assert held == Counter(items)
        bins = sum(times for _, times in packing)
        assert least_bins(Counter(items), capacity) <= fewest(items, capacity) <= bins
        worse += bins > fewest(items, capacity)
    assert worse <= 2
