"""Subword tokenization of Arrow batches that encodes each distinct word once.

Subword tokenizers never merge across white space, so the ids of a text are the
ids of its words laid end to end. A worker therefore keeps a bounded table of
the words it has met: each batch is cut into words and dictionary-encoded by
Arrow, only words missing from the table go to the tokenizer, and the ids of
all texts are gathered with NumPy.
"""

from __future__ import annotations

import re
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words a worker remembers before it starts its table anew (about 200 bytes each).
REMEMBERED_WORDS = 400_000

#: Texts are encoded in slices of about this many bytes, which bounds a worker's memory.
SLICE_BYTES = 4_000_000

#: Words of these letters alone are one pre-token and stay so when normalised.
PLAIN_WORD = "^[a-zß-öø-ÿ]+$"


def slices(texts: pa.Array, limit: int = SLICE_BYTES):
    """Yield (start, stop) row ranges holding about ``limit`` bytes of text each, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the ranges ``starts[i] .. starts[i] + lengths[i]``, laid end to end."""
    ends = np.cumsum(lengths, dtype=starts.dtype)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0, dtype=starts.dtype)


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this worker process, whose table later tasks go on using."""
    return WordTokenizer(definition)


@lru_cache(maxsize=1)
def piece_counter(model: bytes) -> PieceCounter:
    """The counter of this worker process, whose table later tasks go on using."""
    return PieceCounter(model)


class WordTokenizer:
    """Ids of whole texts from a ``tokenizers`` file that splits on white space.

    The tokenizer must lower-case its input, drop white space and keep letters
    and punctuation apart, as BPE vocabularies with word ends do. Texts holding
    ``<|`` may spell special tokens and are encoded whole.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.remembered = remembered
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.joins_words = bool(suffix)
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.used = 0
        self.flat = np.empty(1 << 16, dtype=np.int32)
        self.starts = np.empty(1 << 14, dtype=np.int32)
        self.lengths = np.empty(1 << 14, dtype=np.int32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words to the table."""
        if not words:
            return
        plain = pc.match_substring_regex(pa.array(words), PLAIN_WORD).to_numpy(zero_copy_only=False)
        if self.joins_words and plain.any():
            # Joined by blanks, plain words are encoded in few calls; each one's last id is one that ends words.
            joined = [w for w, p in zip(words, plain) if p]
            for first in range(0, len(joined), 10_000):
                part = joined[first : first + 10_000]
                found = self._encode([" ".join(part[i : i + 200]) for i in range(0, len(part), 200)])
                ids = np.concatenate([np.array(x, dtype=np.int32) for x in found])
                self._add(part, ids, np.diff(np.flatnonzero(self.ends_word[ids]) + 1, prepend=0))
            words = [w for w, p in zip(words, plain) if not p]
        for first in range(0, len(words), 10_000):
            part = words[first : first + 10_000]
            found = self._encode(part)
            lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            self._add(part, np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())), lengths)

    def _add(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        n, more = len(self.slots), len(words)
        while self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate((self.flat, np.empty_like(self.flat)))
        while n + more > len(self.starts):
            self.starts = np.concatenate((self.starts, np.empty_like(self.starts)))
            self.lengths = np.concatenate((self.lengths, np.empty_like(self.lengths)))
        self.flat[self.used : self.used + len(ids)] = ids
        self.starts[n : n + more] = self.used + np.cumsum(lengths) - lengths
        self.lengths[n : n + more] = lengths
        self.slots.update(zip(words, range(n, n + more)))
        self.used += len(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all ids laid end to end and the number of ids of each text (null: none)."""
        texts = pc.fill_null(texts, "")
        whole = np.flatnonzero(pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False))
        plain = texts
        if len(whole):
            mask = np.zeros(len(texts), dtype=bool)
            mask[whole] = True
            plain = pc.if_else(pa.array(mask), "", texts)
        # A blank between a letter and the ASCII punctuation after it changes no id and leaves fewer distinct words.
        plain = pc.replace_substring_regex(pc.ascii_lower(plain), r"(\pL)([!-&(-/:;=?@\[-`{}~])", r"\1 \2")
        words = pc.ascii_split_whitespace(plain)
        per_text = np.diff(words.offsets.to_numpy())
        coded = words.flatten().dictionary_encode()
        vocabulary = coded.dictionary.to_pylist()
        new = [w for w in vocabulary if w not in self.slots]
        if new and len(self.slots) + len(new) > self.remembered:
            self._forget()
            new = vocabulary
        self._learn(new)
        slots = np.fromiter((self.slots[w] for w in vocabulary), dtype=np.int64, count=len(vocabulary))
        at = slots[coded.indices.to_numpy()] if len(vocabulary) else np.empty(0, dtype=np.int64)
        lengths = self.lengths[at]
        ids = self.flat[gather(self.starts[at], lengths)]
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(per_text)))]
        counts = np.diff(ends)
        if not len(whole):
            return ids, counts
        parts = np.split(ids, ends[1:-1])
        for i, own in zip(whole, self._encode([texts[int(i)].as_py() for i in whole])):
            parts[i] = np.array(own, dtype=np.int32)
            counts[i] = len(own)
        return np.concatenate(parts), counts


class PieceCounter:
    """Number of sentencepiece ids of whole texts, counted once per distinct pre-token.

    A pre-token starts at a run of blanks, at a line break, or at a punctuation
    sign after a letter where no piece of the vocabulary holds such a pair.
    Vocabularies trained with ``split_by_whitespace`` hold no piece that spans two
    pre-tokens, so their counts add up to the count of the text.
    """

    def __init__(self, model: bytes, remembered: int = REMEMBERED_WORDS):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.remembered = remembered
        self.counts: dict[str, int] = {}
        vocabulary = "\n".join(self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size()))
        pairs = set(re.findall(r"[A-Za-zß-öø-ÿ]([!-/:-@\[-`{-~])", vocabulary))
        self.signs = "".join(re.escape(c) for c in string.punctuation if c not in pairs)

    def _count(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.pieces.encode(texts, num_threads=1)]

    def _learn(self, pretokens: list[str]) -> None:
        # The library puts a blank before each text. It stands for a pre-token's own first blank; elsewhere a
        # line break keeps it apart, and both count as pieces. A lone blank is a piece of its own.
        found = self._count([p[1:] if p[0] == " " else "\n" + p for p in pretokens])
        for pretoken, n in zip(pretokens, found):
            self.counts[pretoken] = 1 if pretoken == " " else n if pretoken[0] == " " else n - 2

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text (null and empty: 0)."""
        texts = pc.fill_null(texts, "")
        whole = np.flatnonzero(pc.match_substring(texts, "\x01").to_numpy(zero_copy_only=False))
        marked = pc.replace_substring_regex(pc.binary_join_element_wise(" ", texts, ""), "( +|\n)", "\x01\\1")
        if self.signs:
            marked = pc.replace_substring_regex(marked, f"([A-Za-zß-öø-ÿ])([{self.signs}])", "\\1\x01\\2")
        pretokens = pc.split_pattern(marked, "\x01")
        per_text = np.diff(pretokens.offsets.to_numpy())
        coded = pretokens.flatten().dictionary_encode()
        vocabulary = coded.dictionary.to_pylist()
        new = [p for p in vocabulary if p and p not in self.counts]
        if new and len(self.counts) + len(new) > self.remembered:
            self.counts = {}
            new = [p for p in vocabulary if p]
        self._learn(new)
        of = np.fromiter((self.counts[p] if p else 0 for p in vocabulary), dtype=np.int64, count=len(vocabulary))
        # Frequencies of the distinct pre-tokens per text, times their counts.
        ends = np.concatenate(([0], np.cumsum(of[coded.indices.to_numpy()])))
        totals = np.diff(ends[np.concatenate(([0], np.cumsum(per_text)))])
        totals[np.asarray(pc.equal(texts, ""))] = 0
        if len(whole):
            totals[whole] = self._count([texts[int(i)].as_py() for i in whole])
        return totals
