"""Restoring of words that hide behind digits, signs, spaces or repeated letters.

A noisy-channel decoder: a disguised word is a lattice of what each character
may stand for, and the most likely path under a character model of the corpus
is the restored word.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou"}
#: Log-probabilities of the channel: a sign for a letter, a letter doubled (more
#: of it costs nothing to leave out), a separator inside a word or between words.
SUBSTITUTED, DOUBLED, SPLIT, APART = -1.0, -1.5, -0.1, -1.0

#: Letters without accents are 1 to 26, all else is 0; a model covers sequences
#: of four of them, so it has 27^4 entries at any corpus size.
LETTERS, ORDER = 27, 4


@lru_cache(10_000)
def _letter(ch: str) -> int:
    base = {"ß": "s", "æ": "a", "ø": "o", "œ": "o"}.get(ch.lower()) or unicodedata.normalize("NFD", ch.lower())[:1]
    return ord(base) - 96 if "a" <= base <= "z" else 0


_TABLE = np.array([_letter(chr(i)) for i in range(256)], np.int32)


def letter_sequences(text: str) -> np.ndarray:
    """Numbers of all four-letter sequences; every word starts afresh."""
    letters = _TABLE[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]
    letters = letters[(letters > 0) | np.concatenate([[True], letters[:-1] > 0])]
    letters = np.concatenate([np.zeros(ORDER - 1, np.int32), np.repeat(letters, np.where(letters, 1, ORDER - 1))])
    number = np.zeros(max(len(letters) - ORDER + 1, 0), np.int32)
    for i in range(ORDER):
        number = number * LETTERS + letters[i:i + len(number)]
    return number


def count_sequences(docs: DataFrame) -> DataFrame:
    """``sequence, n`` over the whole texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS ** ORDER, np.int64)
        held, size = [], 0
        for batch in batches:
            for text in batch.column("text"):
                held.append(letter_sequences(text.as_py() or ""))
                size += len(held[-1])
                if size > len(total):
                    total += np.bincount(np.concatenate(held), minlength=len(total))
                    held, size = [], 0
        total += np.bincount(np.concatenate([np.empty(0, np.int32), *held]), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], names=["sequence", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "sequence int, n long").groupBy("sequence").agg(F.sum("n").alias("n"))


def character_model(counts: DataFrame) -> np.ndarray:
    """Log-probability of each letter after the three before it."""
    table = np.zeros(LETTERS ** ORDER)
    for row in counts.collect():  # at most 27^4 rows
        table[row["sequence"]] = row["n"]
    seen = [table.reshape(-1, LETTERS)]
    while len(seen[-1]) > 1:
        seen.append(seen[-1].reshape(LETTERS, -1, LETTERS).sum(0))
    likely = np.full((1, LETTERS), 1 / LETTERS)
    for count in reversed(seen):  # shorter contexts fill in for rare long ones
        back = np.tile(likely, (len(count) // len(likely), 1))
        likely = (count + 2 * back) / (count.sum(1, keepdims=True) + 2)
    return np.log(likely).astype(np.float32)


def decode(noisy: str, model: np.ndarray | list[list[float]]) -> str:
    """The most likely text behind a disguised one (Viterbi)."""
    return _decoded(noisy, model)[1]


def _decoded(noisy: str, model: np.ndarray | list[list[float]]) -> tuple[float, str]:
    """The most likely text behind a disguised one, after its log-probability."""
    keep = LETTERS ** (ORDER - 2)
    states: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    before, times = "", 0
    for ch in noisy.lower():
        before, times = ch, times + 1 if ch == before else 1
        if times == 1 and len(states) == 1 and ch.isalpha():  # nothing to choose
            (context, (score, path)), letter = *states.items(), _letter(ch)
            states = {(context % keep) * LETTERS + letter if letter else 0: (score + model[context][letter], (path, ch))}
            continue
        if ch.isalpha() or ch in STANDS_FOR:
            options = [(ch, 0.0)] if ch.isalpha() else [(c, SUBSTITUTED) for c in STANDS_FOR[ch]]
            if times > 1:
                options.append(("", DOUBLED if times == 2 else 0.0))
        else:
            options = [("", SPLIT), (" ", APART)]
        options = [(out, _letter(out) if out else 0, cost) for out, cost in options]
        reached: dict[int, tuple[float, tuple | None]] = {}
        for context, (score, path) in states.items():
            for out, letter, cost in options:
                total = score + cost + (model[context][letter] if out else 0.0)
                after = context if not out else 0 if not letter else (context % keep) * LETTERS + letter
                if after not in reached or total > reached[after][0]:
                    reached[after] = (total, (path, out) if out else path)
        states = reached
    best, path = max(((score + model[context][0], path) for context, (score, path) in states.items()), key=lambda x: x[0])
    letters = []
    while path:
        path, ch = path
        letters.append(ch)
    return float(best), "".join(reversed(letters))


#: Single letters or signs that separators hold apart.
SPACED = re.compile(r"(?<![\w@$!|*+])[\w@$!|](?:[ ._*-][\w@$!|]){2,}(?!\w)")
#: A sign or digit before a letter, or a letter three times in a row.
DISGUISED = re.compile(r"[^\W\d_][0-9@$!|*+]+[^\W\d_]|^[0-9@$!|*+]+[^\W\d_]|([^\W\d_])\1\1")
#: What plain words have too: a sign or digit after a letter, a separator between letters, a letter twice in a row.
PERHAPS_DISGUISED = re.compile(r"[^\W\d_][0-9@$!|*+]|[^\W\d_][._-]+[^\W\d_]|([^\W\d_])\1")
_DOUBLE = re.compile(r"(.)\1")
_LONG_RUN = re.compile(r"(.)\1{3,}")
WORD = re.compile(r"[^\W\d_]+")
_SIGNS = "@$!|*+"
_EDGES = "".join(chr(i) for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in _SIGNS)


class Restorer:
    """Restores the words of texts under a character model."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.restore = lru_cache(200_000)(self._restore)

    def _restore(self, token: str) -> tuple[str, ...]:
        word = token.strip(_EDGES)
        bare = word.strip(_SIGNS + _EDGES)
        plain = () if DISGUISED.search(bare) else WORD.findall(bare)
        if plain and not DISGUISED.search(word) and not PERHAPS_DISGUISED.search(word):
            return tuple(plain)
        # Signs around a word and digits after it may be letters of it or not.
        readings = {bare.rstrip("0123456789" + _SIGNS + _EDGES): APART, bare: APART, word: 0.0}
        # A plain word counts as it stands, too.
        found = [(score + cost, text) for (score, text), cost in  # more than three of a letter cost nothing to leave out
                 ((_decoded(_LONG_RUN.sub(r"\1\1\1", r), self.model), cost) for r, cost in readings.items() if WORD.search(r))]
        return (*plain, *(w for w in (WORD.findall(max(found)[1]) if found else ()) if w not in plain))

    def words(self, text: str | None) -> dict[str, int]:
        """How often each word, lower-cased and restored, is in the text."""
        text = (text or "").lower()
        tokens: dict[str, int] = {}
        for match in SPACED.finditer(text):
            for word in decode(match[0], self.model).split():
                tokens[word] = tokens.get(word, 0) + 1
        for token in text.split():
            tokens[token] = tokens.get(token, 0) + 1
        words: dict[str, int] = {}
        for token, n in tokens.items():
            for word in (token,) if token.isalpha() and not _DOUBLE.search(token) else self.restore(token):
                words[word] = words.get(word, 0) + n
        return words
