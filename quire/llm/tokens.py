"""Byte-level BPE token ids on the executors.

The vocabulary is read once by the caller's process and travels with the job,
so executors need no tokenizer files of their own.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import tiktoken

#: How byte-level BPE of this family splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def read_vocabulary(folder: str | None = None) -> bytes:
    """The ranks of the 50k byte-level vocabulary; ``folder`` defaults to the
    one that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


#: The split pattern tries every place in a run of white space and keeps them all
#: in mind, which fails on very long runs. Texts of this length are searched for them.
LONG_TEXT, LONG_RUN = 100_000, 1000
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(f"(?<![{_SPACE}])[{_SPACE}]{{{LONG_RUN},}}")


@lru_cache(1)
def encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """The encoder for a vocabulary, built once in each Python worker. The
    end-of-text marker in a text becomes its own id, as the vocabulary's
    tokenizer file has it."""
    ranks = _ranks(vocabulary)
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(1)
def _unsplit_encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """Merges a whole text as one piece."""
    return tiktoken.Encoding("byte_bpe_50k_unsplit", pat_str="(?s).+", mergeable_ranks=_ranks(vocabulary), special_tokens={})


def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


def encode(text: str | None, vocabulary: bytes) -> list[int]:
    """Token ids of the whole text; null counts as empty."""
    if not text:
        return []
    ids, done = [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= LONG_TEXT else ():
        # All of a run is one piece, but for its last character if a word follows.
        last = run.end() == len(text) or text.startswith(END_OF_TEXT, run.end())
        end = run.end() if last else run.end() - 1
        ids += encoder(vocabulary).encode(text[done:run.start()], allowed_special="all")
        ids += _unsplit_encoder(vocabulary).encode(text[run.start():end])
        done = end
    return ids + encoder(vocabulary).encode(text[done:], allowed_special="all")
