"""Token ids of a word-level vocabulary, for whole columns of texts.

The vocabulary drops white space, so a text's ids are those of its blank-separated chunks in a
row. Chunks repeat a lot: each distinct one of a batch is tokenised once, and the texts' ids are
put together from them with array operations.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

WORD_END = "</w>"
# Chunks of ASCII and accented Latin letters, which need no Unicode normalisation.
LATIN = "^[\x00-\x7fÀ-ÖØ-öø-įĲ-ňŊ-ž]*$"
# How the vocabulary splits them in lower case; a single blank stands between chunks.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ž]+|[0-9]|[^\t-\r a-z0-9ß-öø-ž]+| ")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one after U+0100."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class WordTokens:
    """Tokenises string columns with the vocabulary of a ``tokenizers`` file, given as text."""

    def __init__(self, vocabulary: str):
        # Spark gives a task one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.exact = Tokenizer.from_str(vocabulary)
        self.special = [t["content"] for t in json.loads(vocabulary)["added_tokens"]]
        letters = byte_letters()
        # Ids follow the order of merges, so they serve as ranks. A line end closes a word: no word holds one.
        ranks = {bytes(letters[c] for c in token.removesuffix(WORD_END)) + b"\n" * token.endswith(WORD_END): i
                 for token, i in self.exact.get_vocab(with_added_tokens=False).items() if token not in self.special}
        self.words = tiktoken.Encoding("words", pat_str=r"[^\n]*\n", mergeable_ranks=ranks, special_tokens={})
        self.between = ranks[b" \n"]

    def _plain(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of Latin chunks in a row, and how many each chunk has."""
        pieces = PIECES.findall(" ".join(chunks).lower() + " ") if chunks else []
        ids = self.words.encode_to_numpy("\n".join(pieces) + "\n" if pieces else "")
        ends = np.flatnonzero(ids == self.between)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by ``end``, and where each text starts, plus the end.

        A null text counts as empty."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        coded = split.flatten().dictionary_encode()
        chunks, codes = coded.dictionary, coded.indices.to_numpy()
        plain = pc.match_substring_regex(chunks, LATIN)
        for token in self.special:
            plain = pc.and_(plain, pc.invert(pc.match_substring(chunks, token)))
        plain = plain.to_numpy(zero_copy_only=False).astype(bool)
        ids, counts = self._plain(chunks.filter(pa.array(plain)).to_pylist())
        others = [e.ids for e in self.exact.encode_batch_fast(chunks.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)]
        known = np.concatenate((ids, np.fromiter(chain.from_iterable(others), np.uint32), [end])).astype("<u4")
        size = np.empty(len(chunks) + 1, np.int64)
        size[:-1][plain], size[:-1][~plain], size[-1] = counts, [len(o) for o in others], 1
        start = np.empty_like(size)
        places = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain), [len(chunks)]))
        start[places] = np.cumsum(size[places]) - size[places]
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        codes = np.insert(codes, bounds[1:], len(chunks))
        after = np.concatenate(([0], np.cumsum(size[codes])))
        found = known[np.repeat(start[codes] - after[:-1], size[codes]) + np.arange(after[-1])]
        return found, after[bounds + np.arange(len(bounds))]


@lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordTokens:
    """The tokeniser of a vocabulary, made once per Python worker."""
    return WordTokens(vocabulary)
