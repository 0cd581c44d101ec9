"""Count the tokens of texts, looking up whole words instead of merging their letters.

Merging never joins letters across the start of a word when no entry of the vocabulary
has a word mark behind another letter. So a text falls into pre-tokens, each one or more
spaces and what follows up to the next space, whose tokens can be counted on their own.
For every entry of the vocabulary that can be a pre-token it is proved once, with the
tokenizer itself, whether it stays one token. Those are counted by lookup; only the other
pre-tokens are merged.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What the tokenizer writes for a space; in a text it counts as one.
MARK = "▁"

_PRE_TOKEN = re.compile(" +[^ ]*")

#: Token counts of pre-tokens up to this length are kept, for so many of them.
_KEPT_LENGTH, _KEPT = 64, 1 << 16


class TokenCounter:
    """Token counts as the tokenizer of ``model_file`` gives them, without begin and end tokens."""

    def __init__(self, model_file: str):
        self._tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
        entries = [self._tokenizer.id_to_piece(i) for i in range(self._tokenizer.vocab_size())]
        if any(MARK in entry.lstrip(MARK) for entry in entries):
            raise ValueError(f"{model_file} has entries that span words, so words can't be counted alone")
        if "".join(self._tokenizer.encode(" ﬁ  x ", out_type=str)) != "  ﬁ  x ".replace(" ", MARK):
            raise ValueError(f"{model_file} changes texts before it cuts them")
        self.whole = self._proved_whole(entries)
        self._merged_short = lru_cache(_KEPT)(self._merged)

    def _proved_whole(self, entries: list[str]) -> frozenset[str]:
        """Pre-tokens that the tokenizer leaves as one token."""
        candidates = [e.replace(MARK, " ") for e in entries if e.startswith(MARK) and e != MARK]
        alone = self._tokenizer.encode([c[1:] for c in candidates], num_threads=1)
        # A single space has nothing to merge with.
        return frozenset([" ", *(c for c, ids in zip(candidates, alone) if len(ids) == 1)])

    def _merged(self, pre_token: str) -> int:
        return len(self._tokenizer.encode(pre_token[1:]))  # the tokenizer puts a space in front

    def count(self, text: str) -> int:
        if not text:
            return 0
        pre_tokens = _PRE_TOKEN.findall(" " + text.replace(MARK, " "))
        rest = [p for p in pre_tokens if p not in self.whole]
        return len(pre_tokens) - len(rest) + sum(
            self._merged_short(p) if len(p) <= _KEPT_LENGTH else self._merged(p) for p in rest)


@lru_cache(1)
def _counter(model_file: str) -> TokenCounter:
    return TokenCounter(model_file)


def count_tokens(text: Column, model_file: str) -> Column:
    """Number of tokens of a whole text; a null or empty one has none.

    Every executor must be able to open ``model_file``.
    """
    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(model_file).count).astype("int64")

    return counts(F.coalesce(text, F.lit("")))
