"""Count the tokens of texts without tokenizing most of them.

Many pieces of text are a token as they stand.  Which ones can be proved from the vocabulary alone: an entry
is a whole token if the merges turn its own letters back into that one entry.  Pieces of a text that are whole
tokens are counted by looking them up; only the rest goes through the merges, and its counts are remembered.

Counts equal the tokenizers library's, without begin and end tokens.  Null and empty texts have none.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from telemetra.llm.pieces import LETTERS, Pieces, spelled

#: Pieces remembered by a worker before it starts anew from the whole tokens.
REMEMBERED = 400_000


class Counts(dict):
    """Tokens in a piece: whole tokens from the start, others when first asked for."""

    def __init__(self, pieces: Pieces):
        self.merge = pieces.tokenizer.model.tokenize
        letters = {letter: byte for byte, letter in LETTERS.items()}
        self.whole = {}
        for entry in pieces.tokenizer.get_vocab(with_added_tokens=False):
            try:
                text = bytes(letters[c] for c in entry).decode()
            except (KeyError, UnicodeDecodeError):
                continue  # no text by itself
            if len(self.merge(entry)) == 1:
                self.whole[text] = 1
        super().__init__(self.whole)

    def __missing__(self, piece: str) -> int:
        if len(self) > REMEMBERED + len(self.whole):
            self.clear()
            self.update(self.whole)
        n = self[piece] = len(self.merge(spelled(piece)))
        return n


@lru_cache(maxsize=2)
def counter(spec: str) -> tuple[Pieces, Counts]:
    pieces = Pieces(spec)
    return pieces, Counts(pieces)


def count_text(text: str | None, pieces: Pieces, counts: Counts) -> int:
    total = 0
    for i, part in enumerate(pieces.parts(text or "")):
        total += 1 if i % 2 else sum(map(counts.__getitem__, pieces.split(part)))
    return total


def token_count(text: Column, spec: str) -> Column:
    """The number of tokens of each text, for the tokenizer whose JSON file has the text `spec`."""
    @pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        pieces, counts = counter(spec)
        return pd.Series([count_text(t, pieces, counts) for t in texts], dtype="int64")

    return count(text)
