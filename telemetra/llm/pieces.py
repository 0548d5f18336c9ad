"""Cut texts into the pieces that a byte-level BPE tokenizer merges on its own (its pre-tokens).

The tokenizers library does this too, but makes several objects for each piece.  Here one regular
expression does the work for texts whose characters it is shown to treat as the library does; any other text
goes through the library.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import regex
from tokenizers import Tokenizer

#: Splits text as the byte-level rule of the library does (letters, numbers and signs keep a leading space).
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters worth testing: Latin, Greek, Cyrillic and common punctuation.  Combining marks are left out, as each
#: joins with other letters.
TESTED = [c for c in (*range(0x530), *range(0x2000, 0x2070), 0x20AC, 0x2122) if unicodedata.category(chr(c))[0] != "M"]


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself if it is
    visible in Latin-1, else the next free one from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


LETTERS = byte_letters()


def spelled(piece: str) -> str:
    """A piece in the letters of a byte-level vocabulary."""
    return piece.encode().decode("latin-1").translate(LETTERS)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to $TOKENIZER_DIR.  Tasks get the text, not the path."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class Pieces:
    """Splits texts for the tokenizer described by `spec` (the text of its JSON file)."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        described = json.loads(spec)
        self.model, self.added = described["model"], {t["content"]: t["id"] for t in described["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in described["added_tokens"]):
            raise ValueError("added tokens that match by their surroundings are not supported")
        self.specials = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        rule = described["pre_tokenizer"]
        own = [x["pattern"]["Regex"] for x in rule.get("pretokenizers", []) if x["type"] == "Split"]
        self.lower = described["normalizer"] is not None
        self.find = regex.compile(own[0] if own else BYTE_LEVEL).findall
        around = ("{}", "a{}", "a{}a", "1{}1", "!{}!", " {} ", "{0}{0}a")
        same = [chr(c) for c in TESTED if all(self.fast(f.format(chr(c))) == self.exact(f.format(chr(c))) for f in around)]
        self.other = re.compile("[^" + re.escape("".join(same)) + "]")

    def fast(self, text: str) -> list[str]:
        return self.find(text.lower() if self.lower else text)

    def exact(self, text: str) -> list[str]:
        t = self.tokenizer
        text = t.normalizer.normalize_str(text) if self.lower else text
        return [text[a:b] for _, (a, b) in t.pre_tokenizer.pre_tokenize_str(text)]

    def split(self, text: str) -> list[str]:
        """The pieces of a text without added tokens."""
        return self.exact(text) if self.other.search(text) else self.fast(text)

    def parts(self, text: str) -> list[str]:
        """The text cut at added tokens: texts at even places, added tokens at odd ones."""
        return self.specials.split(text) if self.specials else [text]
