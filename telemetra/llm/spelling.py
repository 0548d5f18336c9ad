"""Spelling variants: rare words that are one edit away from a much more frequent one.

Of two words with one edit between them, cut in four parts, three parts are equal.  So words are grouped by what
stands around each of their parts, and no word is compared beyond its groups.  A group is a sorted list of the
parts that differ.  For each of them the list is scanned with a band of the edit matrix, one row for each letter
of a listed part.  Neighbours in the list share their beginnings, so the rows of the shared letters stay; and once
a row has no cell of one edit or less, the scan goes on behind all that begins the same way.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.collocations import lower_ascii
from telemetra.llm.common import saved

#: Letters of a word: Latin ones, with the accented ones of western Europe.
LETTERS = r"A-Za-zÀ-ÿ"
#: Parts that a word is cut into.
PARTS = 4
#: Rows that a task looks at, about; groups are never divided.
ROWS = 200_000


def runs_of(docs: DataFrame, shortest: int, *columns: str) -> DataFrame:
    """Each `word` (a longest run of letters, A-Z in lower case) of at least `shortest` letters, with `columns`."""
    found = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select(*columns, F.explode(found).alias("word"))


def one_edit_apart(words: list[str]) -> Iterator[tuple[int, int]]:
    """The pairs of places in a sorted list of different words whose words are one edit apart."""
    def shared(a: str, b: str) -> int:
        n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
        return min(len(a), len(b)) if n is None else n

    alike = [0, *(shared(a, b) for a, b in zip(words, words[1:])), 0]
    count = len(words)
    for place, word in enumerate(words):
        # Row k holds the edits between k letters of a listed word and k - 1, k and k + 1 letters of this one.
        size, rows, at, kept = len(word), [(9, 0, 1)], place + 1, 0
        while at < count:
            other = words[at]
            length = len(other)
            del rows[kept + 1:]
            a, b, c = rows[kept]
            for k in range(kept, length):
                letter = other[k]
                left = a if k and k <= size and word[k - 1] == letter else a + 1
                left = b + 1 if b + 1 < left else left
                b = b if k < size and word[k] == letter else b + 1
                b = min(b, c + 1, left + 1) if b > 1 else b
                c = c if k + 1 < size and word[k + 1] == letter else c + 1
                a, c = left, b + 1 if b < c else c
                rows.append((a, b, c))
                if a > 1 and b > 1 and c > 1:
                    at = bisect_right(words, other[:k + 1] + "\U0010ffff", at + 1)
                    break
            else:
                if -2 < size - length < 2 and rows[length][size - length + 1] == 1:
                    yield place, at
                at += 1
            kept = alike[at]


def near_words(words: DataFrame) -> DataFrame:
    """Each two words (`a`, `b`) with one edit between them, with their counts; `words` has `word` and `n`, each word once."""
    # A pair belongs to the length of its shorter word; a word may be the shorter or the longer one.
    rows = words.withColumn("size", F.explode(F.array(F.length("word"), F.length("word") - 1))).withColumn("part", F.explode(F.array(*map(F.lit, range(PARTS)))))
    rows = rows.select("word", "n", "size", F.expr(f"int(part * size div {PARTS})").alias("start"), F.expr(f"int(size - (part + 1) * size div {PARTS})").alias("rest"))
    around = F.xxhash64("size", "start", F.substring("word", F.lit(1), F.col("start")), F.expr("right(word, rest)"))
    slots = max(1, -(-2 * PARTS * words.count() // ROWS))

    def scan(slot: pd.DataFrame) -> pd.DataFrame:
        slot = slot.iloc[np.argsort(slot["around"].to_numpy(), kind="stable")]
        key, size, start, rest = (slot[c].to_numpy() for c in ("around", "size", "start", "rest"))
        text, counts, found = slot["word"].to_numpy(), slot["n"].to_numpy(), []
        edges = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
        for i in np.flatnonzero(np.diff(edges) > 1):
            group = range(edges[i], edges[i + 1])
            listed = sorted((text[x][start[x]:len(text[x]) - rest[x]], x) for x in group)
            for x, y in one_edit_apart([t for t, _ in listed]):
                x, y = listed[x][1], listed[y][1]
                if min(len(text[x]), len(text[y])) == size[x]:
                    if text[x] > text[y]:
                        x, y = y, x
                    found.append((text[x], counts[x], text[y], counts[y]))
        return pd.DataFrame(found, columns=["a", "n_a", "b", "n_b"])

    rows = rows.withColumn("around", around)
    # An edit between two parts is found in both.
    return rows.groupBy(F.pmod("around", F.lit(slots))).applyInPandas(scan, "a string, n_a long, b string, n_b long").distinct()


def spelling_variants(occurrences: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Every `word` of at least `shortest` letters that occurs `least` times or more, and the form it varies.

    `occurrences` has a row for each occurrence of a `word`; null and short ones are left out.  `form` is the most
    frequent word one edit away, the first in code-point order on ties, if it is at least `ratio` times as frequent
    as the word; else null.  `root` is where forms lead to from the word, itself without one.  `n` and `form_n` are
    the counts of the word and its form, `n_near` is the number of words one edit away.
    """
    words = saved(occurrences.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    pairs = saved(near_words(words))
    sides = pairs.select(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("order"), F.col("b").alias("form")).alias("near")).union(
        pairs.select("b", F.struct(-F.col("n_a"), "a")))
    near = sides.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    found = words.join(near, "word", "left").withColumn("form_n", F.when(-F.col("near.order") >= ratio * F.col("n"), -F.col("near.order")))
    found = saved(found.withColumn("form", F.when(F.col("form_n").isNotNull(), F.col("near.form"))))
    # Each form is `ratio` times as frequent as the word before it, so paths are short, and each round halves them.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.toDF("root", "next")
        longer = saved(roots.join(further, "root", "left"))
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))
        if longer.where("next is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
