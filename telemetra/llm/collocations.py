"""Phrases whose words occur together more often than they would by chance.

Every occurrence of a word starts a suffix: the word and what follows it in the same piece of text.  A tree over
all suffixes, cut off at a phrase's greatest length, has a node for each phrase, and a node's count is the sum of
the leaves below it.  The tree is too large for one machine, so it is cut by prefixes: a prefix is one word, or two
where a word alone starts more than `MEMORY` suffixes.  Prefixes are dealt to so many groups that a group's
suffixes fit the memory of a task.  Each group builds its part of the tree by itself and keeps the frequent nodes.

Texts go to the groups as hashes of words, sorted and counted before they are sent.  The table of words that the
first scan makes proves that no two words share a hash; if they did, the hashes would be drawn anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.common import saved, small_batches, whole_text

#: Characters that end a piece of text, and those between words.
ENDS, GAPS = r".,;:!?\x0A-\x0D", r"\x20\x09"
#: Suffixes that a group may have.
MEMORY = 1_000_000
#: Suffixes that are sorted and counted together before they are sent.
BATCH = 2_000_000


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text: Column) -> Column:
    """The words of a text, and each character that ends a piece as a token of its own."""
    return F.regexp_extract_all(lower_ascii(whole_text(text)), F.lit(f"[{ENDS}]|[^{ENDS}{GAPS}]+"), F.lit(0))


def is_end(token: Column) -> Column:
    return token.isin(*".,;:!?\n\x0b\x0c\r")


def word_table(docs: DataFrame, seed: int) -> DataFrame:
    """Every word of every language: its hash `w`, count `n`, and the first and last of the words with that hash."""
    each = docs.select("lang", F.explode(tokens(F.col("text"))).alias("word")).where(~is_end(F.col("word")))
    return saved(each.groupBy("lang", "word").agg(F.count("*").alias("n")).select(
        F.xxhash64(F.lit(seed), "lang", "word").alias("w"), "lang", "word", "n"))


def suffixes(words: np.ndarray, length: int) -> np.ndarray:
    """The suffixes of at least two words, one per row, cut off at `length`; 0 stands for the end of a piece."""
    rows = np.zeros((len(words), length), np.int64)
    going = np.ones(len(words), bool)
    for i in range(length):
        going[len(words) - i:] = False
        going[:len(words) - i] &= words[i:] != 0
        rows[:len(words) - i, i] = words[i:]
        rows[~going, i] = 0
    return rows[rows[:, 1] != 0]


def counted(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in order, with the sums of their counts."""
    order = np.lexsort(rows.T[::-1])
    rows, counts = rows[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])) if len(rows) else np.empty(0, int)
    return rows[new], np.add.reduceat(counts, new) if len(new) else counts


def group_of(rows: np.ndarray, deep: np.ndarray, groups: int) -> np.ndarray:
    """The group of each suffix by its prefix: the first word, or the first two for the words in `deep`."""
    second = np.where(np.isin(rows[:, 0], deep), rows[:, 1], 0)
    mixed = (rows[:, 0].astype(np.uint64) ^ (second.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)


def phrase_counts(docs: DataFrame, words: DataFrame, seed: int, length: int, least: int) -> DataFrame:
    """Every phrase of 2 to `length` words that occurs at least `least` times: `phrase` (its words' hashes) and `a`."""
    total = words.agg(F.sum("n")).first()[0] or 0
    groups = -(-total // MEMORY) or 1
    # At most total / MEMORY words, about a thousandth of a thousandth of the text.
    deep = np.array([r["w"] for r in words.where(F.col("n") > MEMORY).select("w").collect()], np.int64)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def packed(texts: list[np.ndarray]) -> pd.DataFrame:
            rows = suffixes(np.concatenate(texts), length)
            rows, counts = counted(rows, np.ones(len(rows), np.int64))
            group = group_of(rows, deep, groups)
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order])) + 1
            parts = [p for p in np.split(order, cuts) if len(p)]
            return pd.DataFrame({"group": [group[p[0]] for p in parts], "suffixes": [rows[p].T.tobytes() for p in parts],
                                 "counts": [counts[p].tobytes() for p in parts]})

        texts, size = [], 0
        for batch in batches:
            for text in batch["words"]:
                texts += [text, np.zeros(1, np.int64)]
                size += len(text) + 1
                if size >= BATCH:
                    yield packed(texts)
                    texts, size = [], 0
        if texts:
            yield packed(texts)

    def grow(group: pd.DataFrame) -> pd.DataFrame:
        leaves = np.concatenate([np.frombuffer(s, np.int64).reshape(length, -1).T for s in group["suffixes"]])
        leaves, counts = counted(leaves, np.concatenate([np.frombuffer(c, np.int64) for c in group["counts"]]))
        found = []
        for depth in range(length, 1, -1):
            leaves, counts = counted(leaves[:, :depth], counts)  # the nodes of this depth, from those below
            often = (counts >= least) & (leaves[:, -1] != 0)
            found.append(pd.DataFrame({"phrase": list(leaves[often]), "a": counts[often]}))
        return pd.concat(found)

    small_batches(docs.sparkSession)
    hashed = F.transform(tokens(F.col("text")), lambda t: F.when(is_end(t), F.lit(0).cast("long")).otherwise(F.xxhash64(F.lit(seed), "lang", t)))
    sent = docs.select(hashed.alias("words")).mapInPandas(send, "group long, suffixes binary, counts binary")
    return saved(sent.groupBy("group").applyInPandas(grow, "phrase array<long>, a long"))


def collocations(docs: DataFrame, length: int = 3, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The `top` phrases of each language by how much their words belong together.

    A phrase is cut in two where its halves predict each other least: `l` and `r` are the counts of the halves, and
    the score is floor(1,000,000 a² / (l r)).  Phrases that occur fewer than `least` times, and those of which a
    longer phrase makes up `covered` percent or more, are left out.  `n` is the number of words of the language.

    Null languages are `und`, null texts empty.  Repeated rows count each time.  Counts up to 10**14 are exact.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    seed = 0
    while True:
        words = word_table(docs, seed)
        if words.groupBy("w").count().where("count > 1").isEmpty() and words.where("w = 0").isEmpty():
            break
        seed += 1
    phrases = phrase_counts(docs, words, seed, length, least)
    parts = phrases.select("phrase", "a").union(words.where(F.col("n") >= least).select(F.array("w"), "n"))
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.select("*", F.expr("slice(phrase, 1, k)").alias("head"), F.expr("slice(phrase, k + 1, size(phrase))").alias("tail"))
    cuts = cuts.join(parts.toDF("head", "l"), "head").join(parts.toDF("tail", "r"), "tail")
    wide = {c: f"cast({c} as decimal(14, 0))" for c in "alr"}  # products stay below 38 digits
    score = F.expr("1000000BD * {a} * {a} div ({l} * {r})".format(**wide))
    scored = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = phrases.where(F.size("phrase") > 2).select("a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), n -> transform(sequence(1, size(phrase) - n + 1), i -> slice(phrase, i, n))))")).alias("phrase"))
    longest = inner.groupBy("phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longest, "phrase", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    kept = kept.withColumn("id", F.monotonically_increasing_id())
    kept = saved(kept)
    spelled = kept.select("id", F.posexplode("phrase").alias("i", "w")).join(words.select("w", "lang", "word"), "w")
    spelled = spelled.groupBy("id").agg(F.min("lang").alias("lang"), F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    rows = kept.drop("phrase").join(spelled, "id").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = rows.withColumn("rank", place.cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
