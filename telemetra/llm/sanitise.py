"""Find personal data in texts, and the words that would give it away.

Emails, IP addresses, card and phone numbers are found by pattern and check digits.  Other words of a text can
still point to such a value once it is removed (a name, an account, an address).  How strongly is estimated
from the corpus: the information that word `t` gives about value `e` is log(P(t, e) / (P(t) P(e))), and
`-log P(e)` would be a full disclosure.  Words that reach `share` of it are reported, wherever they occur in a
document with the value, as spans of the kind `term`, to be generalised or removed along with the value.
Probabilities are shares of documents; a word must occur with the value in at least two documents that are no near
copies of each other, else chance decides: copies share all their rare words.

Null and empty texts have no spans.  Rows that repeat both id and text count as one document and get the same
result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import SPACES, saved, sized, small_batches, words
from telemetra.llm.minhash import near_duplicates

KINDS = ["email", "ip", "card", "phone", "term"]
SHARE = 0.8

NAME = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(f"[^{SPACES}]+")
NOT_DIGITS = re.compile("[^0-9]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses, from left to right; each `@` is looked at once, so long runs of letters cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and NAME.match(text, start - 1):
            start -= 1
        if start < at and (found := DOMAIN.match(text, at)):
            end = found.end()
            yield "email", start, end
        at = text.find("@", max(end, at + 1))


def personal(text: str) -> list[Span]:
    """The spans of personal data by kind, then place."""
    spans = list(emails(text))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return spans


def free_words(text: str, spans: list[Span]) -> Iterator[Span]:
    """The words of a text that don't touch personal data, with their start and end."""
    taken, i, end = sorted((a, b) for _, a, b in spans), 0, 0
    for m in WORD.finditer(text):
        while i < len(taken) and taken[i][0] < m.end():
            end, i = max(end, taken[i][1]), i + 1
        if end <= m.start():
            yield m[0], m.start(), m.end()


def find_values(docs: DataFrame, keep: list[str], text: str) -> DataFrame:
    """The columns `keep` with the `spans` of personal data and their distinct `values`."""
    small_batches(docs.sparkSession)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = [t or "" for t in batch.column(len(keep)).to_pylist()]
            spans = [personal(t) for t in texts]
            values = [list({f"{k}:{t[a:b]}" for k, a, b in s}) for t, s in zip(texts, spans)]
            named = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(keep))), pa.array(named, pa.list_(span)), pa.array(values, pa.list_(pa.string()))],
                                             [*keep, "spans", "values"])

    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, text).mapInArrow(batches, f"{kept}, spans array<struct<kind: string, start: int, end: int>>, values array<string>")


def _terms(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct free words of each text."""
    for batch in source:
        terms = [list({w for w, _, _ in free_words(t, personal(t))}) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.string()))], ["_row", "terms"])


def _places(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every place of the given terms among the free words of each text."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in source:
        texts, terms = batch.column(1).to_pylist(), map(set, batch.column(2).to_pylist())
        more = [[{"kind": "term", "start": a, "end": b} for w, a, b in free_words(t, personal(t)) if w in told] for t, told in zip(texts, terms)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(more, pa.list_(span))], ["_row", "more"])


def revealing(held: DataFrame, docs: DataFrame, share: float) -> DataFrame:
    """The `terms` of each document (`_row`) that disclose at least `share` of a value in it.

    `held` has a row for each `value` of a document.  A word in more than n^(1 - share) * n_value^share of the n
    documents can't disclose that much, so common words are dropped before they meet the values.
    """
    values = saved(held.groupBy("value").agg(F.count("*").alias("n_value")).where("n_value > 1"))
    held = saved(held.join(sized(values, 80), "value"))
    n, most = docs.count(), values.agg(F.max("n_value")).first()[0] or 0
    limit = lambda n_value: F.pow(F.lit(float(n)), F.lit(1 - share)) * F.pow(n_value, F.lit(share)) * (1 + 1e-9)
    holders = saved(held.select("_row").distinct())
    texts = saved(docs.join(sized(holders, 16), "_row", "left_semi").dropDuplicates(["_row"]).select("_row", "_text"))
    # Only documents that share a value are compared.
    classes = saved(near_duplicates(texts, "_row", "_text").select("_row", "class_id"))
    terms = saved(texts.mapInArrow(_terms, "_row long, terms array<string>").select("_row", F.explode("terms").alias("term")))
    asked = saved(terms.groupBy("term").agg(F.count("*").alias("n")).where("n > 1").select("term"))
    each = docs.select(F.explode(F.array_distinct(words(F.col("_text")))).alias("term"))
    counts = each.join(sized(asked, 64), "term", "left_semi").groupBy("term").agg(F.count("*").alias("n_term"))
    counts = saved(counts.where(F.col("n_term") <= limit(F.lit(float(most)))))
    met = terms.join(sized(counts, 72), "term").join(held, "_row").where(F.col("n_term") <= limit(F.col("n_value")))
    pairs = met.join(sized(classes, 24), "_row").groupBy("term", "value").agg(
        F.count("*").alias("n_both"), (F.min("class_id") != F.max("class_id")).alias("apart"), F.first("n_term").alias("n_term"), F.first("n_value").alias("n_value"))
    told = F.ln(F.col("n_both") * float(n) / (F.col("n_term") * F.col("n_value")))
    pairs = saved(pairs.where(F.col("apart") & (told >= share * F.ln(n / F.col("n_value")))).select("term", "value"))
    return terms.join(held, "_row").join(sized(pairs, 120), ["term", "value"]).groupBy("_row").agg(F.collect_set("term").alias("terms"))


def find_personal_data(docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text", share: float = SHARE) -> DataFrame:
    """The columns `keep` of every document with `spans`: kind, start and end in characters, by kind, then place."""
    names = [f"_k{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], F.xxhash64(key, text).alias("_row"), F.col(text).alias("_text"))
    found = saved(find_values(rows, [*names, "_row"], "_text"))
    held = found.select("_row", F.explode("values").alias("value")).distinct()
    told = saved(revealing(held, rows, share))
    texts = rows.select("_row", "_text").join(told, "_row").dropDuplicates(["_row"])
    extra = texts.mapInArrow(_places, "_row long, more array<struct<kind: string, start: int, end: int>>")
    every = found.join(sized(saved(extra), 200), "_row", "left")
    return every.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], F.when(
        F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more")).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span generalised to its kind in brackets; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    piece = lambda a, b: F.substr(text, a + 1, F.greatest(b - a, F.lit(0)))
    return F.aggregate(ordered, start, lambda s, x: F.when(x["start"] >= s["at"], F.struct(
        x["end"].alias("at"), F.concat(s["done"], piece(s["at"], x["start"]), F.lit("["), x["kind"], F.lit("]")).alias("done"))).otherwise(s),
        lambda s: F.concat(s["done"], piece(s["at"], F.length(text))))
