"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set: its shingles of five words, each weighing as often as it occurs.  Darts are
thrown by hash at the plane of shingle weight by rank.  A dart hits the document if it lands within the
weight of a shingle; every dart also names one coordinate of the signature, and the earliest (lowest
ranking) hit of each coordinate is kept.  Two documents agree on a coordinate with a probability equal to
their weighted Jaccard similarity, and one document takes about k log k darts, however many shingles it has.

Signatures are cut into bands.  Documents that agree on a whole band meet, and each is compared with the
band's first document and with those next to it in the order of the following band.  That covers small groups
fully and links most of a large one.  Candidates are verified on their shingles, and linked documents share a
class.

What is still apart in a large group is searched exactly.  Similar documents must share one of their rarest
shingles (about a fifth of them), so only documents that do, and that aren't in one class yet, are compared.
Members of the largest class around a shingle already belong together, so they meet only the others: a group
of copies costs as many comparisons as it has members, and a template whose texts differ costs none.

Texts with the same words are copies and share a class from the start.  A text of one to four words is a
single shingle.  Texts without words (null and empty too) are each in a class of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import SPACES, let, saved, sized, small_batches, word_hashes, words
from telemetra.llm.components import components

SHINGLE = 5
SIMILAR = 0.8
COORDINATES = 256
BANDS = 32
#: Documents before it in a band that each document is compared with.
NEXT = 4
#: Members of a band ordered together.
GROUP = 10_000
FIRST_RANK = 2.0 ** -5
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = (x ^ np.uint64(salt * 0x632BE59BD9B4E019 % 2 ** 64)) * ODD
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and first word of each shingle; `ends` has the number of words up to each document's end."""
    n = np.diff(ends, prepend=0)
    doc = np.repeat(np.arange(len(ends)), n)
    at, end = np.arange(len(words)), ends[doc]
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    h = np.zeros(len(words), np.uint64)
    for i in range(SHINGLE):
        h = mixed(h ^ np.where(at + i < end, padded[i:i + len(words)], np.uint64(0)), i + 1)
    first = (at + SHINGLE <= end) | (at == end - n[doc])
    return h[first], doc[first], at[first]


def weighted(h: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One element for each unit of weight: the i-th occurrence of a shingle is told apart from the others."""
    order = np.lexsort((h, doc))
    h, doc = h[order], doc[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    at = np.arange(len(h))
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    return mixed(h + occurrence.astype(np.uint64) * ODD), doc


def poisson(mean: float) -> np.ndarray:
    """The distribution function of a Poisson count, as far as a double tells it from 1."""
    k = np.arange(int(mean + 12 * math.sqrt(mean) + 12))
    logs = np.concatenate([[0.0], np.cumsum(np.log(np.maximum(k[1:], 1)))])
    return np.cumsum(np.exp(k * math.log(mean) - mean - logs))


def signatures(cells: np.ndarray, doc: np.ndarray, n_docs: int, k: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each coordinate and document, as its rank (a row for each document).

    Ranks are thrown in slices, each as long as all before it, until every coordinate is hit.
    """
    none = np.iinfo(np.uint64).max
    found = np.full(n_docs * k, none, np.uint64)
    missing = np.bincount(doc, minlength=n_docs) > 0
    low, high, level = 0.0, FIRST_RANK, 0
    while missing.any():
        thrown = missing[doc]
        cell, owner, level = mixed(cells[thrown], 1000 + level), doc[thrown], level + 1
        count = np.searchsorted(poisson(high - low), (cell >> np.uint64(11)) * 2.0 ** -53)
        start = np.repeat(np.cumsum(count) - count, count)
        dart = mixed(np.repeat(cell, count) + (np.arange(len(start)) - start).astype(np.uint64) * ODD, 7)
        coordinate = (dart % np.uint64(k)).astype(np.int64)
        rank = (low + (dart >> np.uint64(12)) * 2.0 ** -52 * (high - low)) * 2.0 ** 40
        np.minimum.at(found, np.repeat(owner, count) * k + coordinate, rank.astype(np.uint64))
        missing = (found.reshape(n_docs, k) == none).any(1) & missing
        low, high = high, 2 * high
    return found.reshape(n_docs, k)


def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A list column as its values and the end of each list."""
    values = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    return values, np.cumsum(np.asarray(column.value_lengths().fill_null(0)))


def _bands(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        words, ends = unpack(batch.column(1))
        h, doc, _ = shingles(words, ends)
        signature = signatures(*weighted(h, doc), batch.num_rows)
        band = np.zeros((batch.num_rows, BANDS), np.uint64)
        for i in range(COORDINATES // BANDS):
            band = mixed(band ^ signature[:, i::COORDINATES // BANDS], i + 1)
        band = mixed(band + np.arange(BANDS, dtype=np.uint64))
        lists = pa.ListArray.from_arrays(np.arange(0, band.size + 1, BANDS, dtype=np.int32), band.view(np.int64).ravel())
        full = pa.array(np.diff(ends, prepend=0) > 0)  # without words there is nothing to compare
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "bands"]).filter(full)


def _neighbours(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each row with the rows before it that have the same band and part."""
    kept = None
    for batch in source:
        rows = np.stack([np.asarray(batch.column(i)) for i in range(3)])
        fresh = rows.shape[1]
        rows = rows if kept is None else np.concatenate([kept, rows], axis=1)
        a, b = [], []
        for back in range(1, NEXT + 1):
            later = np.arange(max(back, rows.shape[1] - fresh), rows.shape[1])
            same = (rows[:2, later] == rows[:2, later - back]).all(0)
            a.append(rows[2, later[same]])
            b.append(rows[2, later[same] - back])
        kept = rows[:, -NEXT:]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _similarity(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose shingles are similar enough."""
    for batch in source:
        sets = []
        for i in (2, 3):
            h, doc, _ = shingles(*unpack(batch.column(i)))
            cells, doc = weighted(h, doc)
            sets.append((cells, doc, np.bincount(doc, minlength=batch.num_rows)))
        (x, dx, nx), (y, dy, ny) = sets
        # A cell hashed with its pair's number occurs twice if both documents have it.
        both = np.sort(np.concatenate([mixed(x) + dx.astype(np.uint64) * ODD, mixed(y) + dy.astype(np.uint64) * ODD]))
        common = np.isin(mixed(x) + dx.astype(np.uint64) * ODD, both[1:][both[1:] == both[:-1]])
        shared = np.bincount(dx[common], minlength=batch.num_rows)
        yield batch.select([0, 1]).filter(pa.array(shared >= SIMILAR * (nx + ny - shared)))


def band_members(bands: DataFrame) -> DataFrame:
    """The documents of each band that has several: `band`, `id`, their number `n`, the `first` and the `next` band."""
    each = bands.select("id", F.posexplode("bands").alias("i", "band"), "bands")
    each = each.select("id", "band", F.get("bands", (F.col("i") + 1) % BANDS).alias("next"))
    groups = each.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    return saved(each.join(sized(saved(groups), 40), "band"))


def candidate_pairs(met: DataFrame) -> DataFrame:
    """Pairs of neighbours (`a`, `b`) among the members of a band."""
    part = F.pmod("next", F.ceil(F.col("n") / GROUP))
    near = met.select("band", part.alias("part"), "id", "next").repartition("band", "part").sortWithinPartitions("band", "part", "next", "id")
    near = near.select("band", "part", "id").mapInArrow(_neighbours, "a long, b long")
    first = met.where("id != first").select("id", "first")
    return near.union(first).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def _cells(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The elements of each document's weighted set, a row for each."""
    for batch in source:
        h, doc, _ = shingles(*unpack(batch.column(1)))
        cells, doc = weighted(h, doc)
        size = np.bincount(doc, minlength=batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), pa.array(cells.view(np.int64)), pa.array(size[doc])],
                                         ["id", "cell", "size"])


def rarest_cells(texts: DataFrame) -> DataFrame:
    """The rarest elements of each document (`id`, `cell`, `size` of its set), one of which any similar one shares.

    A similar set has at least `SIMILAR` times the elements in common, so it can't miss more than the rest.  If the
    rarest element in common is far down this order, little is left to share: `most` is the largest size that a
    similar document can then have.
    """
    cells = saved(texts.mapInArrow(_cells, "id long, cell long, size long"))
    often = cells.groupBy("cell").agg(F.count("*").alias("n"))
    ranked = cells.join(often, "cell").groupBy("id", "size").agg(F.array_sort(F.collect_list(F.struct("n", "cell"))).alias("c"))
    rarest = F.col("size") - F.ceil(F.col("size") * SIMILAR - 1e-6) + 1
    ranked = ranked.select("id", "size", F.posexplode(F.slice("c", F.lit(1), rarest.cast("int"))).alias("at", "c")).where("c.n > 1")
    most = F.floor((F.col("size") - F.col("at")) * (1 + SIMILAR) / SIMILAR - F.col("size") + 1e-6)
    return ranked.select("id", "size", "c.cell", most.alias("most"))


def shared_cells(cells: DataFrame) -> DataFrame:
    """A row (`a`, `b`) for each element by which two documents of different `class` may turn out to be similar."""
    sizes = cells.groupBy("cell", "class").agg(F.count("*").alias("n"), F.min("size").alias("least"))
    groups = sizes.groupBy("cell").agg(F.max(F.struct("n", "class"))["class"].alias("main"), F.count("*").alias("k"), F.min("least").alias("least"))
    cells = saved(cells.join(groups.where("k > 1").drop("k"), "cell").where("most >= least"))
    a, b = cells.where("class != main").alias("x"), cells.alias("y")
    fits = F.expr("x.cell = y.cell and x.class != y.class and (y.class = y.main or x.id > y.id) and x.size <= y.most and y.size <= x.most")
    return a.join(b, fits).select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"))


def pairs_apart(met: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of documents that share a large band and a rare element, but no class yet."""
    member = met.where(F.col("n") > NEXT + 1).select("band", "id").join(classes, "id", "left")
    member = saved(member.select("band", "id", F.coalesce("class", "id").alias("class")))
    bands = member.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    asked = saved(member.join(bands, "band", "left_semi").select("id", "class").distinct())
    return shared_cells(saved(rarest_cells(texts.join(asked, "id", "left_semi")).join(asked, "id"))).distinct()


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts (`id`, `words`) are similar enough."""
    pairs = pairs.join(texts.select(F.col("id").alias("a"), F.col("words").alias("x")), "a")
    pairs = pairs.join(texts.select(F.col("id").alias("b"), F.col("words").alias("y")), "b").select("a", "b", "x", "y")
    return saved(pairs.mapInArrow(_similarity, "a long, b long"))


def copies_of_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The `id` of every text with a word in it that has copies with the same words, and the `first` id among them."""
    content = let(words(F.col(text)), lambda w: F.struct(F.xxhash64(w).alias("h"), F.xxhash64(F.lit(1), w).alias("g")))
    texts = docs.where(F.col(key).isNotNull() & (F.btrim(text, F.lit(SPACES)) != "")).select(F.col(key).alias("id"), content.alias("content"))
    texts = saved(texts.select("id", "content.*"))
    several = saved(texts.groupBy("h", "g").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    return texts.join(sized(several.drop("n"), 50), ["h", "g"]).groupBy("id").agg(F.min("first").alias("first"))


def hashed_words(docs: DataFrame, ids: DataFrame, how: str, key: str, text: str) -> DataFrame:
    """`id` and the hashes of the `words` of the documents that are (`left_semi`) or aren't (`left_anti`) among `ids`."""
    chosen = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text")).join(sized(ids, 16), "id", how)
    return chosen.select("id", word_hashes(F.col("text")).alias("words"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The column `key` of every document with `class_id`, the smallest key of its class, and `n_links`,
    the number of similar documents it was found linked to.

    `key` is an integer.  Rows that share it count as one document; rows without it are not compared and get
    no class.
    """
    small_batches(docs.sparkSession)
    again = saved(copies_of_texts(docs, key, text))
    single = hashed_words(docs, again.where("id != first").select("id"), "left_anti", key, text)
    met = band_members(saved(single.mapInArrow(_bands, "id long, bands array<long>")))
    texts = saved(hashed_words(docs, saved(met.select("id").distinct()), "left_semi", key, text))
    links = similar_pairs(saved(candidate_pairs(met)), texts)
    more = similar_pairs(saved(pairs_apart(met, saved(components(links)), texts)), texts)
    links = saved(links.union(more).distinct())
    classes = saved(components(links))
    degree = links.select(F.explode(F.array("a", "b")).alias("first")).groupBy("first").agg(F.count("*").alias("links"))
    member = docs.select(F.col(key).alias("id")).join(sized(again, 24), "id", "left").select("id", F.coalesce("first", "id").alias("first"))
    member = member.join(sized(classes.withColumnRenamed("id", "first"), 24), "first", "left").join(sized(saved(degree), 24), "first", "left")
    return member.select(F.col("id").alias(key), F.coalesce("class", "first").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"))
