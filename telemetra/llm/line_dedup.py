"""Line dedup: a line stays where it first occurs; later copies and near copies go.

Equal lines are found by hash.  Near copies are at most one edit apart (a character replaced, inserted or
deleted) for every `SPAN` characters of the shorter line.  So few edits leave a stretch of it untouched whose
least length is known.  Of all short strings in a stretch of that length the one with the smallest hash is a
mark, and two lines that share the stretch share its mark, at nearly the same place.  Lines of similar length
with a common mark are candidates, verified by their edit distance.

Small groups of lines with a common mark are compared all with all.  In larger ones (templates, near copies of
a document) each line is first compared with one line of the group, another one for each mark; after that
only lines that are not yet linked, directly or through others, are compared.

Lines are compared without the white space around them.  Lines without a word are never removed.  Null texts
stay null.  The first occurrence is the one with the smallest document id (null last), then the smallest
line number.  Rows that repeat both id and text count as one document and get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import SPACES, let, saved, sized, whole_text
from telemetra.llm.components import components

#: Characters for each edit allowed.  Shorter lines are compared only as a whole.
SPAN = 20
#: Lengths in a class differ by less than this factor.
CLASS = 1.25
#: Lines that share a mark are compared all with all up to this number.
PAIRED = 16


def within_edits(a: Column, b: Column, most: int | Column) -> Column:
    """Whether two strings are at most `most` edits apart; only a band of that width is computed."""
    most = F.lit(most).cast("int")
    return (F.abs(F.length(a) - F.length(b)) <= most) & (F.call_function("levenshtein", a, b, most) >= 0)


def lines_of(docs: DataFrame, key: str, text: str) -> DataFrame:
    """A row per line with a word: `doc` (its document), `pos` (from 0), the trimmed `line` and its 128-bit `id`."""
    line = F.btrim("raw", F.lit(SPACES))
    rows = docs.select(F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.xxhash64(key, text).alias("hash")).alias("doc"),
                       F.posexplode(F.split(F.col(text), "\n")).alias("pos", "raw"))
    rows = rows.select("doc", "pos", line.alias("line")).where(F.col("line") != "")
    return rows.withColumn("id", F.struct(F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g")))


def marks(lines: DataFrame) -> DataFrame:
    """The marks (`key`) of each line (`h`, `n` characters).

    A line is at `home` in the class of its length and the parts its marks are in.  It also visits the parts, and
    the class, where a shorter line that is near enough can have the same mark.
    """
    of_length = lambda n: F.floor(F.log(n) / F.log(F.lit(CLASS))).cast("int")
    least = F.greatest(F.lit(SPAN), F.ceil(F.col("n") * SPAN / (SPAN + 1)))
    rows = lines.select("h", "line", F.length("line").alias("n")).where(F.col("n") >= SPAN)
    rows = rows.select("*", of_length(F.col("n")).alias("own"), F.explode(F.array_distinct(F.array(of_length(F.col("n")), of_length(least)))).alias("c"))
    lowest = F.greatest(F.lit(SPAN), F.floor(F.pow(F.lit(CLASS), "c"))).cast("int")
    edits = F.floor(lowest / SPAN)
    rows = rows.select("*", F.floor(lowest / 2).cast("int").alias("part"), (F.floor(lowest * CLASS / SPAN) + 1).cast("int").alias("shift"),
                       F.ceil((SPAN - 1) * edits / (edits + 1)).cast("int").alias("whole"))  # the untouched stretch
    rows = rows.withColumn("i", F.explode(F.expr("sequence(0, (n + shift) div part)")))
    rows = rows.withColumn("start", F.expr("greatest(i * part - shift, 0)"))
    rows = rows.withColumn("piece", F.expr("substring(line, start + 1, (i + 1) * part + shift - start + whole - 1)")).where("length(piece) >= whole")
    rows = rows.withColumn("window", F.expr("whole div 2 - 1")).withColumn("size", F.expr("whole - window + 1"))
    hashes = F.expr("transform(sequence(1, length(piece) - size + 1), x -> xxhash64(substring(piece, x, size)))")
    smallest = let(hashes, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - F.col("window") + 1),
                                                 lambda x: F.array_min(F.slice(h, x, F.col("window")))))
    here = lambda m: F.when(F.col("c") == F.col("own"), F.array_distinct(F.slice(m, F.expr("i * part - start + 1"), F.col("part")))).otherwise(
        F.array().cast("array<bigint>"))
    flagged = lambda m, home: F.transform(m, lambda x: F.struct(x.alias("mark"), F.lit(home).alias("home")))
    found = let(smallest, lambda m: let(here(m), lambda own: F.concat(flagged(own, True), flagged(F.array_except(m, own), False))))
    rows = rows.select("h", "n", "c", "i", F.explode(found).alias("m"))
    return rows.select(F.xxhash64("m.mark", "c", "i").alias("key"), "h", "n", "m.home")


def linked(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs (`a`, `b`) of lines that are near enough, by their ids."""
    side = lambda c: lines.select(F.col("h").alias(c), F.struct("id", "line").alias(f"{c}_line"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    most = F.floor(F.least(F.length("a_line.line"), F.length("b_line.line")) / SPAN)
    near = both.where(within_edits(F.col("a_line.line"), F.col("b_line.line"), most))
    return saved(near.select(F.col("a_line.id").alias("a"), F.col("b_line.id").alias("b")))


def met(rows: DataFrame, others: DataFrame, unless: str = "false") -> DataFrame:
    """Pairs of lines with a common mark, one of them at home, whose lengths allow them to be near."""
    a, b = rows.where("home").alias("x"), others.alias("y")
    fits = F.expr(f"x.h != y.h and abs(x.n - y.n) <= least(x.n, y.n) div {SPAN} and not ({unless})")
    pairs = a.join(b, F.expr("x.key = y.key") & fits)
    return pairs.select(F.least("x.h", "y.h").alias("a"), F.greatest("x.h", "y.h").alias("b")).distinct()


def near_lines(lines: DataFrame) -> DataFrame | None:
    """`id` and `class` of every line that is linked to another one by few edits; None if there is none."""
    lines = saved(lines.where(F.length("line") >= SPAN).select("id", "line").dropDuplicates(["id"]).select("id.h", "id", "line"))
    every = marks(lines)
    groups = every.groupBy("key").agg(F.count("*").alias("size"), F.min("h").alias("low"), F.max("h").alias("high"), F.max("home").alias("homes"),
                                      F.min(F.when(F.col("home"), F.struct(F.xxhash64("key", "h").alias("order"), "h", "n"))).alias("lead"))
    groups = saved(groups.where("homes and low != high").select("key", "size", "lead"))
    rows = saved(every.join(sized(groups, 64), "key"))
    small, large = rows.where(F.col("size") <= PAIRED), rows.where(F.col("size") > PAIRED)
    star = large.where(f"h != lead.h and abs(n - lead.n) <= least(n, lead.n) div {SPAN}")
    star = star.select(F.least("h", "lead.h").alias("a"), F.greatest("h", "lead.h").alias("b"))
    links = linked(saved(met(small, small).union(star).distinct()), lines)
    classes = saved(components(links))
    own = classes.select("id.h", F.col("class.h").alias("class"))
    large = large.select("key", "h", "n", "home").join(sized(saved(own), 24), "h", "left").withColumn("class", F.coalesce("class", "h"))
    apart = large.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high").select("key")
    large = saved(large.join(sized(saved(apart), 16), "key", "left_semi"))
    more = linked(saved(met(large, large, "x.class = y.class")), lines)
    links = links.union(more)
    return None if links.isEmpty() else saved(components(links))


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of `docs` with the text rid of repeated lines, and `_lines` and `_removed` (numbers of lines)."""
    lines = lines_of(docs, key, text)
    classes = near_lines(lines)
    places = lines.select("id", F.struct("doc", "pos").alias("at"))
    if classes is not None:
        places = places.join(sized(classes, 64), "id", "left").select(F.coalesce("class", "id").alias("id"), "at")
    places = saved(places)
    first = saved(places.groupBy("id").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first != last").select("id", "first"))
    again = places.join(sized(first, 80), "id").where(F.col("at") != F.col("first"))
    gone = saved(again.groupBy(F.col("at.doc.hash").alias("_doc")).agg(F.collect_set("at.pos").alias("_gone")))
    rows = docs.withColumn("_doc", F.xxhash64(key, text)).join(sized(gone, 200), "_doc", "left").drop("_doc")
    kept = let(F.split(F.col(text), "\n"), lambda x: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("_gone")), lambda i: F.get(x, i)), "\n"))
    count = F.coalesce(F.size(F.split(whole_text(F.col(text)), "\n")), F.lit(0))
    return rows.withColumns({"_lines": count.cast("long"), "_removed": F.coalesce(F.size("_gone"), F.lit(0)).cast("long"),
                             text: F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept)}).drop("_gone")
