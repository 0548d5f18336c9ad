"""Mix sources to target sizes: entropy-balanced document rates, rounded into copies.

Each source has a target number of words.  Among all rates that meet the target, entropy balancing takes
those closest (in relative entropy) to using every document once.  The dual problem is convex with one
unknown per source, and its solution tilts the rates exponentially: `rate = exp(tilt * size)`, held at
`MAX_COPIES`.  Newton's method finds the tilt.  Rates depend on a document's source and size alone, so the
documents are first summed, in parallel, into cells of equal source and nearly equal size; Newton steps
run on those sums, for all sources at once.

Rates become whole copies cell by cell, from the largest sizes to the smallest, and what one cell rounds
away is carried to the next, so a source misses its target by about its smallest documents.  Which
documents of a cell get the extra copy is decided by a hash, the same in every run.

Texts without words (null and empty ones too) have size 0 and are never taken.  A null source is a source
of its own.  Repeated rows are separate documents, told apart by their place in the table; which of them get
an extra copy may change between runs, how many doesn't.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.common import let, saved, sized, whole_text

MAX_COPIES = 3
#: Sizes are told apart to 8 binary digits: at most 128 cells for each doubling of the size.
DIGITS = 8
#: Newton steps; each is kept inside the bracket of the root, which also shrinks by bisection.
STEPS = 60
#: Documents put in order together when a cell chooses those with an extra copy.
RANKED = 10_000


def target_sizes(sizes: DataFrame, weights: list[int]) -> DataFrame:
    """Share the total size of all sources by weight; no source gets more than `MAX_COPIES` times its size.

    Weights go round the sources in code point order, null last.  Sources are filled up to their limit in
    the order in which a rising common rate reaches it; the rate at which the rest adds up is the answer.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    w = F.get(F.array(*[F.lit(float(x)) for x in weights]), turn)
    t = sizes.select("source", "size", (F.col("size") * float(MAX_COPIES)).alias("limit"), w.alias("weight"))
    rank = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everyone = Window.partitionBy(F.lit(1))
    before = rank.rowsBetween(Window.unboundedPreceding, -1)
    past = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    level = (F.sum("size").over(everyone) - past("limit")) / (F.sum("weight").over(everyone) - past("weight"))
    t = t.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("limit"))
    rate = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everyone)
    return t.select("source", "size", F.least("limit", F.coalesce(rate["level"] * F.col("weight"), "limit")).alias("target"))


def tilt(cells: Column, target: Column) -> Column:
    """The root of `sum(words * min(MAX_COPIES, exp(x * size))) = target` by Newton steps with a bracket.

    `cells` holds structs with `words` and `size` (scaled so that the largest is 1).
    """
    def step(a: Column, _: Column) -> Column:
        def sums(x: Column) -> Column:
            return F.aggregate(cells, F.struct(F.lit(0.0).alias("f"), F.lit(0.0).alias("d")), lambda s, c: let(
                F.exp(F.least(F.lit(50.0), x * c["size"])), lambda e: F.struct(
                    (s["f"] + c["words"] * F.least(F.lit(float(MAX_COPIES)), e)).alias("f"),
                    (s["d"] + F.when(e < MAX_COPIES, c["words"] * c["size"] * e).otherwise(0.0)).alias("d"))))

        def moved(s: Column) -> Column:
            low = F.when(s["f"] <= target, a["x"]).otherwise(a["low"])
            high = F.when(s["f"] <= target, a["high"]).otherwise(a["x"])
            newton = a["x"] + (target - s["f"]) / F.when(s["d"] > 0, s["d"])
            x = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
            return F.struct(x.alias("x"), low.alias("low"), high.alias("high"))

        return let(sums(a["x"]), moved)

    # exp(-1e6 * size) is 0 and exp(1e6 * size) over the limit for every cell.
    start = F.struct(F.lit(0.0).alias("x"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step, lambda a: a["x"])


def spread_copies(cells: Column, x: Column) -> Column:
    """Copies for each cell, in the order given; the words that rounding leaves over go to the next cell."""
    def give(a: Column, c: Column) -> Column:
        rate = F.least(F.lit(float(MAX_COPIES)), F.exp(F.least(F.lit(50.0), x * c["size"])))
        each, wanted = c["words"] / c["n"], rate * c["words"] + a["left"]
        copies = F.greatest(F.lit(0.0), F.least(F.rint(wanted / each), c["n"] * float(MAX_COPIES)))
        return let(copies, lambda k: F.struct(
            (wanted - k * each).alias("left"),
            F.concat(a["given"], F.array(F.struct(c["cell"].alias("cell"), c["n"].alias("n"), k.cast("long").alias("copies")))).alias("given")))

    none = F.expr("cast(array() as array<struct<cell: bigint, n: bigint, copies: bigint>>)")
    return F.aggregate(cells, F.struct(F.lit(0.0).alias("left"), none.alias("given")), give, lambda a: a["given"])


def with_cells(docs: DataFrame, source: str, text: str, key: str) -> DataFrame:
    """Each document with `_size` in words, its source as `_source`, its `_cell` of sizes and its `_draw`.

    The source is written so that text order is code point order with null last.
    """
    size = F.regexp_count(whole_text(F.col(text)), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = docs.withColumns({
        "_size": size, "_source": F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("~")),
        "_draw": F.xxhash64(key, text)})
    rows = rows.withColumn("_low", F.greatest(F.lit(0), F.floor(F.log2(F.greatest("_size", F.lit(1)))) + 1 - DIGITS).cast("int"))
    return rows.withColumn("_cell", F.expr("shiftleft(shiftright(_size, _low), _low)")).drop("_low")


def last_draws(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each source and cell of `wanted` the draw (`cut`) of the document that is number `more` in their order.

    `n` becomes the number of documents with that very draw, and `more` how many of these are still wanted.
    Documents are counted by ranges of draws first; then only the range that holds the cut is counted by draw.
    So no task puts a whole cell in order, and equal draws are summed before they are shuffled.
    """
    def reached(counts: DataFrame, by: str) -> DataFrame:
        upto = F.sum("found").over(Window.partitionBy("_source", "_cell").orderBy(by))
        there = counts.withColumn("upto", upto).where("upto - found < more and more <= upto")
        return there.withColumn("more", F.expr("more - upto + found"))

    span = F.floor((F.col("_draw") / 2.0**64 + 0.5) * F.ceil(F.col("n") / RANKED))
    spans = rows.select("_source", "_cell", "_draw").join(sized(wanted, 64), ["_source", "_cell"]).withColumn("span", span)
    spans = spans.groupBy("_source", "_cell", "n", "more", "span").agg(F.count("*").alias("found"))
    there = saved(reached(spans, "span").select("_source", "_cell", "n", "more", F.col("span").alias("there")))
    draws = rows.select("_source", "_cell", "_draw").join(sized(there, 64), ["_source", "_cell"]).where(span == F.col("there"))
    draws = draws.groupBy("_source", "_cell", "more", "_draw").agg(F.count("*").alias("found"))
    return saved(reached(draws, "_draw").select("_source", "_cell", F.col("_draw").alias("cut"), F.col("found").alias("n"), "more"))


def plan_copies(rows: DataFrame, weights: list[int]) -> DataFrame:
    """For each source and cell: the copies that all its documents get (`base`), and up to which draw (`cut`)
    a document gets one more.  Of the documents at the cut itself, those up to the place `last` do.

    `rows` has the columns `_source`, `_cell`, `_size` and `_draw` of `with_cells`, and a `_place` for each row.
    """
    cells = saved(rows.groupBy("_source", "_cell").agg(F.count("*").alias("n"), F.sum("_size").alias("words")))
    totals = cells.groupBy(F.col("_source").alias("source")).agg(F.sum("words").alias("size"))
    targets = target_sizes(totals, weights).withColumnRenamed("source", "_source")
    lists = cells.where(F.col("words") > 0).groupBy("_source").agg(
        F.sort_array(F.collect_list(F.struct("_cell", "n", "words")), asc=False).alias("cells"))
    scaled = F.transform("cells", lambda c: F.struct(
        c["_cell"].alias("cell"), c["n"].alias("n"), c["words"].alias("words"),
        (c["words"] / c["n"] / (F.col("cells")[0]["words"] / F.col("cells")[0]["n"])).alias("size")))
    lists = targets.join(lists, "_source", "left").withColumn("cells", scaled)
    given = let(F.struct("cells", "target"), lambda s: let(
        tilt(s["cells"], s["target"]), lambda x: spread_copies(s["cells"], x)))
    given = lists.select("_source", F.col("size").alias("source_size"), "target", F.explode(given).alias("c"))
    empty = targets.select("_source", F.col("size").alias("source_size"), "target", *[
        F.lit(v).cast("long").alias(c) for c, v in (("_cell", 0), ("n", 1), ("copies", 0))])
    given = empty.union(given.select("_source", "source_size", "target", "c.cell", "c.n", "c.copies"))
    given = given.withColumn("base", F.floor(F.col("copies") / F.col("n")))
    given = saved(given.withColumn("more", F.col("copies") - F.col("base") * F.col("n")))
    cuts = last_draws(rows, given.where("more > 0").select("_source", "_cell", "n", "more"))
    repeated = cuts.where("more < n")  # rows with the same id and text, of which only some get one more
    places = rows.join(sized(repeated.select("_source", "_cell", "cut"), 64), ["_source", "_cell"]).where("_draw = cut")
    last = last_draws(places.select("_source", "_cell", F.col("_place").alias("_draw")), repeated.select("_source", "_cell", "n", "more"))
    cuts = cuts.select("_source", "_cell", "cut").join(last.select("_source", "_cell", F.col("cut").alias("last")), ["_source", "_cell"], "left")
    return saved(given.select("_source", "_cell", "base", "source_size", "target").join(cuts, ["_source", "_cell"], "left"))


def mix(docs: DataFrame, keep: list[str], weights: list[int], source: str = "source", text: str = "text",
        key: str = "doc_id") -> DataFrame:
    """The columns `keep` of every document with `size`, `source_size`, `target` and its number of `copies`."""
    kept = [f"_k{i}" for i in range(len(keep))]
    named = docs.select(*[F.col(c).alias(k) for c, k in zip(keep, kept)],
                        F.col(source).alias("_s"), F.col(text).alias("_t"), F.col(key).alias("_id"))
    # Places depend on how files are split among tasks, so they are stored with the rows.
    rows = saved(with_cells(named, "_s", "_t", "_id").select(
        *kept, "_source", "_cell", "_size", "_draw", F.xxhash64(F.monotonically_increasing_id()).alias("_place")))
    plan = plan_copies(rows, weights)
    more = (F.col("_draw") < F.col("cut")) | ((F.col("_draw") == F.col("cut")) & (F.col("last").isNull() | (F.col("_place") <= F.col("last"))))
    copies = F.when(F.col("_size") > 0, F.col("base") + F.coalesce(more, F.lit(False)).cast("long")).otherwise(0)
    joined = rows.join(sized(plan, 256), ["_source", "_cell"], "left")
    return joined.select(*[F.col(k).alias(c) for k, c in zip(kept, keep)], F.col("_size").alias("size"),
                         "source_size", "target", F.coalesce(copies, F.lit(0)).cast("long").alias("copies"))
