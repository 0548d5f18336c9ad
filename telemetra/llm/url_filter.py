"""URL filtering with an exact set membership test that needs no join: a cascade of Bloom filters.

A Bloom filter of the listed keys also accepts some other keys.  When every key that can ever be asked
for is known (the universe: all keys of the corpus), those false positives can be listed and put in a
second filter, the listed keys that this one wrongly accepts in a third, and so on until a filter errs on
none.  The first filter that rejects a key decides: an odd one (1st, 3rd, ...) says "not listed", an even
one "listed".  The answer is exact for every key of the universe.  The cascade takes a little more than a byte
for each listed key and for every 40 other ones.

A cascade is sent with every task, so its size is bounded.  Where more keys are listed, they are split by a
hash before any filter is made: each part has its own cascade, which only meets the keys of that part.

Null keys are in no list.  Repeated keys count once.  With an empty list nothing is listed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import saved

HASHES = 4
#: 8 bits a key with four hash functions accept about 2.4 % of other keys.
BITS_PER_KEY = 8
#: The most that a cascade may take.
MAX_BYTES = 64 << 20


@dataclass
class Cascade:
    """Bloom filters in order, each a column holding an array of 64-bit words, with its number of bits."""

    levels: list[tuple[Column, int]] = field(default_factory=list)

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed; false for null."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            bits, size = self.levels[i]
            answer = F.when(accepts(bits, size, i, key), answer).otherwise(F.lit(i % 2 == 1))
        return F.coalesce(key.isNotNull() & answer, F.lit(False))


def slots(key: Column, level: int, size: int) -> list[Column]:
    """The bits that a key sets in the filter of a level."""
    return [F.pmod(F.xxhash64(F.lit(level * HASHES + i), key), F.lit(size)) for i in range(HASHES)]


def accepts(bits: Column, size: int, level: int, key: Column) -> Column:
    answer = F.lit(True)
    for slot in slots(key, level, size):
        word = F.get(bits, F.floor(slot / 64).cast("int"))
        answer = answer & (F.getbit(word, F.pmod(slot, F.lit(64)).cast("int")) == 1)
    return answer


def bloom(keys: DataFrame, n: int, level: int) -> tuple[Column, int]:
    """The filter of `n` keys: set bits are gathered per 64-bit word, then the words are put in order."""
    size = 64 * max(1, -(-n * BITS_PER_KEY // 64))
    each = keys.select(F.explode(F.array(*slots(F.col("key"), level, size))).alias("slot"))
    one = F.expr("shiftleft(1L, cast(pmod(slot, 64) as int))")
    set_words = each.groupBy(F.floor(F.col("slot") / 64).alias("id")).agg(F.bit_or(one).alias("bits"))
    every = keys.sparkSession.range(size // 64).join(set_words, "id", "left")
    row = every.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.expr("0L")).alias("bits")))).alias("w"))
    return saved(row.select(F.col("w.bits").alias("bits"))).scalar(), size


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade for the column `key` of `listed`, exact for every `key` of `universe`; null keys play no part."""
    return build_cascades(listed, universe, None)[0]


def part_of(key: Column, parts: int) -> Column:
    """The part of a split list that a key belongs to."""
    return F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts))


def build_cascades(listed: DataFrame, universe: DataFrame, max_bytes: int | None = MAX_BYTES) -> list[Cascade]:
    """Cascades that take at most about `max_bytes` each, one for each part of the keys (see `part_of`)."""
    own = saved(listed.select("key").where(F.col("key").isNotNull()).distinct())
    other = saved(universe.select("key").where(F.col("key").isNotNull()).distinct().join(own, "key", "left_anti"))
    # Twice the bytes of the first two filters: the later ones take less than these.
    parts = 1 if max_bytes is None else max(1, -(-2 * (own.count() + other.count() // 40) * BITS_PER_KEY // 8 // max_bytes))
    cascades = []
    for i in range(parts):
        cascade = Cascade()
        inside, outside = (keys if parts == 1 else keys.where(part_of(F.col("key"), parts) == i) for keys in (own, other))
        while n := inside.count():
            bits, size = bloom(inside, n, len(cascade.levels))
            wrong = saved(outside.where(accepts(bits, size, len(cascade.levels), F.col("key"))))
            cascade.levels.append((bits, size))
            inside, outside = wrong, inside
        cascades.append(cascade)
    return cascades


def with_listed(rows: DataFrame, key: str, cascades: list[Cascade]) -> DataFrame:
    """The rows with `listed`: whether their key is.  Several cascades are applied one after the other, each to the rows
    of its part, and their results stored, so that no task is sent more than one."""
    if len(cascades) == 1:
        return rows.withColumn("listed", cascades[0].contains(F.col(key)))
    part = F.coalesce(part_of(F.col(key), len(cascades)), F.lit(0))
    done = [saved(rows.where(part == i).withColumn("listed", c.contains(F.col(key)))) for i, c in enumerate(cascades)]
    return reduce(DataFrame.union, done)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first `://`, A-Z in lower case) and path of a url; both empty without a `://`."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of the (verdict, `host/path`) rules that fits, and its verdict; null when none does.

    A rule fits its host and all subdomains, where the path starts with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        at = text.index("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + text[:at])) & F.startswith(path, F.lit(text[at:]))
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, keep: list[str], rules: list[tuple[str, str]], host_words: list[str],
               blocked: DataFrame | None = None, blocked_share: float = 0.5, url: str = "url",
               max_bytes: int = MAX_BYTES) -> DataFrame:
    """The columns `keep` of every page with `host`, `path`, `rule` and `verdict` (allow or block).

    A page that no rule fits is judged by its host.  Hosts are listed that are in the column `host` of the table
    `blocked` (in any case), that have one of `host_words` in their name, as a word of its own, or that have at
    least `blocked_share` of their pages blocked by the rules.  Cascades tell whether the page's host is one of them.
    """
    host, path = host_and_path(F.col(url))
    names = [f"_k{i}" for i in range(len(keep))]
    split = pages.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = split.withColumns({"rule": rule, "ruled": verdict})
    hosts = saved(ruled.groupBy(F.col("host").alias("key")).agg(
        F.count("*").alias("pages"), F.count_if(F.col("ruled") == "block").alias("blocked")))
    named = F.arrays_overlap(F.split("key", "[.-]"), F.array(*[F.lit(w) for w in host_words]).cast("array<string>"))
    listed = hosts.where(named | (F.col("blocked") >= blocked_share * F.col("pages"))).select("key")
    if blocked is not None:
        given = blocked.select(F.translate("host", ascii_uppercase, ascii_lowercase).alias("key"))
        listed = listed.union(hosts.join(given, "key", "left_semi").select("key"))  # other hosts are never asked for
    judged = with_listed(ruled, "host", build_cascades(listed, hosts, max_bytes))
    record = F.when(F.col("listed"), F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], "host", "path", "rule",
                         F.coalesce("ruled", record).alias("verdict"))
