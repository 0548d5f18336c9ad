"""Quality rules whose cutoffs are chosen on labelled documents, with a proven bound on false rejections.

The rules reject a document when a share of bad content (symbols, repeated phrases, repeated lines,
capitals, exclamation and separator marks) exceeds a cutoff.  The cutoffs tighten together along a
fixed path of levels, so one number says how strict the rules are.  For every stratum the labelled good
documents are a holdout: a level is certified when an exact binomial test refutes "more than `max_loss`
of good documents are rejected".  Levels are tested from the loosest on and testing stops at the first
failure, which keeps the error rate within a stratum; the error is shared over the strata (Bonferroni).
With probability `1 - error`, no stratum loses more than `max_loss` of its good documents.  A stratum
with too few labels certifies nothing and loses nothing to these rules.

Empty and null texts have no words and fail the fixed rules.  A repeated row gets the same verdict each
time.  Labels that are null, or belong to no document, are not used.  With no labels every document
that passes the fixed rules is kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import SPACES, let, saved, sized, whole_text, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Share of words or characters that each rule tolerates, from the loosest level to the strictest.
LEVELS = {
    "symbols": [0.30, 0.25, 0.20, 0.16, 0.13, 0.10, 0.08, 0.06, 0.05, 0.04],
    "repeats": [0.48, 0.45, 0.42, 0.39, 0.36, 0.33, 0.30, 0.27, 0.24, 0.21],
    "capitals": [0.90, 0.80, 0.70, 0.60, 0.50, 0.45, 0.40, 0.35, 0.30, 0.25],
    "marks": [0.90, 0.80, 0.70, 0.60, 0.50, 0.40, 0.30, 0.25, 0.20, 0.15],
    "lines": [0.90, 0.80, 0.70, 0.60, 0.50, 0.45, 0.40, 0.35, 0.30, 0.25],
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def count_repeated_words(docs: DataFrame) -> DataFrame:
    """Replace the column `_words` (a hash for each word) by `n_repeat_words`: how many words lie in a window of
    three words that occurs at least twice.

    Most texts repeat no window and are done after one look.  For the others, window hashes are sorted with
    their positions in the low bits, so equal windows meet as neighbours; the work is n log n even for very
    long texts.  Each step is a column of its own, as Spark sorts and compares plain columns without boxing.
    """
    rest = [c for c in docs.columns if c != "_words"]
    following = lambda i: F.get("_words", i)
    windows = F.transform("_words", lambda x, i: F.xxhash64(x, following(i + 1), following(i + 2)))
    docs = docs.select(*rest, F.slice(windows, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))).alias("_windows"))
    # The bits that hold a position; 0 for a text that repeats no window.
    low = F.expr("shiftleft(1L, cast(ceil(log2(size(_windows) + 1)) as int)) - 1")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn("_low", F.coalesce(F.when(repeats, low), F.lit(0).cast("long")))
    keys = F.transform("_windows", lambda x, i: x.bitwiseAND(F.bitwise_not("_low")).bitwiseOR(i.cast("long")))
    docs = docs.withColumn("_keys", F.when(F.col("_low") > 0, F.sort_array(keys)))
    alike = lambda x, i: x.bitwiseOR(F.col("_low")) == F.get("_keys", i).bitwiseOR(F.col("_low"))
    docs = docs.withColumn("_keys", F.filter("_keys", lambda x, i: alike(x, i + 1) | alike(x, i - 1)))
    # Keys lack some bits of the hash, so the few that are left are compared by the whole one.
    place = lambda x: x.bitwiseAND(F.col("_low"))
    docs = docs.withColumn("_whole", F.transform("_keys", lambda x: F.get("_windows", place(x).cast("int"))))
    equal = lambda i, j: F.get("_whole", i).eqNullSafe(F.get("_whole", j))
    docs = docs.withColumn("_at", F.sort_array(F.transform(
        F.filter("_keys", lambda _, i: equal(i, i + 1) | equal(i, i - 1)), place)))
    fresh = F.transform("_at", lambda x, i: F.least(F.lit(3), F.coalesce(x - F.get("_at", i - 1), F.lit(3))))
    total = F.aggregate(fresh, F.lit(0).cast("long"), lambda a, x: a + x)
    return docs.select(*rest, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def measure(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """One pass over the texts: the columns `keep`, the measures of the fixed rules, and those of the levels."""
    t = whole_text(F.col(text))
    full_lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    lines = let(full_lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d")))
    # Few characters are counted by kind, so they are first set apart in one pass.
    signs = F.regexp_replace(t, r"[^#*$%&|<>!\p{Lu}]+", "")
    read = docs.select(*keep, words(F.col(text)).alias("_words"), lines.alias("_l"), signs.alias("_signs"))
    found = lambda pattern: F.regexp_count("_signs", F.lit(pattern))
    counted = read.select(
        *keep, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        found(r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        (F.col("_l.n") - F.col("_l.d")).cast("long").alias("n_dup_lines"),
        found(r"\p{Lu}").alias("_capitals"), found("[!|]").alias("_marks"), F.col("_l.n").alias("_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_words"))
    return count_repeated_words(counted)


def first_level() -> Column:
    """The loosest level that rejects a measured document; the number of levels when none does."""
    shares = {
        "symbols": F.col("n_symbols") / F.col("word_chars"),
        "repeats": F.col("n_repeat_words") / F.col("n_words"),
        "capitals": F.col("_capitals") / F.col("word_chars"),
        "marks": F.col("_marks") / F.col("n_words"),
        "lines": F.col("n_dup_lines") / F.col("_lines"),
    }
    fires = []
    for rule, share in shares.items():
        level = F.lit(len(LEVELS[rule]))
        for i in reversed(range(len(LEVELS[rule]))):
            level = F.when(share > LEVELS[rule][i], i).otherwise(level)
        fires.append(level)
    return F.when(F.col("n_words") > 0, F.least(*fires)).otherwise(0)


def log_gamma(x: Column) -> Column:
    """ln Γ(x) for x >= 1 by Stirling's series at x + 8, exact to about 1e-10."""
    z = x + 8.0
    rising = x
    for i in range(1, 8):
        rising = rising * (x + float(i))
    return ((z - 0.5) * F.ln(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
            + 1 / (1260 * z * z * z * z * z) - F.ln(rising))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p), exact for k below the mean; 1 from the mean on.

    The terms are summed downwards from k, where they fall at least as fast as exp(-i*i / 2k); those
    beyond 10 * sqrt(k) are below the precision of a double.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    steps = F.filter(F.sequence(F.lit(0), F.least(k, F.ceil(10 * F.sqrt(k)) + 10).cast("int")), lambda i: i > 0)
    total = F.aggregate(
        steps, F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda a, i: let(a["term"] * (k - i + 1) / (n - k + i) * ((1 - p) / p),
                         lambda t: F.struct(t.alias("term"), (a["sum"] + t).alias("sum"))),
        lambda a: a["sum"])
    return F.when(k >= n * p, F.lit(1.0)).otherwise(top * total)


def certified_levels(labelled: DataFrame, max_loss: float, error: float) -> DataFrame:
    """Per stratum, the strictest level shown to reject at most `max_loss` of good documents; -1 for none.

    `labelled` has a row for each good document: its stratum and the first level that rejects it.
    """
    n_levels = len(LEVELS["symbols"])
    counts = saved(labelled.groupBy("stratum").agg(
        F.count("*").alias("n"), *[F.count_if(F.col("level") <= i).alias(f"k{i}") for i in range(n_levels)]))
    strata = max(1, counts.count())
    passes = [binomial_tail(F.col(f"k{i}"), F.col("n"), max_loss) <= error / strata for i in range(n_levels)]
    level = F.lit(n_levels - 1)
    for i in reversed(range(n_levels)):
        level = F.when(passes[i], level).otherwise(i - 1)
    return counts.select("stratum", level.alias("certified"))


def judge(docs: DataFrame, labels: DataFrame, keep: list[str], stratum: str = "lang", key: str = "doc_id",
          max_loss: float = 0.01, error: float = 0.05) -> DataFrame:
    """The columns `keep` of every document with its measures, `base_failed` and `kept`.

    `labels` has `key` and `quality` (1 for a good document).  Labels are joined to the small table of
    measures, not to the texts.
    """
    names = [f"_k{i}" for i in range(len(keep))]
    source = docs.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], F.col(key).alias("_id"),
                         F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), F.col("text"))
    measured = measure(source, [*names, "_id", "stratum"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = saved(measured.withColumns({"base_failed": failed, "level": first_level()}))
    good = labels.where(F.col("quality") == 1).select(F.col(key).alias("_id")).distinct()
    passing = measured.where(~F.col("base_failed")).select("_id", "stratum", "level")
    certified = saved(certified_levels(passing.join(good, "_id", "left_semi"), max_loss, error))
    judged = measured.join(sized(certified, 64), "stratum", "left")
    kept = ~F.col("base_failed") & (F.col("level") > F.coalesce(F.col("certified"), F.lit(-1)))
    return judged.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], *MEASURES, "base_failed", kept.alias("kept"))
