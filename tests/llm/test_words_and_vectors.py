"""Spelling variants, near-duplicate vectors and collocations against plain statements of the same rules."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetra.llm import collocations as C
from telemetra.llm import vector_groups as V
from telemetra.llm.spelling import one_edit_apart, runs_of, spelling_variants


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return row[-1]


def test_scan_finds_every_pair_one_edit_apart():
    draw = random.Random(1)
    for letters in ("ab", "abc", "aé") * 200:
        words = sorted({"".join(draw.choices(letters, k=draw.randint(0, 6))) for _ in range(draw.randint(0, 14))})
        want = [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if edits(words[i], words[j]) == 1]
        assert sorted(one_edit_apart(words)) == want


def test_spelling_variants(spark):
    draw = random.Random(2)
    counts = {"collector": 200, "colector": 20, "colectr": 2, "collectors": 200, "aaaaaaa": 2, "aaaaaaaa": 30, "ÿéàèùçô": 3, "x" * 5000: 2, "y" + "x" * 4999: 40}
    for _ in range(300):  # made-up words, close together
        counts.setdefault("".join(draw.choices("ab", k=draw.randint(7, 10))), draw.choice([2, 3, 25, 400]))
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",), ("short",) * 1, ("onlyonce",)]
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    near = {w: [x for x in counts if abs(len(w) - len(x)) < 2 and x != w and (len(w) < 100 or x[1:] == w[1:]) and (len(w) > 100 or edits(w, x) == 1)] for w in counts}
    best = {w: min(n, key=lambda x: (-counts[x], x)) for w, n in near.items() if n}
    form = {w: f for w, f in best.items() if counts[f] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert got == {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert got["colectr"][1] == "collector"
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÀBCDEFGH-Straßen9Überzeugung"), (2, None), (3, "")], "doc_id int, text string")
    assert sorted(map(tuple, runs_of(docs, 7, "doc_id").collect())) == [(1, "straßen"), (1, "Àbcdefgh"), (1, "Überzeugung")]


@pytest.mark.parametrize("tile", [V.TILE, 16])
def test_vector_groups(spark, tile, monkeypatch):
    """Clusters around the threshold, copies and odd vectors; small tiles give the same result."""
    monkeypatch.setattr(V, "TILE", tile)
    draw = np.random.default_rng(3)
    rows = [draw.standard_normal(32) for _ in range(300)]
    for spread, size in ((0.05, 40), (0.2, 60), (0.23, 30)):
        centre = V.unit(draw.standard_normal((1, 32)))[0]
        rows += [(centre + spread * V.unit(draw.standard_normal((1, 32)))[0]) * draw.uniform(0.1, 9) for _ in range(size)]
    rows += [rows[0]] * 50 + [rows[-60] * 1e200, rows[1] * 1e-200]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 32, [math.nan] * 32, [math.inf] + [1.0] * 31, [None] + [1.0] * 31, [1.0], [2.0], [1.0, 0.0, 0.0]]
    data += [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in V.vector_groups(spark.createDataFrame(data, "vec_id long, embedding array<double>").withColumn("id", F.lit(1))).collect()}
    near = V.unit(np.stack(rows))
    near = near @ near.T >= 0.95
    partners = {i: set(np.flatnonzero(n)) - {i} for i, n in enumerate(near)} | {1006: {1007}, 1007: {1006}}
    for i in got:
        seen, open_ = {i}, [i]
        while open_:
            new = partners.get(open_.pop(), set()) - seen
            seen |= new
            open_ += new
        assert tuple(got[i]) == (i, len(partners.get(i, ())), min(seen), min(seen) == i)
    assert len(got) == len(data)
    assert V.vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def plain_collocations(docs, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found, total, out = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, count in found.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= 10}
        longer = Counter()
        for p, a in often.items():
            for part in (p[:2], p[1:]) if len(p) == 3 else ():
                longer[part] = max(longer[part], a)
        rows = []
        for p, a in often.items():
            if 100 * longer[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, r[2].decode(), -r[1], r[3], r[4], total[lang], -r[0]) for i, r in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_collocations(spark, monkeypatch):
    monkeypatch.setattr(C, "MEMORY", 500)  # several groups, some of them by two words
    monkeypatch.setattr(C, "BATCH", 300)
    draw = random.Random(4)
    words = ["New", "york", "city", "the", "a", "of", "ÀB", "\x01", "x"]
    docs = [(draw.choice(["en", "de", None, "und"]), "".join(draw.choice(words) + draw.choice([" ", " ", "\t", "  ", ". ", "\n", ",;"])
                                                             for _ in range(draw.randint(0, 60)))) for _ in range(300)]
    docs += [("en", None), (None, ""), ("en", " .,\n"), ("en", "new york city " * 3000), ("fr", "seul")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, a int")
    for top in (2000, 5):
        assert sorted(map(tuple, C.collocations(table, top=top).collect())) == plain_collocations(docs, top)
    assert C.collocations(table.limit(0)).count() == 0
