"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tickerscope.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[same:] == b[same + 1:])


def expected(texts: list[str | None]) -> dict[str, tuple]:
    lower = lambda w: "".join(c.lower() if c < "\x80" else c for c in w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("seed", range(3))
def test_variants_equal_those_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    # Made-up words over few letters, so that many are near each other, and a chain of ever rarer spellings.
    words = ["".join(rng.choice("abéE") for _ in range(rng.randint(6, 9))) for _ in range(250)]
    words += ["spelling"] * 900 + ["speling"] * 80 + ["spelin"] * 20 + ["spelling's"] + ["speing"] * 7 + ["sspeling"] * 2
    words += ["ÀÀÀÀÀÀÀ", "àààààààà"] * 2 + [w for w in words[:200] for _ in range(rng.choice([1, 2, 20]))]
    rng.shuffle(words)
    texts = [" ".join(words[i::7]) for i in range(7)] + [None, "", "12 34"]
    df = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n long, word string").repartition(3)
    want = expected(texts)
    assert sum(1 for w in want.values() if w[1]) >= 3 and len(want) > 100
    assert {r.word: tuple(r) for r in spelling.variants(df).collect()} == want


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert spelling.variants(spark.createDataFrame([], "text string")).count() == 0
