"""Grouping the spelling variants of words: rare words that are one letter away from a much commoner one.

A word is the multiset of its letters, a binary vector with a place for the first, second and further
occurrences of each letter. One letter more or less changes one place, another letter changes two. The
places are dealt out to parts; vectors that differ in k places agree in all parts but k, so words are
joined on every choice of the other parts, and the pairs found are compared letter by letter.
"""

from __future__ import annotations

import itertools
import re
import string
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerscope.llm.tables import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
#: Letters from common to rare, so that parts get about equally many.
LETTERS = "enitarsoludhcmfpgbwyvkzjxq" + "".join(map(chr, range(0xC0, 0x100)))
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: How many times commoner a word must be than its variants.
COMMONER = 10
#: Different words that a task counts before it passes the counts on.
HELD_WORDS = 500_000


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` for the runs of letters in ``docs`` (``text``), A-Z lower-cased; null texts have none."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                sums.update(map(itemgetter(0), RUN.finditer(text or "")))
                if len(sums) > HELD_WORDS:
                    yield summed(sums)
        if sums:
            yield summed(sums)

    def summed(sums: Counter[str]) -> pd.DataFrame:
        out = pd.DataFrame({"word": [w.translate(LOWER) for w in sums], "n": list(sums.values())}).astype({"n": "int64"})
        sums.clear()
        return out

    return docs.select("text").mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def parts(word: Column, number: int) -> list[Column]:
    """The letters of ``word`` in order, dealt out to ``number`` parts by letter."""
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    return [F.translate(letters, "".join(c for i, c in enumerate(LETTERS) if i % number != part), "") for part in range(number)]


def signatures(word: Column, number: int, changed: int, shorter: Column) -> list[Column]:
    """What ``word`` shares with every word that differs in ``changed`` places and otherwise by one letter.

    ``shorter`` is the length of the shorter of the two. One letter changes only one half of a word,
    so each signature also holds the first or the last half of that length.
    """
    own, half = parts(word, number), F.floor(shorter / 2).cast("int")
    ends = [F.concat(F.lit("<"), F.substring(word, F.lit(1), half)), F.concat(F.lit(">"), F.substring(word, -half, half))]
    return [F.xxhash64(F.lit(str(kept)), shorter, end, *[own[k] for k in kept])
            for kept in itertools.combinations(range(number), number - changed) for end in ends]


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for all pairs of ``words`` (``word, n``, each once) that are one edit apart.

    An edit inserts, deletes or replaces one code point. Each pair comes twice, once from each side.
    """
    def keyed(changed: int, number: int, shorter: Column) -> DataFrame:
        return words.select("word", "n", F.explode(F.array(*signatures(F.col("word"), number, changed, shorter))).alias("signature"))

    length = F.length("word")
    joined = lambda one, other: one.alias("one").join(other.alias("other"), F.col("one.signature") == F.col("other.signature")).select(
        "one.word", "one.n", F.col("other.word").alias("near"), F.col("other.n").alias("near_n"))
    # Both sides are the same rows under the same names, so Spark shuffles them once.
    replaced = keyed(2, 4, length)
    equally_long = joined(replaced, replaced).where("word < near")
    longer = joined(keyed(1, 2, length), keyed(1, 2, length - 1))
    found = equally_long.unionByName(longer).where(F.levenshtein("word", "near", 1) == 1)
    pairs = found.groupBy("word", "near").agg(F.first("n").alias("n"), F.first("near_n").alias("near_n"))
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def followed(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms`` (``word, form``): the last word of each chain, which has no form itself.

    Each round doubles the steps taken. Counts grow with every step, so chains are short and end.
    """
    now, open_ends = forms.select("word", F.col("form").alias("root")), True
    while open_ends:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = stored(now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                     "spelling/roots")
        open_ends = not now.where("moved").isEmpty()
        now = now.drop("moved")
    return now


def variants(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` (``text``) with the commoner ``form`` that each is a variant of.

    Words have :data:`LEAST_LETTERS` code points and :data:`LEAST_COUNT` occurrences (``n``) at least. ``form`` is
    the commonest of the ``n_near`` words one edit away (of equally common ones the first in code point order), if it
    occurs ``COMMONER`` times as often (``form_n``); else null. ``root`` is where the forms of forms end, or the word itself.
    """
    words = stored(word_counts(docs).where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)), "spelling/words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("best_n", -F.col("best.col1"))
    is_form = F.col("best_n") >= COMMONER * F.col("n")
    found = stored(found.select("word", F.when(is_form, F.col("best.near")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best_n")).alias("form_n")), "spelling/forms")
    roots = followed(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
