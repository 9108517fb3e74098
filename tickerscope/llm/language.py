"""Labelling the languages of texts, mixed ones too.

Each letter's script leaves the languages that use it. Character n-grams score every word for each
language, and Viterbi's algorithm finds the best sequence of labels when each change of language
costs a fixed penalty, so single odd words don't break a span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm.tables import read

#: Documents per language that the scores are learned from, at most about this many.
TRAINING_DOCS = 1500
SWITCH_PENALTY = 12.0
ORDERS = (1, 2, 3, 4)
SLOTS = 1 << 17
SMOOTHING = 0.5
UNUSED_SCRIPT = -15.0
#: A language uses a script that makes up this share of its letters.
SCRIPT_SHARE = 0.01
UNKNOWN = "und"
#: Characters scored at once; a code point takes about a hundred bytes meanwhile.
CHUNK_CHARS = 3_000_000

# First code points of runs of letters in one script, and the script of each run.
SCRIPT_STARTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0x980, 0xA00, 0xB80, 0xC00, 0xE00, 0xE80,
                          0x10A0, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0x3400, 0xAC00, 0xD7B0])
SCRIPTS = ["Latin", "Greek", "Cyrillic", "Armenian", "Hebrew", "Arabic", "Devanagari", "Bengali", "Indic", "Tamil",
           "Telugu", "Thai", "Lao", "Georgian", "Hangul", "Ethiopic", "Latin", "Greek", "Other", "Kana", "Other", "Han",
           "Hangul", "Other"]
SCRIPT_NUMBERS = np.array([sorted(set(SCRIPTS)).index(s) for s in SCRIPTS])

NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str | None) -> str:
    """Lower-cased words with one space before and after each; empty if there is no letter."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    # Signs such as fractions and circled numbers pass as word characters.
    if not words.isascii() and not any(map(str.isalpha, words)):
        return ""
    return f" {words} " if words else ""


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def gram_slots(points: np.ndarray) -> list[np.ndarray]:
    """For each order the table slot of the n-gram that ends at each code point."""
    slots, code = [], np.zeros(len(points), dtype=np.uint64)
    for order in ORDERS:
        shifted = np.zeros(len(points), dtype=np.uint64)
        shifted[order - 1:] = points[:len(points) - order + 1]
        code = code * np.uint64(0x9E3779B97F4A7C15) + shifted + np.uint64(order)
        slots.append(((code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(47)).astype(np.int64))
    return slots


def script_numbers(points: np.ndarray) -> np.ndarray:
    return SCRIPT_NUMBERS[np.searchsorted(SCRIPT_STARTS, points, side="right") - 1]


def in_chunks(texts: list[str | None]) -> Iterator[slice]:
    """Runs of texts with about :data:`CHUNK_CHARS` characters, or one longer text."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > CHUNK_CHARS:
            yield slice(first, i)
            first, size = i, 0
        size += len(text or "")
    if first < len(texts):
        yield slice(first, len(texts))


def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of n-gram slots and scripts by language, summed over a partition."""
    width = len(ORDERS) * SLOTS
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for texts in in_chunks(batch["text"].tolist()):
            langs = batch["lang"].iloc[texts]
            for lang in langs.unique():
                points = code_points("".join(letters_only(t) for t in batch["text"].loc[langs.index[langs == lang]]))
                if not len(points):
                    continue
                row = sums.setdefault(lang, np.zeros(width + len(SCRIPTS), dtype=np.int64))
                for k, slots in enumerate(gram_slots(points)):
                    row[k * SLOTS:(k + 1) * SLOTS] += np.bincount(slots, minlength=SLOTS)
                row[width:] += np.bincount(script_numbers(points[points != 32]), minlength=len(SCRIPTS))
    for lang, row in sums.items():
        at = np.flatnonzero(row)
        yield pd.DataFrame({"lang": lang, "feature": at, "n": row[at]})


class Model:
    """Log-probabilities of n-grams and scripts, one column for each language."""

    def __init__(self, langs: list[str], counts: np.ndarray):
        self.langs = langs
        grams = counts[:len(ORDERS) * SLOTS].reshape(len(ORDERS), SLOTS, len(langs)) + SMOOTHING
        self.grams = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32) / len(ORDERS)
        scripts = counts[len(ORDERS) * SLOTS:]
        used = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
        self.scripts = np.where(used, 0.0, UNUSED_SCRIPT).astype(np.float32)

    def word_scores(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word begins, and its score for each language."""
        scores = self.scripts[script_numbers(points)]
        for table, slots in zip(self.grams, gram_slots(points)):
            scores += table[slots]
        starts = np.flatnonzero((points[:-1] == 32) & (points[1:] != 32)) + 1
        return starts, np.add.reduceat(scores, starts, axis=0)


def train(docs: DataFrame, per_language: int = TRAINING_DOCS) -> Model:
    """Scores learned from ``docs`` (``doc_id, text, lang``), about ``per_language`` of each language.

    Rows without a language are left out. The sample is chosen by a hash of ``doc_id``.
    """
    labelled = docs.where(F.col("lang").isNotNull())
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    langs = sorted(sizes)
    if not langs:
        return Model([], np.zeros((len(ORDERS) * SLOTS + len(SCRIPTS), 0)))
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(per_language / n)) for k, n in sizes.items()])
    chosen = labelled.where(F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    features = (chosen.select("lang", "text").mapInPandas(counted, "lang string, feature long, n long")
                .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((len(ORDERS) * SLOTS + len(SCRIPTS), len(langs)))
    counts[features["feature"], features["lang"].map(langs.index).astype(int)] = features["n"]
    return Model(langs, counts)


def best_labels(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the words of many texts at once.

    ``scores`` holds the texts' words one after another. Texts go forward in step, the longest
    first, so that those still running are always the first rows.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    running = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    came_from = np.empty(scores.shape, dtype=np.int16)
    own = np.arange(scores.shape[1])
    total = np.zeros((len(lengths), scores.shape[1]), dtype=np.float64)
    for step, n in enumerate(running):
        rows = starts[:n] + step
        best = total[:n].argmax(axis=1)
        switched = total[np.arange(n), best][:, None] - penalty
        stay = total[:n] >= switched
        came_from[rows] = np.where(stay, own, best[:, None])
        total[:n] = np.where(stay, total[:n], switched) + scores[rows]
    labels = np.empty(len(scores), dtype=np.int16)
    now = total.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        rows = starts[:running[step]] + step
        labels[rows] = now[:running[step]]
        now[:running[step]] = came_from[rows, now[:running[step]]]
    return labels


def labelled_batch(model: Model, texts: list[str | None], penalty: float) -> list[tuple[str, float, list[dict]]]:
    """For each text its language, the share of letters labelled so, and its spans in letters."""
    parts = [code_points(letters_only(t)) for t in texts]
    if not model.langs or not any(len(p) for p in parts):
        return [(UNKNOWN, 0.0, [])] * len(texts)
    points = np.concatenate(parts)
    starts, scores = model.word_scores(points)
    ends = np.cumsum([len(p) for p in parts])
    firsts = np.searchsorted(starts, np.concatenate([[0], ends]))
    labels = best_labels(scores, np.diff(firsts), penalty)
    letters = np.add.reduceat((points != 32).astype(np.int64), starts)
    out = []
    for a, b in zip(firsts, firsts[1:]):
        if a == b:
            out.append((UNKNOWN, 0.0, []))
            continue
        own, size = labels[a:b], letters[a:b]
        shares = np.bincount(own, weights=size, minlength=len(model.langs)) / size.sum()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1])
        spans = [{"lang": model.langs[own[c]], "letters": int(n)} for c, n in zip(cuts, np.add.reduceat(size, cuts))]
        out.append((model.langs[int(shares.argmax())], float(shares.max()), spans))
    return out


def with_language(docs: DataFrame, model: Model, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for each row of ``docs`` (``doc_id, text``).

    Texts that are null or have no letter are ``und`` with score 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            found = [f for part in in_chunks(texts) for f in labelled_batch(shared.value, texts[part], penalty)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found],
                                "score": [f[1] for f in found], "spans": [f[2] for f in found]})

    return docs.select("doc_id", "text").mapInPandas(
        label, "doc_id long, lang_pred string, score double, spans array<struct<lang: string, letters: long>>")


def held_out() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the three quarters that aren't held out."""
    docs = read(spark, folder, "documents")
    model = train(docs.where(~held_out()))
    return with_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those that have no language, with ``lang`` set to the language found in each text."""
    shared = docs.sparkSession.sparkContext.broadcast(train(docs))

    def spoken(texts: pd.Series) -> pd.Series:
        texts = texts.tolist()
        return pd.Series([f[0] for part in in_chunks(texts) for f in labelled_batch(shared.value, texts[part], SWITCH_PENALTY)], dtype=object)

    # Not deterministic for Spark, so that it labels each text once and not again for the filter.
    label = F.pandas_udf(spoken, "string").asNondeterministic()
    return docs.withColumn("lang", label("text")).where(F.col("lang") != UNKNOWN).select(*docs.columns)
