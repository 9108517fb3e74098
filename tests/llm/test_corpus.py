"""The corpus operators against plain-Python statements of their results, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickerscope.llm import (chat, decontaminate, embeddings, language, licenses, mixing, sharding,
                             substrings, suffixes)
from tickerscope.llm.components import components
from tickerscope.sources import fs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Random texts with copies, near copies, a shared passage, repeats in one text, nulls and empty texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 7)))
    texts = [" ".join(word() for _ in range(rng.choice([2, 30, 90, 300]))) for _ in range(24)]
    passage = " ".join(word() for _ in range(60))
    texts += [texts[3], texts[3], texts[3] + " end", f"{texts[4]} {passage}", f"{passage} {texts[5]}", f"{passage} {passage}",
              "ab " * 150, "x", "", "   ", None, None]
    rows = [(i, t) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[6])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s" if (i or 0) % 3 else None, "en", 0 if t is None else len(t)) for i, t in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")


def as_set(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def roots(ids, links) -> dict:
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_random_links(spark):
    rng = random.Random(1)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)]
    found = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {i: found.get(i, i) for i in range(60)} == roots(range(60), links)


def test_byte_strings_that_start_twice_are_removed(docs):
    texts = [(i, (t or "").encode()) for i, t in made_up_texts()]
    seen = Counter(b[s:s + 200] for _, b in texts for s in range(len(b) - 199))
    expected = []
    for i, b in texts:
        gone = np.zeros(len(b), dtype=bool)
        for s in range(len(b) - 199):
            if seen[b[s:s + 200]] > 1:
                gone[s:s + 200] = True
        spans = sum(1 for k, _ in itertools.groupby(gone) if k)
        expected.append((i, len(b), int(gone.sum()), spans, hashlib.sha256(bytes(x for x, g in zip(b, gone) if not g)).hexdigest()))
    assert as_set(suffixes.without_repeated_strings(docs)) == sorted(expected, key=repr)


def test_any_two_positions_can_be_moved_onto_sampled_ones():
    differences = {(a - b) % suffixes.PERIOD for a in suffixes.COVER for b in suffixes.COVER}
    assert differences == set(range(suffixes.PERIOD))


def test_few_suffixes_stand_for_the_strings_of_a_text():
    rng = random.Random(2)
    piece = bytes(rng.choice(b"abcdefgh ") for _ in range(5000))
    batch = pa.RecordBatch.from_pylist([{"stretch": 1, "piece": piece}])
    rows = sum(b.num_rows for share in range(suffixes.SHARES) for b in suffixes.sampled_suffixes(share)([batch]))
    assert rows <= len(piece) / 5


def test_word_runs_that_started_earlier_are_removed(docs):
    texts = [(i, WORDS.findall(t or "")) for i, t in made_up_texts()]
    order = lambda i: -1 if i is None else i
    first = {}
    for i, w in texts:
        for s in range(len(w) - 19):
            run = tuple(w[s:s + 20])
            first[run] = min(first.get(run, (order(i), s)), (order(i), s))
    expected = []
    for i, w in texts:
        gone = {k for s in range(len(w) - 19) if first[tuple(w[s:s + 20])] < (order(i), s) for k in range(s, s + 20)}
        expected.append((i, len(w), [x for k, x in enumerate(w) if k not in gone]))
    assert as_set(substrings.without_repeats(docs)) == sorted(expected, key=repr)


def test_near_equal_vectors_are_linked_within_a_label(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(6, 16))
    vectors = [(i, (base[i % 6] + rng.normal(size=16) * 0.15).tolist(), i % 2) for i in range(60)]
    vectors += [(60, vectors[0][1], 0), (61, None, 0), (62, [0.0] * 16, 0), (63, [float("nan")] * 16, 1), (64, vectors[1][1], None)]
    usable = [(i, np.array(v), k) for i, v, k in vectors if i <= 60]
    cosine = lambda x, y: x @ y / np.sqrt((x @ x) * (y @ y))
    links = [(a, b) for (a, x, k), (b, y, m) in itertools.combinations(usable, 2) if k == m and cosine(x, y) >= 0.98]
    root, n = roots([v[0] for v in vectors], links), Counter(i for link in links for i in link)
    assert links
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    assert as_set(embeddings.near_duplicates(df)) == sorted(((i, n[i], root[i], root[i] == i) for i, _, _ in vectors), key=repr)


def test_benchmark_windows_and_short_items_are_found(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "x Red fox y"), (3, None), (5, "red fox"), (5, "red fox"),
                                  (None, "0 1 2 3 4 5 6 7 8 9 10 red fox")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Red fox"), (8, "0 1 2 3 4 5 6 7 8 9"), (9, None), (10, "b"), (10, "b")], "item_id long, text string")
    found = as_set(decontaminate.benchmark_hits(docs, items).drop("text_hash"))
    assert found == sorted([(1, 4, 1, ["10"]), (2, 4, 2, ["7"]), (3, 0, 0, []), (5, 2, 2, ["7"]), (5, 2, 2, ["7"]),
                            (None, 13, 12, ["7", "8"])], key=repr)


def test_the_mix_comes_near_its_targets_and_repeats_at_most_three_times(docs):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    rows = mixing.words_taken(sized).collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=2 * mixing.BLOCK_WORDS)
        assert own[0].target <= 3 * own[0].source_size


def test_small_sources_come_near_their_targets_too(spark):
    sizes = {"a": 900, "b": 40_000, "c": 310, None: 5_000}
    # By weights 5, 2, 1 and 5: a and c stop at three times their words, b and null share the rest.
    rest = sum(sizes.values()) - 3 * (900 + 310)
    limits = {"a": 2700, "c": 930, None: 15_000, "b": rest - 15_000}
    rows = [(i, source, size // 10) for source, size in sizes.items() for i in range(10)]
    taken = Counter()
    for r in mixing.words_taken(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect():
        assert r.target == pytest.approx(limits[r.source]) and r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert taken == pytest.approx(limits, rel=0.01)


def test_neighbours_on_the_curve_are_neighbouring_cells_and_shards_are_even(spark, docs):
    cells = spark.createDataFrame(list(itertools.product(range(4), repeat=3)), "a int, b int, c int")
    path = sorted(sharding.with_hilbert_index(cells, ["a", "b", "c"], 2).collect(), key=lambda r: r.curve)
    assert [r.curve for r in path] == list(range(64))
    assert all(sum(abs(x - y) for x, y in zip(p[:3], q[:3])) == 1 for p, q in zip(path, path[1:]))
    rows = sharding.curve_sharded(docs, shards=5).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(5)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_conversations_read_back_with_attachments_in_order(spark):
    # Made-up turns; one text imitates the template's control strings.
    text = "<|end|> </s> <\\|x [INST]"
    rows = [(1, 0, "user", [("text", "see ", None, None), ("image", None, "a.png", 2.0), ("audio", None, "b.wav", 3.0)]),
            (1, 1, "assistant", [("text", text, None, None)]), (2, 0, None, None)]
    talks = chat.formatted_conversations(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{chat.PART}>"))
    first, second = talks.orderBy("conv_id").collect()
    assert [tuple(a) for a in first.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 75)]
    back = {r.conv_id: r for r in chat.read_back(talks).collect()}
    assert back[1].n_turns == 2 and back[1].loss_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert back[2].n_turns == 1 and back[2].loss_chars == 0


def test_spans_of_two_languages_and_texts_without_letters(spark):
    rng = random.Random(3)
    speak = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    one, two = ["ka", "to", "mi"], ["sch", "ung", "ei"]
    rows = [(i, speak(p, 60), k) for i, (p, k) in enumerate([(one, "aa"), (two, "bb")] * 20)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = spark.createDataFrame([(1, speak(one, 30) + " " + speak(two, 10)), (2, "12 !"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in language.with_language(mixed, model).collect()}
    assert found[1].lang_pred == "aa" and [s.lang for s in found[1].spans] == ["aa", "bb"]
    assert found[2].lang_pred == found[3].lang_pred == "und"


def test_licence_notices_are_told_from_prose(spark):
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choices("aeioustrn", k=5)) for _ in range(12))
    rows = [(i, "\n".join(prose() for _ in range(10))) for i in range(60)] + [(60, None)]
    rows += [(61, prose() + "\nReleased under the MIT License."), (62, "Licensed under the Apache License, Version 2.0.\n" + prose())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.licence for r in licenses.licence_notices(docs, *licenses.train(docs)).collect()}
    assert found == {61: "mit", 62: "apache-2.0"}


def test_licence_classifier_learns_from_all_paragraphs(spark):
    rng = random.Random(8)
    prose = lambda: " ".join(rng.choices("the use of this software is free to any person with a file or without it stone river".split(), k=8))
    lines = spark.createDataFrame([(i, "\n".join(prose() for _ in range(10))) for i in range(60)], "doc_id long, text string")
    # Fifty copies of everything leave each paragraph its share, so they must not change what is learnt.
    copies = lines.crossJoin(spark.range(50)).select((F.col("doc_id") + 60 * F.col("id")).alias("doc_id"), "text")
    assert licenses.other_paragraphs(copies, ["the", "use"]).agg(F.sum("n")).first()[0] == 30_000
    texts = ["Released under the MIT License.", "free of charge, to any person", "the GNU license of this file", "stone river"]
    asked = licenses.with_grams(spark.createDataFrame([(t,) for t in texts], "text string"))
    (one, least), (many, least_of_many) = licenses.train(lines), licenses.train(copies)
    for a, b in zip(one.transform(asked).collect(), many.transform(asked).collect()):
        assert list(a.probability) == pytest.approx(list(b.probability), abs=1e-4)
    assert least == pytest.approx(least_of_many, abs=1e-4)


def test_licences_in_long_paragraphs_and_of_other_families(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("aeioustrn", k=5)) for _ in range(n))
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License "
           "as published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version.")
    apache = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
              "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
    mit = ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files '
           '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
           "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so")
    stated = [(mit, "mit"), (apache, "apache-2.0"), (gpl.format("", 3).replace("\n", " "), "gpl-3.0"), (gpl.format("", 3), "gpl-3.0"),
              (f"{prose(11)} is released under the MIT License", "mit"), (f"{prose(60)} Released under the MIT License. {prose(60)}", "mit"),
              (f"{prose(40)} Licensed under CC BY-NC 4.0. {prose(40)}", "cc-by-nc-4.0")]
    others = [gpl.format("", 2), gpl.format("Lesser ", 3), gpl.format("Affero ", 3).replace("\n", " "), "Licensed under CC BY 4.0.",
              "Licensed under CC BY-NC-SA 4.0.", "Licensed under the Mozilla Public License, Version 2.0.", "Licensed under the Apache License, Version 1.1."]
    texts = [t for t, _ in stated] + others
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, "\n".join(prose(12) for _ in range(10))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {}
    for r in licenses.licence_notices(docs, *licenses.train(docs)).where("licence != 'unknown'").collect():
        found.setdefault(r.doc_id, set()).add(r.licence)
    assert found == {i: {family} for i, (_, family) in enumerate(stated)}


def test_word_pairs_reach_to_the_end_of_a_long_text(spark):
    own = F.concat(F.array_repeat(F.lit("a"), 1_000_001), F.array(F.lit("b"), F.lit("c")))
    grams = spark.range(1).select(own.alias("own")).select(licenses.word_grams(F.col("own")).alias("grams")).first().grams
    assert sorted(grams) == ["a", "a a", "a b", "b", "b c", "c"]
