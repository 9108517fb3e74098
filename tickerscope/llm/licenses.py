"""Finding licence notices in documents with a trained paragraph classifier.

A logistic regression over the words and word pairs of licence notices, sparse by its penalty, gives each
paragraph a licence family or none. It learns from all paragraphs without licence words. How sure it must be
is set on the same paragraphs, each judged by a model that wasn't trained on it. A family counts only if
the paragraph, or the lines it is wrapped in, contain one of its notices and the words that tell the family
from others; a sure prediction without them is an unknown licence.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm.decontaminate import words
from tickerscope.llm.tables import read, stored

NONE, UNKNOWN = "none", "unknown"
#: What all paragraphs without a licence weigh together in training, where a notice weighs 1.
OTHERS_WEIGHT = 200.0
#: Rows of counted paragraphs for each task of a training pass.
ROWS_A_TASK = 20_000
#: Share of other paragraphs that may be taken for a licence.
FALSE_ALARMS = 0.0005
#: Least part of a notice's words and word pairs that a text with the notice contains.
CONTAINED = 0.5
#: Lines before and after a line in which the rest of a wrapped notice is sought.
WRAPPED = 3

# Common notices of each licence family.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", "you may not use this file except in compliance with the License"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-3.0", "This program is free software: you can redistribute it and/or modify it"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]
FAMILIES = [NONE, *sorted({family for family, _ in NOTICES})]
# What tells each family from licences with similar notices, in lower-case words with single spaces.
TELLING = {
    "mit": r"\bmit licen[cs]e\b|\bany person obtaining a copy of this software\b(?!.*\bdeal with the software\b)",
    "apache-2.0": r"\bapache( software)?( licen[cs]e)?( version| v)? v?2\b",
    "gpl-3.0": r"\bgnu general public licen[cs]e( \S+){0,9} (version |v ?)3\b|\bversion 3 of the gnu general public licen[cs]e\b",
    "bsd": r"\bsource and binary forms\b",
    "cc-by-nc-4.0": r"\b(by nc|attribution non ?commercial)( version| v)? v?4\b",
}


def word_grams(own: Column) -> Column:
    """The distinct words of a text, given as the array of its words, and its pairs of neighbouring words."""
    pairs = F.zip_with(own, F.slice(own, F.lit(2), F.size(own)), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(own, F.filter(pairs, lambda p: p.contains(" "))))


def paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))


def with_surroundings(docs: DataFrame) -> DataFrame:
    """The :func:`paragraphs` of ``docs``, each with the text ``around`` it, its own included."""
    lines = docs.select("doc_id", F.split("text", "\n").alias("lines"))
    around = lambda i: F.concat_ws(" ", *[F.get("lines", i + k) for k in range(-WRAPPED, WRAPPED + 1)])
    # An inner explode would have Spark test the computed array first, and split the text for each line.
    return (lines.select("doc_id", F.posexplode_outer(F.transform("lines", lambda line, i: F.struct(line.alias("text"), around(i).alias("around"))))
                         .alias("paragraph", "line")).select("doc_id", "paragraph", "line.text", "line.around"))


def with_grams(df: DataFrame) -> DataFrame:
    return df.withColumn("words", words(F.col("text"))).withColumn("grams", word_grams(F.col("words"))).drop("words")


def notice_grams(spark: SparkSession) -> list[tuple[float, list[str]]]:
    """The label of each notice and its word grams."""
    notices = spark.createDataFrame([(float(FAMILIES.index(f)), t) for f, t in NOTICES], "label double, text string")
    return [(r.label, r.grams) for r in with_grams(notices).collect()]


def other_paragraphs(docs: DataFrame, terms: list[str]) -> DataFrame:
    """All paragraphs without licence words, counted by the ``terms`` they contain: ``grams, half, n``.

    Paragraphs with licence words are no examples, since nothing says whether they state a licence.
    ``half`` deals the paragraphs into two halves by their text.
    """
    licence_words = F.lower("text").rlike("licen[cs]e|copyright|redistribut|warrant")
    return (with_grams(paragraphs(docs).where(~licence_words))
            .groupBy(F.array_intersect(F.lit(terms), "grams").alias("grams"), F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"))
            .agg(F.count("*").alias("n")))


def fit(notices: list[tuple[float, list[str]]], others: DataFrame, terms: list[str]) -> PipelineModel:
    """The classifier learnt from the ``notices``, alone and within the ``others``, and from all ``others`` as they are."""
    rows, total = others.agg(F.count("*"), F.sum("n")).first()
    share = F.col("n") / (total or 1)
    # A text with none of the terms has no licence, however few others there are.
    alone = others.sparkSession.createDataFrame([(label, grams, 1.0) for label, grams in [*notices, (0.0, [])]],
                                                "label double, grams array<string>, weight double")
    notice = F.get(F.array(*[F.struct(F.lit(label).alias("label"), F.lit(grams).alias("grams")) for label, grams in notices]),
                   F.pmod(F.xxhash64("grams"), F.lit(len(notices))).cast("int"))
    within = (others.withColumn("notice", notice)
              .select("notice.label", F.array_union("grams", "notice.grams").alias("grams"), (share * len(notices)).alias("weight")))
    plain = others.select(F.lit(0.0).alias("label"), "grams", (share * OTHERS_WEIGHT).alias("weight"))
    vectors = CountVectorizerModel.from_vocabulary(terms, inputCol="grams", outputCol="features").setBinary(True)
    classifier = LogisticRegression(regParam=0.001, elasticNetParam=0.9, maxIter=40, family="multinomial", weightCol="weight")
    # Each of the many passes starts a task for every partition, so they shouldn't be tiny.
    examples = alone.union(within).union(plain).coalesce(1 + rows // ROWS_A_TASK)
    return PipelineModel([vectors, classifier.fit(vectors.transform(examples))])


def licence_probability() -> Column:
    return 1 - vector_to_array("probability")[0]


def train(docs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier, and the least probability of a licence at which it is believed."""
    notices = notice_grams(docs.sparkSession)
    terms = sorted({gram for _, grams in notices for gram in grams})
    others = stored(other_paragraphs(docs, terms), "licenses/others")
    halves = [others.where(F.col("half") == half) for half in (0, 1)]
    judged = [fit(notices, learnt, terms).transform(rest).select(licence_probability().alias("p"), "n")
              for learnt, rest in (halves, halves[::-1])]
    # Rounded, and with all that is below the least limit as one value, they fit in one task however many there are.
    sure = (judged[0].union(judged[1]).groupBy(F.round(F.greatest("p", F.lit(0.5)), 6).alias("p")).agg(F.sum("n").alias("n"))
            .agg(F.percentile("p", 1 - FALSE_ALARMS, F.col("n"))).first()[0])
    return fit(notices, others, terms), sure or 0.5


def licence_notices(docs: DataFrame, model: PipelineModel, limit: float) -> DataFrame:
    """``doc_id, paragraph, licence, probability`` for the paragraphs of ``docs`` that hold a licence notice."""
    # Exploding the one result keeps Spark from computing features anew for each condition of the filter.
    result = F.struct("prediction", licence_probability().alias("probability"))
    scored = (model.transform(with_grams(with_surroundings(docs)))
              .select("doc_id", "paragraph", "text", "around", F.explode_outer(F.array(result)).alias("found"))
              .select("doc_id", "paragraph", "text", "around", "found.*")
              .where((F.col("prediction") > 0) & (F.col("probability") > limit)))
    return scored.select("doc_id", "paragraph", F.coalesce(stated_family(), F.lit(UNKNOWN)).alias("licence"), "probability")


def stated_family() -> Column:
    """The family of ``prediction`` if ``text`` states it, or is a line of a notice that ``around`` states; else null."""
    own, wide = word_grams(words(F.col("text"))), word_grams(words(F.col("around")))
    told = lambda name, family: F.array_join(words(F.col(name)), " ").rlike(TELLING[family])

    def states(family: str, text: str) -> Column:
        notice = word_grams(words(F.lit(text)))
        part = lambda grams, whole: F.size(F.array_intersect(grams, notice)) >= CONTAINED * F.size(whole)
        return (part(own, notice) & told("text", family)) | (part(own, own) & part(wide, notice) & told("around", family))

    return F.coalesce(*[F.when((F.col("prediction") == FAMILIES.index(f)) & states(f, t), f) for f, t in NOTICES])


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the licences its paragraphs state, sorted, and the greatest probability.

    Documents without a notice have none; rows that share a doc_id share their licences.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model, limit = train(docs)
    found = licence_notices(docs, model, limit).groupBy(F.col("doc_id").alias("id")).agg(
        F.array_sort(F.collect_set("licence")).alias("licences"), F.max("probability").alias("probability"))
    return (docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left")
            .select("doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), "probability"))
