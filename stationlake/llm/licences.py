"""Finding licence notices in documents, paragraph by paragraph.

A logistic regression over word pairs tells licence families and ordinary paragraphs apart. It is
trained on the notices below and on all paragraphs of the documents themselves that do not speak of
licences; paragraphs that hold the same word pairs of notices are alike to it and count as one row. A paragraph counts if it is likelier a notice than ordinary, if it holds most word pairs of
a usual wording or all of a short name or SPDX tag, and if the family is likelier than in nearly all
ordinary paragraphs kept out of training. Numbers of a notice must always be there: they tell the
versions of a licence apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, NGram, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.storage import table, written

LEAST_MATCH = 0.6
#: Share of the ordinary paragraphs that must make a family less likely than a notice does.
ORDINARY_SHARE = 0.999
#: Paragraphs with such words are not taken as examples of ordinary text.
LICENCE_WORDS = r"(?i)licen[cs]|spdx|copyright|public domain"

#: Usual wordings of licence notices by SPDX family.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License.",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

#: Short names by SPDX family; a paragraph must hold them whole.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "BSD-3-Clause": ["BSD 3-Clause"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC0-1.0": ["CC0 1.0"],
    "Unlicense": ["The Unlicense"],
}

#: GNU licences and their versions; a notice that names no version is filed under the licence alone.
GNU_LICENCES = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.0", "2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
for _short, (_name, _versions) in GNU_LICENCES.items():
    _terms = f"under the terms of the {_name} as published by the Free Software Foundation"
    NOTICES[_short], NAMES[_short] = [_terms], [_name]
    for _version in _versions:
        _number = _version.removesuffix(".0")
        NOTICES[f"{_short}-{_version}"] = [
            f"This work is licensed under the {_name}, version {_number}.",
            f"{_terms}, either version {_number} of the License",
            f"under the terms of the {_name} version {_number} as published by the Free Software Foundation",
        ]
        NAMES[f"{_short}-{_version}"] = [
            f"{_name}, version {_number}", f"{_name} v{_number}", f"{_short} version {_number}", f"{_short} v{_number}"]


def known_notices() -> list[tuple[str, str, float]]:
    """``(family, text, least share of its word pairs)`` of every wording, name and SPDX tag."""
    wordings = [(family, text, LEAST_MATCH) for family, texts in NOTICES.items() for text in texts]
    names = [(family, text, 1.0) for family, texts in NAMES.items() for text in texts]
    return wordings + names + [(family, f"Identifier: {family}", 1.0) for family in NOTICES]


def word_pairs(paragraphs: DataFrame) -> DataFrame:
    """``paragraphs`` with the pairs of neighbouring words of ``text`` in lower case."""
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+")
    return NGram(n=2, inputCol="words", outputCol="pairs").transform(words.transform(paragraphs)).drop("words")


def paragraphs_of(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, paragraph, text)`` for every line that is not blank, numbered from 0."""
    lines = documents.select(F.col(key).alias("key"), F.posexplode(F.split(text, "\n")).alias("paragraph", "text"))
    return lines.where(F.trim("text") != "")


#: SQL for the notice of ``notices`` that ``pairs`` holds: one with numbers first, then the one with most pairs.
#: The pairs that occur in no notice are dropped once, before the notices are compared.
HELD_NOTICE = """transform(array(array_intersect(pairs, notice_pairs)), known -> if(size(known) = 0, null, array_max(
    transform(filter(notices, n -> size(array_intersect(n.pairs, known)) >= n.least * size(n.pairs)
                                   AND size(array_except(n.numbers, known)) = 0),
              n -> struct(size(n.numbers) > 0 AS numbered, size(array_intersect(n.pairs, known)) AS held,
                          n.family AS family, size(array_intersect(n.pairs, known)) / size(n.pairs) AS match)))))[0]"""


def words(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, sorted(values))).cast("array<string>")


class LicenceModel:
    """The trained classifier, a threshold for every family, and the notices to compare with."""

    def __init__(self, documents: DataFrame, key: str = "doc_id", text: str = "text"):
        """Train on the notices and on every ordinary paragraph; a third of the documents, by a hash of their key, set the thresholds."""
        spark = documents.sparkSession
        self.families = sorted(NOTICES)
        notices = word_pairs(spark.createDataFrame(
            known_notices(), "family string, text string, least double"))
        rows = notices.select("family", "least", "pairs").collect()
        self.notice_pairs = words({p for r in rows for p in r.pairs}).alias("notice_pairs")
        self.notices = F.array(*[
            F.struct(F.lit(family).alias("family"), F.lit(least).alias("least"), words(set(pairs)).alias("pairs"),
                     words(p for p in set(pairs) if re.search(r"\d", p)).alias("numbers"))
            for family, least, pairs in rows]).alias("notices")
        vectors = CountVectorizer(inputCol="pairs", outputCol="features", binary=True).fit(notices)
        # Splitting texts into word pairs costs most, so finding notices in the same documents reuses them.
        self.documents, self.paragraphs = (documents, key, text), written(self.known_pairs(documents, key, text), "paragraphs")
        alike = self.paragraphs.where("ordinary").groupBy(
            "pairs", (F.pmod(F.xxhash64("key"), F.lit(3)) == 0).alias("apart")).agg(F.count("*").alias("n"))
        #: Word pairs of notices in ordinary paragraphs, and how many paragraphs hold just these.
        self.ordinary = written(alike.select("*", self.notices, self.notice_pairs).where(
            f"{HELD_NOTICE} IS NULL").select("pairs", "apart", "n"), "ordinary-paragraphs")
        number = F.array_position(F.array(*map(F.lit, self.families)), F.col("family")).cast("double")
        trained = self.ordinary.where("NOT apart").select("pairs", F.lit(0.0).alias("label"), F.col("n").cast("double").alias("weight"))
        weight = max(1.0, (trained.agg(F.sum("weight")).first()[0] or 0.0) / (4 * notices.count()))
        rows = vectors.transform(notices.select("pairs", number.alias("label"), F.lit(weight).alias("weight")).union(trained))
        fitted: LogisticRegressionModel = LogisticRegression(
            family="multinomial", regParam=1e-3, elasticNetParam=0.5, maxIter=60, weightCol="weight").fit(rows.cache())
        rows.unpersist()
        self.pipeline = PipelineModel([vectors, fitted])
        # Steps of 0.0001 keep the values to count few.
        usual = self.scored(self.ordinary.where("apart")).agg(*[
            F.percentile(F.round(F.col("likely")[n], 4), ORDINARY_SHARE, F.col("n")) for n in range(1, len(self.families) + 1)]).first()
        self.thresholds = {family: share or 0.0 for family, share in zip(self.families, usual)}

    def known_pairs(self, documents: DataFrame, key: str, text: str) -> DataFrame:
        """Every paragraph with its word pairs that occur in notices, and whether it is ordinary text."""
        return word_pairs(paragraphs_of(documents, key, text)).select(
            "key", "paragraph", (~F.col("text").rlike(LICENCE_WORDS)).alias("ordinary"),
            F.array_sort(F.array_intersect("pairs", self.notice_pairs)).alias("pairs"))

    def scored(self, paragraphs: DataFrame) -> DataFrame:
        """``paragraphs`` with the probabilities ``likely`` of ordinary text and of every family."""
        return self.pipeline.transform(paragraphs).select(*paragraphs.columns, vector_to_array("probability").alias("likely"))

    def find(self, documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """``(key, paragraph, family, confidence, match)`` of every confirmed licence paragraph."""
        trained, *names = self.documents
        known = self.paragraphs if documents is trained and names == [key, text] else self.known_pairs(documents, key, text)
        likely = self.scored(known.where(F.size("pairs") > 0))
        likely = likely.where(F.col("likely")[0] < 0.5).select("*", self.notices, self.notice_pairs)
        held = likely.withColumn("notice", F.expr(HELD_NOTICE)).where("notice IS NOT NULL")
        place = F.array_position(F.array(*map(F.lit, self.families)), F.col("notice.family")).cast("int")
        least = F.array(F.lit(0.0), *[F.lit(self.thresholds[family]) for family in self.families])
        confidence = F.get("likely", place)
        return held.where(confidence > F.get(least, place)).select(
            F.col("key").alias(key), "paragraph", "notice.family", confidence.alias("confidence"), "notice.match")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licence notices found in it, in order; without one the list is empty."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    found = LicenceModel(documents).find(documents).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("paragraph", "family", "confidence", "match"))).alias("licences"))
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce(F.size("licences"), F.lit(0)).alias("n_licences"),
        F.coalesce("licences", F.array().cast(found.schema["licences"].dataType)).alias("licences"))
