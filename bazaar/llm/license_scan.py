"""Licence notices in documents, found by a trained paragraph classifier.

Paragraphs are the lines of a text, and each line with those that follow it, as notices are often
wrapped.  A logistic regression on words and word pairs names a licence family, an unknown licence or
none; it is trained on the notices below, alone and inside corpus paragraphs, and on the corpus paragraphs
without a notice: every one that is to be classified, of all documents.  The probability that a notice needs is set so that next to no such paragraph reaches
it, and a prediction must also hold most words of one of its notices.  A paragraph that lacks the words by
which that notice tells its family is of an unknown licence.  Paragraphs that can't hold that many are
left out before they are classified.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .storage import stored

# Notices as projects usually word them, by licence family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0",
               "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "mit": ["Released under the MIT License", "Licensed under the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "bsd": ["Licensed under the BSD 3-Clause License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "proprietary": ["All rights reserved", "Unauthorized copying of this file, via any medium, is strictly prohibited"],
    # Licences of no family above, some of which share most of their words with one.
    "unknown": ["This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
                "This work is licensed under the GNU Lesser General Public License, version 3",
                "This work is licensed under the GNU Affero General Public License, version 3",
                "Licensed under the Eclipse Public License",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
                "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
                "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"],
}
FAMILIES = ["none", *NOTICES]
# Hashed features.
FEATURES = 1 << 14
# Share of a notice's words that a paragraph must hold to confirm a prediction.
LEAST_OVERLAP = 0.75
# Lines with a larger share may be pieces of a notice, and are no examples of text without one.
PLAIN_OVERLAP = 0.4
# Lines that a wrapped notice takes up, and characters of it in its first line and in those after it.
WRAPPED_LINES, WRAPPED_CHARACTERS = 8, 200
# Share of paragraphs without a notice that may reach the needed probability.
FALSE_ALARMS = 0.001


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_features(paragraphs: DataFrame) -> DataFrame:
    """Adds ``words`` and their hashed words and pairs of neighbours, as ``features``."""
    pairs = F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))),
                       F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    listed = paragraphs.withColumn("words", words(F.col("paragraph"))).withColumn("terms", F.concat("words", pairs))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(listed).drop("terms")


def notice_overlap(found: Column, family: Column) -> Column:
    """Largest share of the words of one of the family's notices that are among ``found``."""
    choice = F.lit(0.0)
    for name, notices in NOTICES.items():
        shares = []
        for notice in notices:
            own = F.array_distinct(words(F.lit(notice)))
            shares.append(F.size(F.array_intersect(own, found)) / F.size(own))
        choice = F.when(family == name, F.greatest(*shares, F.lit(0.0))).otherwise(choice)
    return choice


def tells_family(found: Column, family: Column) -> Column:
    """Whether ``found`` has most words of one of the family's notices, those of no other family's among them."""
    choice = F.lit(True)
    for name in NOTICES.keys() - {"unknown"}:
        others = {w for other in NOTICES.keys() - {name, "unknown"} for notice in NOTICES[other] for w in plain_words(notice)}
        held = []
        for notice in NOTICES[name]:
            own = plain_words(notice)
            telling = F.array(*map(F.lit, sorted(own - others))) if own - others else F.array().cast("array<string>")
            held.append((F.size(F.array_intersect(F.array(*map(F.lit, sorted(own))), found)) >= LEAST_OVERLAP * len(own)) &
                        (F.size(F.array_intersect(telling, found)) >= LEAST_OVERLAP * len(own - others)))
        choice = F.when(family == name, reduce(Column.__or__, held)).otherwise(choice)
    return choice


def plain_words(notice: str) -> set[str]:
    return set(re.findall(r"[^\W_]+", notice.lower()))


def may_hold_notice(text: Column) -> Column:
    """Whether a text has a word without which none can hold ``LEAST_OVERLAP`` of a notice's words.

    Such a text lacks too few words of the notice to miss all of its longest ones.
    """
    found = set()
    for notice in (n for notices in NOTICES.values() for n in notices):
        own = sorted(plain_words(notice), key=lambda w: (-len(w), w))
        found.update(own[:int(len(own) * (1 - LEAST_OVERLAP)) + 1])
    shortest = sorted(w for w in found if not any(v in w for v in found - {w}))
    # The array keeps the text from being lowered anew for each word.
    return F.exists(F.array(F.lower(text)), lambda t: reduce(Column.__or__, [F.contains(t, F.lit(w)) for w in shortest]))


def wrapped_paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, line, joined, paragraph``: lines that may hold a notice, alone and joined with those after them.

    A line without letters and digits ends a paragraph.
    """
    # A column of its own, or each line would split the text again.
    split = docs.filter(may_hold_notice(F.col("text"))).select("doc_id", F.split("text", "\n").alias("lines"))
    places = split.select("doc_id", F.posexplode(F.transform(
        "lines", lambda line, i: F.struct(line.alias("alone"), F.concat(
            F.substring(line, -WRAPPED_CHARACTERS, WRAPPED_CHARACTERS), F.lit("\n"), F.substring(F.array_join(F.transform(
                F.slice("lines", i + 2, WRAPPED_LINES - 1), lambda x: F.substring(x, 1, WRAPPED_CHARACTERS)), "\n"),
                1, WRAPPED_CHARACTERS)).alias("after")))).alias("line", "x")).filter(F.col("x.alone").rlike(r"[\p{L}\p{N}]"))
    after = F.element_at(F.split("x.after", r"\n[^\p{L}\p{N}\n]*(?:\n|$)", 2), 1)
    return places.select("doc_id", "line", F.explode(F.array(
        F.struct(F.lit(False).alias("joined"), F.col("x.alone").alias("paragraph")),
        F.struct(F.lit(True).alias("joined"), F.when(after.contains("\n"), after).otherwise("").alias("paragraph")))).alias("x")).select(
        "doc_id", "line", "x.*").filter(may_hold_notice(F.col("paragraph")))


def train(paragraphs: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier, and the probability that a notice needs, from all :func:`wrapped_paragraphs` of a corpus.

    Those without a notice serve as examples of that: half of them train the classifier, and the others,
    which it has not seen, set the probability.
    """
    spark = paragraphs.sparkSession
    notices = spark.createDataFrame(
        [(n, float(FAMILIES.index(family)), i) for i, (family, n) in enumerate(
            (family, n) for family, notices in NOTICES.items() for n in notices)], "notice string, label double, number int")
    plain = paragraphs.select("paragraph", F.xxhash64("doc_id", "line").alias("draw"))
    overlap = F.greatest(*[notice_overlap(words(F.col("paragraph")), F.lit(f)) for f in NOTICES])
    plain = stored(plain.filter(overlap < PLAIN_OVERLAP), "plain-paragraphs")
    fitted = plain.filter("draw % 2 = 0")
    n = notices.count()
    inside = fitted.withColumn("number", F.pmod(F.shiftright("draw", 8), F.lit(n)).cast("int")).join(
        F.broadcast(notices), "number").select(F.concat_ws(" ", F.substring("paragraph", 1, 80), "notice").alias("paragraph"), "label")
    alone = notices.select(F.col("notice").alias("paragraph"), "label")
    examples = alone.unionByName(inside).unionByName(fitted.select("paragraph", F.lit(0.0).alias("label")))
    examples = word_features(examples)
    model = LogisticRegression(maxIter=40, regParam=1e-3, family="multinomial").fit(examples)
    odds = classified(word_features(plain.filter("draw % 2 <> 0")), model)
    level = odds.approxQuantile("probability", [1 - FALSE_ALARMS], 1e-4)
    return model, max([0.5, *level])


def classified(features: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Adds the likeliest ``family`` and the ``probability`` that there is a notice, of whichever family."""
    scored = model.transform(features).withColumn("chances", vector_to_array("probability"))
    return scored.drop("probability", "rawPrediction", "features").withColumns({
        "family": F.element_at(F.array(*map(F.lit, NOTICES)), F.array_position(F.slice("chances", 2, len(NOTICES)), F.array_max(
            F.slice("chances", 2, len(NOTICES)))).cast("int")),
        "probability": 1 - F.element_at("chances", 1)}).drop("chances", "prediction")


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Notices in all texts: ``doc_id, line, family, probability, overlap``.

    Lines count from 0; a wrapped notice stands in the line where it begins.  Notices of a licence that
    has no family of its own are ``unknown``.  Repeated rows repeat their notices' rows or share them.  Null and empty texts,
    and texts without a notice, give no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    paragraphs = stored(wrapped_paragraphs(texts), "paragraphs")
    model, needed = train(paragraphs)
    found = classified(word_features(paragraphs), model).filter(
        F.col("probability") >= min(needed, 0.99))
    found = stored(found.withColumn("overlap", notice_overlap(F.col("words"), F.col("family"))).filter(
        F.col("overlap") >= LEAST_OVERLAP).withColumn(
        "family", F.when(tells_family(F.col("words"), F.col("family")), F.col("family")).otherwise("unknown")).select("doc_id", "line", "joined", "family", "probability", "overlap"), "notices")
    # Joined lines count if none of them is such a notice alone; the last line to start from begins it.
    near = Window.partitionBy("doc_id", "family").orderBy("line").rangeBetween(0, WRAPPED_LINES - 1)
    wrapped = found.withColumn("alone", F.max(~F.col("joined")).over(near)).filter("joined AND NOT alone")
    number = F.dense_rank().over(Window.partitionBy("doc_id", "family").orderBy("line"))
    begun = wrapped.withColumn("run", F.col("line") - number).groupBy("doc_id", "family", "run").agg(
        F.max(F.struct("overlap", "line", "probability")).alias("x"))
    columns = ["doc_id", "line", "family", "probability", "overlap"]
    return found.filter("NOT joined").select(columns).unionByName(begun.select("doc_id", "family", "x.*"))


def documents_license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of the whole ``documents`` table."""
    return license_notices(spark.read.parquet(table_path(root, "documents")))
