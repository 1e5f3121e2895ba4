"""Licence notices in documents, by a trained paragraph classifier.

A sparse logistic regression over word n-grams tells licence families from each other and from ordinary
text.  It learns from the notices below, whole and in parts, and from a bounded sample of the corpus's own
paragraphs as the unknown class, weighted so that its probability matches how rare notices are.  A
prediction is confirmed if the paragraph holds most of one of the family's notices.  Everything runs as
Spark expressions and Spark's own machine learning.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.llm.common import documents, identified, text_of, written

UNKNOWN = "unknown"
#: Notices that name each licence family, in their usual wording.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0", "You may not use this file except in compliance with the License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Released under the BSD 3-Clause License", "Licensed under the BSD License"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "proprietary": ["All rights reserved"],
    "public-domain": ["This work is in the public domain", "Released under CC0 1.0 Universal"],
}
FEATURES = 1 << 14
SAMPLE_DOCUMENTS = 500


def grams(text: Column) -> Column:
    """A text's lower-case words and word pairs; punctuation separates words, but for dots inside numbers."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\p{N})"), lambda w: w != "")
    pairs = lambda w: F.transform(w, lambda x, i: F.concat_ws(" ", x, F.get(w, i + 1)))  # the last word stands alone
    return F.get(F.transform(F.array(words), lambda w: F.array_distinct(F.concat(w, pairs(w)))), F.lit(0))


def paragraphs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(``_row``, ``line``, ``text``) for every line that isn't blank."""
    lines = docs.select("_row", F.posexplode(F.split(text_of(docs, text_column), "\n")).alias("line", "text"))
    return lines.filter(F.trim("text") != "")


def _vectors(rows: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(rows)


def fit_licences(docs: DataFrame, notice_share: float = 0.01, sample_documents: int = SAMPLE_DOCUMENTS) -> tuple[LogisticRegressionModel, list[str]]:
    """Train on the notices and on the paragraphs of about ``sample_documents`` documents.

    ``notice_share`` is the share of notices expected among paragraphs.  Sampled paragraphs that hold a
    notice are left out of the unknown class.
    """
    spark, names = docs.sparkSession, [UNKNOWN, *NOTICES]
    notices = spark.createDataFrame([(names.index(f), n) for f, texts in NOTICES.items() for n in texts], "label int, notice string")
    words = F.split("notice", " ")
    parts = notices.select("label", words.alias("w"), F.explode(F.sequence(F.lit(0), F.floor(F.size(words) / 3).cast("int"))).alias("cut"))
    known = parts.select("label", F.explode(F.array(
        F.concat_ws(" ", F.slice("w", F.col("cut") + 1, F.size("w"))),
        F.concat_ws(" ", F.slice("w", F.lit(1), F.size("w") - F.col("cut"))))).alias("text"))
    sampled = docs.sample(min(1.0, sample_documents / max(1, docs.count())), seed=3)
    other = paragraphs(sampled).select(F.lit(0).alias("label"), "text").join(notices, F.lower("text").contains(F.lower("notice")), "left_anti")
    rows = written(known.unionByName(other).select("label", grams(F.col("text")).alias("grams")), "notices")
    sizes = {r["known"]: r["count"] for r in rows.groupBy((F.col("label") > 0).alias("known")).count().collect()}
    weight = F.when(F.col("label") > 0, notice_share / sizes[True]).otherwise((1 - notice_share) / sizes.get(False, 1)) * sum(sizes.values())
    training = _vectors(rows.withColumn("weight", weight))
    return LogisticRegression(weightCol="weight", family="multinomial", regParam=1e-5, maxIter=100).fit(training), names


def licence_notices(docs: DataFrame, least_probability: float = 0.5, least_overlap: float = 0.8, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Every paragraph that states a licence, one row each.

    Returns ``_row`` (see :func:`identified`), ``doc_id``, ``line`` (from 0), ``family``, its
    ``probability`` and ``overlap``: the share of the closest notice's words and word pairs that the
    paragraph holds.  Paragraphs likelier to be ordinary text, or that match no notice of their family to
    at least ``least_overlap``, are left out.  NULL and blank texts have no paragraphs.
    """
    docs = docs if "_row" in docs.columns else identified(docs)
    model, names = fit_licences(docs.select("_row", F.col(text_column).alias("text")))
    rows = _vectors(paragraphs(docs, text_column).select("_row", "line", grams(F.col("text")).alias("grams")))
    scored = model.transform(rows).select("_row", "line", "grams", F.col("prediction").cast("int").alias("label"),
                                          vector_to_array("probability").alias("p"))
    likely = scored.filter("label > 0").withColumn("probability", F.get("p", F.col("label"))).filter(F.col("probability") >= least_probability)
    notices = docs.sparkSession.createDataFrame([(names.index(f), f, n) for f, texts in NOTICES.items() for n in texts],
                                                "label int, family string, notice string")
    notices = notices.select("label", "family", grams(F.col("notice")).alias("notice"))
    overlap = F.size(F.array_intersect("grams", "notice")) / F.size("notice")
    found = (likely.join(F.broadcast(notices), "label").withColumn("overlap", overlap).filter(F.col("overlap") >= least_overlap)
             .groupBy("_row", "line", "family", "probability").agg(F.max("overlap").alias("overlap")))
    return found.join(docs.select("_row", F.col(id_column).alias("doc_id")), "_row").select(
        "_row", "doc_id", "line", "family", "probability", "overlap")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the corpus."""
    return licence_notices(documents(spark, data_dir)).drop("_row")
