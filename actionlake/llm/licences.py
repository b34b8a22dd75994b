"""Licence statements in documents, found by a trained classifier of paragraphs.

A logistic regression on single words and word pairs says how likely a paragraph states a
licence, and of which family.  How sure it must be is set on paragraphs of the whole corpus
that speak of no licence.  A family counts if the paragraph matches one of its templates;
other statements are of an unknown licence.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actionlake.session import work_dir

NONE, UNKNOWN = "none", "unknown"
#: Names under which licence statements refer to each family.
NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license"],
    "mit": ["MIT License", "MIT licence", "terms of the MIT License"],
    "bsd": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD license"],
    "gpl": ["GNU General Public License, version 3", "GNU General Public License version 2 or later", "GNU GPL v3"],
    "lgpl": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License version 2.1", "GNU LGPL"],
    "mpl": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License", "CC BY 3.0"],
    "cc-by-sa": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 3.0"],
    "cc-by-nc": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 3.0"],
    UNKNOWN: [
        "Eclipse Public License 2.0", "European Union Public Licence 1.2", "Artistic License 2.0", "zlib License", "Boost Software License 1.0", "ISC License",
        "Common Development and Distribution License", "CC BY-ND 4.0", "Open Software License 3.0", "SIL Open Font License 1.1", "Microsoft Public License",
        "Python Software Foundation License", "terms of a commercial license", "terms of the license agreement",
    ],
}
#: Phrases that statements put around the name.
PHRASES = ["Licensed under {}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}", "Distributed under {}, see the file LICENSE", "{}"]
#: Sentences of the licences' own texts, and of the notices that they ask for.
TEXTS = {
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "mit": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    UNKNOWN: [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ],
}
#: Sentences with such words that state no licence.
OTHERS = [
    "All rights reserved", "The driver has lost his license", "She works under the bridge", "General public transport was released", "Version 2.0 is this work", "The license plate was under the car",
    "You need a fishing licence here", "Her driving licence was renewed", "He asked for permission to leave", "Copyright is a difficult subject", "The bar lost its license last year", "They were granted permission to build",
]
#: What a paragraph on a licence holds; paragraphs without it are plain.  Names count in their own case only: "mit" is a German word.
SPEAKS = r"(?i:licen[cs]|copyright|permission|permitted|redistribut|warrant|software)|\bCC[ -]BY|\b(GNU|L?GPL|MPL|EPL|BSD|MIT|Apache|Mozilla|Creative Commons)\b"
#: Licence texts are often broken into lines of about this many words.
LINE_WORDS = 12


def _templates() -> list[tuple[str, str, bool]]:
    """Family, text, and whether it is a sentence of the licence: each name in each phrase, and all sentences."""
    named = [(family, phrase.format(name), False) for family, names in NAMES.items() for name in names for phrase in PHRASES]
    return named + [(family, text, True) for family, texts in TEXTS.items() for text in texts]


def licence_templates(spark: SparkSession) -> DataFrame:
    """``family``, ``words`` (each with its weight) and ``sentence`` of every template.

    A word weighs the less, the more families use it, so that the words which tell a
    family apart decide.
    """
    rows = [(family, sorted(set(re.findall(r"[^\W_]+", text.lower()))), sentence) for family, text, sentence in _templates()]
    users: dict[str, set[str]] = {}
    for family, words, _ in rows:
        for word in words:
            users.setdefault(word, set()).add(family)
    weighed = [(family, [(word, 1 / len(users[word])) for word in words], sentence) for family, words, sentence in rows]
    return spark.createDataFrame(weighed, "family string, words array<struct<word: string, weight: double>>, sentence boolean")


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 0) and ``text`` of every line of ``docs`` that isn't blank."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text")).where(F.trim("text") != "")


def _plain(learned: bool) -> Column:
    """Whether a paragraph speaks of no licence and is in the half to learn from, or in the half to set the limit on."""
    return ~F.col("text").rlike(SPEAKS) & (F.pmod(F.xxhash64("text"), F.lit(2)) == int(not learned))


def train_licences(docs: DataFrame, most_paragraphs: int = 3_000) -> PipelineModel:
    """The classifier, learned from the templates and from plain paragraphs of ``docs``.

    There are at most ``most_paragraphs`` of the latter, from documents chosen by a hash of
    their id.
    """
    spark = docs.sparkSession
    chosen = docs.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_paragraphs // 3)
    plain = paragraphs(chosen).where(_plain(learned=True)).select("text").orderBy(F.xxhash64("text"), "text").limit(most_paragraphs)
    path = f"{work_dir(spark, 'licences')}/plain"
    plain.write.parquet(path)
    others = spark.createDataFrame([(text,) for text in OTHERS for _ in range(5)], "text string")
    nothing = spark.read.parquet(path).unionByName(others).withColumn("family", F.lit(NONE))
    stated = [(family, text) for family, text, _ in _templates()]
    for family, text, sentence in _templates():
        words = text.split()
        stated += [(family, " ".join(words[k : k + LINE_WORDS])) for k in range(0, len(words), LINE_WORDS // 2) if sentence and len(words) - k >= LINE_WORDS]
    number = F.array_position(F.array(*map(F.lit, [NONE, *NAMES])), F.col("family")) - 1
    rows = spark.createDataFrame(stated, "family string, text string").unionByName(nothing).select("text", number.cast("double").alias("label"))
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        NGram(inputCol="words", outputCol="pairs", n=2),
        HashingTF(inputCol="words", outputCol="of_words", numFeatures=1 << 13, binary=True),
        HashingTF(inputCol="pairs", outputCol="of_pairs", numFeatures=1 << 13, binary=True),
        VectorAssembler(inputCols=["of_words", "of_pairs"], outputCol="features"),
        LogisticRegression(maxIter=40, regParam=0.001, elasticNetParam=0.5, family="multinomial"),
    ]
    return Pipeline(stages=stages).fit(rows)


def classify(texts: DataFrame, model: PipelineModel) -> DataFrame:
    """``texts`` with the ``probability`` that they state a licence, and the likeliest ``family`` if they do."""
    scored = model.transform(texts).withColumn("_chances", vector_to_array("probability"))
    families = F.slice("_chances", 2, len(NAMES))
    family = F.get(F.array(*map(F.lit, NAMES)), (F.array_position(families, F.array_max(families)) - 1).cast("int"))
    return scored.select(*texts.columns, family.alias("family"), (1 - F.get("_chances", F.lit(0))).alias("probability"))


def _limit(docs: DataFrame, likely: DataFrame, false_alarms: float) -> float:
    """The probability that at most a share ``false_alarms`` of all plain paragraphs exceeds, 0.5 at least."""
    allowed = false_alarms * paragraphs(docs).where(_plain(learned=False)).count()
    wrong = likely.where(_plain(learned=False))
    count = wrong.count()
    return 0.5 if count <= allowed else wrong.agg(F.percentile_approx("probability", 1 - allowed / count, 10_000)).first()[0]


def find_licences(docs: DataFrame, model: PipelineModel, false_alarms: float = 1e-4, least_shared: float = 0.7) -> DataFrame:
    """``doc_id``, ``line``, ``family``, ``probability`` and ``shared`` of every licence statement in ``docs``.

    ``shared`` is the largest part of a template that the paragraph holds, by the weight of
    its words, over the templates of its family; of a paragraph that is a line of a longer
    sentence, the part of its own words that the sentence holds.  One word alone is no match.  Below ``least_shared`` the
    family isn't confirmed and becomes ``unknown``, as are statements of other licences.  A
    clause that several licences share goes to the likeliest.  Null, empty and blank texts
    state nothing.
    """
    spark, path = docs.sparkSession, f"{work_dir(docs.sparkSession, 'licences')}/likely"
    classify(paragraphs(docs), model).where("probability > 0.5").write.parquet(path)
    likely = spark.read.parquet(path)
    stated = likely.where(F.col("text").rlike(SPEAKS) & (F.col("probability") > _limit(docs, likely, false_alarms))).withColumn("_held", _words(F.col("text")))

    def shared(template: Column) -> Column:
        held = F.filter(template["words"], lambda w: F.array_contains("_held", w["word"]))
        weight = lambda words: F.aggregate(words, F.lit(0.0), lambda total, w: total + w["weight"])
        own = F.when(template["sentence"] & (F.size("_held") >= LINE_WORDS // 2), F.size(held) / F.size("_held")).otherwise(0.0)
        return F.when(F.size(held) > 1, F.greatest(weight(held) / weight(template["words"]), own)).otherwise(0.0)

    of_family = licence_templates(spark).groupBy("family").agg(F.collect_list(F.struct("words", "sentence")).alias("templates"))
    compared = stated.join(of_family, "family").withColumn("shared", F.array_max(F.transform("templates", shared)))
    family = F.when(F.col("shared") >= least_shared, F.col("family")).otherwise(UNKNOWN)
    return compared.select("doc_id", "line", family.alias("family"), "probability", "shared")
