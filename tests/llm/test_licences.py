"""Statements of known and of other licences, whole and broken into lines, among made-up texts."""

import random

import pytest

from actionlake.llm import licences

MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy",
    'of this software and associated documentation files (the "Software"), to deal',
]
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
STATED = {
    "intro\nReleased under the MIT License.\nmore": [(1, "mit")],
    "Licensed under CC BY-NC 4.0.": [(0, "cc-by-nc")],
    "Released under the GNU GPL v3": [(0, "gpl")],
    "This module is distributed under the GNU Lesser General Public License.": [(0, "lgpl")],
    "\n".join(MIT): [(0, "mit"), (1, "mit")],
    f"a\n\n{BSD}": [(2, "bsd")],
    "Licensed under the Eclipse Public License 2.0": [(0, "unknown")],
    "Licensed under the Sunflower Public License 4.1": [(0, "unknown")],
    "Her driver license was under the car": [],
    "We asked for permission to cross the field.": [],
    "Wir fahren mit dem Zug nach Hause": [],
    "": [],
    " \n\t": [],
    None: [],
}


@pytest.fixture(scope="module")
def model_and_docs(spark):
    rng = random.Random(6)
    words = ["the", "under", "version", "house", "general", "public", "work", "is", "river", "for", "a", "of", "this", *(f"w{k}" for k in range(200))]
    plain = ["\n".join(" ".join(rng.choices(words, k=rng.randint(2, 40))) for _ in range(4)) for _ in range(150)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*STATED, *plain])], "doc_id long, text string, family string")
    return licences.train_licences(docs), docs


def test_statements_get_their_family_or_unknown(model_and_docs):
    model, docs = model_and_docs
    found = licences.find_licences(docs, model).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(k, *s) for k, stated in enumerate(STATED.values()) for s in stated]


def test_no_documents_state_nothing(model_and_docs):
    model, docs = model_and_docs
    assert licences.find_licences(docs.limit(0), model).count() == 0
