from actionlake.llm import jobs, packing


def test_near_copies_share_a_cluster_wherever_they_differ(spark):
    words = [f"w{k}" for k in range(60)]
    # Made-up copies of one text, each with another word changed.
    texts = [" ".join(words), *(" ".join([*words[:k], "changed", *words[k + 1 :]]) for k in range(2, 60, 4)), "a text of its own", None]
    docs = spark.createDataFrame([(k, text, "s") for k, text in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r.cluster for r in packing.measure(docs, jobs.vocabulary()).collect()}
    assert found == {k: 0 if k < 16 else k for k in range(len(texts))}
