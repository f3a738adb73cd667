"""Search for labelled examples, against all cosines; texts are made up for the test."""

import random

from almacen.llm.toxicity import ExampleIndex, score_documents


def test_nearest_examples_equal_all_cosines():
    draw = random.Random(9)
    words = [f"{a}{b}cd" for a in "efghijkl" for b in "aeiou"]
    weights = {w: 1 + draw.random() for w in words}
    text = lambda: " ".join(draw.choice(words) for _ in range(draw.randint(1, 12)))
    examples = [(i, i % 2, text()) for i in range(400)]
    index = ExampleIndex(weights, examples)
    for _ in range(30):
        query = index.vector(text())
        cosines = sorted((sum(w * index.vector(t).get(k, 0) for k, w in query.items()) for _, _, t in examples), reverse=True)[:15]
        _, found = index.nearest(query, 15)
        assert all(abs(a - b) < 1e-9 for a, b in zip(found, cosines, strict=True) if b > 0)


def test_held_out_texts_are_told_apart(spark):
    draw = random.Random(10)
    calm, rude = [f"calm{i}" for i in range(40)], ["grobword", "nastything", "vileterm"]
    text = lambda toxic: " ".join([*draw.choices(calm, k=20), *(rude if toxic else [])])
    docs = spark.createDataFrame([*((i, text(i % 4 == 0)) for i in range(600)), (1000, None), (1001, "")], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 = 0) toxic").where("doc_id < 600")
    found = score_documents(docs, labels).collect()
    assert len(found) == 602 and any(r["held_out"] for r in found)
    assert all(r["predicted"] == (r["doc_id"] % 4 == 0) for r in found if r["held_out"] and r["doc_id"] < 600)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert len({r["score"] for r in score_documents(docs, labels.where("false")).collect()}) == 1
