"""Mixing of sources with uneven sizes."""

import random
from collections import defaultdict

import pytest

from almacen.llm.mixing import mix_documents, taken_words


def test_sources_come_near_their_targets(spark):
    draw = random.Random(8)
    rows = [(i, draw.choice(["a", "b", "b", "b", "c", None]), "w " * draw.randint(0, 60)) for i in range(1500)]
    docs = spark.createDataFrame([*rows, (None, "a", None)], "doc_id long, source string, text string")
    found = taken_words(mix_documents(docs)).collect()
    source = {None: "a", **{i: s for i, s, _ in rows}}
    assert len(found) == len(rows) + 1
    taken, target, total = defaultdict(int), {}, 0
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
        total += r["size"]
    assert sum(target.values()) == pytest.approx(total)
    assert all(taken[s] == pytest.approx(target[s], rel=0.02) for s in target)
