"""Fingerprints of made-up texts before and after edits."""

import random

import pyarrow as pa
import pytest

from almacen.llm.fingerprints import compare_with, fingerprint, fingerprints, likeness


def prose(draw, words, letters="abcdefghijklmnop"):
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(words))


def likenesses(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, b string").select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    return [r[0] for r in rows.select(likeness("a", "b")).collect()]


@pytest.mark.parametrize("words", [60, 700, 9000])
def test_likeness_follows_the_share_that_stays(spark, words):
    draw = random.Random(words)
    text, other = prose(draw, words), prose(draw, words)
    keep = lambda share: text[: int(len(text) * share)] + other[int(len(text) * share) : len(text)]
    found = likenesses(spark, [(text, keep(s)) for s in (1.0, 0.9, 0.5, 0.0)])
    assert found[0] == 1 and found[1] > 0.75 and 0.3 < found[2] < 0.7 and found[3] < 0.1


def test_insertions_and_half_the_length(spark):
    draw = random.Random(1)
    text = prose(draw, 2000)
    half, moved = text[: len(text) // 2], "new words at the start " + text
    found = likenesses(spark, [(text, moved), (text, half), (half, text), (text, text[:100])])
    assert found[0] > 0.9 and 0.3 < found[1] < 0.7 and found[1] == found[2] and found[3] == 0


def test_odd_texts(spark):
    """Empty, missing, repeated and unspaced texts: equal texts agree, whatever stands beside them in a batch."""
    texts = ["", None, "a", "aaaa" * 900, "一二三" * 400, "é", "a"]
    found = fingerprints(pa.array(texts, pa.large_string()))
    assert found == [fingerprints(pa.array([t], pa.large_string()))[0] for t in texts]
    assert found[0] == found[1] == "0::" and found[2] == found[6]
    assert likenesses(spark, [("", None), ("a", ""), ("aaaa", "aaaa")]) == [1, 0, 1]
    assert spark.createDataFrame([], "t string").select(fingerprint("t")).count() == 0


def test_comparison_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", "a b c", "kept"), (1, "a b c", None, None)], "doc_id long, text string, other string, fingerprint_of string")
    found = compare_with(docs, {"other": "other"})
    assert found.columns == ["doc_id", "fingerprint_of", "fingerprint", "other_fingerprint", "near_other"]
    assert [(r["doc_id"], r["fingerprint_of"], r["near_other"]) for r in found.collect()] == [(1, "kept", 1), (1, None, 0)]
