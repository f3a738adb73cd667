"""Collocations, against counts made word by word."""

import random
import re
from collections import Counter

import pytest

from almacen.llm.collocations import FAN_OUT, SHARD_BYTES, _rounds, collocations, count_phrases

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def counted(rows):
    found = Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            for n in range(1, 5):
                found.update((lang or "und", *words[i : i + n]) for i in range(len(words) - n + 1))
    return found


def expected(rows, min_frequency, per_language):
    f = counted(rows)
    out = []
    for lang in {k[0] for k in f}:
        words = sum(c for k, c in f.items() if k[0] == lang and len(k) == 2)
        frequent = {k[1:]: c for k, c in f.items() if k[0] == lang and c >= min_frequency and len(k) > 2}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        ranked = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and inside(p, q) and 100 * c >= 80 * a for q, c in frequent.items()):
                continue
            parts = [(f[(lang, *p[:k])], f[(lang, *p[k:])]) for k in range(1, len(p))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for i, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:per_language]):
            out.append((lang, i + 1, phrase.decode(), -a, l, r, words, -score))
    return sorted(out)


def made_up_rows():
    """Made-up texts over few words, with fixed phrases, in several languages, and odd ones."""
    draw = random.Random(3)
    phrases = ["New York City", "of the", "a b a b", "ÉCOLE de commerce", "x\ty  z"]
    rows = []
    for i in range(200):
        words = [draw.choice([*phrases, "Tree", "house", "of", "york", "a", "é", "b.", "c,", "d\n"]) for _ in range(60)]
        rows.append((" ".join(words), draw.choice(["en", "en", "fr", None, "und"])))
    return [*rows, rows[0], rows[0], (None, "en"), ("", "en"), (" \n\t", "fr"), ("...", None), ("alone", "xx"), ("a " * 3000, "en")]


@pytest.mark.parametrize("per_language", [2000, 7])
def test_equals_counting_word_by_word(spark, per_language):
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, l, 1, "p") for t, l in rows], "text string, lang string, a int, phrase string")
    found = collocations(docs, min_frequency=30, per_language=per_language)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 30, per_language)


def test_several_rounds_count_the_same(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = count_phrases(docs, 5, shard_bytes=4000, fan_out=3).where("words > 0").collect()
    assert {(r["lang"], *r["phrase"].split(" ")): r["count"] for r in found} == {k: c for k, c in counted(rows).items() if c >= 5}


@pytest.mark.parametrize("gigabytes", [1, 10, 60, 70, 500])
def test_every_round_keeps_many_tasks_busy(gigabytes):
    shards = (gigabytes << 30) // SHARD_BYTES
    rounds = _rounds(shards, FAN_OUT)
    assert rounds[-1] == shards and rounds[0] >= 100
    assert all(b / a <= FAN_OUT for a, b in zip([1, *rounds], rounds))


def test_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
