"""Removal of repeated passages, against a count of all windows."""

import random
import re
from collections import Counter

import pytest

from almacen.llm.repeated_text import remove_repeats
from corpus_pipeline import remove_repeated_passages


def expected(texts, least):
    """n_removed, n_spans and the bytes kept, by counting every window of every text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + least] for d in data for i in range(len(d) - least + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - least + 1):
            if seen[d[i : i + least]] > 1:
                gone[i : i + least] = [True] * least
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up_texts(seed, least):
    """Invented texts that share passages of lengths around the limit."""
    draw = random.Random(seed)
    prose = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    passages = [prose(draw.randint(least - 3, 3 * least)) for _ in range(5)]
    texts = []
    for _ in range(60):
        parts = [draw.choice([prose(draw.randint(0, 2 * least)), draw.choice(passages), draw.choice(passages)[draw.randint(0, 9) :]]) for _ in range(4)]
        texts.append("".join(parts))
    # Equal ends, each a little too short or just long enough to count.
    ends = [prose(least) + passages[0][-n:] for n in (least // 2, least - 1, least) for _ in range(2)]
    return [*texts, *ends, texts[0], texts[0], None, None, "", "a" * (3 * least), "ab" * least, prose(least)]


@pytest.mark.parametrize(("least", "group_rows"), [(50, 1024), (400, 1024), (80, 3)])
def test_equals_counting_every_window(spark, least, group_rows):
    texts = made_up_texts(least, least)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeats(docs, min_bytes=least, group_rows=group_rows).collect()}
    assert [rows[i] for i in range(len(texts))] == expected(texts, least)


def test_repeated_rows_null_ids_and_other_columns(spark):
    text = "".join(random.Random(1).choice("abcdefgh ") for _ in range(500))
    rows = [(None, text, 7, 1), (None, text, 7, 1), (3, "short", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a int, spans int")
    out = remove_repeats(docs)
    assert out.columns == ["doc_id", "text", "a", "spans", "n_bytes", "n_removed", "n_spans", "kept"]
    assert sorted((r["n_bytes"], r["n_removed"]) for r in out.collect()) == [(5, 0), (500, 500), (500, 500)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("group_rows", [1024, 3])
def test_short_passages_of_many_words(spark, group_rows):
    """Invented texts that share passages around the limit of 20 words, against a count of all windows of words."""
    draw, least = random.Random(5), 20
    prose = lambda n: [draw.choice("a bé c dd e".split()) + draw.choice(["", "x", "yz"]) for _ in range(n)]
    passages = [prose(n) for n in (19, 20, 21, 45)]
    texts = [draw.choice([" ", "\n", "  "]).join(prose(draw.randint(0, 30)) + draw.choice(passages) + prose(draw.randint(0, 30)) + draw.choice(passages)[draw.randint(0, 3) :]) for _ in range(40)]
    texts += ["", None, "a " * 50]
    words = [list(re.finditer(r"[^ \n]+", t or "")) for t in texts]
    windows = [[tuple(w.group() for w in row[i : i + least]) for i in range(len(row) - least + 1)] for row in words]
    seen = Counter(w for row in windows for w in row)
    kept = []
    for text, row, starts in zip(texts, words, windows):
        gone = {c for i, w in enumerate(starts) if seen[w] > 1 for c in range(row[i].start(), row[i + least - 1].end())}
        kept.append("".join(c for i, c in enumerate(text or "") if i not in gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: bytes(r["kept"]).decode() for r in remove_repeats(docs, min_bytes=10_000, group_rows=group_rows, min_words=least).collect()}
    assert [found[i] for i in range(len(texts))] == kept


def test_corpus_loses_repeated_passages_of_over_50_words(spark):
    """Invented words: 51 of them go although they have under 400 bytes, 50 stay, and 400 bytes go however few the words."""
    draw = random.Random(2)
    word = lambda n: "".join(draw.choice("abcdefgh") for _ in range(n))
    over, just, long = " ".join(word(5) for _ in range(51)), " ".join(word(5) for _ in range(50)), " ".join(word(40) for _ in range(10))
    texts = [f"{word(9)} {p} {word(9)}" for p in (over, just, long) for _ in range(2)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in remove_repeated_passages(spark, docs, "").collect()}
    left = [t.replace(over, "") for t in texts[:4]]
    assert [found[i] for i in range(4)] == [(t, len(t)) for t in left]
    assert all(found[i][1] < 30 for i in (4, 5))
