"""Repeated stretches of words, against a search over all pairs of places."""

import random
import re

import numpy as np

from almacen.llm.repetition import longest_repeats, quality_verdicts


def test_longest_repeats_equal_trying_all_places():
    draw = random.Random(2)
    for n in (0, 1, 2, 30, 80):
        symbols = [draw.randrange(3) for _ in range(n)]
        common = lambda i, j: next((k for k in range(n) if max(i, j) + k >= n or symbols[i + k] != symbols[j + k]), n)
        expected = [max((common(i, j) for j in range(n) if j != i), default=0) for i in range(n)]
        assert longest_repeats(np.array(symbols, np.uint64)).tolist() == expected


def test_figures_of_odd_texts(spark):
    """Texts made up for the test."""
    draw = random.Random(6)
    texts = [" ".join(draw.choice(["é#", "b", "cc", "d\n", "e\nb"]) for _ in range(n)) for n in (3, 20, 70)]
    texts += [None, "", " \n", " ".join(f"w{i}" for i in range(60)), "same line\nsame line\n\n\n"]
    found = quality_verdicts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert {r["doc_id"] for r in found if r["kept"]} == {6}
