"""Near-duplicate classes, against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from almacen.llm.near_duplicates import MIN_SIMILARITY, connected_components, near_duplicate_classes


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def counted_shingles(text):
    words = (text or "").split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else Counter()


def expected_classes(texts, shingles=shingles):
    """Smallest id of each class, by comparing all pairs."""
    sets = [shingles(t) for t in texts]
    size = lambda s: s.total() if isinstance(s, Counter) else len(s)
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and size(x & sets[j]) >= MIN_SIMILARITY * size(x | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return [root(i) for i in range(len(texts))]


def invented_texts():
    """Made-up word sequences: copies, near copies, chains of edits, and texts that share one long passage."""
    draw = random.Random(5)
    prose = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    texts = []
    for _ in range(12):
        words = prose(draw.randint(40, 300))
        for _ in range(5):
            texts.append(" ".join(words))
            words = list(words)
            words[draw.randrange(len(words))] = "changed"
    passage = prose(300)
    texts += [" ".join(passage + prose(140)) for _ in range(120)]
    texts += [texts[-1] + " end", texts[-1] + "  end", texts[-2] + " end"]
    return [*texts, None, "", " \n", "one two", "one two", "one  two", "one two three"]


@pytest.mark.parametrize(("small_group", "band_rows"), [(32, 6), (4, 2)])
def test_equals_comparing_all_pairs(spark, small_group, band_rows):
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, class_id string")
    found = near_duplicate_classes(docs, small_group=small_group, band_rows=band_rows).collect()
    assert len(found) == len(texts)
    assert [r["class_id"] for r in sorted(found, key=lambda r: r["doc_id"])] == expected_classes(texts)


def test_weights_compare_how_often_shingles_occur(spark):
    """Made-up sentences, each said between 1 and 12 times: equal as sets of shingles, but not by their counts."""
    draw = random.Random(8)
    sentences = [" ".join(f"w{draw.randrange(5000)}" for _ in range(30)) for _ in range(6)]
    texts = [" ".join([s] * n) for s in sentences for n in (1, 2, 3, 7, 8, 12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicate_classes(docs, weighted=True).collect()
    classes = [r["class_id"] for r in sorted(found, key=lambda r: r["doc_id"])]
    assert classes == expected_classes(texts, counted_shingles)
    assert classes != expected_classes(texts)


def test_components_of_a_long_chain_and_a_star(spark, tmp_path):
    chain, star = [(i, i + 1) for i in range(100, 140)], [(7, i) for i in range(8, 60)]
    links = spark.createDataFrame([*chain, *star, (3, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links, str(tmp_path)).collect()}
    assert found == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(8, 60)}}


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicate_classes(docs).collect()} == {(1, 1), (2, 1), (3, 3)}
    assert near_duplicate_classes(docs.where("false")).count() == 0
