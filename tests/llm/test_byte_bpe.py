"""Encoding by halves and counting after edits, against encoding the whole text at once."""

import random

import pytest

from almacen.llm.byte_bpe import ByteBpe, encode_documents, read_vocabulary
from almacen.llm.token_counts import Edit, TokenTree, count_after_edits


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def made_up_texts():
    """Invented texts with runs of white space, digits, symbols, accents and no spaces at all."""
    draw = random.Random(3)
    pieces = ["word", " ", "  ", "\n", "\n\n ", "don't", "1234", "é", "😀", "#!", "\t", " the", "x" * 30]
    return ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 400))) for _ in range(40)] + ["", " " * 300, "a" * 500]


def test_halves_equal_the_whole(vocabulary):
    whole, halved = ByteBpe(vocabulary), ByteBpe(vocabulary, leaf_chars=32)
    for text in made_up_texts():
        ids = halved.encode(text)
        assert ids.tolist() == whole.encode(text).tolist()
        assert halved.decode(ids).decode() == text


def test_counts_after_edits_equal_counting_anew(vocabulary):
    codec, draw = ByteBpe(vocabulary), random.Random(4)
    for text in made_up_texts():
        tree = TokenTree(codec, text, segment_chars=16)
        for _ in range(12):
            start, length, new = draw.randint(0, len(text) + 3), draw.randint(0, 40), draw.choice(["", " ", "new words", "\n", "1"])
            tree.apply(Edit(start, length, new))
            text = text[:start] + new + text[start + length :]
            assert tree.text == text
            assert tree.n_tokens == len(codec.encode(text))


def test_missing_texts_and_edits(spark):
    rows = [(1, "a b", [(0, 1, "cc")]), (1, "a b", [(0, 1, "cc")]), (None, None, None), (2, "", [(5, None, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,length:int,new:string>>")
    assert sorted(bytes(r["decoded"]) for r in encode_documents(docs).collect()) == [b"", b"", b"a b", b"a b"]
    assert sorted(r["text"] for r in count_after_edits(docs).collect()) == ["", "", "cc b", "cc b"]
    assert encode_documents(docs.where("false")).count() == 0
