"""The stages from raw documents to tokens. All texts are made up for the test."""

import os
import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int, copy string, copies string, row_key string"


def prose(seed, n=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "c", "d", "k") for i, t, s in texts], DOCS)


def test_one_of_near_copies_stays(spark):
    text = prose(1)
    docs = documents(spark, [(1, text, "a"), (2, text + " end", "a"), (2, text, "a"), (3, prose(2), "a"), (3, prose(2), "a"), (None, prose(3), "a"), (5, None, "a"), (6, "", "a")])
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    rows = [r["text"] for r in kept.collect()]
    assert len(rows) == 5 and sum(r is not None and r.startswith(text) for r in rows) == 1


def test_repeated_passages_go(spark):
    shared = prose(4, 60)
    docs = documents(spark, [(1, f"{prose(5)} {shared} one", "a"), (2, f"two {shared} {prose(6)}", "a"), (3, prose(7), "a"), (4, None, "a")])
    kept = {r["doc_id"]: r for r in pipeline.remove_repeated_passages(spark, docs, "").collect()}
    assert all(shared not in (r["text"] or "") for r in kept.values()) and prose(5) in kept[1]["text"]
    assert kept[3]["text"] == prose(7) and kept[4]["text"] is None and kept[1]["n_chars"] == len(kept[1]["text"])


def test_no_source_goes_beyond_three_copies(spark):
    docs = documents(spark, [(i, prose(i, 50), "small") for i in range(4)] + [(i, prose(i, 50), "zbig") for i in range(10, 90)])
    mixed = pipeline.mix_by_source(spark, docs, "")
    assert mixed.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert [counts[i] for i in range(4)] == [3] * 4 and max(counts.values()) == 3


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_tokens_decode_to_the_text(spark):
    docs = documents(spark, [(1, "Ñandú, 3.14\n\n  ok", "a"), (2, None, "a"), (3, "", "a")])
    rows = {r["doc_id"]: r for r in pipeline.to_tokens(spark, docs, "").collect()}
    assert all(r["round_trip"] and r["n_tokens"] == len(r["token_ids"]) for r in rows.values()) and rows[1]["n_tokens"] > 3


def test_toxic_documents_go(spark, tmp_path):
    """Every fifth text holds invented swearwords; labels cover most of them."""
    draw = random.Random(9)
    texts = [(i, prose(i, 40) + (" zzgrobnik zzfraxel " + draw.choice(["zzmurk", "zzpelt"]) if i % 5 == 0 else ""), "a") for i in range(600)]
    docs = documents(spark, texts)
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(450)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i in range(600) if i % 5}


def test_an_empty_table_passes_every_stage(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("false")
    for _, stage in pipeline.STAGES:
        found = stage(spark, docs, small_dir)
        assert found.count() == 0
