"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over those word beginnings that tell toxic examples
from others. An inverted index keeps, per term and block of examples, the
largest weight; whole blocks are passed over once their bound shows that they
hold no nearer example, so the cosines found are exact. Neighbours vote by
nearness, and few or distant ones leave a score close to the base rate.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 12_000
MAX_TERMS = 4096
MIN_EXAMPLES_PER_TERM = 4
MIN_CHI_SQUARE = 30.0
NEIGHBOURS = 15
THRESHOLD = 0.7

_BLOCK = 32
_PRIOR_VOTES = 0.5
_WORD = re.compile(r"\w{4,}")
_BEGINNINGS = (4, 5, 6)


def _terms(text: str) -> Counter:
    """How often words of a text begin with each stretch of 4 to 6 letters."""
    found: Counter = Counter()
    for word, n in Counter(_WORD.findall(text.lower())).items():
        for length in _BEGINNINGS:
            if len(word) >= length:
                found[word[:length]] += n
    return found


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many examples, and how many toxic ones, of a task hold each term."""
    held, toxic = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            terms = _terms(text.as_py())
            held.update(terms.keys())
            if label:
                toxic.update(terms.keys())
    columns = [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64()), pa.array([toxic[t] for t in held], pa.int64())]
    yield pa.RecordBatch.from_arrays(columns, names=["term", "df", "hits"])


class ExampleIndex:
    """Labelled examples by TF-IDF vector, searched exactly through block maxima."""

    def __init__(self, weights: dict[str, float], examples: list[tuple[int, int, str]]):
        """weights: inverse document frequency of each term. examples: id, label and text."""
        self._weights = weights
        self._heads = {term[: _BEGINNINGS[0]] for term in weights}
        vectors = [(self.vector(text), label, doc_id) for doc_id, label, text in examples]
        blank = [label for vector, label, _ in vectors if not vector]
        self.base_rate = (sum(label for _, label, _ in vectors) + 1) / (len(vectors) + 2)
        self.blank_rate = (sum(blank) + self.base_rate) / (len(blank) + 1)
        # Examples with the same leading term stand together, which keeps the block maxima tight.
        filled = sorted((v for v in vectors if v[0]), key=lambda v: (max(v[0], key=v[0].get), v[2]))
        self.ids = np.array([v[2] for v in filled], np.int64)
        self.labels = np.array([v[1] for v in filled], np.float64)
        self._n_blocks = -(-len(filled) // _BLOCK)
        postings: dict[str, list] = {}
        for at, (vector, _, _) in enumerate(filled):
            for term, weight in vector.items():
                postings.setdefault(term, []).append((at, weight))
        self._postings = {}
        for term, held in postings.items():
            at = np.array([a for a, _ in held])
            weight = np.array([w for _, w in held])
            blocks, starts = np.unique(at // _BLOCK, return_index=True)
            self._postings[term] = (at, weight, blocks, np.maximum.reduceat(weight, starts), np.append(starts, len(at)))

    def vector(self, text: str) -> dict[str, float]:
        heads, width = self._heads, _BEGINNINGS[0]
        words = [w for w in _WORD.findall(text.lower()) if w[:width] in heads]
        if not words:
            return {}
        counts = Counter(w[:n] for w in words for n in _BEGINNINGS if len(w) >= n)
        raw = {t: (1 + math.log(n)) * self._weights[t] for t, n in counts.items() if t in self._weights}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        return {t: w / norm for t, w in raw.items()}

    def nearest(self, vector: dict[str, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k nearest examples that share a term, nearest first, ties to smaller ids."""
        parts = [(w, *self._postings[t]) for t, w in vector.items() if t in self._postings]
        bounds = np.zeros(self._n_blocks)
        for w, _, _, blocks, most, _ in parts:
            bounds[blocks] += w * most
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        places, cosines, taken = np.zeros(0, np.int64), np.zeros(0), 0
        step = max(2, -(-k // _BLOCK))
        while taken < len(order) and (len(cosines) < k or bounds[order[taken]] >= cosines[-1] - 1e-12):
            chosen = np.zeros(self._n_blocks, bool)
            chosen[order[taken : taken + step]] = True
            scores = np.zeros(len(self.ids))
            for w, at, weight, blocks, _, starts in parts:
                for i in np.flatnonzero(chosen[blocks]):
                    scores[at[starts[i] : starts[i + 1]]] += w * weight[starts[i] : starts[i + 1]]
            new = np.flatnonzero(scores)
            places, cosines = np.concatenate([places, new]), np.concatenate([cosines, scores[new]])
            best = np.lexsort((self.ids[places], -cosines))[:k]
            places, cosines = places[best], cosines[best]
            taken += step
            step *= 2
        return places, cosines

    def score(self, text: str, k: int) -> tuple[float, list[dict]]:
        vector = self.vector(text)
        if not vector:
            return self.blank_rate, []
        places, cosines = self.nearest(vector, k)
        votes = cosines**2
        score = (votes @ self.labels[places] + _PRIOR_VOTES * self.base_rate) / (votes.sum() + _PRIOR_VOTES)
        shown = [{"doc_id": int(self.ids[p]), "similarity": float(c), "toxic": int(self.labels[p])} for p, c in zip(places[:3], cosines)]
        return float(min(1.0, score)), shown


def fit_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Index of at most max_examples labelled documents, chosen by a hash of their id.

    labels has doc_id and toxic; rows without a label are left out, and a
    document with several labels counts as toxic if one of them says so.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples).withColumnRenamed("doc_id", "example_id")
    # max_examples bounds the broadcast side.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("example_id"))
    rows = texts.select("doc_id", "toxic", F.coalesce("text", F.lit("")).alias("text")).persist()
    n, n_toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counted = rows.select("text", "toxic").mapInArrow(_count_terms, "term string, df bigint, hits bigint")
    counts = counted.groupBy("term").agg(F.sum("df").alias("df"), F.sum("hits").alias("hits"))
    expected = F.col("df") * F.lit(n_toxic / max(n, 1))
    spread = expected * F.lit(max(1 - n_toxic / max(n, 1), 1e-9)) * (1 - F.col("df") / F.lit(n + 1))
    telling = (
        counts.where(F.col("df") >= MIN_EXAMPLES_PER_TERM)
        .withColumn("chi", (F.col("hits") - expected) ** 2 / F.greatest(spread, F.lit(1e-9)))
        .where((F.col("chi") >= MIN_CHI_SQUARE) & (F.col("hits") > expected))
        .orderBy(F.desc("chi"), "term")
        .limit(MAX_TERMS)
    )
    weights = {r["term"]: 1 + math.log((n + 1) / (r["df"] + 1)) for r in telling.collect()}

    # Only the words that matter travel to the driver.
    heads = {t[: _BEGINNINGS[0]] for t in weights}

    @F.arrow_udf("string")
    def telling_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([" ".join(w for w in _WORD.findall(t.as_py().lower()) if w[: _BEGINNINGS[0]] in heads) for t in texts], pa.string())

    examples = [(r[0], r[1], r[2]) for r in rows.select("doc_id", "toxic", telling_words("text")).orderBy("doc_id").collect()]
    rows.unpersist()
    return ExampleIndex(weights, examples)


def toxicity(index: ExampleIndex, docs: DataFrame, neighbours: int = NEIGHBOURS):
    """Function from a text column to struct(score, evidence), for rows of docs' session."""
    held = docs.sparkSession.sparkContext.broadcast(index)
    evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))

    @F.arrow_udf("struct<score:double,evidence:array<struct<doc_id:bigint,similarity:double,toxic:int>>>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [held.value.score(t.as_py() or "", neighbours) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], evidence)], names=["score", "evidence"])

    return judge


def is_held_out(id_column: str = "doc_id"):
    """A third of all documents, by a hash of their id: their labels are never learned."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per input row: doc_id, held_out, score, predicted and the nearest examples as evidence.

    Null and empty texts, and those without a telling word, get the share of
    toxic ones among such examples. Without any label all scores are alike.
    Repeated rows are scored one by one; other columns are ignored.
    """
    index = fit_examples(docs, labels.where(~is_held_out()))
    scored = docs.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), toxicity(index, docs)("text").alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= THRESHOLD).cast("int").alias("predicted"), "t.evidence")
