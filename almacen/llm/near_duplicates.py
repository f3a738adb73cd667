"""Near-duplicate documents by DartMinHash signatures.

Each five-word shingle throws darts at the plane of rank and signature
coordinate; a hash decides where they land, so equal shingles throw alike. The
earliest dart at each coordinate forms the signature, and two texts agree at a
coordinate as often as their shingles overlap. Darts are thrown rank band by
rank band until every coordinate is hit, which takes few of them however long
the text is. Texts that agree on a band of coordinates are compared exactly.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from almacen.llm.text_blocks import Block, Hasher, mix, text_blocks, words_of
from almacen.session import checkpoint_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 30
BAND_ROWS = 6
SMALL_GROUP = 32

_FIRST_RANK = 0.125
_LATEST = np.uint64(2**64 - 1)


def shingle_sets(block: Block, weighted: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle of a block, in order of row and hash.

    A text of fewer than five words has one shingle, all its words. With
    ``weighted``, the n-th occurrence of a shingle counts as a shingle of its
    own, so that overlaps compare counts.
    """
    words = words_of(block)
    n_rows = len(block.offsets) - 1
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = Hasher(block.data).of(words.start, words.end)
    edges = np.searchsorted(words.row, np.arange(n_rows + 1))
    counts = np.diff(edges)
    place = np.arange(len(hashes)) - edges[words.row]
    starts = np.flatnonzero(place <= np.maximum(counts[words.row] - SHINGLE_WORDS, 0))
    row = words.row[starts]
    joined = np.zeros(len(starts), np.uint64)
    for i in range(SHINGLE_WORDS):
        at = np.minimum(starts + i, len(hashes) - 1)
        joined = mix(joined + np.where(starts + i < edges[row + 1], hashes[at], np.uint64(i + 1)))
    order = np.lexsort((joined, row))
    row, joined = row[order], joined[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (joined[1:] != joined[:-1])
    if not weighted:
        return row[fresh], joined[fresh]
    nth = np.arange(len(row)) - np.maximum.accumulate(np.where(fresh, np.arange(len(row)), 0))
    return row, mix(joined + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def signatures(row: np.ndarray, shingles: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """One signature of size coordinates per row: the earliest dart at each coordinate."""
    earliest = np.full(n_rows * size, _LATEST)
    waiting = np.bincount(row, minlength=n_rows) > 0
    start, width, band = 0.0, _FIRST_RANK, 0
    while waiting.any():
        active = waiting[row]
        thrower, thrown_by = shingles[active], row[active]
        draw = mix(thrower ^ mix(np.array([band + 1], np.uint64)))
        # The number of darts in a band follows a Poisson law of mean width.
        uniform = (draw >> np.uint64(11)).astype(np.float64) / 2.0**53
        hit = np.flatnonzero(uniform > math.exp(-width))
        darts = np.searchsorted(_poisson_steps(width), uniform[hit])
        source = np.repeat(hit, darts)
        nth = np.arange(len(source)) - np.repeat(np.cumsum(darts) - darts, darts)
        landed = mix(draw[source] + (nth.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))
        coordinate = (mix(landed) % np.uint64(size)).astype(np.int64)
        # Rank band, rank within it, and a mark of the dart, in order of weight.
        dart = (np.uint64(band) << np.uint64(59)) | (landed >> np.uint64(5))
        np.minimum.at(earliest, thrown_by[source] * size + coordinate, dart)
        waiting &= (earliest.reshape(n_rows, size) == _LATEST).any(axis=1)
        start, band = start + width, band + 1
        width = start
    return earliest.reshape(n_rows, size)


def _poisson_steps(mean: float) -> np.ndarray:
    """P(N <= n) for n = 0, 1, ... until it leaves no room."""
    steps, term, total, n = [], math.exp(-mean), 0.0, 0
    while n < 10 or n < 2 * mean or term > 1e-18:
        total += term
        steps.append(total)
        n += 1
        term *= mean / n
    return np.array(steps)


def _fingerprints(weighted: bool, bands: int, band_rows: int):
    """Per text: two hashes of its shingle set, and a key for each band of its signature."""

    @F.arrow_udf("struct<a:bigint,b:bigint,bands:array<bigint>>")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sums, keys, present = [], [], []
            for block in text_blocks(texts):
                n = len(block.offsets) - 1
                row, shingles = shingle_sets(block, weighted)
                total = np.zeros((2, n), np.uint64)
                np.add.at(total[0], row, shingles)
                np.add.at(total[1], row, mix(shingles))
                signature = signatures(row, shingles, n, bands * band_rows).reshape(n, bands, band_rows)
                key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (n, bands))
                for i in range(band_rows):
                    key = mix(key + signature[:, :, i])
                sums.append(total.view(np.int64))
                keys.append(key.view(np.int64))
                present.append(np.bincount(row, minlength=n) > 0)
            if not sums:
                yield pa.array([], pa.struct([("a", pa.int64()), ("b", pa.int64()), ("bands", pa.list_(pa.int64()))]))
                continue
            a, b = np.concatenate(sums, axis=1)
            empty = ~np.concatenate(present)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(keys).ravel()), bands).cast(pa.list_(pa.int64()))
            yield pa.StructArray.from_arrays([pa.array(a), pa.array(b), lists], names=["a", "b", "bands"], mask=pa.array(empty))

    return fingerprint


def _shingle_column(weighted: bool):
    """The shingles of each text as sorted 32-bit hashes."""

    @F.arrow_udf("binary")
    def shingles_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for block in text_blocks(texts):
                row, shingles = shingle_sets(block, weighted)
                edges = np.searchsorted(row, np.arange(len(block.offsets)))
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                found.extend(short[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:]))
            yield pa.array(found, pa.binary())

    return shingles_of


def _similarity(left, right):
    @F.arrow_udf("double")
    def similarity(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lefts, rights in batches:
            found = []
            for x, y in zip(lefts, rights):
                x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = np.count_nonzero(both[1:] == both[:-1])
                found.append(common / max(len(both) - common, 1))
            yield pa.array(found, pa.float64())

    return similarity(left, right)


def _shingles_in(sets):
    @F.arrow_udf("array<int>")
    def unpack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for held in batches:
            yield pa.array([np.frombuffer(x.as_buffer(), np.int32) for x in held], pa.list_(pa.int32()))

    return unpack(sets)


def rare_shingles(sets: DataFrame, min_similarity: float) -> DataFrame:
    """member and shingle: enough of each member's shingles that any two similar members have one in common.

    All members take theirs in the same order, the rarest first. What many
    texts share comes last, so texts that share no more than that part company.
    """
    shingles = sets.select("member", F.explode(_shingles_in("member_set")).alias("shingle"))
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("n"))
    ranked = shingles.join(counts, "shingle").groupBy("member").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("all"))
    size = F.size("all")
    enough = (size - F.ceil(min_similarity * size - F.lit(1e-9)) + 1).cast("int")
    return ranked.select("member", F.explode(F.slice("all", 1, enough)["shingle"]).alias("shingle"))


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """node and component (its smallest node) of an undirected graph given as links a, b.

    Every round ties each node's neighbours to the smallest among them, first
    the larger ones and then the rest, until all links lead to the smallest
    node. Rounds are written to folder, so a lost executor repeats one at most.
    """
    spark = links.sparkSession
    order = lambda a, b: [F.greatest(a, b).alias("u"), F.least(a, b).alias("v")]
    edges = links.where("a != b").select(*order(F.col("a"), F.col("b"))).distinct()
    before, n = None, 0
    while True:
        seen = Observation()
        code = F.xxhash64("u", "v").cast("decimal(38,0)")
        edges.observe(seen, F.count("*").alias("n"), F.sum(code).alias("code")).write.parquet(f"{folder}/links-{n}")
        edges, found = spark.read.parquet(f"{folder}/links-{n}"), seen.get
        if found == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before, n = found, n + 1
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(*order(F.col("v"), F.col("m")))
        edges = small.union(least.select("u", F.col("m").alias("v"))).where("u != v").distinct()


def near_duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_similarity: float = MIN_SIMILARITY,
    weighted: bool = False,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    small_group: int = SMALL_GROUP,
) -> DataFrame:
    """doc_id and class_id, the smallest doc_id among documents linked by similarity.

    One row per distinct id. Two texts are linked if their sets of five-word
    shingles overlap by min_similarity or more; classes are the connected
    components. Texts without a word are like no other. Rows without an id are
    left out; other columns are ignored.

    Texts with equal shingles are represented by one of them, and the texts of a
    group are compared with one leader. Where some end up in other classes, a
    small group is compared across classes; texts of larger ones are grouped
    anew by their rare shingles first. No link is lost, although groups are not
    multiplied out.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/almacen/near-duplicates-{uuid.uuid4().hex[:12]}"

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    prints = kept(texts.select("doc_id", _fingerprints(weighted, bands, band_rows)("text").alias("f")).select("doc_id", "f.*"), "prints")
    twins = kept(prints.where("a is not null").groupBy("a", "b").agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("twin")), "twins")

    first = F.xxhash64("member")

    def led(groups: DataFrame, name: str) -> DataFrame:
        """Members of groups of two or more, each with its group's size and leader."""
        leaders = groups.groupBy("group").agg(F.min_by("member", first).alias("leader"), F.count("*").alias("n")).where("n > 1")
        return kept(groups.join(leaders, "group"), name)

    members = led(twins.select(F.explode("bands").alias("group"), F.col("twin").alias("member")), "members")
    wanted = members.select(F.col("member").alias("doc_id")).distinct()
    sets = kept(texts.join(wanted, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", _shingle_column(weighted)("text").alias("set")), "sets")
    set_of = lambda side: sets.select(F.col("doc_id").alias(side), F.col("set").alias(f"{side}_set"))

    def similar(one: str, other: str, pairs: DataFrame) -> DataFrame:
        compared = pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct().join(set_of("a"), "a").join(set_of("b"), "b")
        return compared.where(_similarity(F.col("a_set"), F.col("b_set")) >= min_similarity).select("a", "b")

    def joined(classes: DataFrame | None, links: DataFrame, name: str) -> DataFrame:
        """Classes after more links, which are written first."""
        links = kept(links, f"links-{name}")
        known = links if classes is None else links.union(classes.select("node", "component"))
        return connected_components(known, f"{folder}/classes-{name}")

    def unsettled(groups: DataFrame, classes: DataFrame, name: str) -> DataFrame:
        """Members of groups that hold several classes, with their own class and the leader's; groups of equal members count once."""
        placed = groups.join(classes.withColumnRenamed("node", "member"), "member", "left").select("group", "member", "n", F.coalesce("component", "member").alias("class"))
        held = placed.groupBy("group").agg(F.min("class").alias("least"), F.max("class").alias("most"), F.min_by("class", first).alias("main"), F.bit_xor(first).alias("held"), F.min("member").alias("one"))
        mixed = held.where("least != most").groupBy("held", "one").agg(F.min(F.struct("group", "main")).alias("g")).select("g.*")
        return kept(placed.join(mixed, "group"), name)

    def across(groups: DataFrame) -> DataFrame:
        """Pairs of different classes within a group; members of the main class do not meet each other."""
        other = groups.select("group", F.col("member").alias("other"), F.col("class").alias("other_class"))
        return groups.where("class != main").join(other, "group").where("class != other_class and (other_class = main or member < other)")

    classes = joined(None, similar("member", "leader", members.where("member != leader")), "led")
    mixed = unsettled(members, classes, "mixed")
    large = mixed.where(F.col("n") > small_group).select("member").distinct().join(set_of("member"), "member")
    regrouped = led(rare_shingles(large, min_similarity).select(F.col("shingle").alias("group"), "member"), "regrouped")
    found = similar("member", "leader", regrouped.where("member != leader")).union(similar("member", "other", across(mixed.where(F.col("n") <= small_group))))
    classes = joined(classes, found, "regrouped")
    # Near copies share many rare shingles; gathered by class, each pair meets once and not for every shingle.
    rest = unsettled(regrouped, classes, "rest").select(F.col("main").alias("group"), "member", "class", "main").distinct()
    classes = joined(classes, similar("member", "other", across(rest)), "rest")

    by_text = prints.select("doc_id", "a", "b").join(twins.select("a", "b", "twin"), ["a", "b"], "left")
    placed_docs = by_text.join(classes, F.col("twin") == F.col("node"), "left")
    return placed_docs.groupBy("doc_id").agg(F.min(F.coalesce("component", "twin", "doc_id")).alias("class_id"))
