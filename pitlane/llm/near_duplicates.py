"""Near-duplicate documents: a join on the Jaccard similarity of their word shingles.

MinHash bands propose which texts may be alike, and the groups that they
connect are compared text by text inside tasks.  A large group is cut into
blocks, and only blocks with a common band meet.  A comparison reads the
MinHash values of a pair a few at a time and drops the pair as soon as it is
unlikely to reach the threshold; what is left is verified on the full shingle
sets.  Pairs never leave a task: a text carries its number of links and one
link towards its class.  Equal texts are one text with a weight.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.components import connected_components
from pitlane.llm.ragged import gather, slices, span_hashes, text_bytes, words
from pitlane.llm.skew import spread_join
from pitlane.session import work_dir

SHINGLE = 5
BANDS, BAND_ROWS = 36, 6
# Texts of a large group are compared in blocks of about this many.
BLOCK = 512
# MinHash values that are compared before each decision to drop a pair.
STEPS = (24, 48, 96, 192)

_FACTORS = np.random.default_rng(7).integers(1, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending, and the n + 1 offsets; a shorter text is one shingle."""
    data, starts = text_bytes(column)
    first, last, offsets = words(data, starts)
    hashes, n = span_hashes(data, first, last), np.diff(offsets)
    count = np.where(n > 0, np.maximum(1, n - SHINGLE + 1), 0)
    begin = gather(offsets[:-1], count)
    row = np.repeat(np.arange(len(n)), count)
    own = span_hashes(hashes, begin, np.minimum(begin + SHINGLE, offsets[1:][row]))
    order = np.lexsort((own, row))
    own, row = own[order], row[order]
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (row[1:] != row[:-1])
    return own[new], np.searchsorted(row[new], np.arange(len(n) + 1))


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash values of every non-empty set."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    mixed = low ^ hashes.astype(np.uint32)
    begins = offsets[:-1][np.diff(offsets) > 0]
    out = np.zeros((len(begins), len(_FACTORS)), np.uint32)
    for k, factor in enumerate(_FACTORS):
        if len(begins):
            value = (mixed ^ np.uint32(k * 0x9E3779B1 & 0xFFFFFFFF)) * factor
            value ^= value >> np.uint32(15)
            out[:, k] = np.minimum.reduceat(value * np.uint32(0x2C1B3C6D), begins)
    return out


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For each step, the fewest equal values with which a pair may still reach the threshold.

    With all similarities equally likely beforehand, m of n equal values leave
    a Beta(m + 1, n - m + 1) distribution, whose upper tail is a binomial sum.
    """
    out = []
    for n in STEPS:
        tail = [sum(math.comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1)) for m in range(n + 1)]
        out.append(next(m for m, p in enumerate(tail) if p >= tolerance))
    return out


def _links(sets: np.ndarray, offsets: np.ndarray, side: np.ndarray, threshold: float, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Verified pairs of one block (all sides 0) or between two blocks (sides 0 and 1)."""
    marks = signatures(sets, offsets)
    size = np.diff(offsets)
    codes = np.unique(sets, return_inverse=True)[1]
    present = np.zeros(codes.max() + 1, bool)
    one, two = [], []
    for i in range(len(size)):
        j = np.flatnonzero(side > side[i]) if side.any() else np.arange(i + 1, len(size))
        # Sizes alone can rule out the threshold.
        j = j[np.minimum(size[j], size[i]) >= threshold * np.maximum(size[j], size[i])]
        equal, at = np.zeros(len(j), np.int64), 0
        for n, m in zip(STEPS, least):
            equal += (marks[j, at:n] == marks[i, at:n]).sum(1)
            j, equal, at = j[equal >= m], equal[equal >= m], n
        if len(j):
            present[codes[offsets[i] : offsets[i + 1]]] = True
            shared = np.add.reduceat(present[codes[gather(offsets[j], size[j])]].astype(np.int64), np.cumsum(size[j]) - size[j])
            present[codes[offsets[i] : offsets[i + 1]]] = False
            j = j[shared >= threshold * (size[j] + size[i] - shared) - 1e-9]
            one.append(np.full(len(j), i)), two.append(j)
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *one]), np.concatenate([empty, *two])


def _roots(n: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """A common member for all members that the pairs connect."""
    root = np.arange(n)
    while len(one):
        low = np.minimum(root[one], root[two])
        before = root.copy()
        np.minimum.at(root, root[one], low)
        np.minimum.at(root, root[two], low)
        root = root[root]
        if (root == before).all() and (root[one] == root[two]).all():
            break
    return root


def _tiles(members: DataFrame, folder: str, block: int) -> DataFrame:
    """Place the texts of large groups in blocks of about ``block``, once for every two blocks that share a band.

    Texts go to a block by the most common of their bands, so texts that may be
    alike tend to share one.  Input columns: node, component, blocks (their number), bands.
    Returns node, component, block, low and high.
    """
    spark = members.sparkSession
    banded = members.select("node", "component", "blocks", F.explode("bands").alias("band"))
    common = banded.groupBy("component", "band").agg(F.count("*").alias("n")).where("n > 1")
    banded.join(common, ["component", "band"]).write.parquet(f"{folder}/large")
    shared = spark.read.parquet(f"{folder}/large")
    # A common band's texts are dealt out in parts that are small beside a block, which keeps blocks even.
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("most.n") * 8 / block))
    placed = shared.groupBy("node", "component", "blocks").agg(F.max(F.struct("n", "band")).alias("most")).select(
        "node", "component", F.pmod(F.xxhash64("most.band", part), F.col("blocks")).cast("int").alias("block"))
    meeting = shared.select("node", "component", "band").join(placed, ["node", "component"]).groupBy("component", "band").agg(
        F.collect_set("block").alias("met")).select("component", "met").distinct()
    pairs = meeting.select("component", F.explode("met").alias("low"), "met").select(
        "component", "low", F.explode(F.filter("met", lambda b: b >= F.col("low"))).alias("high")).distinct()
    sides = pairs.withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
    return placed.join(sides, ["component", "block"]).select("node", "component", "block", "low", "high")


def near_duplicate_classes(documents: DataFrame, *, threshold: float = 0.8, tolerance: float = 1e-4, id_column: str = "doc_id",
                           text_column: str = "text", block: int = BLOCK) -> DataFrame:
    """Join documents whose sets of five-word shingles have a Jaccard similarity of ``threshold`` or more.

    A pair at the threshold shares no band with a probability of about 2e-5,
    and is dropped before its verification with one of about ``tolerance``.

    Texts without words, NULL ones included, are like no other.  Repeated rows
    are copies of each other.  Documents with a NULL id take part, but name a
    class only if it has no other id.  Other columns are left out.

    Returns:
        One row per document: the id, ``class_id`` (least id of all documents that
        links connect) and ``n_links`` (other documents that are alike, copies included).
    """
    spark = documents.sparkSession
    folder = f"{work_dir(spark)}/near-duplicates-{uuid.uuid4().hex}"
    least = least_matches(threshold, tolerance)
    text = documents[text_column].cast("string")
    rows = documents.select(documents[id_column].alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))

    def band(batches):
        for batch in slices(batches, 2, 2 << 20):
            sets, offsets = shingle_sets(batch.column(2))
            filled = np.diff(offsets) > 0
            marks = signatures(sets, offsets)
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(sets)))
            key = span_hashes(np.stack((np.diff(total[offsets]), np.diff(offsets).astype(np.uint64)), 1).reshape(-1),
                              2 * np.arange(len(filled)), 2 * np.arange(len(filled)) + 2).astype(np.int64)
            values = marks.reshape(-1).astype(np.uint64)
            begin = np.arange(0, len(values), BAND_ROWS)
            bands = span_hashes(values, begin, begin + BAND_ROWS) + np.tile(np.arange(BANDS, dtype=np.uint64), len(marks))
            bands = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(filled * BANDS))), pa.int32()), pa.array(bands.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(key, mask=~filled), bands], ["id", "text_key", "set_key", "bands"])

    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(band, f"id {kind}, text_key long, set_key long, bands array<long>").write.parquet(f"{folder}/bands")
    marked = spark.read.parquet(f"{folder}/bands")
    texts = marked.where("set_key is not null").groupBy("set_key").agg(
        F.min("text_key").alias("text_key"), F.count("*").alias("weight"), F.min("bands").alias("bands"), F.min("id").alias("id"))

    # Texts that share a band belong to one group of candidates.
    banded = texts.select("set_key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_key").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(banded.join(shared, "band").select(F.col("set_key").alias("a"), "b"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    member = groups.join(sizes, "component").withColumn("blocks", F.ceil(F.col("size") / block).cast("int"))
    alone = member.where("blocks = 1").select("node", "component", *(F.lit(0).alias(c) for c in ("block", "low", "high")))
    own = texts.select(F.col("set_key").alias("node"), "text_key", "weight", "bands")
    large = _tiles(member.where("blocks > 1").join(own, "node"), folder, block)
    tiled = alone.union(large).join(own.drop("bands"), "node")
    # Copies are merged before they are shuffled.
    full = rows.where("text is not null").select("text_key", "text").dropDuplicates(["text_key"]).join(tiled.select("text_key").distinct(), "text_key")
    # Small groups share tasks; their number follows the number of texts.
    tasks = max(1, math.ceil(groups.count() / (4 * block)))
    task = F.when((F.col("low") == 0) & (F.col("high") == 0), F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.xxhash64("component", "low", "high"))
    compared = tiled.join(full, "text_key").withColumn("task", task)

    def compare(table: pa.Table) -> pa.Table:
        group = np.stack([table.column(c).to_numpy() for c in ("component", "low", "high")])
        order = np.lexsort(group)
        cuts = np.flatnonzero(np.concatenate(([True], (np.diff(group[:, order]) != 0).any(0), [True])))
        out = []
        for a, b in zip(cuts, cuts[1:]):
            own = table.take(pa.array(order[a:b]))
            node, weight = own.column("node").to_numpy(), own.column("weight").to_numpy()
            low, high = own.column("low")[0].as_py(), own.column("high")[0].as_py()
            side = (own.column("block").to_numpy() != low).astype(np.int8) if low != high else np.zeros(len(node), np.int8)
            one, two = _links(*shingle_sets(own.column("text").combine_chunks()), side, threshold, least)
            links = np.bincount(one, weight[two], len(node)) + np.bincount(two, weight[one], len(node))
            out.append((node, node[_roots(len(node), one, two)], links.astype(np.int64)))
        return pa.table([np.concatenate(c) for c in zip(*out)], ["a", "b", "links"])

    compared.groupBy("task").applyInArrow(compare, "a long, b long, links long").write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    classes = connected_components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    placed = texts.select("set_key", "weight", "id").join(links.withColumnRenamed("a", "set_key"), "set_key", "left").join(
        classes.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", "id", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "set_key").alias("class"))
    # A class may hold a large share of all texts, and a text a large share of all documents.
    names = placed.groupBy("class").agg(F.min("id").alias("class_id"))
    named = spread_join(placed.drop("id"), names, ["class"], "set_key").drop("class")
    return spread_join(marked.select("id", "set_key"), named, ["set_key"], "id").select(
        F.col("id").alias(id_column), F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
