"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures.

A document's set holds its distinct word shingles.  Its signature has 32 slots of
eight bits, cut into four chunks of eight slots.  If two signatures differ in at
most 11 slots, some chunk differs in at most two.  So every chunk is listed once
for each pair of slots left out, and such documents share at least one of the
112 keys.  Documents that share keys form candidate groups, within which links
are confirmed on full sets.

Hot groups stay cheap.  Equal sets are collapsed first.  A group's most frequent
set is compared with every member, and only members not linked to it are compared
with the rest, in blocks.  Blocks return links that join separate parts, not all
pairs.

Defined results: A-Z are lower-cased; a text with fewer words than a shingle has
its whole word sequence as its only shingle; a null or wordless text has no
shingles and is linked with nothing; repeated rows count as exact copies; a row
with a null id takes part, and is kept only if nothing in its component has an id.
Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.llm.components import components
from newsframe.llm.tables import merge_join, scan_texts, stored
from newsframe.llm.textarrays import Texts, mix
from newsframe.operators.common import fits_broadcast, join_lookup

CHUNKS, CHUNK_SLOTS, ERRORS = 4, 8, 2
SLOTS = CHUNKS * CHUNK_SLOTS
# Documents in one group are compared on full sets if at most so many slots differ.
CHECKED_DISTANCE = 18
# Shingles of either side of a comparison task; every set counts as at least SET_COST more.
BLOCK_SHINGLES = 250_000
SET_COST = 64
# Up to so many grouped sets, about 100 bytes each, are sent to all executors to find their texts.
BROADCAST_SETS = 200_000

_FACTORS = np.random.default_rng(71).integers(1, 1 << 63, SLOTS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and their offsets."""
    starts, offsets = texts.word_spans()
    hashes = texts.word_hashes(starts, lower=True)

    def joined(first: np.ndarray, length: int) -> np.ndarray:
        out = np.full(len(first), length, np.uint64)
        for k in range(length):
            out = mix(out * np.uint64(0x100000001B3) + hashes[first + k])
        return out

    rolling = joined(np.arange(max(0, len(hashes) - words + 1)), words)
    sets = []
    for first, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - first >= words:
            sets.append(np.unique(rolling[first : end - words + 1]))
        else:
            sets.append(joined(np.array([first]), end - first) if end > first else rolling[:0])
    sizes = [len(s) for s in sets]
    return np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def set_hashes(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for each set, 0 for empty ones."""
    node = np.zeros(len(offsets) - 1, np.uint64)
    full = offsets[:-1] < offsets[1:]
    if full.any():
        node[full] = mix(np.add.reduceat(mix(flat ^ np.uint64(0x5851F42D4C957F2D)), offsets[:-1][full]))
    return node.view(np.int64)


def shingled(docs: DataFrame, words: int) -> DataFrame:
    """Replace the text by its set's hash ``node`` and its sorted ``shingles``."""
    def each(texts: Texts) -> list:
        flat, offsets = shingle_sets(texts, words)
        lists = pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))
        return [set_hashes(flat, offsets), lists.cast(pa.list_(pa.int64()))]

    return scan_texts(docs, lambda: each, "node long, shingles array<long>", keep_text=False,
                      spread=False)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Add ``n_shingles``, the set's hash ``node`` and its ``signature`` (one long a chunk)."""
    def each(texts: Texts) -> list:
        flat, offsets = shingle_sets(texts, words)
        full = offsets[:-1] < offsets[1:]
        slots = np.zeros((texts.count, SLOTS), np.uint8)
        for k, factor in enumerate(_FACTORS if full.any() else []):
            least = np.minimum.reduceat(flat * factor, offsets[:-1][full])
            slots[full, k] = mix(least) & np.uint64(255)
        chunks = pa.ListArray.from_arrays(
            pa.array(np.arange(texts.count + 1, dtype=np.int32) * CHUNKS),
            pa.array(slots.view(np.int64).reshape(-1)))
        return [np.diff(offsets), set_hashes(flat, offsets), chunks]

    return scan_texts(docs, lambda: each, "n_shingles long, node long, signature array<long>",
                      keep_text=False)


def chunk_keys(signature: Column) -> Column:
    """Keys of every chunk with each choice of left-out slots."""
    keys = []
    for chunk in range(CHUNKS):
        for gone in combinations(range(CHUNK_SLOTS), ERRORS):
            mask = sum(255 << 8 * s for s in range(CHUNK_SLOTS) if s not in gone)
            mask -= (mask >> 63) << 64
            keys.append(F.xxhash64(F.lit(len(keys)), signature[chunk].bitwiseAND(F.lit(mask))))
    return F.array(*keys)


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``node, grp`` for sets that share keys, directly or through others."""
    keyed = sets.select("node", F.explode(chunk_keys(F.col("signature"))).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("last"))
    shared = shared.where("a != last").select("key", "a")
    edges = merge_join(keyed.withColumnRenamed("node", "b"), shared, "key").where("a != b")
    return components(edges.select("a", "b")).withColumnRenamed("component", "grp")


def link_block(rows: pa.Table, percent: int) -> pa.Table:
    """Links between a block's probes and its other sets that join separate parts."""
    node = rows["node"].to_numpy()
    probe = rows["probe"].to_numpy(zero_copy_only=False)
    shingles = rows["shingles"].combine_chunks()
    bounds = shingles.offsets.to_numpy().astype(np.int64)
    flat = shingles.flatten().to_numpy().view(np.uint64)  # as they were sorted
    bounds = bounds - bounds[0]
    sizes = np.diff(bounds)
    slots = rows["signature"].combine_chunks().flatten().to_numpy().reshape(-1, CHUNKS).view(np.uint8)
    part = np.where(rows["core"].to_numpy(zero_copy_only=False), np.int64(-1),
                    np.unique(node, return_inverse=True)[1])
    others = np.flatnonzero(~probe)
    links = []
    for p in np.flatnonzero(probe):
        own = flat[bounds[p] : bounds[p + 1]]
        near = others[(part[others] != part[p])
                      & (100 * np.minimum(sizes[others], sizes[p]) >= percent * np.maximum(sizes[others], sizes[p]))]
        distance = (slots[near] != slots[p]).sum(1)
        near = near[np.argsort(distance, kind="stable")][: int((distance <= CHECKED_DISTANCE).sum())]
        step = 4
        while len(near):
            now, near = near[:step], near[step:]
            step *= 4
            values = np.concatenate([flat[bounds[i] : bounds[i + 1]] for i in now])
            place = np.minimum(np.searchsorted(own, values), len(own) - 1)
            ends = np.concatenate([[0], np.cumsum(sizes[now])])[:-1]
            common = np.add.reduceat((own[place] == values).astype(np.int64), ends)
            for i in now[100 * common >= percent * (sizes[now] + sizes[p] - common)]:
                if part[i] != part[p]:
                    links.append((node[p], node[i]))
                    low, high = sorted((part[i], part[p]))
                    part[part == high] = low
            near = near[part[near] != part[p]]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def confirmed_links(members: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect each group's sets exactly as all true links would.

    ``members``: ``grp, node, signature, shingles``; ``pivots``: ``grp`` and, as ``pivot``,
    ``node`` and ``shingles`` of the set that all others of its group are compared with first.
    """
    common = F.size(F.array_intersect("shingles", "pivot.shingles"))
    union = F.size("shingles") + F.size("pivot.shingles") - common
    compared = stored(merge_join(members, pivots, "grp").select(
        "grp", "node", "signature", "shingles", F.col("pivot.node").alias("a"),
        (100 * common >= percent * union).alias("core")), "compared")

    weight = F.size("shingles").cast("long") + SET_COST
    blocks = compared.groupBy("grp").agg(
        F.ceil(F.sum(weight) / BLOCK_SHINGLES).alias("blocks"),
        F.ceil(F.sum(F.when(~F.col("core"), weight)) / BLOCK_SHINGLES).alias("probe_blocks"))
    rest = join_lookup(compared, stored(blocks.where("probe_blocks > 0"), "blocks"), "grp", "inner", BROADCAST_SETS)
    columns = ["grp", "node", "signature", "shingles", "core"]
    whole = rest.select(
        *columns, F.lit(False).alias("probe"), F.expr("pmod(xxhash64(node), blocks)").alias("block"),
        F.explode(F.expr("sequence(0L, probe_blocks - 1)")).alias("probe_block"))
    probes = rest.where("NOT core").select(
        *columns, F.lit(True).alias("probe"),
        F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"),
        F.expr("pmod(xxhash64(node, 1), probe_blocks)").alias("probe_block"))
    # Dealt by block, or all blocks of a group would stay in the task that holds the group.
    dealt = whole.unionByName(probes).repartition("grp", "block", "probe_block")
    found = dealt.groupBy("grp", "block", "probe_block").applyInArrow(
        lambda rows: link_block(rows, percent), "a long, b long")
    return compared.where("core").select("a", F.col("node").alias("b")).unionByName(found)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id, kept``.

    Documents are linked if their shingle sets' Jaccard similarity is at least
    ``percent`` per cent; ``component_id`` is the smallest id reachable over links.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                         F.xxhash64(id_col, text_col).alias("row"))
    signed = stored(signatures(source, words), "signatures")
    sets = stored(signed.where("n_shingles > 0").groupBy("node").agg(
        F.min("id").alias("least_id"), F.count(F.lit(1)).alias("copies"),
        F.min("signature").alias("signature"), F.min("row").alias("row")), "sets")
    groups = stored(merge_join(candidate_groups(sets), sets, "node"), "groups")

    # Read one text of each grouped set again, rather than keep the shingles of all texts.
    most = groups.groupBy("grp").agg(F.max_by("node", F.struct("copies", "node")).alias("most"))
    wanted = merge_join(groups, most, "grp").select(
        "row", "grp", "signature", (F.col("node") == F.col("most")).alias("first"))
    # Beyond BROADCAST_SETS all texts are shuffled by row.
    wanted = F.broadcast(wanted) if fits_broadcast(groups.select("row"), BROADCAST_SETS) else wanted.hint("merge")
    texts = source.select("row", "text").join(wanted, "row").dropDuplicates(["row"]).drop("row")
    pivots = shingled(texts.where("first"), words).select("grp", F.struct("node", "shingles").alias("pivot"))
    links = confirmed_links(shingled(texts, words), pivots, percent)
    linked = components(links)

    parts = merge_join(sets, linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = parts.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = merge_join(parts, least, "component").select("node", "component_id")
    alone = F.col("n_shingles") == 0
    result = merge_join(signed.drop("signature", "row"), named, "node", "left").withColumn(
        "component_id", F.when(alone, F.col("id")).otherwise(F.col("component_id")))
    return result.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; exact repeat rows count as one.

    Rows are told apart by a hash of id and text, so ids may be null or repeated.
    """
    keyed = docs.withColumn("_row", F.xxhash64(id_col, text_col))
    kept = near_duplicates(keyed, words, percent, "_row", text_col).where("kept").select("_row")
    return merge_join(keyed, kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
