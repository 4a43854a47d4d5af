"""Near-duplicate detection with bottom-k sketches.

A document is the set of its five-word shingles, hashed by one function; its sketch is the
``k`` smallest hashes. Documents with equal sets are one from the start. Two documents that
overlap enough to be near duplicates share at least half of their retained values, so they
meet in the inverted list of one of each document's rarer half: passages that thousands of
unrelated documents quote are never looked up by documents that consist of other text too.

Pairs are not enumerated. Every list elects a hub, lists with the same hub merge into one
neighbourhood, and a neighbourhood is compared inside a task: overlaps of the sketches come
from an inverted index, the sketch of the union gives an estimate that filters, and the full
sets confirm. What leaves the task are the links that connect, at most one per document.
Neighbourhoods too large for a task are cut into blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.components import connected_components
from retentionkit.llm.words import split_words, stable_hashes, text_slices, window_hashes
from retentionkit.session import ship_package
from retentionkit.sources.store import TableStore

SHINGLE_WORDS = 5
SKETCH_SIZE = 64
SIMILAR_PERCENT = 75
#: What one side of a comparison holds of a neighbourhood: shingles and documents.
BLOCK_SHINGLES = 1 << 20
BLOCK_DOCUMENTS = 4096
#: Estimates are off by under 0.3 even in the rarest cases (over five standard errors).
ESTIMATE_SLACK = 0.3


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles; A-Z count as a-z.

    A text with fewer words than a shingle is one shingle; without words the set is empty.
    """
    words = split_words(texts, lower=True)
    hashes = stable_hashes(words.vocabulary)[words.codes]
    windows = window_hashes(hashes, SHINGLE_WORDS)
    bounds = np.searchsorted(words.document, np.arange(len(texts) + 1))
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(windows[start:end - SHINGLE_WORDS + 1]))
        elif end > start:
            sets.append(window_hashes(hashes[start:end], int(end - start)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _long_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            sets = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.array([len(s) for s in sets], np.int64)),
                 pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                 _long_lists([s[:SKETCH_SIZE] for s in sets])],
                ["id", "n_shingles", "same", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), _long_lists(shingle_sets(part.column("text")))],
                ["node", "shingles"])


def neighbourhoods(sketches: DataFrame) -> DataFrame:
    """``hub`` and ``node`` of all documents that a near duplicate may link.

    ``sketches`` has ``node`` and ``sketch``. For an overlap of 75% a small set has to share
    75% of its values with the other set, but the other's sketch may be truncated and lack some
    of them. So no more than half a sketch is asked for, over four standard errors less than
    near duplicates are expected to share.
    """
    size = F.size("sketch")
    # Values that at least this many documents short of the whole sketch do not share.
    needed = F.least(F.ceil(size * SIMILAR_PERCENT / 100), F.lit(SKETCH_SIZE // 2))
    postings = sketches.select("node", (size - needed + 1).alias("looked_up"), size.alias("retained"),
                               F.explode("sketch").alias("value"))
    common = postings.groupBy("value").agg(F.count("*").alias("documents")).filter("documents > 1")
    shared = postings.join(common, "value").groupBy("node", "looked_up", "retained").agg(
        F.sort_array(F.collect_list(F.struct("documents", "value"))).alias("values"),
        F.sum(F.log("documents")).alias("support"))
    # Values that no other document has are the rarest, so they use up the first look-ups.
    left = F.col("looked_up") - (F.col("retained") - F.size("values"))
    lookups = shared.filter(left > 0).select(
        "node", (F.col("support") / F.col("retained")).alias("support"),
        F.explode(F.slice("values", 1, left.cast("int"))["value"]).alias("value"))
    # The document whose values most others share is nearest to all of them.
    lists = lookups.groupBy("value").agg(F.max(F.struct("support", "node"))["node"].alias("hub"),
                                         F.count("*").alias("documents")).filter("documents > 1")
    return lookups.join(lists, "value").select("hub", "node").distinct()


def _link_group(nodes: list, sets: list[np.ndarray], side: np.ndarray) -> Iterator[tuple]:
    """Links that connect every pair of similar sets; pairs on one side of two are left out."""
    n = len(nodes)
    sizes = np.array([len(s) for s in sets])
    sketches = [s[:SKETCH_SIZE] for s in sets]
    owner = np.repeat(np.arange(n), [len(s) for s in sketches])
    values = np.concatenate(sketches)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    root = np.arange(n)
    two_sides = side.any()
    for i in range(n - 1):
        low = np.searchsorted(values, sketches[i], side="left")
        high = np.searchsorted(values, sketches[i], side="right")
        wide = high - low > 1
        if not wide.any():
            continue
        met = np.concatenate([owner[a:b] for a, b in zip(low[wide], high[wide], strict=True)])
        shared = np.bincount(met[met > i], minlength=n)
        others = np.flatnonzero(shared)
        others = others[root[others] != root[i]]
        if two_sides:
            others = others[side[others] != side[i]]
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[small * 100 >= large * SIMILAR_PERCENT]
        for j in others[np.argsort(-shared[others], kind="stable")]:
            if root[j] == root[i] or not _similar(sets[i], sets[j]):
                continue
            root[root == root[j]] = root[i]
            yield nodes[i], nodes[j]


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether 75% of the union is shared: estimated on the union's sketch, then exact."""
    if len(a) > SKETCH_SIZE and len(b) > SKETCH_SIZE:
        merged = np.sort(np.concatenate([a[:SKETCH_SIZE], b[:SKETCH_SIZE]]))
        twice = merged[1:] == merged[:-1]
        distinct = np.cumsum(np.concatenate([[True], ~twice]))
        estimate = np.count_nonzero(twice & (distinct[1:] <= SKETCH_SIZE)) / SKETCH_SIZE
        if estimate < SIMILAR_PERCENT / 100 - ESTIMATE_SLACK:
            return False
    merged = np.sort(np.concatenate([a, b]))
    both = np.count_nonzero(merged[1:] == merged[:-1])
    return both * 100 >= (len(merged) - both) * SIMILAR_PERCENT


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare runs of rows with equal hub and blocks; a run may span batches."""
    key, nodes, sets, sides, node_type = None, [], [], [], None

    def links():
        pairs = list(_link_group(nodes, sets, np.array(sides))) if len(nodes) > 1 else []
        if pairs:
            a, b = zip(*pairs, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(a, node_type), pa.array(b, node_type)], ["a", "b"])

    for batch in batches:
        node_type = batch.column("node").type
        lists = batch.column("shingles")
        offsets = lists.offsets.to_numpy()
        values = lists.values.to_numpy().view(np.uint64)
        keys = zip(*(batch.column(c).to_pylist() for c in ("hub", "block", "other")), strict=True)
        found = batch.column("node").to_pylist()
        own = pc.equal(batch.column("own"), batch.column("block")).to_pylist()
        for i, row_key in enumerate(keys):
            if row_key != key:
                yield from links()
                key, nodes, sets, sides = row_key, [], [], []
            nodes.append(found[i])
            sets.append(values[offsets[i]:offsets[i + 1]].copy())
            sides.append(key[1] != key[2] and own[i])
    yield from links()


def similar_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between similar documents of each neighbourhood, enough to connect them."""
    sized = members.join(sets, "node")
    sizes = members.join(sets.select("node", F.size("shingles").alias("n")), "node")
    blocks = sizes.groupBy("hub").agg(F.ceil(F.greatest(
        F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda i: F.struct(F.least(i, F.col("own")).alias("block"),
                                           F.greatest(i, F.col("own")).alias("other")))
    keyed = sized.join(blocks, "hub").withColumn("own", own).select(
        "hub", "node", "shingles", "own", F.inline(pairs))
    keys = ["hub", "block", "other"]
    node = members.schema["node"].dataType.simpleString()
    return keyed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _link_groups, f"a {node}, b {node}")


def find_near_duplicates(docs: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when they share at least 75% of the union of their shingles, and a
    component is named by its smallest id, whose document is kept. Null and blank texts have
    no shingles and are linked with nothing. Rows that repeat id and text are one document and
    share its result; texts that share an id count as linked. A row without an id is kept,
    without a component, and links no others. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    store = TableStore.fresh(spark, "near-duplicates")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    prints = rows.mapInArrow(_fingerprints,
                             f"id {id_type}, n_shingles long, same binary, sketch array<long>")
    prints = store.write(prints, "llm", "fingerprints")
    real = prints.filter("n_shingles > 0 and id is not null")
    # One document stands for all with the same set.
    equal = store.write(real.groupBy("same").agg(F.min("id").alias("node")), "llm", "equal_sets")
    nodes = real.join(equal, (real["id"] == equal["node"]) & (real["same"] == equal["same"]),
                      "left_semi")
    members = store.write(neighbourhoods(nodes.select(F.col("id").alias("node"), "sketch")),
                          "llm", "neighbourhoods")
    wanted = members.select("node").distinct()
    sets = rows.withColumnRenamed("id", "node").join(wanted, "node", "left_semi").mapInArrow(
        _sets, f"node {id_type}, shingles array<long>")
    sets = store.write(sets, "llm", "shingle_sets")
    components = connected_components(similar_links(members, sets))
    labels = equal.join(components, "node", "left").select(
        "same", F.coalesce("component", "node").alias("component_id"))
    real_component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), real_component)
    return prints.join(labels, "same", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
