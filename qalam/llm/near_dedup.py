"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Documents with equal shingle sets form one class, of which only the one with
the smallest id is compared. Classes that agree in a band of their MinHash
signatures are candidates. Their signatures are then compared batch by batch: with
a uniform prior, the posterior probability that the similarity reaches the
threshold is known after each batch, and a pair is given up as soon as it falls
below ``MISS``. What survives is verified on the full shingle sets.

Candidates are compared inside groups of at most ``BLOCK`` members, and a group
passes on only links that connect what was not yet connected, never all its
pairs. A larger bucket is dealt out in blocks that all hold its first member;
what these links leave unconnected is compared block against block afterwards,
so no link is lost to the size of a bucket. That second step grows with the
square of a bucket only where its members are alike enough to share a band but
too different to be linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.llm.components import connected_components
from qalam.llm.frames import key_filter, stored, text_batches, with_possible_keys
from qalam.llm.shingles import MinHasher, mix, shingle_hasher
from qalam.sources.tables import read_table

HASHES = 100
BATCH = 20
MISS = 1e-5
BLOCK = 1024


def band_rows(threshold: float) -> int:
    """The most minima in a band with which a pair at the threshold shares none in under ``MISS`` of cases."""
    fit = [r for r in range(1, HASHES + 1) if (1 - threshold**r) ** (HASHES // r) <= MISS]
    return max(fit, default=1)


@lru_cache(maxsize=8)
def least_matches(threshold: float) -> tuple[int, ...]:
    """After each batch, the fewest equal minima that keep a pair in the running.

    With m of n minima equal and a uniform prior, similarity reaches t with the
    probability that a binomial variable of n + 1 trials at t is at most m.
    """
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < MISS:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def _print_texts(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, minima = shingle_hasher(width), MinHasher(HASHES)
        for batch in text_batches(batches):
            sizes, keys, signatures = [], [], []
            for _, hashes, offsets in hasher.slices(batch.column(1).to_pylist()):
                signs = (minima.signatures(hashes, offsets) & 0xFFFF).astype(np.uint16)
                for a, b, sign in zip(offsets[:-1], offsets[1:], signs, strict=True):
                    distinct = np.unique(hashes[a:b])
                    sizes.append(len(distinct))
                    sums = [int(np.sum(mix(distinct + np.uint64(k)))) for k in (1, 2)]
                    keys.append(b"".join(x.to_bytes(8, "little") for x in sums))
                    signatures.append(sign.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                ["id", "n_shingles", "set_key", "signature"],
            )

    return run


def _shingle_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 200):
            sets = [x.tobytes() for x in shingle_hasher(width).sets(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    return run


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with an equal first column, which the rows are sorted by."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if start == end:
                continue
            if held and held[0].column(0)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _survivors(group: pa.Table, threshold: float, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a group's rows that no batch of minima rules out.

    A pair that shares several bands belongs to the first of them, and rows that
    are already connected need no comparison.
    """
    signs = np.frombuffer(b"".join(group["signature"].to_pylist()), dtype=np.uint16).reshape(-1, HASHES)
    component = group["component"].to_numpy()
    i, j = np.triu_indices(len(signs), 1)
    apart = component[i] != component[j]
    i, j = i[apart], j[apart]
    matches = np.zeros(len(i), dtype=np.int64)
    for n, least in enumerate(least_matches(threshold)):
        part = slice(n * BATCH, (n + 1) * BATCH)
        matches += (signs[i, part] == signs[j, part]).sum(axis=1)
        alive = matches >= least
        i, j, matches = i[alive], j[alive], matches[alive]
    band = group["band"][0].as_py()
    if band and len(i):
        bands = np.ascontiguousarray(signs[:, : band * rows]).view(f"V{2 * rows}")
        first = ~(bands[i] == bands[j]).any(axis=1)
        i, j, matches = i[first], j[first], matches[first]
    order = np.argsort(-matches, kind="stable")
    return i[order], j[order]


def _rule_out(threshold: float, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            i, j = _survivors(group, threshold, rows)
            if len(i):
                yield from group.take(pa.array(np.union1d(i, j))).combine_chunks().to_batches()

    return run


def _verify(threshold: float, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    exact = Fraction(str(threshold))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            sets = [np.frombuffer(x, dtype=np.uint64) for x in group["shingles"].to_pylist()]
            ids = group["id"].to_pylist()
            tree = {c: c for c in group["component"].to_pylist()}
            component = group["component"].to_pylist()
            links = []
            for i, j in zip(*map(np.ndarray.tolist, _survivors(group, threshold, rows)), strict=True):
                a, b = _root(tree, component[i]), _root(tree, component[j])
                if a != b and _similar(sets[i], sets[j], exact):
                    tree[max(a, b)] = min(a, b)
                    links.append((ids[i], ids[j]))
            if links:
                a, b = zip(*links, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _root(tree: dict[int, int], node: int) -> int:
    while tree[node] != node:
        tree[node] = node = tree[tree[node]]
    return node


def _similar(a: np.ndarray, b: np.ndarray, threshold: Fraction) -> bool:
    """Whether the share of common members reaches the threshold, in whole numbers."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) * threshold.denominator < len(b) * threshold.numerator:
        return False
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return common * threshold.denominator >= (len(a) + len(b) - common) * threshold.numerator


def _links(docs: DataFrame, classes: DataFrame, grouped: DataFrame, width: int, threshold: float) -> DataFrame:
    """Verified links inside the groups of ``grouped`` (``group``, ``band``, ``component``, ``id``)."""
    rows = band_rows(threshold)
    form = "group long, band int, component long, id long, signature binary"
    likely = (
        grouped.join(classes, "id")
        .select("group", "band", "component", "id", "signature")
        .repartition("group")
        .sortWithinPartitions("group", "id")
        .mapInArrow(_rule_out(threshold, rows), form)
    )
    likely = stored(likely, "near-dedup-likely")
    wanted = key_filter(likely.select(F.xxhash64("id").alias("key")), "key")
    texts = with_possible_keys(docs, F.xxhash64("id"), wanted, "_wanted").where("_wanted").select("id", "text")
    sets = texts.mapInArrow(_shingle_sets(width), "id long, shingles binary")
    links = (
        likely.join(sets, "id")
        .select("group", "band", "component", "id", "signature", "shingles")
        .repartition("group")
        .sortWithinPartitions("group", "id")
        .mapInArrow(_verify(threshold, rows), "a long, b long")
    )
    return stored(links, "near-dedup-links")


def _block(n: Column, size: int) -> tuple[Column, Column]:
    """Into how many blocks ``n`` members go, and the block of ``id``."""
    blocks = F.ceil(n / F.lit(size)).cast("int")
    return blocks, F.pmod(F.xxhash64("id"), blocks).cast("int")


def _first_groups(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Buckets in blocks, with the bucket's first member in each of them."""
    blocks, block = _block(F.col("n"), BLOCK)
    dealt = members.join(buckets, "bucket").select("bucket", "band", "id", block.alias("block"))
    first = buckets.where(F.col("n") > BLOCK).select(
        "bucket", "band", F.col("first").alias("id"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block")
    )
    # A first member that is in its own block twice is not compared with itself: both rows are one component.
    return dealt.unionByName(first).select(
        F.xxhash64("bucket", "block").alias("group"), "band", F.col("id").alias("component"), "id"
    )


def _second_groups(members: DataFrame, buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Large buckets again, each block beside every other that may hold another component.

    Members outside the bucket's largest component meet everyone; those inside
    it need not meet each other.
    """
    large = members.join(buckets.where(F.col("n") > BLOCK).select("bucket"), "bucket")
    large = large.join(components, large.id == components.node, "left").select(
        "bucket", "band", "id", F.coalesce("component", "id").alias("component")
    )
    sizes = large.groupBy("bucket", "component").count()
    main = sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"),
        F.max("count").alias("inside"),
        (F.sum("count") - F.max("count")).alias("outside"),
    )
    large = large.join(main.where("outside > 0"), "bucket")
    in_main = F.col("component") == F.col("main")
    inside, inside_block = _block(F.col("inside"), BLOCK // 2)
    outside, outside_block = _block(F.col("outside"), BLOCK // 2)
    every_outside = F.sequence(F.lit(0), outside - 1)
    mixed = F.transform(F.sequence(F.lit(0), inside - 1), lambda x: F.struct(outside_block.alias("x"), (-1 - x).alias("y")))
    alone = F.transform(
        every_outside, lambda x: F.struct(F.least(x, outside_block).alias("x"), F.greatest(x, outside_block).alias("y"))
    )
    met = F.transform(every_outside, lambda x: F.struct(x.alias("x"), (-1 - inside_block).alias("y")))
    pairs = F.when(in_main, met).otherwise(F.concat(mixed, alone))
    return large.select("bucket", "band", "component", "id", F.explode(pairs).alias("pair")).select(
        F.xxhash64("bucket", "pair.x", "pair.y").alias("group"), "band", "component", "id"
    )


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked when their sets of ``width``-word shingles overlap
    by ``threshold`` or more; a component is named after its smallest id, whose
    row is kept. A text with fewer words counts as one shingle. Texts that are
    null or hold no word are linked with nothing, nor are rows with a null id,
    which are kept. Rows that repeat an id are one document, linked where any
    of its texts is. Other columns are left out; an empty table gives an
    empty result.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    prints = docs.mapInArrow(_print_texts(width), "id long, n_shingles long, set_key binary, signature binary")
    prints = stored(prints, "near-dedup-prints")
    classes = prints.where("n_shingles > 0 and id is not null").groupBy("set_key")
    classes = classes.agg(F.min(F.struct("id", "signature")).alias("_first")).select("set_key", "_first.*")
    classes = stored(classes, "near-dedup-classes")

    rows = band_rows(threshold)
    members = classes.select(
        "id", "signature", F.explode(F.sequence(F.lit(0), F.lit(HASHES // rows - 1))).alias("band")
    ).select("id", "band", F.xxhash64("band", F.expr(f"substring(signature, band * {2 * rows} + 1, {2 * rows})")).alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("first"), F.min("band").alias("band"))
    buckets = stored(buckets.where("n > 1"), "near-dedup-buckets")
    members = members.drop("band").join(buckets.select("bucket", "band"), "bucket")
    signatures = classes.select("id", "signature")
    links = _links(docs, signatures, _first_groups(members.drop("band"), buckets), width, threshold)
    components = connected_components(links)
    if not buckets.where(F.col("n") > BLOCK).isEmpty():
        rest = _links(docs, signatures, _second_groups(members, buckets, components), width, threshold)
        # What is connected already hangs under its smallest id, which leaves few steps for the new links.
        components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest))

    named = classes.select("set_key", F.col("id").alias("node")).join(components, "node", "left")
    named = named.select("set_key", F.coalesce("component", "node").alias("component_id"))
    found = prints.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.join(named, "set_key", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the rows that ``near_duplicates`` doesn't keep; only rows that may go are shuffled."""
    dropped = near_duplicates(docs, width=width, threshold=threshold).where("not kept")
    dropped = stored(dropped.select(F.col("doc_id").alias("_dropped")).distinct(), "near-dedup-dropped")
    key = F.xxhash64(F.col("doc_id").cast("long"))
    marked = with_possible_keys(docs, key, key_filter(dropped.select(F.xxhash64("_dropped").alias("key")), "key"), "_may_go")
    stays = marked.where("_may_go").join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
    return marked.where("not _may_go").unionByName(stays).drop("_may_go")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents: three-word shingles that overlap by 85 %."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, threshold=0.85)
