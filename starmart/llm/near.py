"""Documents whose word shingles overlap, joined through count vectors.

Every distinct set of shingles is one class. Its shingles are hashed into GROUPS
groups, and the group counts are its point: two sets share at most the sum of the
smaller counts. A tree over all points at once cannot prune, because in so many
dimensions all boxes meet. So points are first dealt into buckets by the shingles that
linked sets must share (the rarest of each set, as many as may be missing from
its partner, and one more). In each bucket a packed tree of boxes with the
count bound picks the pairs whose sets are compared.

Buckets are searched twice. First every class is held against the one nearest to
the bucket's mean, which joins most of a group of copies with few pairs. Then only
pairs of classes that are still apart are searched, all of them.

No task holds a large bucket. It is cut by size into blocks, each searched on its own, and
so is every pair of blocks whose boxes leave room for a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import bitmap
from starmart.llm.common import stored
from starmart.llm.components import components
from starmart.llm.words import SPACED, Words, chunks, mixed, words

SHINGLE = 4
PERCENT = 85
GROUPS = 64
FINE_GROUPS = 1024
#: Counters of how often shingles occur in the corpus; they only order shingles.
COUNTERS = 1 << 18
#: Classes that a block of a larger bucket holds, about, and how many of them speak for it in the first search.
BLOCK_ROWS = 8192
BLOCK_SAMPLE = 16
_LEAF = 32
#: The bits of a shingle's value that do not depend on how often it occurs.
_IDENTITY = np.uint64((1 << 60) - 1)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_id, n_shingles, component_id and group_id.

    Words are separated by ASCII white space, upper-case ASCII letters equal lower-case
    ones, and a text with fewer than SHINGLE words is one shingle. Documents link when
    100 * shared >= PERCENT * all shingles of the two. component_id is the smallest
    doc_id that links reach. Null and blank texts have no shingles and keep their
    own doc_id. A null doc_id is never the smallest unless its component has no other.
    group_id tells components apart whatever their doc_ids are; it is null only for null
    and blank texts.
    Repeated documents get a row each; other columns are ignored.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    counts = _shingle_counts(texts)
    sets = stored(texts.mapInArrow(_points(counts), "doc_id long, text_id long, n_shingles long, set_id long, points binary, rarest array<long>"), "shingle-sets")
    some = sets.where("n_shingles > 0")
    dealt = some.select("set_id", "rarest").dropDuplicates(["set_id"]).select("set_id", F.explode("rarest").alias("bucket"))
    shared = dealt.withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).where("size > 1")
    buckets = stored(shared.withColumn("size", F.when(F.col("size") > BLOCK_ROWS, F.col("size"))), "buckets")
    points = some.select("set_id", "n_shingles", "points", "text_id").groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("points").alias("points"))
    large = not buckets.where("size is not null").isEmpty()
    members = _in_blocks(buckets, points) if large else buckets.join(points, "set_id")

    central = members.unionByName(_spokesmen(members)) if large else members
    first = stored(_linked(central.withColumn("component", F.col("set_id")), sets, texts, _centre_pairs), "links")
    joined = components(first)
    apart = members.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    if large:
        apart = apart.select("bucket", "set_id", "n", "component", "points").union(_across_blocks(apart))
    rest = _linked(apart, sets, texts, _tree_pairs)
    groups = components(first.union(rest))

    heads = some.groupBy("set_id").agg(F.min("doc_id").alias("head"))
    named = groups.withColumnRenamed("node", "set_id").join(heads, "set_id")
    smallest = named.groupBy("component").agg(F.min("head").alias("reached"))
    reached = named.join(smallest, "component").select("set_id", "component", "reached")
    classes = heads.join(reached, "set_id", "left").select("set_id", F.coalesce("reached", "head").alias("component_id"), F.coalesce("component", "set_id").alias("group_id"))
    return sets.select("doc_id", "text_id", "n_shingles", "set_id").join(classes, "set_id", "left").select(
        "doc_id", "text_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group_id"
    )


def _in_blocks(buckets: DataFrame, points: DataFrame) -> DataFrame:
    """The buckets' classes; ``bucket`` names the block in large ones, whose own name is ``home``.

    Blocks follow the sizes of the sets. Within one size a hash deals the classes.
    """
    lengths = buckets.where("size is not null").join(points.select("set_id", "n"), "set_id").groupBy("bucket", "n").agg(F.count("*").alias("same"))
    before = F.sum("same").over(Window.partitionBy("bucket").orderBy("n")) - F.col("same")
    places = stored(lengths.withColumn("before", before), "block-places")
    block = F.expr(f"(before + pmod(xxhash64(set_id), same)) div {BLOCK_ROWS}")
    return (
        buckets.join(points, "set_id")
        .join(places, ["bucket", "n"], "left")
        .withColumn("home", F.when(F.col("same").isNotNull(), F.col("bucket")))
        .withColumn("bucket", F.when(F.col("same").isNotNull(), F.xxhash64("bucket", block)).otherwise(F.col("bucket")))
        .drop("same", "before")
    )


def _spokesmen(members: DataFrame) -> DataFrame:
    """A few classes of every block, put together by large bucket; at most about BLOCK_ROWS in each."""
    every = F.greatest(F.lit(max(1, BLOCK_ROWS // BLOCK_SAMPLE)), F.expr(f"size div {BLOCK_ROWS}"))
    return members.where(F.col("home").isNotNull() & (F.pmod(F.xxhash64("set_id", F.lit(1)), every) == 0)).withColumn("bucket", F.col("home"))


def _across_blocks(members: DataFrame) -> DataFrame:
    """The classes of every two blocks of a bucket that may hold a link between components, as one bucket."""
    dealt = members.where("home is not null").select("bucket", "home", "set_id", "n", "component", "points").repartition("bucket").sortWithinPartitions("bucket")
    boxes = stored(dealt.mapInArrow(_boxes, "home long, block long, least long, most long, low long, high long, box array<long>"), "boxes")
    a, b = boxes.alias("a"), boxes.alias("b")
    shared = F.aggregate(F.zip_with("a.box", "b.box", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda total, x: total + x)
    room = (
        (F.col("a.home") == F.col("b.home"))
        & (F.col("a.block") < F.col("b.block"))
        & (F.least("a.low", "b.low") < F.greatest("a.high", "b.high"))
        & (PERCENT * F.greatest("a.least", "b.least") <= 100 * F.least("a.most", "b.most"))
        & ((100 + PERCENT) * shared >= PERCENT * (F.col("a.least") + F.col("b.least")))
    )
    pairs = a.join(b, room).select(F.xxhash64("a.block", "b.block").alias("pair"), F.explode(F.array("a.block", "b.block")).alias("bucket"))
    return members.join(stored(pairs, "block-pairs"), "bucket").select(F.col("pair").alias("bucket"), "set_id", "n", "component", "points")


def _boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes, components and largest counts of every block; rows arrive in block order."""
    names = ["home", "block", "least", "most", "low", "high", "box"]
    held: list | None = None

    def row(values: list) -> pa.RecordBatch:
        kinds = [pa.int64()] * 6 + [pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds)], names=names)

    for batch in batches:
        if not batch.num_rows:
            continue
        block, home, n, component = (batch.column(c).to_numpy() for c in ("bucket", "home", "n", "component"))
        points = _unpacked(batch.column("points").to_pylist(), GROUPS)
        starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
        for i, j in zip(starts, np.append(starts[1:], len(block))):
            new = [home[i], block[i], n[i:j].min(), n[i:j].max(), component[i:j].min(), component[i:j].max(), points[i:j].max(0)]
            if held and held[1] == new[1]:
                new = [*new[:2], *(f(x, y) for f, x, y in zip((min, max, min, max, np.maximum), held[2:], new[2:]))]
            elif held:
                yield row(held)
            held = new
    if held:
        yield row(held)


def _shingles(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 60-bit hash of every shingle."""
    at, value = part.grams(SHINGLE)
    counts = np.diff(part.bounds)
    owner = np.repeat(np.arange(len(counts)), np.maximum(counts - SHINGLE + 1, 0))
    for n in range(1, SHINGLE):
        few = np.flatnonzero(counts == n)
        if len(few):
            whole = np.zeros(len(few), np.uint64)
            for i in range(n):
                whole = mixed(whole + part.hash[part.bounds[few] + i] + np.uint64(n))
            owner, value = np.concatenate((owner, few)), np.concatenate((value, whole))
    return owner, value >> np.uint64(4)


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How much more often than the mean each counter's shingles occur, as a power of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, part in chunks(batch.column(0)):
                total += np.bincount((_shingles(words(part, SPACED))[1] & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        blocks = total.reshape(64, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())], names=["block", "counts"])

    def add(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in blocks:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([b.tobytes() for b in sums.values()], pa.binary())], names=["block", "counts"])

    schema = "block int, counts binary"
    blocks = texts.select("text").mapInArrow(count, schema).repartition(8, "block").mapInArrow(add, schema).collect()
    total = np.zeros((64, COUNTERS // 64), np.int64)
    for row in blocks:
        total[row["block"]] = np.frombuffer(row["counts"], np.int64)
    often = total.ravel() / max(1.0, total.mean())
    return np.clip(np.log2(np.maximum(often, 1)) * 2, 0, 15).astype(np.uint8)


def _distinct(part: Words, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and shingles of each text's set, rarest first."""
    owner, value = _shingles(part)
    value |= order[(value & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(60)
    by = np.lexsort((value, owner))
    owner, value = owner[by], value[by]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], value[new]


def _set_ids(value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(value & _IDENTITY))))
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _packed(counts: np.ndarray) -> pa.Array:
    """Every row of counts as bytes: one byte a count where all of the row fit, else four."""
    small, short = counts.max(axis=1, initial=0) < 256, counts.astype(np.uint8)
    return pa.array([(short if fits else counts)[i].tobytes() for i, fits in enumerate(small)], pa.binary())


def _unpacked(rows: list[bytes], width: int) -> np.ndarray:
    """The counts that ``_packed`` wrote, ``width`` a row."""
    counts = np.empty((len(rows), width), np.uint32)
    small = np.fromiter((len(r) == width for r in rows), bool, len(rows))
    for fits, kind in ((small, np.uint8), (~small, np.uint32)):
        at = np.flatnonzero(fits)
        counts[at] = np.frombuffer(b"".join(rows[i] for i in at), kind).reshape(-1, width)
    return counts


def _points(order: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column("text")):
                owner, value = _distinct(words(texts, SPACED), order)
                bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
                n = np.diff(bounds)
                group = (value >> np.uint64(20)).astype(np.int64) % GROUPS
                points = np.bincount(owner * GROUPS + group, minlength=len(texts) * GROUPS).astype(np.uint32).reshape(-1, GROUPS)
                prefix = np.where(n > 0, n + (-PERCENT * n) // 100 + 1, 0)
                kept = np.arange(len(value)) - np.repeat(bounds[:-1], n) < np.repeat(prefix, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(texts)),
                        batch.column("text_id").slice(first, len(texts)),
                        pa.array(n, pa.int64()),
                        pa.array(_set_ids(value, bounds), pa.int64(), mask=n == 0),
                        _packed(points),
                        pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(prefix))), pa.int32()), pa.array(value[kept].view(np.int64))),
                    ],
                    names=["doc_id", "text_id", "n_shingles", "set_id", "points", "rarest"],
                )

    return run


def _linked(members: DataFrame, sets: DataFrame, texts: DataFrame, search: Callable) -> DataFrame:
    """The pairs (a, b) that ``search`` finds in the buckets and whose sets link."""
    ordered = members.select("bucket", "set_id", "n", "component", "points").repartition("bucket").sortWithinPartitions("bucket", "n", "set_id")
    pairs = stored(ordered.mapInArrow(_searched(search), "a long, b long").distinct(), "pairs")
    counts = _of_texts(pairs, sets, texts, _fine_counts, "binary")
    close = pairs.join(counts.toDF("a", "of_a"), "a").join(counts.toDF("b", "of_b"), "b").select("a", "b", "of_a", "of_b").mapInArrow(_still_close, "a long, b long")
    close = stored(close, "close-pairs")
    whole = _of_texts(close, sets, texts, lambda owner, value, bounds: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(value.view(np.int64))), "array<long>")
    common = F.size(F.array_intersect("of_a", "of_b"))
    both = close.join(whole.toDF("a", "of_a"), "a").join(whole.toDF("b", "of_b"), "b")
    return both.where((100 + PERCENT) * common >= PERCENT * (F.size("of_a") + F.size("of_b"))).select("a", "b")


def _of_texts(pairs: DataFrame, sets: DataFrame, texts: DataFrame, make: Callable, kind: str) -> DataFrame:
    """(set_id, value) for the sets in ``pairs``, made again from one text of each set."""
    needed = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = stored(sets.select("set_id", "text_id").join(needed, "set_id").groupBy("set_id").agg(F.min("text_id").alias("text_id")), "compared")
    made = texts.select("text_id", "text").mapInArrow(_made(bitmap.of(wanted.select("text_id")), make), f"set_id long, value {kind}")
    return stored(made.join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]), "compared-sets")


def _fine_counts(owner: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Counts of so many groups that those of long texts are small, too."""
    group = (value >> np.uint64(20)).astype(np.int64) % FINE_GROUPS
    return pa.concat_arrays([pa.array([], pa.binary()), *(_packed(np.bincount(group[a:b], minlength=FINE_GROUPS).astype(np.uint32)[None]) for a, b in zip(bounds[:-1], bounds[1:]))])


def _still_close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that the count bound allows with the finer groups."""
    for batch in batches:
        for i in range(0, batch.num_rows, 2000):
            part = batch.slice(i, 2000)
            of_a, of_b = (_unpacked(part.column(c).to_pylist(), FINE_GROUPS) for c in ("of_a", "of_b"))
            shared, total = np.minimum(of_a, of_b).sum(1, dtype=np.int64), of_a.sum(1, dtype=np.int64) + of_b.sum(1, dtype=np.int64)
            yield part.select(["a", "b"]).filter(pa.array((100 + PERCENT) * shared >= PERCENT * total))


def _made(known: np.ndarray, make: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What ``make`` gives for the shingle sets of the texts whose text_id the bitmap holds."""
    order = np.zeros(COUNTERS, np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = bitmap.holds(known, batch.column("text_id").to_numpy().view(np.uint64))
            for _, texts in chunks(batch.column("text").filter(pa.array(held))):
                owner, value = _distinct(words(texts, SPACED), order)
                bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays([pa.array(_set_ids(value, bounds)), make(owner, value, bounds)], names=["set_id", "value"])

    return run


def _searched(search: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs ``search`` on whole buckets of rows that arrive in bucket order."""

    def found(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches).combine_chunks()
        bucket, ids, n, component = (rows.column(c).to_numpy() for c in ("bucket", "set_id", "n", "component"))
        points = _unpacked(rows.column("points").to_pylist(), GROUPS)
        a, b = search(bucket, ids, n, component, points)
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b]))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            last = batch.column("bucket")[-1].as_py()
            if held[0].column("bucket")[0].as_py() == last:
                continue
            cut = int(np.searchsorted(batch.column("bucket").to_numpy(), last))
            yield found([*held[:-1], batch.slice(0, cut)])
            held = [batch.slice(cut)]
        if held:
            yield found(held)

    return run


def _may_link(a: np.ndarray, b: np.ndarray, n: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Whether the smaller counts add up to the overlap that a link needs."""
    passed = np.zeros(len(a), dtype=bool)
    for i in range(0, len(a), 50_000):
        x, y = a[i : i + 50_000], b[i : i + 50_000]
        passed[i : i + 50_000] = (100 + PERCENT) * np.minimum(points[x], points[y]).sum(1, dtype=np.int64) >= PERCENT * (n[x] + n[y])
    return passed


def _centre_pairs(bucket: np.ndarray, ids: np.ndarray, n: np.ndarray, component: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each bucket's most central class with every other one that may link to it."""
    starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    sizes = np.diff(np.append(starts, len(bucket)))
    owner = np.repeat(np.arange(len(starts)), sizes)
    mean = np.add.reduceat(points, starts, dtype=np.float32) / sizes[:, None].astype(np.float32)
    gap = np.concatenate([np.abs(points[i : i + 50_000] - mean[owner[i : i + 50_000]]).sum(1) for i in range(0, len(owner), 50_000)])
    centre = np.lexsort((ids, gap, owner))[starts]
    a, b = centre[owner], np.arange(len(owner))
    a, b = a[a != b], b[a != b]
    passed = _may_link(a, b, n, points)
    return a[passed], b[passed]


def _tree_pairs(bucket: np.ndarray, ids: np.ndarray, n: np.ndarray, component: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of one bucket that may link and lie in different components.

    Rows are packed by size into leaves. A leaf's box is given by its largest
    counts; two leaves are opened only if these boxes leave room for a link.
    """
    starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    sizes = np.diff(np.append(starts, len(bucket)))
    mixed_up = np.repeat(np.minimum.reduceat(component, starts) != np.maximum.reduceat(component, starts), sizes)
    rows = np.flatnonzero(mixed_up)
    if not len(rows):
        return rows, rows
    place = (np.arange(len(bucket)) - np.repeat(starts, sizes))[rows]
    leaves = np.flatnonzero(place % _LEAF == 0)
    ends = np.append(leaves[1:], len(rows))
    home, least, most = bucket[rows[leaves]], n[rows[leaves]], n[rows[ends - 1]]
    box = np.maximum.reduceat(points[rows], leaves)
    low, high = np.minimum.reduceat(component[rows], leaves), np.maximum.reduceat(component[rows], leaves)
    found = [(rows[:0], rows[:0])]
    grid = np.arange(_LEAF)
    step, left = 0, np.arange(len(leaves))
    while len(left):
        left = left[left + step < len(leaves)]
        left = left[(home[left] == home[left + step]) & (PERCENT * least[left + step] <= 100 * most[left])]
        apart = left[np.minimum(low[left], low[left + step]) < np.maximum(high[left], high[left + step])]
        for i in range(0, len(apart), 64):
            p = apart[i : i + 64]
            p = p[(100 + PERCENT) * np.minimum(box[p], box[p + step]).sum(1, dtype=np.int64) >= PERCENT * (least[p] + least[p + step])]
            x, y = np.broadcast_arrays((leaves[p, None] + grid)[:, :, None], (leaves[p + step, None] + grid)[:, None, :])
            inside = (x < ends[p, None, None]) & (y < ends[p + step, None, None]) & (x < y)
            a, b = rows[x[inside]], rows[y[inside]]
            open_ = (component[a] != component[b]) & (PERCENT * n[b] <= 100 * n[a])
            a, b = a[open_], b[open_]
            passed = _may_link(a, b, n, points)
            found.append((a[passed], b[passed]))
        step += 1
    a, b = (np.concatenate(x) for x in zip(*found))
    return a, b
