"""Group documents that share at least 80 % of their five-word shingles.

A document's shingles are hashed into 256 groups, and their counts by group are its point. Two
documents share no more shingles than the sum of the smaller counts of each group, and an R-tree
over the points applies the same bound to whole boxes of documents before it looks at pairs.

With so many coordinates a tree over a whole corpus would open nearly every box. So documents
first meet in regions: order all shingles by frequency, rarest first; two similar documents must
share one of the first few shingles of both. In a region, all documents are compared with a few
of its members first, which joins groups of copies without looking at all their pairs. Only
documents that are still apart are then sought with the tree, all of them, so every group is whole.

That leaves out most links between members of a group. Every link lies inside a group, so where
links are counted, all members of each group are compared with each other; only the counts leave
the task, for the links of a large group are too many to list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reptier.llm.byte_words import NOT_BLANK, find_words, mixed, shingle_sets, text_slices
from reptier.llm.common import broadcast_up_to, id_and_text, read_documents, saved
from reptier.llm.components import connected_components

SHINGLE_WORDS = 5
#: Documents link when the intersection is at least this percentage of the union.
PERCENT = 80
GROUPS = 256
#: Members of a region that all others are compared with first.
HUBS = 4
#: Points in a box of the tree, and boxes in a box.
FANOUT = 16
#: Documents of a region that are sought among each other in one task.
TILE = 2048
#: Shingles of a group's members that are compared among each other in one task.
TILE_SHINGLES = 1 << 21
#: Shingles of all pairs that are checked in one task, before sets in several pairs are sent only once.
PAIR_SHINGLES = 1 << 23
#: Shingles whose frequency is known when they are put in order. Any order gives the same links.
RANKED_SHINGLES = 200_000
BROADCAST_ROWS = 1_000_000


def sets_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, bounds, shingles): sorted distinct shingles of each text."""
    for at, data, offsets in text_slices(texts):
        docs, shingles = shingle_sets(find_words(data, offsets, NOT_BLANK), SHINGLE_WORDS)
        yield at, np.searchsorted(docs, np.arange(len(offsets))), shingles


def set_ids(bounds: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """An id for each set, equal for equal sets; the empty set has 0."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles ^ np.uint64(0x5DEECE66D)))])
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def source() -> Column:
    """What a text is fetched by: its doc_id, or a hash of the text where there is none. Other texts
    that are fetched with it have other sets, or the same one again."""
    return F.coalesce("doc_id", F.xxhash64("text"))


def document_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, source, n_shingles, set_id) of every document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, bounds, shingles in sets_of(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(at, len(bounds) - 1) for c in ("doc_id", "source")),
                     pa.array(np.diff(bounds)), pa.array(set_ids(bounds, shingles))],
                    ["doc_id", "source", "n_shingles", "set_id"])

    return docs.withColumn("source", source()).mapInArrow(measure, "doc_id long, source long, n_shingles long, set_id long")


def shingle_ranks(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, ranks): the most frequent shingles, sorted, and their place by frequency. Tasks
    report what several texts of a slice hold."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, shingles in sets_of(batch["text"]):
                found, numbers = np.unique(shingles, return_counts=True)
                often = numbers > 2
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(numbers[often])], ["shingle", "n"])

    top = (docs.mapInArrow(counts, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(RANKED_SHINGLES).toPandas())
    shingles = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], (len(shingles) - np.arange(len(shingles)))[order]


def regions(docs: DataFrame) -> DataFrame:
    """(shingle, set_id, n, size): the sets that have a shingle among their first ones, for every
    shingle where at least two meet, and how many meet there.

    Of n shingles the first n - ceil(0.8 n) + 1 are taken: similar sets share one of these.
    """
    known = docs.sparkSession.sparkContext.broadcast(shingle_ranks(docs))

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, ranks = known.value
        for batch in batches:
            for _, bounds, shingles in sets_of(batch["text"]):
                rank = np.zeros(len(shingles), np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                    rank = np.where(frequent[at] == shingles, ranks[at], 0)
                sizes = np.diff(bounds)
                doc = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((shingles, rank, doc))
                taken = np.arange(len(order)) - bounds[doc] < (sizes - (PERCENT * sizes + 99) // 100 + 1)[doc]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles[order[taken]].view(np.int64)), pa.array(set_ids(bounds, shingles)[doc[taken]]),
                     pa.array(sizes[doc[taken]])], ["shingle", "set_id", "n"])

    meeting = (docs.mapInArrow(first_shingles, "shingle long, set_id long, n long").repartition("shingle").dropDuplicates())
    return meeting.withColumn("size", F.count("*").over(Window.partitionBy("shingle"))).where(F.col("size") > 1)


def with_places(meeting: DataFrame) -> DataFrame:
    """``meeting`` with the ``place`` of each set in its region. Sets that meet many others come
    first: a text that was copied with changes shares more with the copies than they do with each
    other, so it joins most of them."""
    central = meeting.groupBy("set_id").agg(F.sum("size").alias("met"))
    order = Window.partitionBy("shingle").orderBy(F.desc("met"), "set_id")
    return meeting.join(central, "set_id").withColumn("place", F.row_number().over(order)).drop("met")


def owned(docs: DataFrame, sets: DataFrame, owners: DataFrame) -> DataFrame:
    """A document for each set_id of ``sets``; ``owners`` has the source of each set."""
    wanted = saved(sets.select("set_id").distinct().join(owners, "set_id").select("source"))
    return docs.withColumn("source", source()).join(broadcast_up_to(wanted, BROADCAST_ROWS), "source", "left_semi").drop("source")


def pack_points(points: np.ndarray) -> pa.Array:
    """Each point as one compressed value. Points are sent once for every region of their set, and few
    counts need more than a byte."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array([compress(p.astype("u1" if p.max() < 256 else "<u4").tobytes()) for p in points], pa.binary())


def shingle_points(docs: DataFrame) -> DataFrame:
    """(set_id, n, point) of each text: the number of its shingles, and their counts by group."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, bounds, shingles in sets_of(batch["text"]):
                sizes = np.diff(bounds)
                group = np.repeat(np.arange(len(sizes)), sizes) * GROUPS + (shingles >> np.uint64(56)).astype(np.int64)
                points = np.bincount(group, minlength=len(sizes) * GROUPS).reshape(-1, GROUPS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_ids(bounds, shingles)), pa.array(sizes), pack_points(points)],
                    ["set_id", "n", "point"])

    return docs.mapInArrow(count, "set_id long, n long, point binary").dropDuplicates(["set_id"])


def pack(table: pa.Table) -> bytes:
    """``table`` as one compressed value. Near copies have long runs of their sorted shingles in
    common, so together they take little more room than one of them."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
    with pa.ipc.new_stream(sink, table.schema, options=options) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(values: pa.ChunkedArray) -> pa.Table:
    """All rows of some packed tables, each set once."""
    table = pa.concat_tables(pa.ipc.open_stream(x.as_buffer()).read_all() for x in values)
    return table.take(np.unique(table["set_id"].to_numpy(), return_index=True)[1])


def fine_counts(shingles: np.ndarray) -> bytes:
    """Counts of a set's shingles by group, with two to four groups for each shingle."""
    bits = max(len(shingles).bit_length() + 1, 8)
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype("<u2").tobytes()


def most_shared(x: bytes, y: bytes) -> int:
    """How many shingles two sets can share by their fine counts; the finer ones are added up to
    the groups of the others."""
    x, y = sorted((np.frombuffer(v, "<u2") for v in (x, y)), key=len)
    return int(np.minimum(x, y.reshape(len(x), -1).sum(1)).sum())


def shared(x: bytes, y: bytes) -> int:
    """How many shingles two sets share."""
    return len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))


def packed_sets(docs: DataFrame, wanted: DataFrame, by: list[str], code: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> DataFrame:
    """The ``by`` columns, which are integers, and ``sets``: a packed table of the other columns of
    ``wanted`` (source, set_id and more) and the shingles, written by ``code``. The columns are joined to the texts, and
    a slice of the texts gives one value for all its sets that go to the same place."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, bounds, shingles in sets_of(batch["text"]):
                part = batch.slice(at, len(bounds) - 1)
                keys = np.stack([part[c].to_numpy() for c in by])
                order = np.lexsort(keys)
                order = order[(set_ids(bounds, shingles) == part["set_id"].to_numpy())[order]]
                if len(order):
                    packed = pa.array([code(shingles[bounds[k]:bounds[k + 1]]) for k in order], pa.binary())
                    rows = pa.table(part.select(kept).take(pa.array(order)).columns + [packed], [*kept, "shingles"])
                    starts = np.flatnonzero(np.append(True, (np.diff(keys[:, order]) != 0).any(0)))
                    values = [pack(rows.slice(a, b - a)) for a, b in zip(starts, np.append(starts[1:], len(order)))]
                    yield pa.RecordBatch.from_arrays([*part.select(by).take(pa.array(order[starts])).columns, pa.array(values, pa.binary())],
                                                     [*by, "sets"])

    kept = [c for c in wanted.columns if c not in ("source", *by)]
    texts = docs.select(source().alias("source"), "text").join(broadcast_up_to(saved(wanted), BROADCAST_ROWS), "source").drop("source")
    types = ", ".join(f"{c} {wanted.schema[c].dataType.simpleString()}" for c in by)
    return texts.mapInArrow(collect, f"{types}, sets binary")


def may_link(n: np.ndarray, m: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Whether sets of ``n`` and ``m`` shingles with ``shared`` in common are similar enough."""
    return 100 * shared >= PERCENT * (n + m - shared)


def as_points(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    points = np.zeros((len(column), GROUPS), np.int64)
    for point, packed in zip(points, column.to_pylist()):
        counts = decompress(packed)
        point[:] = np.frombuffer(counts, "u1" if len(counts) == GROUPS else "<u4")
    return points


def bounded_pairs(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """The pairs (a, b) whose points allow enough shared shingles."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                shared = np.minimum(as_points(batch["point_a"]), as_points(batch["point_b"])).sum(1)
                yield batch.select(["a", "b"]).filter(pa.array(may_link(batch["n_a"].to_numpy(), batch["n_b"].to_numpy(), shared)))

    side = lambda x: points.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("point").alias(f"point_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(bound, "a long, b long")


def meeting_places(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the ``cell`` and ``part`` in which they are compared. All pairs of one b
    are together, and so are the b that have the same smallest a: each set is sent about once, however
    many pairs it is in. A cell takes as many small ones as fit, and large ones are split by b."""
    size = lambda x: owners.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"))
    pairs = saved(pairs.join(size("a"), "a").join(size("b"), "b")
                  .withColumn("first", F.min("a").over(Window.partitionBy("b"))).withColumn("load", F.col("n_a") + F.col("n_b")))
    loads = pairs.groupBy("first").agg(F.sum("load").alias("load"))
    cells = (pairs.agg(F.sum("load")).first()[0] or 0) // PAIR_SHINGLES + 1
    small = F.col("load") < PAIR_SHINGLES
    return pairs.drop("load").join(loads, "first").select(
        "a", "b", F.when(small, F.pmod(F.xxhash64("first"), F.lit(cells))).otherwise(F.col("first")).alias("cell"),
        F.when(small, F.lit(0)).otherwise(F.pmod(F.xxhash64("b"), F.ceil(F.col("load") / PAIR_SHINGLES))).cast("long").alias("part"))


def compared(pairs: DataFrame, docs: DataFrame, owners: DataFrame, code: Callable[[np.ndarray], bytes],
             common: Callable[[bytes, bytes], int]) -> DataFrame:
    """The pairs (a, b) that link if they share what ``common`` finds in the sets written by ``code``.
    Only texts in a pair are read for it."""
    def compare(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        sets = unpack(sets["sets"])
        known = {i: (n, x.as_buffer()) for i, n, x in zip(sets["set_id"].to_pylist(), sets["n"].to_pylist(), sets["shingles"])}
        both = ((*known[a], *known[b]) for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()))
        linked = [bool(may_link(n, m, common(x, y))) for n, x, m, y in both]
        return pairs.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    placed = saved(meeting_places(pairs, owners))
    wanted = (placed.select("cell", "part", F.explode(F.array("a", "b")).alias("set_id")).distinct()
              .join(owners.select("set_id", "source", "n"), "set_id"))
    return saved(placed.groupBy("cell", "part").cogroup(packed_sets(docs, wanted, ["cell", "part"], code).groupBy("cell", "part"))
                 .applyInArrow(compare, "a long, b long"))


def verified_links(pairs: DataFrame, docs: DataFrame, owners: DataFrame) -> DataFrame:
    """The pairs (a, b) that share enough shingles. In long texts every one of the point's groups is
    full, whatever they say, so finer counts come first; they take a tenth of the room of the sets."""
    return compared(compared(pairs, docs, owners, fine_counts, most_shared), docs, owners, np.ndarray.tobytes, shared)


def box_levels(points: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(upper corner, smallest size) of the boxes on each level of a packed R-tree, leaves first."""
    levels = [(points, sizes)]
    while len(levels[-1][0]) > FANOUT:
        starts = np.arange(0, len(levels[-1][0]), FANOUT)
        levels.append((np.maximum.reduceat(levels[-1][0], starts), np.minimum.reduceat(levels[-1][1], starts)))
    return levels


def tree_join(points: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Pairs of rows in different ``groups`` whose points allow a link, found from the root down.
    A pair of boxes is opened if its corners allow a link between their smallest sets."""
    order = np.lexsort((*points.T[:6], sizes))
    levels = box_levels(points[order], sizes[order])
    top = len(levels[-1][0])
    left, right = np.triu_indices(top)
    for depth in range(len(levels) - 1, -1, -1):
        corners, least = levels[depth]
        passed = np.concatenate([np.zeros(0, bool), *(
            may_link(least[a], least[b], np.minimum(corners[a], corners[b]).sum(1))
            for a, b in zip(*(np.array_split(x, len(left) // 10_000 + 1) for x in (left, right))))])
        left, right = left[passed], right[passed]
        if depth:
            step = np.arange(FANOUT)
            a = np.repeat(left[:, None] * FANOUT + step, FANOUT, axis=1).ravel()
            b = np.tile(right[:, None] * FANOUT + step, (1, FANOUT)).ravel()
            inside = (a < len(levels[depth - 1][0])) & (b < len(levels[depth - 1][0])) & (a <= b)
            left, right = a[inside], b[inside]
    rows = np.sort(np.stack([order[left], order[right]], axis=1), axis=1)
    return rows[groups[rows[:, 0]] != groups[rows[:, 1]]]


def remaining_pairs(meeting: DataFrame, labels: DataFrame, points: DataFrame) -> DataFrame:
    """(a, b): pairs of sets that meet in a region, are still in different components, and may link.
    In small regions every set is a hub, and all pairs have been compared. Regions beyond TILE sets
    are cut into tiles, and each pair of tiles is searched."""
    def search(table: pa.Table) -> pa.Table:
        ids, groups = table["set_id"].to_numpy(), table["component"].to_numpy()
        found = tree_join(as_points(table["point"]), table["n"].to_numpy(), groups)
        pairs = np.sort(ids[found], axis=1)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    placed = (meeting.where(F.col("size") > HUBS + 1).join(labels.withColumnRenamed("id", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    apart = (placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where(F.col("low") < F.col("high")).select("shingle"))
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    own = F.pmod(F.xxhash64("set_id"), tiles).cast("int")
    other = F.transform(F.sequence(F.lit(0), tiles - 1), lambda t: F.struct(F.least(t, own).alias("i"), F.greatest(t, own).alias("j")))
    return (placed.join(apart, "shingle").select("shingle", "set_id", "component", F.inline(other))
            .join(points.select("set_id", "n", "point"), "set_id")
            .groupBy("shingle", "i", "j").applyInArrow(search, "a long, b long").distinct())


def count_links(packed: pa.Table) -> pa.Table:
    """(set_id, linked) of the sets in tiles i and j of a component: how many documents of the other
    tile link with each. Inside one tile, a set's own documents count too."""
    table = unpack(packed["sets"])
    tile, n, copies = (table[c].to_numpy() for c in ("in_tile", "n", "copies"))
    left, right = (np.flatnonzero(tile == packed[c][0].as_py()) for c in ("i", "j"))
    linked = np.zeros(len(tile), np.int64)
    if len(left) and len(right):
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        known, others = np.unique(np.concatenate([sets[b] for b in right]), return_inverse=True)
        starts = np.cumsum(n[right]) - n[right]
        held = np.zeros(len(known), np.int64)
        for a in left:
            at = np.minimum(np.searchsorted(known, sets[a]), len(known) - 1)
            at = at[known[at] == sets[a]]
            held[at] = 1
            links = may_link(n[a], n[right], np.add.reduceat(held[others], starts))
            held[at] = 0
            linked[a] += copies[right[links]].sum()
            if tile[a] != tile[right[0]]:
                linked[right[links]] += copies[a]
    return pa.table({"set_id": table["set_id"], "linked": linked})


def linked_documents(labels: DataFrame, owners: DataFrame, docs: DataFrame) -> DataFrame:
    """(set_id, linked) of every set in ``labels``: the number of documents that have this set or
    link with it. Two sets that are a component of their own must link; in larger ones every pair
    of sets is compared once, in tiles."""
    members = labels.withColumnRenamed("id", "set_id").join(owners, "set_id").select("set_id", "source", "component", "n", "copies")
    sizes = members.groupBy("component").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles"), F.sum("copies").alias("linked"))
    members = saved(members.join(sizes, "component"))
    pairs, larger = members.where(F.col("sets") == 2), members.where(F.col("sets") > 2)
    tiles = F.ceil(F.greatest(F.col("sets") / TILE, F.col("shingles") / TILE_SHINGLES)).cast("int")
    placed = larger.withColumn("tiles", tiles).select(
        "source", "set_id", "component", "n", "copies", "tiles", F.pmod(F.xxhash64("set_id"), "tiles").cast("int").alias("tile"))
    other = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                        lambda t: F.struct(F.least(t, "tile").alias("i"), F.greatest(t, "tile").alias("j")))
    counted = (packed_sets(docs, placed.withColumn("in_tile", F.col("tile")), ["component", "tile", "tiles"])
               .select("component", "sets", F.inline(other))
               .groupBy("component", "i", "j").applyInArrow(count_links, "set_id long, linked long")
               .groupBy("set_id").agg(F.sum("linked").alias("linked")))
    return pairs.select("set_id", "linked").union(counted)


def similar_documents(docs: DataFrame, with_links: bool = False) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document; component_id is the smallest doc_id
    that links lead to, the document's own if there is none. ``with_links`` adds n_links, the
    number of other documents that the document links with.

    A text of fewer than five words has one shingle, all of it; a null, empty or blank text has
    none and links with nothing. Rows without a doc_id take part: they get the smallest id of
    their group, and null if it has none.
    """
    docs = id_and_text(docs)
    members = saved(document_sets(docs))
    owners = saved(members.where(F.col("n_shingles") > 0).groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.coalesce(F.min("doc_id"), F.min("source")).alias("source"), F.first("n_shingles").alias("n"), F.count("*").alias("copies")))
    meeting = saved(with_places(saved(regions(docs))))
    points = saved(shingle_points(owned(docs, meeting, owners)))
    side = lambda x: meeting.select("shingle", "place", F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"))
    alike = PERCENT * F.greatest("n_a", "n_b") <= 100 * F.least("n_a", "n_b")
    first = (side("a").where(F.col("place") <= HUBS).withColumnRenamed("place", "hub").join(side("b"), "shingle")
             .where((F.col("hub") < F.col("place")) & alike).select("a", "b").distinct())
    links = verified_links(bounded_pairs(first, points), docs, owners)
    rest = remaining_pairs(meeting, connected_components(links), points)
    labels = connected_components(links.union(verified_links(rest, docs, owners)))
    grouped = owners.join(labels.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "set_id", "doc_id", "copies", F.coalesce("component", "set_id").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    counts = []
    if with_links:
        grouped = (grouped.join(linked_documents(labels, owners, docs), "set_id", "left")
                   .withColumn("n_links", F.coalesce("linked", "copies") - 1))
        counts = [F.coalesce("n_links", F.lit(0)).alias("n_links")]
    return (members.join(grouped.drop("doc_id").join(smallest, "component"), "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), *counts))


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of a corpus, and how many documents each one links with."""
    return similar_documents(read_documents(spark, root), with_links=True)
