"""Links all documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

The join is exact. Two linked sets share a shingle among the first fifth of each, in
any fixed order of all shingles; so only documents that meet there are compared. The
order puts common shingles last. Pairs that meet at rare shingles first compare sketches
of about one bit per shingle, the parities of how many hash to each place. Two sets differ
in at least as many shingles as their sketches in bits, which rules out nearly all chance
meetings. Documents that still can be linked, or meet at common shingles, form families. A
family that is too large for one group of work is cut into tiles, each compared within itself
and with a few hubs of the family. That joins large groups of near copies early. What is left
are the documents outside the largest group: they are compared with all tiles of similar set
size. Where very many documents hang together by rare shingles alone, they are compared pair
by pair instead.

In a tile, bitmaps of hashed shingles bound the overlap from above before two sets are
intersected: each bit that only one of them has stands for a shingle that the other lacks.
Equal sets are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.components import components
from martflow.llm.hashing import scramble, text_blocks, word_hashes
from martflow.session import shared_dir

SHINGLE_WORDS = 5
_FACTORS = scramble(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64))

# A shingle is common from this many documents on, counted in the batches where it repeats.
COMMON_DOCUMENTS = 20
# Only so many of the most common ones go to the tasks; any choice gives the same links.
COMMON_SHINGLES = 1 << 18
# Up to so many nodes go to the documents instead of all texts to the nodes.
BROADCAST_NODES = 1_000_000
BITMAP_WORDS = 64
TILE_ROWS, TILE_SHINGLES = 1024, 1 << 21
# About so many members of a family of several tiles are compared with all others.
HUBS = 32


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of every text; fewer words than five are one shingle."""
    for _, data, offsets in text_blocks(texts):
        words, starts = word_hashes(data, offsets)
        windows = max(0, len(words) - SHINGLE_WORDS + 1)
        shingles = np.zeros(windows, dtype=np.uint64)
        for i, factor in enumerate(_FACTORS):
            shingles += words[i:i + windows] * factor
        shingles = scramble(shingles)
        for start, stop in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if stop - start >= SHINGLE_WORDS:
                yield np.unique(shingles[start:stop - SHINGLE_WORDS + 1])
            else:
                few = words[start:stop] * _FACTORS[:stop - start]
                yield scramble(few.sum(keepdims=True, dtype=np.uint64)
                               + np.uint64(stop - start))[:stop - start]


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a set: equal sets have equal keys."""
    return int(scramble(scramble(shingles + np.uint64(len(shingles))).sum(
        keepdims=True, dtype=np.uint64)).view(np.int64)[0])


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bit for each shingle's hash, as 64-bit words."""
    bits = np.zeros(BITMAP_WORDS * 64, dtype=bool)
    bits[(shingles % np.uint64(BITMAP_WORDS * 64)).astype(np.int64)] = True
    return np.packbits(bits).view(np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the numbers of shingles that hash to each bit, as a power of two of 64-bit words."""
    bits = max(64, 1 << (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(bool)).view(np.uint64)


def least_difference(ones: list[bytes], others: list[bytes]) -> np.ndarray:
    """Bounds from below for how many shingles just one set of each pair has, from their sketches."""
    widths = np.array([(len(a) // 8, len(b) // 8) for a, b in zip(ones, others)])
    least = np.zeros(len(ones), dtype=np.int64)
    for pair in np.unique(widths, axis=0):
        rows = np.flatnonzero((widths == pair).all(axis=1))
        # The longer sketch is folded to the width of the shorter one.
        one, other = (np.bitwise_xor.reduce(np.frombuffer(b"".join(side[i] for i in rows), dtype=np.uint64).reshape(
            len(rows), -1, pair.min()), axis=1) for side in (ones, others))
        least[rows] = np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int64)
    return least


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles of many documents, from the rarest to the most common."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in shingle_sets(batch.column(0)) if len(s)]
            if not sets:
                continue
            found = np.concatenate(sets)
            found.sort()
            edge = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            times = np.diff(np.append(edge, len(found)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[edge[times > 1]].view(np.int64)), pa.array(times[times > 1])],
                ["shingle", "documents"])

    counts = docs.select("text").mapInArrow(repeated, "shingle long, documents long")
    common = (counts.groupBy("shingle").agg(F.sum("documents").alias("documents"))
              .where(F.col("documents") >= COMMON_DOCUMENTS)
              .orderBy(F.desc("documents"), "shingle").limit(COMMON_SHINGLES).select("shingle"))
    return common.toPandas()["shingle"].to_numpy(dtype=np.int64).view(np.uint64)[::-1].copy()


def document_keys(docs: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """Per document ``n_shingles``, ``node`` and ``sketch`` of its set, and the shingles where it meets others.

    Those are the first of its shingles in the order of their hashes with the common
    ones last: ``rare`` and ``shared``. A document without words has no node.
    """
    order = np.argsort(common)
    ordered = common[order]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column(1)):
                size = len(shingles)
                if not size:
                    rows.append((0, None, None, [], []))
                    continue
                meet = size + (-percent * size // 100) + 1
                at = np.searchsorted(ordered, shingles)
                known = np.zeros(size, dtype=bool)
                inside = at < len(ordered)
                known[inside] = ordered[at[inside]] == shingles[inside]
                rare = shingles[~known][:meet]
                ranks = np.sort(order[at[known]])[:meet - len(rare)]
                rows.append((size, set_key(shingles), sketch(shingles).tobytes(), rare.view(np.int64),
                             common[ranks].view(np.int64)))
            sizes, nodes, sketches, rare, shared = zip(*rows) if rows else ([], [], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(sketches, pa.binary()), pa.array(rare, pa.list_(pa.int64())), pa.array(shared, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "node", "sketch", "rare", "shared"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        keys, "doc_id long, text_hash long, n_shingles long, node long, sketch binary, "
              "rare array<long>, shared array<long>")


def meeting_pairs(keys: DataFrame, percent: int) -> DataFrame:
    """Different pairs of nodes that meet at a rare shingle, with sizes that allow a link; ``a`` is not larger.

    The first shingle that linked sets share is among the first 1 - 2p / (1 + p) of the smaller
    one, for a similarity of p. What comes later there is only met by larger sets.
    """
    size = F.col("n_shingles").cast("int")
    early = size - F.ceil(2 * percent * F.col("n_shingles") / (100 + percent) - 1e-6)
    met = (keys.select("node", size.alias("size"), early.alias("early"), F.posexplode("rare").alias("at", "shingle"))
           .select("shingle", F.struct("size", (F.col("at") > F.col("early")).alias("late"), "node").alias("member"))
           .repartition("shingle").groupBy("shingle").agg(F.collect_set("member").alias("members"))
           .where(F.size("members") > 1).select(F.array_sort("members").alias("members")).distinct())
    first = met.select("members", F.posexplode("members").alias("at", "one")).where("not one.late")
    allowed = lambda other: (percent * other["size"] <= 100 * F.col("one.size")) & (
        ~other["late"] | (other["size"] > F.col("one.size")))
    pairs = first.select("one", F.explode(F.filter(F.slice(
        "members", F.col("at") + 2, F.size("members")), allowed)).alias("other"))
    return pairs.select(F.col("one.node").alias("a"), F.col("other.node").alias("b")).distinct()


def families(keys: DataFrame) -> DataFrame:
    """``node`` and ``family`` of the nodes that meet others at common shingles."""
    met = keys.select("node", F.explode("shared").alias("shingle")).distinct()
    lowest = met.groupBy("shingle").agg(F.min("node").alias("a"))
    return components(met.join(lowest, "shingle").select("a", F.col("node").alias("b"))).select(
        "node", F.col("component").alias("family"))


def small_families(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node`` and ``family`` where pairs form families of one tile, and all other pairs."""
    found = components(pairs)
    large = found.groupBy("component").count().where(F.col("count") > TILE_ROWS).select("component")
    loose = found.join(large, "component", "left_semi").select(F.col("node").alias("a"))
    return (found.join(large, "component", "left_anti").select("node", F.col("component").alias("family")),
            pairs.join(loose, "a", "left_semi"))


def node_sets(docs: DataFrame, keys: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node``, ``size`` and the sorted ``shingles`` of the given nodes, from one document each."""
    chosen = keys.join(nodes.distinct(), "node", "left_semi").groupBy("node").agg(
        F.min("doc_id").alias("id")).checkpoint()
    if chosen.count() <= BROADCAST_NODES:
        chosen = F.broadcast(chosen)
    texts = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["id"])).select("node", "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()
        for whole in batches:
            for row in range(0, len(whole), 512):
                batch, found = whole.slice(row, 512), {}
                for node, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1))):
                    # Another text may have the same id, and the same text may be there again.
                    if node not in done and len(shingles) and set_key(shingles) == node:
                        done.add(node)
                        found[node] = shingles
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.int64()),
                     pa.array([len(s) for s in found.values()], pa.int64()),
                     pa.array([s.tobytes() for s in found.values()], pa.binary())],
                    ["node", "size", "shingles"])

    return texts.mapInArrow(sets, "node long, size long, shingles binary")


class Sets:
    """Sorted shingle arrays with bitmaps of one width."""

    def __init__(self, binaries: list[bytes]):
        self.shingles = [np.frombuffer(b, dtype=np.uint64) for b in binaries]
        self.sizes = np.array([len(s) for s in self.shingles])
        self.bitmaps = np.stack([bitmap(s) for s in self.shingles])

    def most_overlap(self, row: int, others: np.ndarray) -> np.ndarray:
        """Bounds from above for the sizes of the intersections of ``row`` with ``others``."""
        one, other = self.bitmaps[row], self.bitmaps[others]
        return np.minimum(self.sizes[row] - np.bitwise_count(one & ~other).sum(axis=1, dtype=int),
                          self.sizes[others] - np.bitwise_count(other & ~one).sum(axis=1, dtype=int))

    def similar(self, row: int, other: int, percent: int) -> bool:
        overlap = len(np.intersect1d(self.shingles[row], self.shingles[other], assume_unique=True))
        return self.reaches(overlap, row, other, percent)

    def reaches(self, overlap, row: int, other, percent: int):
        return 100 * overlap >= percent * (self.sizes[row] + self.sizes[other] - overlap)


def possible_links(pairs: DataFrame, keys: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sizes and sketches allow a link."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    known = keys.select("node", "n_shingles", "sketch").join(nodes, "node", "left_semi").dropDuplicates(["node"])
    side = lambda name: known.toDF(name, f"size_{name}", f"sketch_{name}")

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            total = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
            overlap = (total - least_difference(batch["sketch_a"].to_pylist(), batch["sketch_b"].to_pylist())) // 2
            yield batch.select(["a", "b"]).filter(pa.array(100 * overlap >= percent * (total - overlap)))

    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "size_a", "size_b", "sketch_a", "sketch_b").mapInArrow(possible, "a long, b long")


def pair_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that are links, by their exact sets."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                keep = []
                for a, b in zip(batch["set_a"], batch["set_b"]):
                    a, b = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (a, b))
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * both >= percent * (len(a) + len(b) - both))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(one, "a").join(two, "b").select("a", "b", "set_a", "set_b").mapInArrow(
        linked, "a long, b long")


def tile_count():
    return F.ceil(F.greatest(F.count("*") / TILE_ROWS, F.sum("size") / TILE_SHINGLES)).cast("int")


def group_links(work: DataFrame, sets: DataFrame, group: list[str], percent: int) -> DataFrame:
    """Links between nodes of different ``label`` in each group, as many as it takes to connect them.

    Every ``resident`` is compared with the visitors and, if ``inner``, with the other residents.
    """

    def linked(rows: pa.Table) -> pa.Table:
        sets = Sets(rows["shingles"].to_pylist())
        nodes, label = rows["node"].to_numpy(), rows["label"].to_numpy().copy()
        resident, inner = rows["resident"].to_numpy(), rows["inner"][0].as_py()
        residents, visitors = np.flatnonzero(resident), np.flatnonzero(~resident)
        links = []
        for at, row in enumerate(residents, 1):
            others = np.append(residents[at:], visitors) if inner else visitors
            others = others[label[others] != label[row]]
            for other in others[sets.reaches(sets.most_overlap(row, others), row, others, percent)]:
                if label[other] != label[row] and sets.similar(row, other, percent):
                    label[label == label[other]] = label[row]
                    links.append((nodes[row], nodes[other]))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return work.select(*group, "node", "label", "resident", "inner").join(
        sets.select("node", "shingles"), "node").groupBy(*group).applyInArrow(linked, "a long, b long")


def family_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all linked members of each family.

    ``members`` has ``family`` and ``node``; ``sets`` the ``size`` and ``shingles`` of the nodes.
    """
    members = members.join(sets.select("node", "size"), "node")
    totals = members.groupBy("family").agg(F.count("*").alias("members"), tile_count().alias("tiles"))
    members = members.join(totals, "family").checkpoint()
    own = F.pmod(F.xxhash64("node"), "tiles").cast("int")
    hub = (F.col("tiles") > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), "members") < HUBS)
    work = members.withColumn("tile", F.explode(F.when(
        hub, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array(own))))
    links = group_links(work.withColumns({"label": F.col("node"), "resident": F.col("tile") == own,
                                          "inner": F.lit(True)}), sets, ["family", "tile"], percent).checkpoint()
    large = members.where("tiles > 1").select("family", "node", "size")
    if large.isEmpty():
        return links
    found = components(links).withColumnRenamed("component", "label")
    return links.unionByName(links_outside_largest(large.join(found, "node", "left").withColumn(
        "label", F.coalesce("label", "node")), sets, percent))


def links_outside_largest(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of the members outside the most frequent ``label`` of their family with all others.

    A band holds sizes up to 100 / ``percent`` times its lowest, so linked sets are in the
    same or in neighbouring bands. Slots are bands, first of the largest group and then of
    the rest, so the former is at even numbers and never compared with itself.
    """
    largest = members.groupBy("family", "label").count().groupBy("family").agg(
        F.max_by("label", F.struct("count", "label")).alias("largest"))
    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100 / percent))).cast("int")
    slotted = members.join(largest, "family").withColumn(
        "slot", 2 * band + (F.col("label") != F.col("largest")).cast("int")).checkpoint()
    tiles = slotted.groupBy("family", "slot").agg(tile_count().alias("tiles")).groupBy("family").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "tiles"))).alias("tiles"))
    placed = slotted.join(tiles, "family").withColumn("tile", F.pmod(
        F.xxhash64("node"), F.col("tiles")[F.col("slot")]).cast("int"))
    own = F.struct("slot", "tile")

    def partners(step: int):
        slot = F.col("slot") + step
        compared = F.col("slot") % 2 == 1 if step % 2 == 0 else F.lit(True)
        compared &= F.abs(F.floor(slot / 2) - F.floor(F.col("slot") / 2)) <= 1
        count = F.when(compared, F.try_element_at("tiles", slot))
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.struct(
            slot.alias("slot"), i.alias("tile")))).otherwise(F.array())

    work = placed.withColumn("other", F.explode(F.concat(*map(partners, range(-3, 4))))).select(
        "family", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"), "node", "label",
        (own == F.least(own, "other")).alias("resident"), (own == F.col("other")).alias("inner"))
    return group_links(work, sets, ["family", "low", "high"], percent)


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Words are runs of characters other than white space, A-Z lower-cased. Two documents
    are linked if their sets of five-word shingles have ``percent`` or more of their union
    in common. ``component_id`` is the smallest id that links lead to, the document's own
    included. A document with fewer words has one shingle, its words in order; one
    without words, or with a null text, is linked with nothing. Rows with the same id
    count as documents of their own. Rows with a null id are linked too, but do not give
    their component an id. Other columns are not read.
    """
    return documents_in_groups(docs, percent).select("doc_id", "n_shingles", "component_id")


def documents_in_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The columns of :func:`near_duplicates` with ``text_hash`` and ``first``.

    ``first`` holds for one text of each component, the one with the smallest id, and for
    every text that is linked with nothing. ``text_hash`` is its ``xxhash64``: it tells
    documents with the same id apart.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keys = document_keys(docs, common_shingles(docs), percent).checkpoint()
    pairs = possible_links(meeting_pairs(keys, percent).checkpoint(), keys, percent).checkpoint()
    small, loose = small_families(pairs)
    members = families(keys).unionByName(small)
    asked = loose.select(F.explode(F.array("a", "b")).alias("node")).unionByName(
        members.select("node"))
    sets = node_sets(docs, keys, asked).checkpoint()
    links = pair_links(loose, sets, percent).unionByName(
        family_links(members, sets, percent))
    named = keys.select("doc_id", "text_hash", "n_shingles", "node").join(
        components(links).withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"),
        "left").withColumn("component", F.coalesce("component", "node"))
    own = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    lowest = named.where("component is not null").groupBy("component").agg(F.min(own).alias("lowest"))
    return named.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest.doc_id", "doc_id").alias("component_id"), "text_hash",
        F.coalesce(own == F.col("lowest"), F.col("lowest").isNull()).alias("first"))
