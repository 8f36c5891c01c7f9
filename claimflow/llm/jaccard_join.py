"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

A grouped prefix join. The shingles of a document are put in one global order,
rare ones first; two documents as similar as asked for must share shingles in
the short prefixes of that order. Documents with the same prefix and set size
are joined as one group, group pairs that cannot be similar enough are dropped,
and the members of the others are compared on their whole sets.

How far down a document's order a shared shingle stands also counts: what comes
before it is not shared. Copies that were each changed a lot have many shingles
of their own in front, so they aren't paired through the passages all have.

The result is classes of linked documents rather than pairs, so that thousands
of copies don't have to be compared each with each:

1. documents with equal sets become one member;
2. every group is compared with one group at each of its shingles, that with the
   fewest rarer ones, which is the least changed of many copies. This takes pairs
   in proportion to the documents and unites large sets of copies;
3. of the remaining pairs, only those between different classes are compared.

Nothing is capped: any two documents that are similar enough end in one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.components import connected_components
from claimflow.llm.tables import for_tasks, narrow_batches, settled

#: Bits of the filter that tells which documents to read again; 2 MB, whatever the input.
FILTER_BITS = 2**24
#: At most so many frequent shingles are ordered last. This only saves time; any order gives the same result.
FREQUENT_SHINGLES = 100_000


def shingle_set(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of ``text``.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; without words the set is empty.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(words_per_shingle, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _in_order(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The shingles, frequent ones last."""
    if not len(frequent):
        return shingles
    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
    last = frequent[at] == shingles
    return np.concatenate([shingles[~last], shingles[last]])


def _arrow_list(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64))


def _prefix_length(size: Column, percent: int) -> Column:
    return size - F.ceil(size * percent / 100) + 1


class _Join:
    def __init__(self, docs: DataFrame, words_per_shingle: int, percent: int):
        self.docs, self.width, self.percent = docs.where("doc_id IS NOT NULL").select("doc_id", "text"), words_per_shingle, percent

    def frequent_shingles(self, one_in: int = 16, least: int = 6) -> np.ndarray:
        """Shingles that many documents hold, judged by one document in ``one_in``."""
        width = self.width

        def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [shingle_set(t.as_py(), width) for t in batch["text"]]
                kinds, counts = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(counts)], names=["shingle", "n"])

        narrow_batches(self.docs)
        top = (self.docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select("text")
               .mapInArrow(shingles, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
               .where(F.col("n") >= least).orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).select("shingle").toPandas())
        return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))

    def signatures(self) -> DataFrame:
        """Per document: set size, fingerprints of the set and of its prefix, and the prefix."""
        width, percent = self.width, self.percent
        frequent = for_tasks(self.docs, self.frequent_shingles())

        def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes, sets, keys, prefixes = [], [], [], []
                for text in batch["text"]:
                    found = shingle_set(text.as_py(), width)
                    prefix = _in_order(found, frequent.value)[:len(found) - -(-len(found) * percent // 100) + 1]
                    sizes.append(len(found))
                    sets.append(xxhash.xxh128_digest(found.tobytes()))
                    keys.append(xxhash.xxh128_digest(prefix.tobytes()))
                    prefixes.append(prefix)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.binary()),
                     _arrow_list(prefixes)], names=["doc_id", "size", "set_key", "prefix_key", "prefix"])

        return self.docs.mapInArrow(signed, "doc_id long, size long, set_key binary, prefix_key binary, prefix array<long>")

    def sets_of(self, ids: DataFrame) -> DataFrame:
        """(id, shingles) of the documents in ``ids``, and of a few others.

        A bitmap of fixed size, not the ids, goes to every executor, so the texts
        are filtered where they are read.
        """
        width = self.width
        slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
        bitmap = (ids.withColumn("slot", slot).groupBy(F.shiftright("slot", 6).alias("word"))
                  .agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias("bits")))

        def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], _arrow_list([shingle_set(t.as_py(), width) for t in batch["text"]])], names=["id", "shingles"])

        texts = self.docs.withColumnRenamed("doc_id", "id").withColumn("slot", slot).withColumn("word", F.shiftright("slot", 6))
        return (texts.join(F.broadcast(bitmap), "word").where("(shiftright(bits, CAST(slot & 63 AS INT)) & 1) = 1")
                .select("id", "text").mapInArrow(shingles, "id long, shingles array<long>"))

    def similar(self, pairs: DataFrame) -> DataFrame:
        """Of the ``pairs`` (a, b) of documents, those whose whole sets are similar enough."""
        pairs = settled(pairs)
        sets = settled(self.sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
        one, two = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
        return (pairs.join(one, "a").join(two, "b")
                .withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
                .where(F.col("common") * (100 + self.percent) >= self.percent * (F.size("set_a") + F.size("set_b")))
                .select("a", "b"))

    def could_be(self, size_a: str, size_b: str, common: Column) -> Column:
        """Whether sets of these sizes with ``common`` shared prefix shingles can be similar enough.

        All shared shingles up to the end of the shorter-reaching prefix are in
        both prefixes; only that set's remaining shingles can add to them.
        """
        a, b = F.col(size_a), F.col(size_b)
        rest = F.greatest(a - _prefix_length(a, self.percent), b - _prefix_length(b, self.percent))
        return ((F.least(a, b) * 100 >= F.greatest(a, b) * self.percent)
                & ((common + rest) * (100 + self.percent) >= (a + b) * self.percent))

    def reach(self, size: str, position: str) -> Column:
        """The largest set that can be similar enough to one of ``size`` with which it shares nothing before ``position``."""
        return F.floor((F.col(size) - F.col(position)) * (100 + self.percent) / self.percent) - F.col(size)

    def alike(self, pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """Of the ``pairs`` (g, group) of groups, those that share enough of their prefixes."""
        one = groups.select(F.col("group").alias("g"), F.col("size").alias("s"), F.col("prefix").alias("p"))
        return (pairs.join(one, "g").join(groups.select("group", "size", "prefix"), "group")
                .where(self.could_be("s", "size", F.size(F.array_intersect("p", "prefix")))).select(*pairs.columns))

    def classes(self) -> DataFrame:
        signed = settled(self.signatures())
        full = signed.where("size > 0")
        groups = settled(full.groupBy("prefix_key", "size").agg(F.min("doc_id").alias("group"), F.first("prefix").alias("prefix")))
        members = settled(
            full.groupBy("prefix_key", "size", "set_key").agg(F.min("doc_id").alias("member"))
            .join(groups.select("prefix_key", "size", "group"), ["prefix_key", "size"]).select("set_key", "size", "group", "member"))
        entries = groups.select("group", "size", F.posexplode("prefix").alias("position", "shingle"))
        # Equal prefixes being one group, a shingle has few rows even where many documents are copies.
        # The smaller set of a pair reaches its own size at least, so rows that don't reach the least such set have no partner.
        at_shingle = Window.partitionBy("shingle")
        shared = settled(
            entries.withColumn("groups", F.count("*").over(at_shingle)).withColumn("reach", self.reach("size", "position"))  # not shuffled
            .withColumn("least", F.min(F.expr("IF(reach >= size, size, NULL)")).over(at_shingle))
            .withColumn("first", F.min(F.struct("position", "group", "size", "reach")).over(at_shingle))
            .where("groups > 1 AND reach >= least").select("shingle", "group", "size", "reach", "first"))

        # Each group with the first ones at its shingles, and members with the first of their group.
        near = self.alike(shared.where("group <> first.group AND size <= first.reach AND first.size <= reach")
                          .select(F.col("first.group").alias("g"), "group").distinct(), groups).withColumnRenamed("g", "a")
        pairs = (near.join(members, "group").select("a", F.col("member").alias("b"))
                 .union(members.where("group <> member").select("group", "member")))
        links = settled(self.similar(pairs))
        joined = connected_components(links)

        # What is left: groups that share shingles and have members in different classes.
        units = settled(members.join(joined, members["member"] == joined["node"], "left")
                        .select("group", "size", "member", F.coalesce("component", "member").alias("class")))
        weight = units.groupBy("class").agg(F.count("*").alias("weight"))
        parts = units.groupBy("group", "class").agg(F.max(F.expr("member = group")).alias("own")).join(weight, "class")
        # Most groups are one unlinked document, a class of its own; only the others are looked up.
        moved = settled(parts.where("weight > 1 OR class <> group").select("group", "class", "weight", "own"))
        at = shared.drop("first")
        held = settled(at.join(moved.where("own"), "group", "left_anti").select(*at.columns, F.col("group").alias("class"), F.lit(1).cast("long").alias("weight"))
                       .union(at.join(moved, "group").select(*at.columns, "class", "weight")))
        # The largest class at a shingle isn't compared with itself, so only the others are listed as one side.
        largest = (held.groupBy("shingle").agg(F.max(F.struct("weight", "class")).alias("top"), F.min("class").alias("x"), F.max("class").alias("y"))
                   .where("x < y").select("shingle", F.col("top.class").alias("top")))
        others = (held.join(largest, "shingle").where(F.col("class") != F.col("top"))
                  .select("shingle", F.col("group").alias("g"), F.col("size").alias("s"), F.col("reach").alias("r"), F.col("class").alias("c"), "top"))
        crossing = self.alike(others.join(held, "shingle").where("g <> group AND s <= reach AND size <= r AND (class = top OR c < class)")
                              .select("g", "c", "group", "class").distinct(), groups)
        inside = units.groupBy("group").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x < y").select("group")
        mixed = units.join(inside, "group").select("group", "class", "member")
        left, right = (units.select(*(F.col(x).alias(y) for x, y in names)) for names in (
            (("group", "g"), ("class", "c"), ("member", "a")), (("group", "group"), ("class", "class"), ("member", "b"))))
        rest = (crossing.join(left, ["g", "c"]).join(right, ["group", "class"]).select("a", "b")
                .union(mixed.alias("p").join(mixed.alias("q"), "group").where("p.class < q.class").select("p.member", "q.member")))
        both = connected_components(links.union(self.similar(rest.distinct())))

        found = members.join(both, members["member"] == both["node"], "left").select("set_key", "size", F.coalesce("component", "member").alias("component_id"))
        return (signed.select("doc_id", "set_key", "size").join(found, ["set_key", "size"], "left")
                .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_classes(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): n_shingles and component_id.

    Documents are linked when their distinct shingles have a Jaccard similarity
    of ``percent`` % or more; component_id is the smallest doc_id reachable by
    links, the document itself included. Texts that are null or without words
    link with nothing. Rows without doc_id are left out; rows that repeat a
    doc_id are returned as often, each judged by its own text. Other columns
    are not read.
    """
    return _Join(docs, words_per_shingle, percent).classes()
