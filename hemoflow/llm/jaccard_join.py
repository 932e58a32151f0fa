"""Exact near-duplicate groups of documents by the Jaccard distance of their word shingles.

Two documents link when their sets of five-word shingles share at least 80 %
of their union, a Jaccard distance of at most 0.2.

The join covers the space with regions around pivots and puts each document
into every region a partner could be in. Unrelated documents all lie at a
distance of nearly 1 from each other, so documents can't serve as first
pivots. Parts of their content do: hashing cuts the space of shingles into
parts, and a region holds the documents whose content of one part is the
same. By the triangle inequality two linked sets of a and b shingles differ in
at most (a + b) / 9 of them, so of one part more than that, one is equal. That
number of parts is the window in which a document is replicated. Any order of
the parts will do, as long as all documents keep to it. Those with common passages
come last, so that a passage in many documents seldom brings them into one region.

Within a region the first document is the pivot, and every other is compared
with it. Documents near the same pivot are connected and need no comparison
with each other. Regions that still hold unconnected documents are searched
pair by pair, or, if large, split again by a second, independent cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemoflow.llm import words
from hemoflow.llm.columns import documents, one_by_one
from hemoflow.llm.components import components
from hemoflow.llm.scratch import Scratch, stored

# Signatures that one task matches at a time, about.
BUCKET_SIGNATURES = 1 << 16
# Documents whose signatures are dealt out together, at least.
DEALT_DOCUMENTS = 1024
# More documents are dealt out together the more buckets there are, until a bucket gets so many signatures of them,
DEALT_EACH = 64
# or until they have so many in all.
DEALT_SIGNATURES = 1 << 20
# Common parts are those that so many of about so many documents have. They only order the parts, which finds the
# same links whichever they are.
COMMON = 4
COMMON_AMONG = 1 << 13
# Regions up to this many documents are searched within one task.
REGION_DOCUMENTS = 2048
# Partners a document of a region is compared with before groups are joined and the rest is looked at again.
PARTNERS = 2
# Bits of the table that tells which sets a list of pairs may need. Its size, and so that of its
# broadcast, stays the same for any number of pairs; more of them only let more sets through.
NEEDED_BITS = 1 << 24

_SETS = pa.schema([
    ("uid", pa.int64()), ("row_id", pa.int64()), ("doc_id", pa.int64()), ("n", pa.int64()), ("set_a", pa.int64()),
    ("set_b", pa.int64()), ("sketch", pa.binary()), ("hashes", pa.binary())])
_SETS_SQL = "uid bigint, row_id bigint, doc_id bigint, n bigint, set_a bigint, set_b bigint, sketch binary, hashes binary"


def _short(values: np.ndarray) -> bytes:
    """The upper 48 bits of each hash."""
    return values.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _long(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    out[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).reshape(-1)


def _halves(uids: np.ndarray) -> bytes:
    """The upper halves of the numbers, then the lower ones. The upper ones are nearly all the same and compress well."""
    return uids.view(np.uint32).reshape(-1, 2)[:, ::-1].T.tobytes()


def _whole(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint32).reshape(2, -1)[::-1].T).view(np.int64).reshape(-1)


def _level(n: int) -> int:
    """The parts double with each level; at its own, a set has two or three shingles a part."""
    return (-(-n // 3) - 1).bit_length()


def signatures(hashes: np.ndarray, salt: int = 0, common: np.ndarray | None = None, every: bool = False) -> np.ndarray:
    """Hashes of a set's content by part, such that any two linked sets have one in common.

    A set shares its own level with partners of like size and the next one up with larger ones. At
    each it lists its first n / 4 + 1 parts that hold anything, one more than can differ. If it
    has fewer, so may its partner, and both also list the next level. The parts whose signatures are
    among the sorted `common` ones come last. With `every`, all parts are listed."""
    n = len(hashes)
    if not n:
        return hashes
    hashes = hashes & np.uint64(0xFFFFFFFFFFFF0000)
    if salt:
        hashes = np.sort(words.mix(hashes ^ np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)))
    content = words.mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
    need = n // 4 + 1
    out = []
    level, last = _level(n), _level(n + n // 4)
    while True:
        part = hashes >> np.uint64(64 - level) if level else np.zeros(n, np.uint64)
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        listed = starts if every or common is not None else starts[:need]
        sums = np.add.reduceat(content, starts)[:len(listed)]
        label = part[listed] * np.uint64(0xD6E8FEB86659FD93) + np.uint64(level)
        found = words.mix(sums ^ words.mix(label))
        if common is not None and len(common):
            last_ones = common[np.minimum(np.searchsorted(common, found), len(common) - 1)] == found
            found = np.concatenate((found[~last_ones], found[last_ones]))
        out.append(found if every else found[:need])
        if level >= last and (len(starts) >= need or level >= 48):
            return np.concatenate(out)
        level += 1


def sketch(hashes: np.ndarray) -> bytes:
    """A bit per hash value modulo a power of two of at least twice the set's size, set if an odd number
    of shingles falls on it. The bits in which two sketches differ never exceed the shingles in
    which the sets do, and a sketch folds to any smaller size."""
    size = max(64, 1 << (2 * len(hashes) - 1).bit_length())
    slots = (hashes >> np.uint64(16)).astype(np.int64) & (size - 1)
    return np.packbits(np.bincount(slots, minlength=size).astype(np.uint8) & 1, bitorder="little").tobytes()


def _folded(data: bytes, n_words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(np.frombuffer(data, np.uint64).reshape(-1, n_words), axis=0)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """One row per (row_id, doc_id, text) document with its number of shingles, two digests of its set, and, for the first
    document of a task with that set, what the join needs."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uid = TaskContext.get().partitionId() << 33
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]
                rows = []
                ids = zip(part.column("row_id").to_pylist(), part.column("doc_id").to_pylist())
                for (row_id, doc_id), found in zip(ids, words.word_hashes(texts)):
                    h = words.shingles(found)
                    digest = np.array([h.sum(), words.mix(h ^ np.uint64(1)).sum()], dtype=np.uint64) + np.uint64(len(h))
                    a, b = words.mix(digest).view(np.int64).tolist()
                    if len(h) and (a, b) not in seen:
                        seen.add((a, b))
                        rows.append((uid, row_id, doc_id, len(h), a, b, sketch(h), _short(h)))
                    else:
                        rows.append((uid, row_id, doc_id, len(h), a, b, None, None))
                    uid += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SETS)], schema=_SETS)

    return docs.mapInArrow(read, _SETS_SQL)


def common_signatures(sets: DataFrame, documents: int) -> np.ndarray:
    """The sorted signatures of common parts, as some of the `documents` sets show them. There are at most so many
    as `COMMON_AMONG` documents have parts, for any number of documents."""
    one = pa.schema([("signature", pa.int64())])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signatures(_long(h), every=True).view(np.int64) for h in one_by_one(batch.column("hashes"))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], schema=one)

    some = sets.where("hashes IS NOT NULL").where(F.pmod(F.xxhash64("uid"), F.lit(1 + documents // COMMON_AMONG)) == 0)
    found = some.select("hashes").mapInArrow(listed, "signature bigint").groupBy("signature").count().where(
        F.col("count") >= COMMON).select("signature").toArrow()
    return np.sort(found.column("signature").to_numpy().view(np.uint64))


def shared_signatures(sets: DataFrame) -> DataFrame:
    """(signature, uid) for the signatures that more than one document has.

    Most signatures occur once. The upper 48 bits of each travel in sorted blocks, bucket by bucket, and a task keeps the
    distinct ones of its present bucket, so neither a signature with very many documents nor a task
    with many buckets takes more memory than any other."""
    total, documents = sets.where("hashes IS NOT NULL").agg(F.sum(F.col("n") / 3 + 1), F.count(F.lit(1))).first()
    buckets = 1 + int(total or 0) // BUCKET_SIGNATURES
    common = sets.sparkSession.sparkContext.broadcast(common_signatures(sets, documents))
    block = pa.schema([("bucket", pa.int64()), ("signatures", pa.binary()), ("uids", pa.binary())])
    pair = pa.schema([("signature", pa.int64()), ("uid", pa.int64())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)
        enough = min(DEALT_EACH * buckets, DEALT_SIGNATURES)

        def dealt(lists: list[np.ndarray], owners: list[np.ndarray]) -> pa.RecordBatch:
            values, uids = np.concatenate(lists), np.concatenate(owners)
            order = np.argsort(values)
            cuts = np.searchsorted(values[order], edges)
            rows = [(i, _short(values[o]), _halves(uids[o]))
                    for i, o in enumerate(np.split(order, cuts)) if len(o)]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), block)], schema=block)

        lists, owners, size = [], [], 0
        for batch in (b.slice(at, DEALT_DOCUMENTS) for b in batches for at in range(0, b.num_rows, DEALT_DOCUMENTS)):
            found = [signatures(_long(h), common=common.value) for h in one_by_one(batch.column("hashes"))]
            lists += found
            owners.append(np.repeat(batch.column("uid").to_numpy(), [len(x) for x in found]))
            size += len(owners[-1])
            if size >= enough:
                yield dealt(lists, owners)
                lists, owners, size = [], [], 0
        if lists:
            yield dealt(lists, owners)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool)
        known, owner, told = nothing

        def matched(held: list[list[bytes]]) -> pa.RecordBatch:
            nonlocal known, owner, told
            value = _long(b"".join(s for s, _ in held))
            uid = np.concatenate([_whole(u) for _, u in held])
            # Those met before come first in the order, so the first of a run stands for all.
            both, who = np.concatenate((known, value)), np.concatenate((owner, uid))
            said = np.concatenate((told, np.zeros(len(value), bool)))
            order = np.argsort(both, kind="stable")
            both, who, said = both[order], who[order], said[order]
            first = np.concatenate(([True], both[1:] != both[:-1]))
            run = np.add.reduceat(np.ones(len(both), np.int64), np.flatnonzero(first)) if len(both) else first
            repeated = np.repeat(run > 1, run)
            tell = repeated & ~said
            known, owner, told = both[first], who[first], said[first] | (run > 1)
            return pa.RecordBatch.from_arrays([pa.array(both[tell].view(np.int64)), pa.array(who[tell])], schema=pair)

        present, held, size = None, [], 0
        for batch in batches:
            for bucket, *row in zip(*[one_by_one(batch.column(c)) for c in ("bucket", "signatures", "uids")]):
                if held and (bucket != present or size >= BUCKET_SIGNATURES):
                    yield matched(held)
                    held, size = [], 0
                if bucket != present:
                    present, (known, owner, told) = bucket, nothing
                held.append(row)
                size += len(row[0]) // 6
        if held:
            yield matched(held)

    dealt = sets.where("hashes IS NOT NULL").select("uid", "hashes").mapInArrow(
        deal, "bucket bigint, signatures binary, uids binary")
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(match, "signature bigint, uid bigint")


def distinct_regions(members: DataFrame) -> DataFrame:
    """Of (region, uid) rows, the regions with at least two documents, one of those with the same ones."""
    members = members.distinct()
    same = ["size", "low", "high", "mark_a", "mark_b"]
    kept = members.groupBy("region").agg(
        F.count(F.lit(1)).alias("size"), F.min("uid").alias("low"), F.max("uid").alias("high"),
        F.bit_xor(F.xxhash64("uid")).alias("mark_a"), F.bit_xor(F.xxhash64("uid", F.lit(1))).alias("mark_b"),
    ).where("size > 1").groupBy(*same).agg(F.min("region").alias("region"))
    return members.join(kept.select("region", "size", F.col("low").alias("pivot")), "region")


def _may_link(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= 80 * F.greatest(a, b)


def _word_and_bit(number: Column) -> tuple[Column, Column]:
    """The place of a number in a table of bits, 64 a row."""
    return F.shiftright(number, 6).alias("word"), F.pmod(number, F.lit(64)).cast("int").alias("bit")


def _bits(places: DataFrame) -> DataFrame:
    return places.groupBy("word").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))).alias("bits"))


def needed_sets(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The sets that occur in the pairs (a, b) and, by chance, few others, so that the rest isn't shuffled."""
    place = _word_and_bit(F.pmod(F.xxhash64("uid"), F.lit(NEEDED_BITS)))
    table = _bits(pairs.select(F.explode(F.array("a", "b")).alias("uid")).select(*place))
    return sets.where("hashes IS NOT NULL").select("*", *place).join(F.broadcast(table), "word").where(
        F.getbit("bits", F.col("bit")) == 1).select(*sets.columns)


def linked_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of distinct pairs (a, b), those that link, by sketch first and then exactly."""
    names = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def chosen(test):
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = [test(*row) for row in zip(*[one_by_one(batch.column(c)) for c in ("n_a", "n_b", "x_a", "x_b")])]
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_())).cast(names)
        return choose

    def by_sketch(n_a: int, n_b: int, x: bytes, y: bytes) -> bool:
        size = min(len(x), len(y)) // 8
        return 9 * int(np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum()) <= n_a + n_b

    def exactly(n_a: int, n_b: int, x: bytes, y: bytes) -> bool:
        common = len(np.intersect1d(_long(x), _long(y), assume_unique=True))
        return 100 * common >= 80 * (n_a + n_b - common)

    for column, test in (("sketch", by_sketch), ("hashes", exactly)):
        pairs = stored(pairs)
        side = needed_sets(sets, pairs)
        for name in ("a", "b"):
            pairs = pairs.join(side.select(F.col("uid").alias(name), F.col("n").alias(f"n_{name}"),
                                           F.col(column).alias(f"x_{name}")), name)
        pairs = pairs.where(_may_link(F.col("n_a"), F.col("n_b"))).mapInArrow(chosen(test), "a bigint, b bigint")
    return pairs


def unconnected_pairs(members: DataFrame, partners: int) -> DataFrame:
    """Pairs (region, a, b) of (region, uid, n, sketch, label, after) rows in one region whose labels differ and whose
    sketches allow a link: for each document a, the first `partners` documents b beyond both a and `after`.
    Regions are of bounded size."""
    names = pa.schema([("region", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])

    def search(region: int, uid: np.ndarray, n: np.ndarray, label: np.ndarray, after: np.ndarray,
               sketches: list[bytes]) -> Iterator[np.ndarray]:
        size = min(map(len, sketches)) // 8
        bits = np.stack([_folded(s, size) for s in sketches])
        for i in np.flatnonzero(after < uid[-1]):
            start = max(i + 1, int(np.searchsorted(uid, after[i], side="right")))
            rest = slice(start, None)
            near = (label[rest] != label[i]) & (100 * np.minimum(n[i], n[rest]) >= 80 * np.maximum(n[i], n[rest]))
            others = np.flatnonzero(near) + start
            if len(others):
                differ = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
                others = others[9 * differ <= n[others] + n[i]][:partners]
                yield np.stack((np.full(len(others), region), np.full(len(others), uid[i]), uid[others]))

    def by_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table) -> pa.RecordBatch:
            region, *columns = (table.column(c).to_numpy() for c in ("region", "uid", "n", "label", "after"))
            sketches = table.column("sketch").to_pylist()
            cuts = [0, *(np.flatnonzero(region[1:] != region[:-1]) + 1).tolist(), len(region)]
            out = [p for s, e in zip(cuts, cuts[1:]) for p in search(region[s], *[c[s:e] for c in columns], sketches[s:e])]
            pairs = np.concatenate(out, axis=1) if out else np.empty((3, 0), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(p) for p in pairs], schema=names)

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if rest is not None:
                table = pa.concat_tables([rest, table])
            region = table.column("region").to_numpy()
            if not len(region):
                continue
            whole = int(np.searchsorted(region, region[-1]))  # the last region may go on in the next batch
            rest = table.slice(whole)
            if whole:
                yield found(table.slice(0, whole))
        if rest is not None and rest.num_rows:
            yield found(rest)

    return members.repartition("region").sortWithinPartitions("region", "uid").select(
        "region", "uid", "n", "label", "after", "sketch").mapInArrow(by_region, "region bigint, a bigint, b bigint")


def links_within(members: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """`links` and those that still connect groups within the regions of the (region, uid, label) rows.

    Each document is first compared with a few partners. That connects most of a large group of near copies, whose
    other pairs then need no comparison; only documents with further partners in other groups look for more."""
    sketches = sets.where("hashes IS NOT NULL").select("uid", "n", "sketch")
    members = members.select("region", "uid", "label", F.lit(-1).cast("bigint").alias("after"))
    partners = PARTNERS
    while True:
        pairs = stored(unconnected_pairs(members.join(sketches, "uid"), partners))
        links = stored(links.unionByName(linked_pairs(pairs.select("a", "b").distinct(), sets)))
        unfinished = pairs.groupBy("region", F.col("a").alias("uid")).agg(
            F.max("b").alias("after"), F.count(F.lit(1)).alias("found")).where(F.col("found") >= partners).drop("found")
        if unfinished.isEmpty():
            return links
        groups = components(links).withColumnRenamed("node", "uid")
        members = stored(members.select("region", "uid").join(unfinished.select("region").distinct(), "region").join(
            unfinished, ["region", "uid"], "left").join(groups, "uid", "left").select(
            "region", "uid", F.coalesce("component", "uid").alias("label"),
            F.coalesce("after", F.lit((1 << 63) - 1)).alias("after")))
        partners *= 8


def split_regions(members: DataFrame, sets: DataFrame, salt: int) -> DataFrame:
    """Split regions by the signatures of an independent cut: linked documents stay together in one."""
    pair = pa.schema([("region", pa.int64()), ("uid", pa.int64())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for region, uid, hashes in zip(*[batch.column(c).to_pylist() for c in ("region", "uid", "hashes")]):
                own = words.mix(signatures(_long(hashes), salt) ^ np.uint64(region % (1 << 64))).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), uid))], schema=pair)

    return members.join(sets.where("hashes IS NOT NULL").select("uid", "hashes"), "uid").select(
        "region", "uid", "hashes").mapInArrow(split, "region bigint, uid bigint")


def grouped(docs: DataFrame) -> DataFrame:
    """The (row_id, doc_id, text) documents' row_id, doc_id, n_shingles and `member`, which those of one
    near-duplicate group have in common."""
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    sets = scratch.keep(shingle_sets(docs), "sets")
    # Equal sets are one member of the join, named by their first document.
    first = sets.where("n > 0").groupBy("set_a", "set_b").agg(F.min("uid").alias("member"))
    copies = sets.where("n > 0").select("uid", "set_a", "set_b").join(first, ["set_a", "set_b"]).where(
        "uid <> member").select("uid", "member")
    shared = scratch.keep(shared_signatures(sets), "shared")
    regions = stored(distinct_regions(shared.join(copies, "uid", "left").select(
        F.col("signature").alias("region"), F.coalesce("member", "uid").alias("uid"))))
    scratch.drop("shared")
    links = None
    salt = 0
    while regions is not None and not regions.isEmpty():
        to_pivot = regions.where("uid <> pivot").select(F.col("pivot").alias("a"), F.col("uid").alias("b")).distinct()
        found = stored(linked_pairs(to_pivot, sets))
        links = found if links is None else links.unionByName(found)
        groups = components(links)
        labelled = regions.where("size > 2").join(groups.withColumnRenamed("node", "uid"), "uid", "left").select(
            "region", "uid", "size", "pivot", F.coalesce("component", "uid").alias("label"))
        still_open = labelled.groupBy("region").agg(F.min("label").alias("low"), F.max("label").alias("high")).where(
            "low <> high").select("region")
        labelled = stored(labelled.where("uid <> pivot").join(still_open, "region"))
        links = links_within(labelled.where(F.col("size") <= REGION_DOCUMENTS), sets, links)
        salt += 1
        large = labelled.where(F.col("size") > REGION_DOCUMENTS)
        regions = None if large.isEmpty() else stored(distinct_regions(split_regions(large, sets, salt)))
    rows = sets.select("uid", "row_id", "doc_id", F.col("n").alias("n_shingles"), "set_a", "set_b").join(
        first, ["set_a", "set_b"], "left").withColumn("member", F.coalesce("member", "uid"))
    if links is not None:
        rows = rows.join(components(links).withColumnRenamed("node", "member"), "member", "left").withColumn(
            "member", F.coalesce("component", "member"))
    rows = scratch.keep(rows.select("row_id", "doc_id", "n_shingles", "member"), "groups")
    scratch.drop("sets")  # as large as the texts
    return rows


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document's near-duplicate group: doc_id, n_shingles and component_id, the smallest `doc_id`
    reachable over links.

    Documents without words (also null texts) have no shingles and are alone in their group; those of
    fewer than five words have one shingle, the whole sequence. Rows that share a `doc_id` are
    compared each on its own; a group without any `doc_id` has a null component_id."""
    rows = grouped(documents(docs, "doc_id", "text").withColumn("row_id", F.lit(None).cast("bigint")))
    smallest = rows.groupBy("member").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "member").select("doc_id", "n_shingles", "component_id")


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group: of those with the smallest `doc_id`, the first. A row without
    a `doc_id` stays only if its whole group has none."""
    # Numbers given while reading may differ from one reading to the next, so they are stored with the rows.
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")))
    rows = grouped(numbered.select("row_id", F.col("row.doc_id").cast("bigint").alias("doc_id"),
                                   F.col("row.text").cast("string").alias("text")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    first = rows.groupBy("member").agg(F.min(order)["row_id"].alias("first"))
    # One bit a row tells the copies, so that the texts need no shuffle.
    copies = stored(_bits(rows.join(first, "member").where("row_id <> first").select(*_word_and_bit(F.col("row_id")))))
    return numbered.select("row", *_word_and_bit(F.col("row_id"))).join(F.broadcast(copies), "word", "left").where(
        F.coalesce(F.getbit("bits", F.col("bit")), F.lit(0)) == 0).select("row.*")
