"""Similarity join of documents on word shingles by parity sketches.

Every shingle of a document flips one bit of a sketch, so two sketches differ in no more bits
than the sets differ in shingles.  A pair over the similarity bound may differ in few shingles;
cut into more parts than that, their sketches agree in some whole parts.  Documents of like size
meet on such parts; as linked ones agree in several, each leaves out those that most others hold.
The Hamming distance of short sketches turns chance meetings away, and the shingle sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reviewlens.llm.common import kept_table, read_documents, scratch_tables, slices, stored, texts
from reviewlens.llm.components import components

#: Bytes of the shortest sketch that screens pairs; sketches have two bits at least for each shingle.
SKETCH_BYTES = 128
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD
    return x ^ (x >> np.uint64(29))


#: A random number for each byte, the same for a letter in upper and lower case.
BYTE_VALUES = _mixed(_mixed(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + ODD))
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def word_hashes(text: bytes, piece: int = 1 << 20) -> np.ndarray:
    """64-bit hashes of the words of a text, in order; long texts are read in pieces that end at a space."""
    found, start = [np.empty(0, np.uint64)], 0
    while start < len(text):
        end = text.find(b" ", start + piece)
        end = len(text) if end < 0 else end
        own = np.frombuffer(text, np.uint8, end - start, start)
        ink = np.flatnonzero(~IS_SPACE[own])
        if len(ink):
            first = np.flatnonzero(np.diff(ink, prepend=-2) > 1)
            sizes = np.diff(first, append=len(ink))
            weights = np.cumprod(np.full(sizes.max(), ODD))[np.arange(len(ink)) - np.repeat(first, sizes)]
            found.append(_mixed(np.add.reduceat(BYTE_VALUES[own[ink]] * weights, first) + sizes.astype(np.uint64)))
        start = end
    return np.concatenate(found)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the different shingles of a text: ``words`` words, or all if there are fewer."""
    own = word_hashes(text)
    if not len(own):
        return own
    width = min(words, len(own))
    mixed = np.full(len(own) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = _mixed(mixed * ODD + own[k:len(own) - width + 1 + k])
    return np.unique(mixed)


class SizeBands:
    """Bands of set sizes, each with as many sketch parts as its pairs need.

    Two linked sets differ in at most ``(1 - s) / (1 + s)`` of the sum of their sizes, for a
    similarity ``s`` of ``percent``.  There are a quarter more parts than that, so linked sets agree
    in many.  Parts without shingles say nothing when they agree and are no keys, unless a document
    has so many of them that no other part need agree.
    """

    def __init__(self, percent: int):
        self.percent, self.tops = percent, [1]
        while self.tops[-1] < 1 << 40:
            self.tops.append(self.tops[-1] + max(1, self.tops[-1] // 2))

    def differ(self, sizes: int) -> int:
        """In how many shingles two linked sets can differ whose sizes add up to ``sizes``."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    def keys(self, shingles: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """The parts of the sketch in the document's own band, and in the next if partners can lie there.

        Each comes with the number of them that every partner shares at least.  The lowest bit of a
        part is that of its band, which tells the two bands of a document apart.
        """
        n, found = len(shingles), []
        if not n:
            return found
        band = int(np.searchsorted(self.tops, n))
        for b in (band, band + 1) if 100 * n // self.percent > self.tops[band] else (band,):
            most = self.differ(2 * self.tops[b])
            spare = 1 + most // 4 if most else 0
            parts = most + 1 + spare
            part = ((_mixed(shingles + np.uint64(7)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            flips, held = np.zeros(parts, np.uint64), np.bincount(part, minlength=parts)
            np.bitwise_xor.at(flips, part, shingles)
            own = _mixed(flips + _mixed(np.arange(parts, dtype=np.uint64) + np.uint64(b << 40)))
            own = own & ~np.uint64(1) | np.uint64(b & 1)
            bare = parts - np.count_nonzero(held)
            found.append((max(1, 1 + spare - bare), own if bare > spare else own[held > 0]))
        return found


def short_sketch(shingles: np.ndarray) -> bytes:
    """The parity of the shingles that fall on each of the sketch's bits, a power of two of them."""
    n = max(8 * SKETCH_BYTES, 1 << (2 * len(shingles) - 1).bit_length())
    bits = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % n, minlength=n)
    return np.packbits((bits & 1).astype(np.uint8)).tobytes()


def folded(sketch: bytes, size: int) -> np.ndarray:
    """A sketch as it would be with ``size`` bytes: its halves meet bit on bit."""
    words = np.frombuffer(sketch, np.uint64)
    while 8 * len(words) > size:
        words = words[:len(words) // 2] ^ words[len(words) // 2:]
    return words


def distance(x: bytes, y: bytes) -> int:
    """In how many bits two sketches differ, at the length of the shorter one."""
    size = min(len(x), len(y))
    return int(np.bitwise_count(folded(x, size) ^ folded(y, size)).sum(dtype=np.int64))


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows ``doc_id, n_shingles, content, sketch, bands``; ``content`` is equal for equal sets.

    ``bands`` holds ``shared, keys`` as ``SizeBands.keys`` gives them.
    """
    size_bands = SizeBands(percent)
    kind = docs.schema["doc_id"].dataType.simpleString()
    band_type = pa.list_(pa.struct([("shared", pa.int32()), ("keys", pa.list_(pa.int64()))]))

    def sign(batches):
        for batch in slices(batches, "text"):
            rows = []
            for text in batch.column("text").cast(pa.binary()):
                own = shingle_set(text.as_py() or b"", words)
                rows.append((len(own), xxhash.xxh3_128_digest(own.tobytes()), short_sketch(own), size_bands.keys(own)))
            sizes, contents, sketches, found = zip(*rows) if rows else ((), (), (), ())
            flat = [band for bands in found for band in bands]
            ends = np.cumsum([0, *(len(keys) for _, keys in flat)]).astype(np.int32)
            keys = np.concatenate([np.empty(0, np.uint64), *(keys for _, keys in flat)]).view(np.int64)
            bands = pa.StructArray.from_arrays(
                [pa.array([shared for shared, _ in flat], pa.int32()), pa.ListArray.from_arrays(ends, pa.array(keys))],
                fields=list(band_type.value_type))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(sketches, pa.binary()),
                 pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), bands)],
                ["doc_id", "n_shingles", "content", "sketch", "bands"])

    return texts(docs).mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, content binary, sketch binary, bands array<struct<shared: int, keys: array<long>>>")


def equal_sets(signed: DataFrame) -> DataFrame:
    """Rows ``doc_id, content, first`` of the documents whose set a document with a smaller id has too."""
    own = signed.filter("doc_id is not null and n_shingles > 0").select("doc_id", "content")
    groups = own.groupBy("content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    return own.join(groups.drop("last"), "content").filter("doc_id > first").select("doc_id", "content", "first").distinct()


def agreeing_parts(signed: DataFrame) -> DataFrame:
    """Rows ``key, id`` of the parts on which documents meet: any two linked ones do on one at least.

    If partners share ``m`` parts, they still share one when each leaves out its ``m - 1`` parts
    that most documents hold.  That drops whoever meets others in fewer parts, and spares the rest
    the parts that stem from widespread passages.
    """
    held = (signed.filter("doc_id is not null").select("doc_id", F.explode("bands").alias("band"))
            .select(F.explode("band.keys").alias("key"), F.col("doc_id").alias("id"), "band.shared")
            .withColumn("held", F.count("*").over(Window.partitionBy("key"))).filter("held > 1"))
    widest_first = Window.partitionBy("id", F.col("key").bitwiseAND(1)).orderBy(F.desc("held"), "key")
    return held.withColumn("place", F.row_number().over(widest_first)).filter("place >= shared").select("key", "id")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Rows ``id, shingles``: the sorted 64-bit shingle hashes of each document."""
    def sets(batches):
        for batch in slices(batches, "text"):
            own = [shingle_set(x.as_py() or b"", words).tobytes() for x in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own, pa.binary())], ["id", "shingles"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(sets, f"id {kind}, shingles binary")


def verified(pairs: DataFrame, signed: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are linked.  Only those whose sketches are near enough have their sets compared."""
    bands = SizeBands(percent)

    def near(batches):
        for batch in batches:
            n, m, x, y = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("n", "m", "x", "y"))
            keep = [distance(p, q) <= bands.differ(int(i + j)) for i, j, p, q in zip(n, m, x, y)]
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    def linked(batches):
        for batch in slices(batches, "x"):
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    kind = pairs.schema["a"].dataType.simpleString()
    own = signed.select("doc_id", "n_shingles", "sketch")
    screened = stored(pairs.join(own.toDF("a", "n", "x"), "a").join(own.toDF("b", "m", "y"), "b")
                      .select("a", "b", "n", "m", "x", "y").mapInArrow(near, f"a {kind}, b {kind}").distinct(), "screened-pairs")
    # The ids are stored first, so while they are few Spark sends them to the texts and not the reverse.
    ids = stored(screened.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-ids")
    if ids.isEmpty():
        return screened
    sets = stored(shingle_sets(docs.join(ids, "doc_id", "left_semi"), words), "shingle-sets")
    return stored(screened.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
                  .select("a", "b", "x", "y").mapInArrow(linked, f"a {kind}, b {kind}"), "links")


def dealt_in_blocks(parts: DataFrame, block: int, most: int = 20_000) -> DataFrame:
    """Rows ``key, i, j, mine, id, root, place``: each document once for every block that its own one meets.

    ``i`` and ``j`` are the two blocks that meet and ``mine`` is the document's own.  There are as many
    places as keep about ``most`` rows in each, copies included, however large a part is.
    """
    blocks = stored(parts.groupBy("key").agg(F.count("*").alias("held")).withColumn("blocks", F.ceil(F.col("held") / block).cast("int")), "blocks")
    places = 1 + (blocks.agg(F.sum(F.col("held") * F.col("blocks"))).first()[0] or 0) // most
    return (parts.join(blocks.drop("held"), "key").withColumn("mine", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("key", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "mine", "id", "root")
            .withColumn("place", F.pmod(F.xxhash64("key", "i", "j"), F.lit(places))))


def near_in_blocks(parts: DataFrame, signed: DataFrame, percent: int, block: int = 1000) -> DataFrame:
    """Pairs ``a, b`` of unconnected documents of a part whose sketches are near enough for a link.

    ``parts`` has ``key, id, root``.  The documents of a part are dealt into blocks of about
    ``block``, and every two blocks meet in one place, where sketches are compared in memory: only
    pairs that pass become rows.
    """
    bands = SizeBands(percent)
    id_type = to_arrow_type(parts.schema["id"].dataType)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("i", "ascending"), ("j", "ascending")])
        place = np.stack([table[c].to_numpy() for c in ("key", "i", "j")])
        cuts = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1), table.num_rows]
        _, roots = np.unique(table["root"].to_numpy(), return_inverse=True)
        sizes, mine = table["n"].to_numpy(), table["mine"].to_numpy()
        sketches = table["sketch"].to_pylist()
        ids = table["id"].combine_chunks().dictionary_encode()
        number = ids.indices.to_numpy()
        found = set()  # documents that agree in many parts meet as often, but form one pair
        for low, high in zip(cuts, cuts[1:]):
            if high - low < 2:
                continue
            inner = place[1, low] == place[2, low]
            size = min(map(len, sketches[low:high]))
            own = np.stack([folded(x, size) for x in sketches[low:high]])
            for x in range(low, high):
                if not inner and mine[x] != place[1, low]:
                    continue  # between two blocks, each document of the first meets the second
                others = np.arange(x + 1 if inner else low, high)
                others = others[(roots[others] != roots[x]) & (inner | (mine[others] != mine[x]))]
                apart = np.bitwise_count(own[others - low] ^ own[x - low]).sum(axis=1, dtype=np.int64)
                near = others[apart <= bands.differ(sizes[others] + sizes[x])]
                found.update(zip(np.minimum(number[near], number[x]).tolist(), np.maximum(number[near], number[x]).tolist()))
        a, b = (pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1))
        return pa.table([ids.dictionary.take(a).cast(id_type), ids.dictionary.take(b).cast(id_type)], ["a", "b"])

    own = signed.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch").dropDuplicates(["id"])
    kind = parts.schema["id"].dataType.simpleString()
    return (dealt_in_blocks(parts, block).join(own, "id").groupBy("place").applyInArrow(compare, f"a {kind}, b {kind}")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, rounds: int = 3) -> DataFrame:
    """Rows ``doc_id, n_shingles, component_id``: which documents links connect.

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent``.  Words are runs between ASCII white space, with A-Z lower-cased; a text with
    fewer words is one shingle, and one without words links with nothing.  ``component_id`` is the
    smallest id that links reach, the document's own included.  Rows of one id form one document;
    a null id has a null component.  An empty table gives no rows.

    Documents with equal sets are linked at once, and one of them stands for all.  Not all pairs of a
    group are formed.  Each document is first compared with one of those that it
    agrees with in a part; up to ``rounds`` rounds with other choices follow while they link many.  Only
    documents that agree in a part and are still not connected are then compared one by one, so no
    link that connects is lost.
    """
    with scratch_tables(docs.sparkSession):
        return kept_table(_connect(docs, words, percent, rounds), "near-duplicates")


def likeliest(meetings: DataFrame) -> DataFrame:
    """For each ``a`` the one ``b`` that it meets in most parts, so pairs stay as few as documents."""
    counts = meetings.groupBy("a", "b").agg(F.count("*").alias("n"))
    return counts.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))


def _connect(docs: DataFrame, words: int, percent: int, rounds: int) -> DataFrame:
    everyone = stored(signatures(docs, words, percent), "signatures")
    copies = stored(equal_sets(everyone), "equal-sets")
    # Sizes and sketches are later read from the stored table, so the wide rows cross a shuffle only here.
    # Copies may be a large share of all documents, so this is a merge join at every size.
    own = everyone.join(copies.select("doc_id", "content").hint("merge"), ["doc_id", "content"], "left_anti")
    open_parts = stored(agreeing_parts(own), "agreeing-parts")
    links = copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    roots = components(links)
    for seed in range(rounds + 1):
        # In each open part, the other components meet one document of another choice.
        open_parts = still_apart(open_parts, roots)
        if open_parts.isEmpty():
            break
        order = F.xxhash64("id", F.lit(seed)) if seed else F.col("id")
        chosen = open_parts.groupBy("key").agg(F.min_by("id", order).alias("b"), F.min_by("root", order).alias("other"))
        pairs = open_parts.join(chosen, "key").filter("root <> other").select(F.col("id").alias("a"), "b")
        more = verified(likeliest(pairs), everyone, docs, words, percent)
        found = more.count()
        if found:
            links = links.unionByName(more)
            roots = components(links)
        if 20 * found < open_parts.select("id").distinct().count():
            break
    open_parts = still_apart(open_parts, roots)
    if not open_parts.isEmpty():
        more = verified(near_in_blocks(open_parts, everyone, percent), everyone, docs, words, percent)
        if not more.isEmpty():
            roots = components(links.unionByName(more))
    return (everyone.join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")))


def still_apart(parts: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows ``key, id, root`` of the agreeing parts whose documents are not all connected yet."""
    rows = parts.select("key", "id").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    spread = rows.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    return stored(rows.join(spread.select("key"), "key", "left_semi"), "open-parts")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return near_duplicate_groups(read_documents(spark, folder), words=4, percent=85)
