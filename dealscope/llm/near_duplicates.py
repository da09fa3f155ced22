"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

A document is its bag of word shingles, each weighted by its count times its
inverse document frequency.  Improved consistent weighted sampling draws values
that two documents share with the probability of their weighted Jaccard
similarity.  Values are banded: documents that agree on a whole band are
compared, and the similarity itself decides.

Equal bags are compared once.  In a band's group, however large, members are
compared with two leaders and not with each other.  Two members that are more like
each other than like the smallest member share a shingle that it lacks.  So members
that are still apart meet again if they share one of their rarest such shingles: all at
once where few are apart from the rest, else in groups by shingle, which have leaders of
their own, until no group holds documents that could belong together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm.components import connected_components
from dealscope.llm.storage import read_table, stored
from dealscope.llm.words import Words, mix, text_blocks


@dataclass(frozen=True)
class NearDuplicateConfig:
    """``bands`` groups of ``rows`` sampled values; finer groups have ``finer`` values more.

    ``slots`` is the size of the table of document frequencies: rarer shingles
    than one in ``slots`` can't be told apart, at any corpus size.  ``smoothing``
    is added to each shingle's share of documents, so that text which a large
    group of copies has in common keeps a weight.
    """

    words: int = 5
    similarity: float = 0.8
    bands: int = 14
    rows: int = 3
    finer: int = 2
    slots: int = 1 << 16
    smoothing: float = 0.5


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """32-bit shingle hashes of each text, sorted, repeats kept; and where each text's begin.

    A text with fewer words than ``size`` has one shingle of all its words.
    """
    h, first = words.hashes, words.first
    if not len(h):
        return np.zeros(0, np.uint32), np.zeros(len(first), np.int64)
    padded = np.concatenate([h, np.zeros(size, np.uint64)])
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(len(h))  # words of the text from here on
    value = np.zeros(len(h), np.uint64)
    for k in range(size):
        value = value * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, padded[k : k + len(h)], np.uint64(0))
    keep = (left >= size) | (np.repeat(counts, counts) == left) & (left < size)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = np.sort((text[keep] << np.uint64(32)) | (mix(value[keep]) >> np.uint64(32)))
    return keys.astype(np.uint32), np.searchsorted(keys >> np.uint64(32), np.arange(len(counts) + 1, dtype=np.uint64))


def bags(docs: DataFrame, size: int) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, bag), the sorted shingles as little-endian 32-bit values."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, words in text_blocks(batch[1]):
                values, at = shingles(words, size)
                found = [values[a:b].tobytes() for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([batch[0][i:j], pa.array(found, pa.binary())], names=["doc_id", "bag"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        build, "doc_id long, bag binary"
    )


def _joined(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of ``bags`` and where each bag's begin."""
    at = np.frombuffer(bags.buffers()[1], np.int32)[bags.offset : bags.offset + len(bags) + 1]
    data = np.frombuffer(bags.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    return np.frombuffer(data.tobytes(), "<u4"), (at - at[0]) // 4


def inverse_frequencies(bagged: DataFrame, config: NearDuplicateConfig) -> np.ndarray:
    """Weight of a shingle by its slot, from the share of all documents that have it.

    Every document counts.  The table has ``config.slots`` numbers at any corpus size.
    """
    slots = config.slots

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(slots + 1, np.int64)
        for batch in batches:
            values, at = _joined(batch[0])
            new = np.ones(len(values), bool)
            new[1:] = values[1:] != values[:-1]
            new[at[:-1][at[:-1] < len(values)]] = True
            found[:slots] += np.bincount(values[new] % slots, minlength=slots)
            found[slots] += len(at) - 1
        slot = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(found[slot])], names=["slot", "docs"])

    rows = bagged.select("bag").mapInArrow(count, "slot long, docs long").groupBy("slot").agg(F.sum("docs")).collect()
    counts = np.zeros(slots + 1)
    for slot, docs in rows:
        counts[slot] = docs
    share = np.minimum(counts[:slots] / max(1.0, counts[slots]), 1.0)
    return np.log1p(1 / (share + config.smoothing)).astype(np.float32)


class WeightedSampler:
    """Improved consistent weighted sampling with tabled random numbers.

    For sample k a shingle picks its gamma and uniform numbers from a table by
    its hash with k.  The shingle of the least score is the sample, together with
    the step that its weight reaches.
    """

    def __init__(self, samples: int, table: int = 1 << 16):
        random = np.random.default_rng(7)
        scale = random.gamma(2, 1, table)
        shift = random.uniform(0, 1, table)
        self.scale, self.shift = scale.astype(np.float32), shift.astype(np.float32)
        self.inverse = (1 / scale).astype(np.float32)
        self.base = (np.log(random.gamma(2, 1, table)) + scale * (shift - 1)).astype(np.float32)
        self.factors = random.integers(1 << 20, 1 << 32, (samples, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sample(self, values: np.ndarray, log_weight: np.ndarray, at: np.ndarray) -> np.ndarray:
        """A row of samples for each group of ``values``; groups begin ``at`` and aren't empty."""
        out = np.empty((len(at), len(self.factors)), np.uint32)
        wide = values.astype(np.uint64)
        for k, (pick, tell) in enumerate(self.factors):
            i = ((wide * pick) >> np.uint64(17)) & np.uint64(len(self.scale) - 1)
            i = i.astype(np.int64)
            step = np.floor(log_weight * self.inverse[i] + self.shift[i])
            score = (self.base[i] - self.scale[i] * step).view(np.int32)
            order = (score ^ ((score >> 31) & 0x7FFFFFFF)).astype(np.int64) << 32
            name = ((wide + step.astype(np.int64).astype(np.uint64)) * tell >> np.uint64(13)).astype(np.uint32)
            out[:, k] = np.minimum.reduceat(order | name, at).astype(np.uint32)
        return out


def _band_keys(samples: np.ndarray, config: NearDuplicateConfig) -> np.ndarray:
    """A row of keys for each row of samples: first the bands', then the finer groups'."""
    keys = []
    for size in (config.rows, config.rows + config.finer):
        for band in range(config.bands):
            key = np.full(len(samples), len(keys) + 1, np.uint64)
            for k in range(size):
                key = mix(key * np.uint64(31) + samples[:, (band * config.rows + k) % samples.shape[1]])
            keys.append(key.view(np.int64))
    return np.stack(keys, 1)


def signatures(bagged: DataFrame, weights: np.ndarray, config: NearDuplicateConfig) -> DataFrame:
    """(doc_id, bag_id, size, bands): ``bag_id`` is equal for equal bags; empty bags have no bands.

    ``size`` is the weight of all shingles of a bag.
    """
    logs = np.log(weights)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(config.bands * config.rows)
        for batch in batches:
            values, at = _joined(batch[2])
            keys = np.zeros((len(at) - 1, 2 * config.bands), np.int64)
            i = 0
            while i < len(at) - 1:  # blocks that fit into the processor's cache
                j = max(i + 1, int(np.searchsorted(at, at[i] + (1 << 16), "right")) - 1)
                full = np.flatnonzero(np.diff(at[i : j + 1])) + i
                if len(full):
                    block = values[at[i] : at[j]]
                    first = np.ones(len(block), bool)
                    first[1:] = block[1:] != block[:-1]
                    first[at[full] - at[i]] = True
                    places = np.flatnonzero(first)
                    count = np.diff(np.append(places, len(block)))
                    block = block[places]
                    log_weight = logs[block % config.slots] + np.log(count).astype(np.float32)
                    begin = np.searchsorted(places, at[full] - at[i])
                    keys[full] = _band_keys(sampler.sample(block, log_weight, begin), config)
                i = j
            bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), 2 * config.bands).cast(pa.list_(pa.int64()))
            empty = pa.array(np.diff(at) == 0)
            bands = pa.compute.if_else(empty, pa.scalar(None, bands.type), bands)
            sums = np.concatenate([[0.0], np.cumsum(weights[values % config.slots], dtype=np.float64)])
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch[1], pa.array(np.diff(sums[at])), bands], names=["doc_id", "bag_id", "size", "bands"]
            )

    return bagged.select("doc_id", F.unhex(F.md5("bag")).alias("bag_id"), "bag").mapInArrow(
        sign, "doc_id long, bag_id binary, size double, bands array<long>"
    )


def _candidates(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Pairs (leader, id, smallest): each of the ``members`` (band, id) with its group's two leaders.

    One leader is the member that meets the most others in all of its groups.  Among
    edited copies that is the text they were made from, which is nearer to each of
    them than they are to each other.  The other one is the smallest by ``sizes``
    (id, size), marked as such.
    """
    met = stored(members.groupBy("band").agg(F.count("*").alias("met")).where("met > 1"), "sizes")
    members = stored(members.join(met, "band"), "members")
    central = stored(members.groupBy("id").agg(F.sum("met").alias("met")).join(sizes, "id"), "central")
    leaders = members.select("id", "band").join(central, "id").groupBy("band").agg(
        F.max(F.struct("met", "id"))["id"].alias("central"), F.min(F.struct("size", "id"))["id"].alias("least")
    )
    return (
        members.join(stored(leaders, "leaders"), "band")
        .select("id", F.expr("inline(array(struct(least AS leader, true AS smallest), struct(central AS leader, false AS smallest)))"))
        .where("leader <> id").groupBy("leader", "id").agg(F.max("smallest").alias("smallest"))
    )


def _compared(pairs: DataFrame, bags: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """The ``pairs`` as (leader, id, smallest, similar, shared, needed, own); ``bags`` has (id, bag).

    ``shared`` is the weight that both have in common.  ``own`` has the shingles that
    ``id`` has and the smallest of its group lacks, with their weights.  Members that are
    similar without the smallest one's help have at least ``needed`` of that in common.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar, shared, needed, own = [], [], [], []
            for smallest, x, y in zip(batch[2].to_pylist(), batch[3], batch[4]):
                leader, member = np.frombuffer(x.as_py(), "<u4"), np.frombuffer(y.as_py(), "<u4")
                common, total = weighted_overlap(leader, member, weights)
                similar.append(common >= similarity * total)
                shared.append(common)
                least, values, weight = distinctive_shingles(leader, member, weights, similarity) if smallest else (None, [], [])
                needed.append(least)
                own.append((values, weight))
            at = pa.array(np.cumsum([0] + [len(values) for values, _ in own]), pa.int32())
            values, weight = (np.concatenate([pair[k] for pair in own] or [[]]) for k in (0, 1))
            parts = pa.StructArray.from_arrays(
                [pa.array(values.astype(np.int64)), pa.array(weight.astype(np.float32))], names=["shingle", "weight"]
            )
            found = [pa.array(similar, pa.bool_()), pa.array(shared, pa.float64()), pa.array(needed, pa.float64())]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:3] + found + [pa.ListArray.from_arrays(at, parts)],
                names=["leader", "id", "smallest", "similar", "shared", "needed", "own"],
            )

    both = (
        pairs.select("leader", F.col("id").alias("member"), "smallest", F.explode(F.array("leader", "id")).alias("id"))
        .join(bags, "id")
        .groupBy("leader", "member", "smallest")
        .agg(F.max(F.when(F.col("id") == F.col("leader"), F.col("bag"))).alias("x"),
             F.max(F.when(F.col("id") == F.col("member"), F.col("bag"))).alias("y"))
    )
    return stored(
        both.mapInArrow(
            compare,
            "leader long, id long, smallest boolean, similar boolean, shared double, needed double, "
            "own array<struct<shingle: long, weight: float>>",
        ),
        "compared",
    )


def distinctive_shingles(
    leader: np.ndarray, member: np.ndarray, weights: np.ndarray, similarity: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Shingles that ``member`` has and ``leader`` lacks, or has fewer times: (needed, shingles, their weights).

    Take two members no smaller than the leader and similar to each other.  Either both
    are similar to the leader, or their results here have shingles in common that weigh
    at least ``needed`` of each: what they share weighs at least
    ``similarity / (1 + similarity)`` of both together and ``similarity`` of each, and the
    leader can account for no more of it than it shares with each.
    """
    values, places = np.unique(np.concatenate([leader, member]), return_inverse=True)
    one = np.bincount(places[: len(leader)], minlength=len(values))
    two = np.bincount(places[len(leader) :], minlength=len(values))
    weight = weights[values % len(weights)].astype(np.float64)
    total, own = float((one + two) @ weight), float(two @ weight)
    least = max(similarity / (1 + similarity) * total, similarity * own)
    more = np.maximum(two - one, 0)
    found = more > 0
    return least - float(np.minimum(one, two) @ weight) - 1e-6 * total, values[found], (more * weight)[found]


def _meeting(compared: DataFrame, new: DataFrame, roots: DataFrame) -> DataFrame:
    """``compared`` with ``rest``, the shingles by which members of a leader's group meet; NULL if there are none.

    Only groups of leaders with ``new`` members meet, the others are settled.  Of the
    shingles that unconnected members have in common, each member can leave out the most
    frequent in its group that together weigh less than ``needed``: two similar members
    still meet at the rarest one that they share.
    """
    again = new.where("smallest").select("leader").distinct()
    rooted = (
        compared.where("smallest").join(again, "leader")
        .join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    )
    mixed = rooted.groupBy("leader").agg((F.min("root") < F.max("root")).alias("mixed")).where("mixed").select("leader")
    own = stored(rooted.join(mixed, "leader").select("leader", "id", "root", "needed", F.inline("own")), "distinctive")
    common = own.groupBy("leader", "shingle").agg(
        F.count("*").alias("n"), (F.min("root") < F.max("root")).alias("mixed")
    ).where("mixed")
    frequent_first = Window.partitionBy("leader", "id").orderBy(F.desc("n"), "shingle").rowsBetween(Window.unboundedPreceding, 0)
    rest = (
        own.join(common, ["leader", "shingle"]).withColumn("so_far", F.sum("weight").over(frequent_first))
        .where("so_far >= needed").groupBy("leader", "id").agg(F.collect_list("shingle").alias("rest"))
    )
    pairs = compared.select("leader", "id", "smallest", "shared")
    return stored(pairs.where("smallest").join(rest, ["leader", "id"], "left").unionByName(
        pairs.where("NOT smallest"), allowMissingColumns=True
    ), "rarest")


def _similar(unique: DataFrame, bagged: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """Links (node, root) that connect all ``unique`` documents which share a band and are similar."""
    sizes = unique.select("id", "size")
    pairs = stored(
        _candidates(stored(unique.where("bands IS NOT NULL").select("id", F.explode("bands").alias("band")), "bands"), sizes),
        "pairs",
    )
    met = pairs.select(F.explode(F.array("leader", "id")).alias("id")).distinct()
    chosen = unique.join(met, "id").select("id", "bag_id", F.col("doc_id").alias("of"))
    bags = stored(
        bagged.withColumn("bag_id", F.unhex(F.md5("bag"))).alias("t")
        .join(chosen.alias("s"), F.expr("s.bag_id = t.bag_id AND s.of <=> t.doc_id"))  # one of equal bags
        .groupBy("id").agg(F.first("bag").alias("bag")),
        "compared-bags",
    )
    compared = roots = None
    while True:
        new = _compared(pairs, bags, weights, similarity)
        links = new.where("similar").select(F.col("leader").alias("a"), F.col("id").alias("b"))
        if compared is None:
            compared, roots = new, connected_components(links)
        else:
            compared = compared.union(new)
            if not links.isEmpty():
                roots = connected_components(links.union(roots))
        if new.where("smallest").isEmpty():
            return roots
        pairs = stored(_still_apart(_meeting(compared, new, roots), roots, sizes, similarity), "pairs")
        if pairs.isEmpty():
            return roots


def _still_apart(compared: DataFrame, roots: DataFrame, sizes: DataFrame, similarity: float, leaders: int = 32) -> DataFrame:
    """Further pairs (leader, id, smallest) among members of a group that no links connect yet.

    Members that have a distinctive shingle in common form a group, or all of a leader's
    that have any if few of them are apart from the rest.  If all but at most
    ``leaders`` of them are connected, those few are compared with the others, which
    settles the group.  In other groups each member is compared with those of the
    ``leaders`` smallest that are smaller than itself.  Behind the last of these, marked
    as ``smallest``, come members that aren't compared with each other; their own
    shingles form the next groups.

    Except with that last leader, only unconnected texts are compared that can be
    similar.  What two members have in common is either in the text that their group was
    compared with or not, and of both parts neither can share more than the lesser has.
    """
    rooted = (
        compared.where("smallest AND size(rest) > 0").join(roots.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("root", F.coalesce("root", "id"))
    )
    mixed = rooted.groupBy("leader", "root").agg(F.count("*").alias("n")).groupBy("leader").agg(
        (F.sum("n") - F.max("n")).alias("others")
    ).where("others > 0")
    shingles = F.when(F.col("others") <= leaders, F.array(F.lit(None).cast("long"))).otherwise(F.col("rest"))
    members = stored(
        rooted.join(mixed, "leader").select("leader", "id", "shared", "root", F.explode(shingles).alias("shingle"))
        .select(F.xxhash64("leader", "shingle").alias("band"), "id", "shared", "root"),
        "meeting",
    )
    groups = members.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "root"))["root"].alias("main"), (F.sum("n") - F.max("n")).alias("others")
    ).where("others > 0")
    members = stored(
        members.join(groups, "band").join(sizes, "id").withColumn("few", F.col("others") <= leaders), "apart"
    )
    first = (
        members.where("NOT few OR root <> main")
        .withColumn("place", F.row_number().over(Window.partitionBy("band").orderBy("size", "id")))
        .where(F.col("place") <= leaders)
    )
    meets = F.expr("""m.band = f.band AND CASE WHEN m.few THEN f.root <> m.root AND (m.root = m.main OR f.id < m.id)
                      ELSE (f.size, f.id) < (m.size, m.id) END""")
    alike = F.expr("f.root <> m.root") & (
        F.expr("least(f.shared, m.shared) + least(f.size - f.shared, m.size - m.shared)")
        >= (similarity / (1 + similarity) - 1e-6) * F.expr("f.size + m.size")
    )
    pairs = members.alias("m").join(first.alias("f"), meets).select(
        F.col("f.id").alias("leader"), F.col("m.id").alias("id"), alike.alias("alike"),
        (~F.col("m.few") & (F.col("f.place") == leaders)).alias("smallest"),
    ).where("alike OR smallest").groupBy("leader", "id").agg(F.max("smallest").alias("smallest"))
    return pairs.alias("p").join(
        compared.alias("c"), F.expr("p.leader = c.leader AND p.id = c.id AND c.smallest >= p.smallest"), "left_anti"
    )


def weighted_overlap(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Sum of the smaller weights and sum of the greater ones, for two bags."""
    values, places = np.unique(np.concatenate([x, y]), return_inverse=True)
    one = np.bincount(places[: len(x)], minlength=len(values))
    two = np.bincount(places[len(x) :], minlength=len(values))
    weight = weights[values % len(weights)].astype(np.float64)
    return float(np.minimum(one, two) @ weight), float(np.maximum(one, two) @ weight)


def near_duplicates(docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()) -> DataFrame:
    """Group ``docs`` (doc_id, text): one row (doc_id, group_id, kept) for each row.

    ``group_id`` is the least doc_id of the group; documents are in one group if
    similar pairs connect them.  ``kept`` marks the document that stands for the
    group, or for itself.  Texts of equal words are equal, whatever their case and
    punctuation; NULL texts and texts without words are one group.  Rows without a
    doc_id get their group too, and stand for it if no other row does.
    """
    bagged = stored(bags(docs, config.words), "shingles")
    weights = inverse_frequencies(bagged, config)
    signed = stored(signatures(bagged, weights, config), "signatures")
    unique = stored(
        signed.groupBy("bag_id")
        .agg(F.min("doc_id").alias("doc_id"), F.min("size").alias("size"), F.first("bands").alias("bands"))
        .withColumn("id", F.monotonically_increasing_id()),
        "unique",
    )
    roots = _similar(unique, bagged, weights, config.similarity)
    rooted = stored(
        unique.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
            "bag_id", "doc_id", F.coalesce("root", "id").alias("root")
        ),
        "roots",
    )
    groups = rooted.groupBy("root").agg(F.min("doc_id").alias("group_id"))
    named = stored(rooted.join(groups, "root").select("bag_id", "group_id"), "groups")
    return signed.select("doc_id", "bag_id").join(named, "bag_id").select(
        "doc_id", "group_id", F.expr("doc_id <=> group_id").alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))
