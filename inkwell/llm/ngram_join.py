"""Documents whose sets of word n-grams overlap by at least a given Jaccard similarity.

The join indexes combinations of n-grams taken from extended prefixes:

1. Equal sets are collapsed to one; the rest works on distinct sets.
2. Of each set only its smallest hashes are looked at first: so many that two similar sets
   must share at least ``need`` of them. Their document frequencies are counted over all
   sets. A set with too many n-grams that no other set has can have no partner.
3. The remaining n-grams are taken from rare to frequent until a partner must share some of
   them. Rare ones are indexed alone, frequent ones in pairs within small groups, so that one
   passage that very many documents share does not bring them all together.
4. Similar sets have similar sizes, so each size class is a task of its own, with the sets
   one class below. There, sets that index entries connect form candidate groups. Within a
   group, in blocks of a few hundred sets, similarities are computed exactly from whole texts.

No link is lost: every bound follows from the number of n-grams that one of two similar sets
may have beside the other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.components import connected_components
from inkwell.llm.storage import by_key, saved, spare, workspace
from inkwell.llm.words import lists, mixed, shingle_sets
from inkwell.session import job_folder, ship_package
from inkwell.sources.fs import delete_own, file_system, qualified
from inkwell.tables import load

RARE = 16  # n-grams in at most so many sets are indexed alone
BLOCK = 256  # sets compared at once, and with one other block
PAIRS_PER_TASK = 8  # of blocks

_LINKS = "u long, v long, links long"


def _ceil_share(n: int, percent: int) -> int:
    return -(-n * percent // 100)


def _shared_least(n: int, percent: int) -> int:
    """How many n-grams of its first ones a set of ``n`` keeps in common with any similar set of ``n`` or more."""
    return min(_ceil_share(n, percent), max(-(-n // 20), 8))


def _plan(n: int, percent: int) -> tuple[int, int]:
    """Of a set of ``n``: how many smallest hashes to look at, and how many of them a partner must share."""
    spare = n - _ceil_share(n, percent)
    return spare + _shared_least(n, percent), _shared_least(_ceil_share(n, percent), percent)


def _identity(grams: np.ndarray) -> int:
    """A 64-bit name of a set, equal for equal sets."""
    with np.errstate(over="ignore"):
        return int(mixed(np.array([grams.sum(dtype=np.uint64) * np.uint64(31) + np.uint64(len(grams))])).view(np.int64)[0])


def _read_sets(width: int, percent: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sets = shingle_sets(part.column("text"), width)
                same, first, need = [], [], []
                for s in sets:
                    n = len(s)
                    same.append(_identity(s))
                    look, shared = _plan(n, percent) if n else (0, 0)
                    alone = n * 100 // percent == n and _ceil_share(n, percent) == n  # only an equal set is similar
                    first.append(s[: 0 if alone else look])
                    need.append(shared)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.int64()), lists([f.view(np.int64) for f in first], pa.int64()), pa.array(need, pa.int32())],
                    ["doc", "doc_id", "n_shingles", "same", "first", "need"],
                )

    return read


def _index_entries(percent: int):
    """Index entries of each set from its shared n-grams, ``seen``: (number of sets, n-gram)."""
    step = math.log(100 / percent * 1.02)  # similar sets are at most one size class apart

    def entries(n: int, looked: int, need: int, sets: np.ndarray, grams: np.ndarray) -> list[tuple[int, np.ndarray]]:
        order = np.lexsort((grams, sets))
        sets, grams = sets[order], grams[order].view(np.uint64)
        missing = looked - need + 1 - (looked - len(grams))  # to take beyond the n-grams that no other set has
        rare = min(missing, int((sets <= RARE).sum()))
        frequent = grams[rare:]
        size, out = int(math.log(n) / step), []
        for cls in (size, size + 1):
            salt = np.uint64(cls)
            out.append((cls, mixed(grams[:rare] + salt)))
            if missing == rare:
                continue
            smallest = max(1, math.floor(math.exp((cls - 1) * step)))
            spare = _shared_least(_ceil_share(smallest, percent), percent) - 1
            groups = max(1, min(spare, smallest * (100 - percent) // 400))
            group = (mixed(frequent ^ salt) % np.uint64(groups)).astype(np.int64)
            taken = np.zeros(groups, np.int64)
            covered, upto = 0, 0
            while upto < len(frequent) and covered < missing - rare:  # a group's first n-gram makes no pair
                covered += taken[group[upto]] > 0
                taken[group[upto]] += 1
                upto += 1
            for g in np.flatnonzero(taken > 1):
                x = np.sort(frequent[:upto][group[:upto] == g])
                i, j = np.triu_indices(len(x), 1)
                out.append((cls, mixed(x[i] * np.uint64(0x9E3779B97F4A7C15) + x[j] + salt)))
        return out

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = batch.column("seen")
            offsets = np.asarray(seen.offsets)
            sets, grams = (np.asarray(seen.values.field(k)) for k in ("sets", "gram"))
            found, classes, upper, owner = [], [], [], []
            with np.errstate(over="ignore"):
                for k, (same, n, looked, need) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("same", "n_shingles", "looked", "need")))):
                    a, b = offsets[k], offsets[k + 1]
                    for cls, keys in entries(n, looked, need, sets[a:b], grams[a:b]):
                        found.append(keys)
                        classes.append(cls)
                        upper.append(cls == int(math.log(n) / step))
                        owner.append(same)
            if found:
                n = [len(f) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(owner, n)), pa.array(np.repeat(np.array(classes, np.int32), n)), pa.array(np.repeat(upper, n))], ["entry", "same", "class", "upper"]
                )

    return index


def _overlaps(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Set sizes, and the number of common elements of any two sets."""
    values, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    run = np.cumsum(np.append(False, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)
    common = np.bincount(run)[run] > 1 if len(run) else np.empty(0, bool)
    owner, run = owner[common], run[common]
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    wide = 4096
    if len(run):
        run = np.cumsum(np.append(False, run[1:] != run[:-1]))
        for a in range(0, int(run[-1]) + 1, wide):
            lo, hi = np.searchsorted(run, (a, a + wide))
            has = np.zeros((len(sizes), min(wide, int(run[-1]) + 1 - a)), np.float32)
            has[owner[lo:hi], run[lo:hi] - a] = 1
            shared += has @ has.T
    return sizes, shared.astype(np.int64)


def _links(blocks: list[pa.Table], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links within one block or between two: per set its number of linked documents and a set it hangs on.

    Links between two sets of the lower size class are left to that class.
    """
    group, block = pa.concat_tables(blocks), np.repeat(np.arange(len(blocks)), [b.num_rows for b in blocks])
    # Repeated rows bring their set more than once.
    once = np.unique(np.asarray(group.column("same")), return_index=True)[1]
    group, block = group.take(once), block[once]
    if group.num_rows < 2:
        return
    same, copies = (np.asarray(group.column(c)) for c in ("same", "copies"))
    upper = np.asarray(group.column("upper").to_pylist(), bool)
    sizes, shared = _overlaps(shingle_sets(group.column("text"), width))
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    linked &= upper[:, None] | upper[None, :]
    np.fill_diagonal(linked, False)
    if len(blocks) > 1:
        linked &= block[:, None] != block[None, :]
    if not linked.any():
        return
    label = np.arange(len(same))
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], len(same)).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    yield pa.RecordBatch.from_arrays([pa.array(same), pa.array(same[label]), pa.array(linked @ copies)], ["u", "v", "links"])


def _verify_groups(width: int, percent: int):
    """Links within each group of one block."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_key(batches, ["root"]):
            yield from _links([group], width, percent)

    return verify


def _verify_blocks(folder: str, width: int, percent: int):
    """Links within or between the named blocks of larger groups, which lie in ``folder``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = file_system(folder)
        for batch in batches:
            for root, low, high in zip(*(batch.column(c).to_pylist() for c in ("root", "low", "high"))):
                paths = [f"{base}/root={root}/block={block}" for block in sorted({low, high})]
                yield from _links([pq.read_table(path, filesystem=fs, partitioning=None) for path in paths], width, percent)

    return verify


def _linked(texts: DataFrame, width: int, percent: int, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links among ``texts``: same, copies, text, root, blocks, upper, block.

    Each block of a large group is stored once, and read by the tasks that compare it with the
    others. So only reading grows with the number of pairs of blocks, not what is stored.
    """
    columns = ["same", "copies", "upper", "text"]
    dealt = texts.where("blocks = 1").select("root", *columns).repartition("root").sortWithinPartitions("root")
    links = dealt.mapInArrow(_verify_groups(width, percent), _LINKS)
    spark = texts.sparkSession
    folder = qualified(spark, job_folder(spark, "ngram-blocks"))
    try:
        texts.where("blocks > 1").select("root", "block", *columns).repartition("root", "block").write.partitionBy("root", "block").parquet(folder)
        blocks = spark.read.schema("same long, root long, block int").parquet(folder).select("root", "block").distinct()
        pairs = save(blocks.withColumnRenamed("block", "low").join(blocks.withColumnRenamed("block", "high"), "root").where("low <= high"))
        if n_pairs := pairs.count():
            tasks = pairs.repartition(-(-n_pairs // PAIRS_PER_TASK))
            links = links.union(tasks.mapInArrow(_verify_blocks(folder, width, percent), _LINKS))
        return save(links)
    finally:
        delete_own(spark, folder)


def _candidates(sets: DataFrame, percent: int, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Sets that index entries connect: same, root of the group, upper, and the group's number of blocks."""
    # Of equal sets, one row carries the n-grams on.
    grams = sets.where("size(first) > 0").groupBy("same").agg(F.first("first").alias("first")).select("same", F.explode("first").alias("gram"))
    frequent = grams.groupBy("gram").agg(F.count("*").alias("sets")).where("sets > 1")
    seen = grams.join(frequent, "gram").groupBy("same").agg(F.collect_list(F.struct("sets", "gram")).alias("seen"))
    plans = sets.where("size(first) > 0").select("same", "n_shingles", F.size("first").alias("looked"), "need").distinct()
    shared = seen.join(plans, "same").where("size(seen) >= need").select("same", "n_shingles", "looked", "need", "seen")
    entries = save(shared.mapInArrow(_index_entries(percent), "entry long, same long, class int, upper boolean")).withColumn("node", F.xxhash64("same", "class"))
    hubs = entries.groupBy("entry").agg(F.min("node").alias("hub"), F.max("node").alias("other"), F.max("upper").alias("any")).where("hub != other and any")
    near = connected_components(entries.join(hubs, "entry").select(F.col("node").alias("u"), F.col("hub").alias("v")))
    near = near.union(near.select(F.col("root").alias("node"), "root").distinct())
    blocks = near.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return near.join(blocks, "root").join(entries.select("node", "same", "upper").distinct(), "node").select("same", "root", "blocks", "upper")


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``similar_documents`` with a key ``doc`` of each id and its text."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.col("doc_id").cast("long"), "text")
    with workspace(docs.sparkSession, "ngram-join") as save:
        sets = save(docs.mapInArrow(_read_sets(width, percent), "doc long, doc_id long, n_shingles long, same long, first array<long>, need int"))
        distinct = (
            sets.where("n_shingles > 0")
            .groupBy("same")
            .agg(F.min(F.struct("doc_id", "doc")).alias("least"), F.count("*").alias("copies"))
            .select("same", "least.*", "copies")
        )
        members = (
            _candidates(sets, percent, save)
            .join(distinct, "same")
            .select("doc", "same", "copies", F.struct("root", "blocks", "upper", F.pmod(F.xxhash64("same"), "blocks").cast("int").alias("block")).alias("at"))
        )
        texts = save(docs.select("doc", "text").join(members, "doc").select("same", "copies", "text", "at.*"))
        links = _linked(texts, width, percent, save)
        groups = connected_components(links.select("u", "v")).withColumnRenamed("node", "same")
        counts = links.groupBy("u").agg(F.sum("links").alias("links")).withColumnRenamed("u", "same")
        classes = distinct.join(groups, "same", "left").join(counts, "same", "left").select("same", "copies", "links", F.coalesce("root", "same").alias("root"), "doc_id")
        smallest = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        named = classes.join(smallest, "root").select("same", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        rows = sets.select("doc", "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("same")).alias("same")).join(named, "same", "left")
        result = rows.select("doc", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
        return saved(result, "ngram-groups")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: its number of distinct n-grams, its group, and how many documents it is linked with.

    Two documents link when their sets of ``width``-word n-grams have a Jaccard similarity of
    at least ``percent`` / 100. A group holds all documents that links connect;
    ``component_id`` is its smallest ``doc_id``. ``n_links`` counts linked rows, equal ones
    included. Texts of fewer words are one n-gram. Texts without words, and nulls, link with
    nothing and are their own group. Repeated rows and ids count row by row. Only the columns
    ``doc_id`` and ``text`` are read; an empty table gives an empty result.
    """
    return _grouped(docs, width, percent).drop("doc")


def keep_one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Of each group of ``similar_documents``, the row with the smallest ``doc_id``, with all its columns.

    Documents without a similar one stay, as do those without words. Exact repeats of a row's id and text go.
    """
    groups = _grouped(docs, width, percent)
    doc = spare(docs, "_doc")
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc").alias(doc)).distinct()
    return docs.withColumn(doc, F.xxhash64("doc_id", "text")).join(kept, doc, "left_semi").dropDuplicates([doc]).drop(doc)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return similar_documents(load(spark, folder, "documents"), width=3, percent=90)
