"""Documents whose sets of word shingles are similar, grouped by exact links.

Sets meet on the keys of :mod:`barlake.llm.jaccard_signatures`; every link is verified on the whole
sets.  A group of thousands of near copies shares its keys, so pairs are not written out.  Shingles that
no other set has rule out most links: a set with over a fifth of them has none.  The sets under a key are
first compared with the least edited of them, and linked sets become components.  Only sets under one key
that are still in different components, and have enough common shingles for a link, are then compared
with each other.  Where such a key is crowded, its sets first meet again on the more selective keys with
deletions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.jaccard_signatures import MOST_TEXTS, PERCENT, SKETCH, parities, set_digests, shingle_sets, signatures, sketches
from barlake.llm.textblocks import text_blocks, text_keys
from barlake.session import new_work_dir

#: Sets under one key from which deletions decide which of them are compared.
CROWD = 30

#: Bits that show how much two sets differ at least.
PARITIES = [f"parity_{i}" for i in range(4)]
#: A set's keys are dealt into so many slots, and the smallest key of each slot is noted.
SLOTS = 16

_Emit = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]


def _over_sets(emit: _Emit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = (b.slice(i, MOST_TEXTS) for b in batches for i in range(0, len(b), MOST_TEXTS))
        for rows, data, offsets in text_blocks(small, "text"):
            yield emit(rows, *shingle_sets(data, offsets))

    return run


def _sizes(rows: pa.RecordBatch, shingles: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    values = [pa.array(set_digests(shingles, bounds).view(np.int64)), pa.array(np.diff(bounds))]
    return pa.RecordBatch.from_arrays([*rows.drop_columns(["text"]).columns, *values], [*rows.drop_columns(["text"]).schema.names, "set", "n_shingles"])


def _whole_sets(rows: pa.RecordBatch, shingles: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
    bits = [pa.array(p.view(np.int64)) for p in parities(shingles, bounds)]
    digests = pa.array(set_digests(shingles, bounds).view(np.int64))
    words = sketches(shingles, bounds).view(np.int64).ravel()
    sketch = pa.ListArray.from_arrays(pa.array(np.arange(len(bounds), dtype=np.int32) * SKETCH), pa.array(words))
    return pa.RecordBatch.from_arrays(
        [digests, lists, pa.array(np.diff(bounds)), *bits, sketch], ["set", "shingles", "size", *PARITIES, "sketch"]
    )


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of every set, once per task for copies."""
    seen: set[int] = set()

    def emit(rows: pa.RecordBatch, shingles: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        digests = set_digests(shingles, bounds)
        fresh = np.zeros(len(digests), bool)
        for i, digest in enumerate(digests.tolist()):
            fresh[i] = digest not in seen
            seen.add(digest)
        owner, keys, _ = signatures(shingles, bounds)
        kept = fresh[owner]
        return pa.RecordBatch.from_arrays([pa.array(keys[kept].view(np.int64)), pa.array(digests[owner[kept]].view(np.int64))], ["key", "set"])

    return _over_sets(emit)(batches)


def _deletion_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("shingles")
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        owner, keys, asked = signatures(lists.flatten().to_numpy().view(np.uint64), bounds, deletions=True)
        columns = [pa.array(keys.view(np.int64)), batch.column("set").take(pa.array(owner)), pa.array(asked)]
        yield pa.RecordBatch.from_arrays(columns, ["key", "set", "asked"])


def _shared(keyed: DataFrame) -> DataFrame:
    """The rows of keys that more than one set has."""
    group = Window.partitionBy("key")
    return keyed.withColumns({"low": F.min("set").over(group), "high": F.max("set").over(group)}).where("low != high").select(*keyed.columns)


def _labelled(shared: DataFrame, links: DataFrame) -> DataFrame:
    labels = connected_components(links).withColumnRenamed("id", "set")
    return shared.join(labels, "set", "left").withColumn("component", F.coalesce("component", "set"))


def _own_shingles(sets: DataFrame) -> DataFrame:
    """The number of shingles that no other set has, of every set with such shingles: (set, own)."""
    holders = sets.select("set", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("set").alias("set"), F.max("set").alias("high"))
    return holders.where("set = high").groupBy("set").agg(F.count("*").alias("own"))


def _centre_pairs(shared: DataFrame) -> DataFrame:
    """Each set of a key with that of them which has the smallest share of own shingles, as the original of edited copies has."""
    centres = shared.groupBy("key").agg(F.min_by("set", F.struct(1 - F.col("common") / F.col("size"), "set")).alias("centre"))
    return shared.join(centres, "key").where("set != centre").select(F.least("set", "centre").alias("a"), F.greatest("set", "centre").alias("b"))


def _cross_pairs(labelled: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of a key that are in different components, unless sizes, own shingles or parities rule a link out.

    One of the two must look the key up; as either does so for some key, it can be the greater one.
    Similar sets share many keys.  Where the smallest keys of a slot are the same, the two meet under the
    first such key only."""
    if "common" not in sets.columns:  # any shingle may be common then
        sets = sets.withColumn("common", F.col("size"))
    known = labelled.join(sets.drop("shingles", "sketch"), "set")
    own = Window.partitionBy("set")

    def side(name: str, rows: DataFrame) -> DataFrame:
        least = [F.min(F.when(F.pmod("key", F.lit(SLOTS)) == i, F.col("key"))).over(own).alias(f"key_{i}") for i in range(SLOTS)]
        return rows.select("*", *least).select("key", F.struct("set", "component", "size", "common", *PARITIES, *(f"key_{i}" for i in range(SLOTS))).alias(name))

    left, right = side("a", known), side("b", known.where("asked"))
    first = F.coalesce(*(F.when(F.col(f"a.key_{i}") == F.col(f"b.key_{i}"), F.col(f"a.key_{i}")) for i in range(SLOTS)), left["key"])
    apart = sum((F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in PARITIES), F.lit(0))
    enough = (100 + PERCENT) * F.least("a.common", "b.common") >= PERCENT * (F.col("a.size") + F.col("b.size"))
    possible = enough & ((100 + PERCENT) * apart <= (100 - PERCENT) * (F.col("a.size") + F.col("b.size")))
    return left.join(
        right, (left["key"] == right["key"]) & (F.col("a.set") < F.col("b.set")) & (F.col("a.component") != F.col("b.component")) & possible & (first == left["key"])
    ).select(F.col("a.set").alias("a"), F.col("b.set").alias("b"))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar; sketches rule out most others before whole sets are joined."""
    pairs = pairs.distinct()
    for s in "ab":
        pairs = pairs.join(sets.select(F.col("set").alias(s), F.col("size").alias(f"size_{s}"), F.col("sketch").alias(f"sketch_{s}")), s)
    apart = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, bits: n + bits)
    pairs = pairs.where((100 + PERCENT) * apart <= (100 - PERCENT) * (F.col("size_a") + F.col("size_b"))).select("a", "b")
    first, second = (sets.select(F.col("set").alias(s), F.col("shingles").alias(f"of_{s}")) for s in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    return (
        pairs.join(first, "a").join(second, "b").withColumn("common", common)
        .where(100 * F.col("common") >= PERCENT * union).select("a", "b")
    )


def _split_crowds(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of keys whose sets are still in several components: of small keys and of crowded ones.

    Sets with too few common shingles for a link even with the smallest set of the key are left out."""
    group = Window.partitionBy("key")
    enough = (100 + PERCENT) * F.col("common") >= PERCENT * (F.col("size") + F.col("smallest"))
    open_keys = labelled.withColumn("smallest", F.min("size").over(group)).where(enough).withColumns({
        "low": F.min("component").over(group), "high": F.max("component").over(group), "n": F.count("*").over(group)
    }).where("low != high")
    columns = ["key", "set", "component"]
    return open_keys.where(F.col("n") <= CROWD).select(*columns), open_keys.where(F.col("n") > CROWD).select(*columns)


def group_similar(docs: DataFrame) -> DataFrame:
    """Add n_shingles, component_id and component_key to every row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of at least 0.8;
    component_id is the smallest doc_id that links lead to, the document's own included.  Texts with
    under five words have one shingle of all of them.  Null texts and texts without words have no
    shingles, no links and their own doc_id.  Equal texts are always linked, so repeated rows share a
    component; a null doc_id counts only where a component has no other.  component_key tells components
    apart even where documents share an id; it is null without shingles.  The result columns replace
    columns of the same names.  Intermediate tables are written under ``spark.checkpoint.dir``.
    """
    return _grouped(docs).drop("_first", "_key_a", "_key_b")


def _grouped(docs: DataFrame) -> DataFrame:
    """:func:`group_similar` with the keys of each text and whether it is its component's first."""
    spark = docs.sparkSession
    docs = docs.drop("n_shingles", "component_id", "component_key", "_first", "_key_a", "_key_b")
    folder = new_work_dir(spark, "similar")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    texts = docs.where("text is not null").select("text")
    shared = kept(_shared(texts.mapInArrow(_keys, "key long, set long")).distinct(), "shared")

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *text_keys(F.col("text")))
    key_a, key_b = text_keys(F.col("text"))
    by_text = docs.withColumns({"_key_a": key_a, "_key_b": key_b})
    members = kept(
        keyed.mapInArrow(_over_sets(_sizes), f"doc_id {kind}, key_a long, key_b long, set long, n_shingles long"), "members"
    )
    wanted = members.join(shared.select("set").distinct(), "set", "left_semi").groupBy("set").agg(F.min(F.struct("key_a", "key_b")).alias("key"))
    # with all columns, as in the last join, so that Spark moves the texts once where both need them
    sources = by_text.join(wanted.select("key.*").toDF("_key_a", "_key_b"), ["_key_a", "_key_b"], "left_semi")
    whole = ", ".join(["set long, shingles array<long>, size long", *(f"{p} long" for p in PARITIES), "sketch array<long>"])
    found = kept(sources.mapInArrow(_over_sets(_whole_sets), whole).dropDuplicates(["set"]), "sets")
    # dealt out by set once, for the joins of every step
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = found.repartition(tasks, "set").join(_own_shingles(found).repartition(tasks, "set"), "set", "left")
    common = F.col("size") - F.coalesce("own", F.lit(0))
    sets = counted.withColumn("common", common).where(100 * F.col("common") >= PERCENT * F.col("size")).drop("own").persist()
    shared = kept(_shared(shared.join(sets.select("set", "size", "common"), "set")), "comparable")

    links = kept(_similar(_centre_pairs(shared), sets), "centre_links")
    small, crowded = _split_crowds(_labelled(shared, links))
    crowd = crowded.select("set", "component").distinct()
    again = sets.join(crowd, "set", "left_semi").mapInArrow(_deletion_keys, "key long, set long, asked boolean")
    met = _shared(again).distinct().join(crowd, "set")
    pairs = _cross_pairs(small.withColumn("asked", F.lit(True)), sets).union(_cross_pairs(met, sets))
    links = links.union(kept(_similar(pairs, sets), "cross_links"))
    sets.unpersist()

    labels = connected_components(links).withColumnRenamed("id", "set")
    classed = members.join(labels, "set", "left").withColumn("class", F.coalesce("component", "set"))
    lowest = F.struct(F.col("doc_id").isNull(), "doc_id", "key_a", "key_b")
    least = classed.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("component_id"), F.min_by(F.struct("key_a", "key_b"), lowest).alias("first")
    )
    named = classed.join(least, "class", "left").groupBy("key_a", "key_b").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("component_id").alias("component_id"), F.first("class").alias("component_key"),
        F.first(F.col("first") == F.struct("key_a", "key_b")).alias("_first"),
    )
    joined = by_text.join(named.withColumnsRenamed({"key_a": "_key_a", "key_b": "_key_b"}), ["_key_a", "_key_b"], "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    key = F.when(F.col("n_shingles") > 0, F.col("component_key"))
    return joined.select(*docs.columns, "n_shingles", own.alias("component_id"), key.alias("component_key"), "_first", "_key_a", "_key_b")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest doc_id; of repeated rows one stays.
    Documents without words all stay."""
    wordless = F.col("component_key").isNull()
    first = _grouped(docs).where(wordless | (F.col("_first") & F.col("doc_id").eqNullSafe(F.col("component_id"))))
    # rows of one text lie together already, so texts needn't move again
    alone = F.when(wordless, F.monotonically_increasing_id()).otherwise(-1)
    return first.withColumn("_row", alone).dropDuplicates(["_key_a", "_key_b", "_row"]).select(*docs.columns)
