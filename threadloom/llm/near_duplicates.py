"""Near-duplicate classes from ProbMinHash signatures over weighted word shingles.

Each distinct shingle of a text sends arrivals into the registers of a signature at
times drawn from its hash, faster the more often it occurs. A register keeps the
shingle that arrived first, and a shingle stops once it is later than every register.
Two texts agree on a register with the probability Jaccard similarity of their weights.

Texts that agree on a band of registers are candidates; their shingle sets are then
compared exactly. Equal texts are one candidate from the start. In each band bucket
every member is compared with a few leaders, not with all members, and this repeats
between the classes found so far, with new leaders, until no bucket joins two of them.
Texts of buckets where some members of different classes were not compared are then
joined exactly: two texts as alike as asked for share one of their rarest shingles, early
enough in both that the shingles after it can still suffice.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.llm.shingles import mix, weighted_shingles
from threadloom.llm.tables import read, stored

WORDS = 5
SIMILARITY = 0.8
BANDS = 20
ROWS = 6
LEADERS = 4


def signatures(texts: int, owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, size: int) -> np.ndarray:
    """ProbMinHash signatures of ``texts`` texts; zeros for a text without shingles."""
    earliest = np.full(texts * size, np.inf)
    winner = np.zeros(texts * size, dtype=np.uint64)
    state, time, turn = mix(shingle + np.uint64(1)), np.zeros(len(shingle)), 0
    while len(owner):
        turn += 1
        draw = mix(state + np.uint64(turn * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        time = time - np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / weight
        register = owner * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        winner[register[won]] = shingle[won]
        latest = earliest.reshape(texts, size).max(axis=1)
        going = time < latest[owner]
        owner, shingle, weight, state, time = (x[going] for x in (owner, shingle, weight, state, time))
    return winner.reshape(texts, size)


def band_keys(docs: DataFrame, bands: int = BANDS, rows: int = ROWS, words: int = WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, a digest of the text, and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            keys: list[np.ndarray | None] = []
            for first, end, owner, shingle, weight in weighted_shingles(batch.column("text"), words):
                found = signatures(end - first, owner, shingle, weight, bands * rows).reshape(-1, bands, rows)
                mixed = mix((mix(found) * factors).sum(axis=2, dtype=np.uint64)).view(np.int64)
                some = np.bincount(owner, minlength=end - first) > 0
                keys += [k if s else None for k, s in zip(mixed, some)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "digest", "bands"],
            )

    text = F.coalesce("text", F.lit(""))
    rows_in = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    return rows_in.mapInArrow(sign, "doc_id long, digest binary, bands array<long>")


def shingle_sets(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and the set of its shingle hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: list[np.ndarray] = []
            for first, end, owner, shingle, _ in weighted_shingles(batch.column("text"), words):
                sets += np.split(shingle.view(np.int64), np.searchsorted(owner, np.arange(1, end - first)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collect, "doc_id long, shingles array<long>")


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): node and component, its smallest node.

    Each round every node takes the smallest component among its neighbours' and its
    own, and then that component's own component, until a round changes nothing.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    state = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    state = stored(state, "components")
    while True:
        near = (
            both.join(state.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        lower = state.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        jump = state.select(F.col("node").alias("low"), F.col("component").alias("next"))
        moved = stored(
            lower.join(jump, "low").select("node", F.least("low", "next").alias("component"), F.col("component").alias("was")),
            "components",
        )
        state = moved.select("node", "component")
        if moved.where("component <> was").isEmpty():
            return state


def _bucket_members(signed: DataFrame) -> DataFrame:
    """The shared buckets of ``signed`` (node, bands): node, band, key and reach.

    ``reach`` adds up the sizes of a node's buckets. A text that many others are edits
    of has the largest one of its group.
    """
    members = signed.select("node", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").count().where("count > 1")
    of_node = members.join(shared, ["band", "key"]).groupBy("node").agg(
        F.sum("count").alias("reach"), F.collect_list(F.struct("band", "key")).alias("buckets")
    )
    return stored(of_node.select("node", "reach", F.inline("buckets")), "bucket-members")


def _in_components(members: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        return members.withColumn("component", F.col("node"))
    return members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _candidates(members: DataFrame, labels: DataFrame | None, turn: int) -> DataFrame:
    """Pairs (a, b) to compare: one member per component and bucket with the bucket's leaders.

    Leaders stand for the components with most members there, then for those of most
    reach. Members are drawn by hash, so that nearly equal buckets mostly draw the same.
    """
    asking = _in_components(members, labels).groupBy("band", "key", "component").agg(
        F.count("*").alias("many"), F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node", "reach")).alias("drawn")
    ).select("band", "key", "component", "many", "drawn.node", "drawn.reach")
    first = Window.partitionBy("band", "key").orderBy(F.desc("many"), F.desc("reach"), "node")
    leaders = (
        asking.withColumn("place", F.row_number().over(first)).where(F.col("place") <= LEADERS)
        .groupBy("band", "key").agg(F.collect_list(F.struct("node", "component")).alias("leaders"))
        .where(F.size("leaders") > 1)
    )
    return (
        asking.join(leaders, ["band", "key"])
        # Bands mostly repeat a member's leaders; they are merged before they become rows.
        .groupBy("node", "component")
        .agg(F.array_distinct(F.flatten(F.collect_set("leaders"))).alias("leaders"))
        .select("node", "component", F.explode("leaders").alias("leader"))
        .where(F.col("component") != F.col("leader.component"))
        .select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b"))
        .distinct()
    )


def _merged(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """``labels`` (node, component) after its components are joined by ``links`` (a, b)."""
    if labels is None:
        return components(links)
    old = labels.select("node", F.col("component").alias("own"))
    joined = links.join(old.withColumnsRenamed({"node": "a", "own": "x"}), "a", "left").join(
        old.withColumnsRenamed({"node": "b", "own": "y"}), "b", "left"
    )
    merged = components(joined.select(F.coalesce("x", "a").alias("a"), F.coalesce("y", "b").alias("b")))
    new = merged.withColumnsRenamed({"node": "own", "component": "new"})
    # A text linked for the first time is its own component so far.
    return stored(
        old.join(new, "own", "full").select(
            F.coalesce("node", "own").alias("node"), F.coalesce("new", "own").alias("component")
        ).distinct(),
        "classes",
    )


def _near(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets are at least ``similarity`` alike."""
    common = F.size(F.array_intersect("left", "right"))
    near = (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
        .where(common >= similarity * (F.size("left") + F.size("right") - common))
        .select("a", "b")
    )
    return stored(near, "near-pairs")


def _pairs_by_rare_shingles(sets: DataFrame, labels: DataFrame | None, similarity: float) -> DataFrame:
    """Every pair (a, b) of ``sets`` in different components that can be ``similarity`` alike.

    Each text's shingles are put in one order, rarest first. What two texts have in common
    begins with the first shingle they share, so it is no more than what follows in either.
    """
    shingles = sets.select(F.col("doc_id").alias("node"), F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("texts"))
    ordered = shingles.join(counts, "shingle").groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("ordered")
    )
    size = F.size("ordered")
    early = _in_components(
        ordered.select("node", size.alias("size"), F.posexplode(F.slice("ordered", F.lit(1), size - F.ceil(similarity * size - 1e-6).cast("int") + 1)))
        .where("col.texts > 1")
        .select("node", "size", (F.col("size") - F.col("pos")).alias("rest"), F.col("col.shingle").alias("shingle")),
        labels,
    )
    early = stored(early.select("node", "component", "size", "rest", "shingle"), "rare-shingles")
    # Members of a shingle's largest component are compared with those outside it only, so a
    # large class costs its size times the number of texts beside it, not its size squared.
    largest = (
        early.groupBy("shingle", "component").agg(F.count("*").alias("many"))
        .groupBy("shingle").agg(F.max_by("component", F.struct("many", "component")).alias("largest"), F.count("*").alias("components"))
        .where("components > 1")
    )
    # Stored, so that the join below may split the rows of a frequent shingle.
    early = stored(
        early.join(largest, "shingle").withColumn("outside", F.col("component") != F.col("largest")).drop("largest", "components"),
        "mixed-shingles",
    )
    left, right = early.where("outside").alias("x"), early.alias("y")
    least = similarity / (1 + similarity) * (F.col("x.size") + F.col("y.size")) - 1e-6
    return (
        left.join(right, (F.col("x.shingle") == F.col("y.shingle")) & (~F.col("y.outside") | (F.col("x.node") < F.col("y.node")))
                  & (F.col("x.component") != F.col("y.component")) & (F.least("x.rest", "y.rest") >= least))
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    )


def _linked(members: DataFrame, sets: DataFrame, labels: DataFrame | None, similarity: float) -> DataFrame | None:
    """``labels`` after comparing within buckets until no comparison joins two components."""
    turn = 0
    while True:
        links = _near(_candidates(members, labels, turn), sets, similarity)
        if links.isEmpty():
            return labels
        labels = _merged(labels, links)
        turn += 1


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, class_id and class_size.

    ``class_id`` is the smallest doc_id among the texts linked with this one, directly
    or through others: by being equal, or by sharing at least ``similarity`` of their
    shingles (intersection over union). A null text equals an empty one. Rows with the
    same doc_id belong to one class. Other columns are not read.
    """
    signed = stored(band_keys(docs, words=words), "signatures")
    copies = signed.groupBy("digest").agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"))
    members = _bucket_members(copies)

    def texts_of(nodes: DataFrame) -> DataFrame:
        # Merged at every size, so that the plan does not change as the tables grow.
        ids = nodes.select(F.col("node").alias("doc_id")).distinct().hint("merge")
        return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")

    sets = stored(shingle_sets(texts_of(members), words).dropDuplicates(["doc_id"]), "shingle-sets")
    labels = _linked(members, sets, None, similarity)
    # A bucket is done if it has one component, or a leader for each of its members.
    open_buckets = (
        _in_components(members, labels).groupBy("band", "key")
        .agg(F.count("*").alias("many"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where((F.col("low") < F.col("high")) & (F.col("many") > LEADERS))
    )
    rest = stored(members.join(open_buckets, ["band", "key"], "left_semi").select(F.col("node").alias("doc_id")).distinct(), "crowded")
    if not rest.isEmpty():
        left = sets.join(rest, "doc_id", "left_semi")
        links = _near(_pairs_by_rare_shingles(left, labels, similarity), left, similarity)
        if not links.isEmpty():
            labels = _merged(labels, links)
    nodes = copies.select("digest", "node")
    if labels is not None:
        nodes = nodes.join(labels, "node", "left").select("digest", F.coalesce("component", "node").alias("node"))
    classes = signed.select("doc_id", "digest").join(nodes, "digest").select("doc_id", F.col("node").alias("class_id"))
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return classes.join(sizes, "class_id").select("doc_id", "class_id", "class_size")


def one_per_class(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each near-duplicate class: one with its smallest doc_id.

    Of rows that share this doc_id any one stays. A row without doc_id is told apart from
    others by its text, and stays only if no row with a doc_id is in its class or the
    hash of its text is the smallest.
    """
    # Below all given ids, so that a text of its own never takes another's place.
    own = F.coalesce(F.col("doc_id").cast("long"), -(F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1))) - (1 << 62))
    keyed = docs.select(own.alias("kept_id"), F.struct("*").alias("row"))
    kept = near_duplicate_classes(keyed.select(F.col("kept_id").alias("doc_id"), "row.text"))
    kept = kept.where("doc_id = class_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return keyed.join(kept, "kept_id", "left_semi").dropDuplicates(["kept_id"]).select("row.*")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read(spark, sf_dir, "documents"))
