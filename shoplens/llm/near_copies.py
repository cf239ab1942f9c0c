"""Join texts whose sets of word n-grams have a high Jaccard similarity.

N-grams are ordered globally by hash, and the order is cut into fragments.
Two sets of limited difference can't differ in all fragments, so texts that
agree in whole fragments are candidates; those that only share a common passage
agree in too few of them. For the candidates the order is cut into a few
larger fragments, what overlaps is found in each apart from the others, and the
parts are summed per pair.

A large group of near copies isn't compared pair by pair. Each fragment's
texts are compared with one leader, the most central of them, and what matches
becomes one class. Two texts of different classes that match each other must
share differences from their leader: only those pairs are compared further, so
no class is left in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm import bitmap
from shoplens.llm.components import connected_components
from shoplens.llm.words import gram_hashes, mix, text_words
from shoplens.llm.workspace import Workspace

# Fragments in which candidates are compared.
PARTS = 8
# Sizes are grouped in classes of this ratio; a class has one number of fragments.
_CLASS_RATIO = 1.5


def _size_class(n: int) -> int:
    return int(np.log(n) / np.log(_CLASS_RATIO) + 1e-9)


def _fragments(size_class: int, percent: int) -> tuple[int, int]:
    """Number of fragments, and in how many two similar sets of the class may differ."""
    largest = int(_CLASS_RATIO ** (size_class + 1)) + 1
    differing = 2 * largest * (100 - percent) // (100 + percent)
    return differing + differing // 4 + 2, differing


def _classes(n: int, percent: int) -> list[int]:
    """The classes in which a set of n meets every similar set: its own, and those up to its largest match."""
    largest_match = n * 100 // percent
    if (n + largest_match) * (100 - percent) < 100 + percent:
        return []  # only an equal set is that similar
    return list(range(_size_class(n), _size_class(largest_match) + 1))


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct n-grams; a text of fewer words is one n-gram as a whole."""
    if not len(words):
        return np.empty(0, dtype=np.uint64)
    return np.unique(gram_hashes(words, min(n, len(words))))


def _cut(shingles: np.ndarray, fragments: int) -> np.ndarray:
    """Where each fragment of the global order starts in a sorted set; one more entry closes the last."""
    part = ((shingles >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
    return np.searchsorted(part, np.arange(fragments + 1, dtype=np.uint64))


def _fragment_keys(shingles: np.ndarray, size_class: int, percent: int) -> dict:
    """A key for the contents of each fragment, and how many of the rarest keys find every similar set.

    All but `differing` keys are shared with a similar set, so the rarest
    `differing` + 1 keys of the one meet those of the other.
    """
    fragments, differing = _fragments(size_class, percent)
    edges = _cut(shingles, fragments)
    total = np.zeros(len(shingles) + 1, dtype=np.uint64)
    np.cumsum(mix(shingles), out=total[1:])
    place = np.uint64(size_class << 32) + np.arange(fragments, dtype=np.uint64)
    keys = mix((total[edges[1:]] - total[edges[:-1]]) ^ mix(place + np.uint64(1))).view(np.int64)
    filled = edges[1:] > edges[:-1]
    if filled.sum() > differing:
        return {"size_class": size_class, "rarest": differing + 1, "keys": keys[filled]}
    # So few are filled that a similar set may share empty ones only.
    return {"size_class": size_class, "rarest": fragments, "keys": keys}


_NAME = "n_shingles bigint, digest1 bigint, digest2 bigint"
_KEYS = "classes array<struct<size_class:int,rarest:int,keys:array<bigint>>>"


def _signatures(n: int, percent: int | None = None):
    """Rows (id, size and digests of each set) and, given `percent`, the keys of its fragments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for row, words in text_words(texts, lower=True):
                sizes, digests, keys = [], [], []
                for i in range(len(words.first) - 1):
                    shingles = shingle_set(words.of(i), n)
                    sizes.append(len(shingles))
                    digests.append((int(shingles.sum(dtype=np.uint64)), int(mix(shingles ^ np.uint64(1)).sum(dtype=np.uint64))))
                    if percent:
                        keys.append([_fragment_keys(shingles, c, percent) for c in _classes(len(shingles), percent)]
                                    if len(shingles) else [])
                digest = np.array(digests, dtype=np.uint64).view(np.int64)
                columns = {"id": ids[row:row + len(sizes)], "n_shingles": pa.array(sizes, pa.int64()),
                           "digest1": pa.array(digest[:, 0]), "digest2": pa.array(digest[:, 1])}
                if percent:
                    columns["classes"] = pa.array(keys, pa.list_(pa.struct([
                        ("size_class", pa.int32()), ("rarest", pa.int32()), ("keys", pa.list_(pa.int64()))])))
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    return run


def _tokens(n: int, wanted: Broadcast):
    """Rows (id, part, tokens) with every part of each set whose hashed id is in the bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(np.flatnonzero(bitmap.holds(wanted.value, bitmap.place(batch.column(2).to_numpy().view(np.uint64)))))
            for row, words in text_words(batch.column(1), lower=True):
                sets = [shingle_set(words.of(i), n) for i in range(len(words.first) - 1)]
                edges = [_cut(shingles, PARTS) for shingles in sets]
                sizes = np.diff(edges, axis=1).reshape(-1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(sets)).take(np.repeat(np.arange(len(sets)), PARTS)),
                    pa.array(np.tile(np.arange(PARTS, dtype=np.int32), len(sets))),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                             pa.array(np.concatenate(sets).view(np.int64))),
                ], names=["id", "part", "tokens"])
    return run


def join_near_copies(docs: DataFrame, *, words: int = 5, percent: int = 80,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Classes of texts that similarity links connect.

    A text's set holds its distinct runs of `words` words, A-Z in lower case;
    a shorter text is one run. Two texts link when their intersection is at
    least `percent` % of their union. A text without words, or a null one, has
    an empty set and links with nothing. Ids must not be null and must identify
    rows; repeated rows give repeated results. Other columns are ignored.

    Returns id, n_shingles and component_id, the smallest id that links reach.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-copies")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    names = work.land(texts.mapInArrow(_signatures(words), f"id {id_type}, {_NAME}"), "names")

    # Equal sets are one node, named by its smallest id.
    same = ["n_shingles", "digest1", "digest2"]
    # The keys take as much room as the text, so they are stored for nodes only: texts are read again for them.
    sets = texts.mapInArrow(_signatures(words, percent), f"id {id_type}, {_NAME}, {_KEYS}")
    nodes = work.land(sets.where("n_shingles > 0").groupBy(*same).agg(
        F.min("id").alias("node"), F.any_value("classes").alias("classes")), "nodes")
    pairs = _candidates(work, nodes.select("node", F.explode("classes").alias("c")).select("node", "c.*"))
    nodes = work.land(nodes.drop("classes"), "sizes")
    work.drop("nodes")
    links = _links(work, texts, pairs, nodes.select("node", "n_shingles"), words, percent, id_type)

    classes = connected_components(links.select(F.col("x").alias("a"), F.col("y").alias("b")))
    named = nodes.select(*same, "node").join(classes, "node", "left").select(
        *same, F.coalesce("component", "node").alias("component_id"))
    return names.join(named, same, "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _candidates(work: Workspace, classes: DataFrame) -> DataFrame:
    """Pairs (x, leader): every node that shares one of its rarest fragments, with that fragment's leader."""
    keys = classes.select("node", "size_class", F.explode("keys").alias("key"))
    # Landed, as the leaders below, so that the join can split the rows of a fragment that very many texts have.
    shared = work.land(keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "shared")
    members = work.land(keys.join(shared, "key"), "members")
    # Keys that no other node has are the rarest of all: they take up the first places.
    own = Window.partitionBy("node", "size_class")
    place = F.row_number().over(own.orderBy("members", "key")) + F.col("n_keys") - F.count("*").over(own)
    limits = classes.select("node", "size_class", "rarest", F.size("keys").alias("n_keys"))
    rarest = work.land(members.join(limits, ["node", "size_class"]).withColumn("place", place)
                       .where("place <= rarest").select("node", "key", "members"), "rarest")
    central = rarest.groupBy("node").agg(F.sum("members").alias("rank"))
    leaders = rarest.join(central, "node").groupBy("key").agg(F.max(F.struct("rank", "node"))["node"].alias("leader"))
    leaders = work.land(leaders, "leaders")
    pairs = rarest.join(leaders, "key").where("node <> leader").select(F.col("node").alias("x"), "leader").distinct()
    pairs = work.land(pairs, "pairs")
    work.drop("shared", "members", "rarest", "leaders")
    return pairs


def _links(work: Workspace, texts: DataFrame, pairs: DataFrame, sizes: DataFrame, words: int, percent: int,
           id_type: str) -> DataFrame:
    """Pairs (x, y) of similar nodes that connect all that similarity connects."""
    needed = pairs.select(F.col("x").alias("id")).union(pairs.select("leader"))
    wanted = texts.sparkSession.sparkContext.broadcast(bitmap.build(needed.select(F.xxhash64("id").alias("hash")), "hash"))
    tokens = work.land(texts.withColumn("hash", F.xxhash64("id")).mapInArrow(
        _tokens(words, wanted), f"id {id_type}, part int, tokens array<bigint>").dropDuplicates(["id", "part"]), "tokens")
    mine = tokens.withColumnRenamed("id", "x")
    theirs = tokens.select(F.col("id").alias("leader"), "part", F.col("tokens").alias("others"))
    # What a text and its leader don't share, part by part; a pair of nodes differs in one at least.
    parts = pairs.join(mine, "x").join(theirs, ["leader", "part"]).select("leader", "x", F.concat(
        F.array_except("tokens", "others"), F.array_except("others", "tokens")).alias("apart"))
    parts = work.land(parts.where(F.size("apart") > 0), "parts")
    work.drop("tokens")
    x_size, leader_size = sizes.toDF("x", "x_size"), sizes.toDF("leader", "leader_size")
    totals = (parts.groupBy("leader", "x").agg(F.sum(F.size("apart")).alias("n_apart"))
              .join(x_size, "x").join(leader_size, "leader"))
    similar = _similar(F.col("x_size") + F.col("leader_size"), F.col("n_apart"), percent)
    totals = work.land(totals.withColumn("unlike", ~similar), "totals")
    by_leader = totals.where("not unlike").select("x", F.col("leader").alias("y"))

    # What is left: pairs of two classes, of which one doesn't match the leader. With x unlike the leader and
    # the pair alike, the pair shares at least `least` of y's differences, so one of y's first ones is x's too.
    classes = connected_components(by_leader.toDF("a", "b")).toDF("x", "class")
    family = totals.join(classes, "x", "left").withColumn("class", F.coalesce("class", "x"))
    several = F.min("class") < F.max("class")
    open_leaders = family.groupBy("leader").agg(several.alias("several"), F.max("unlike").alias("any")).where("several and any")
    family = work.land(family.join(open_leaders.select("leader"), "leader"), "family")
    apart = work.land(parts.select("leader", "x", F.explode("apart").alias("token"))
                      .join(family.select("leader", "x", "class"), ["leader", "x"]), "apart")
    frequency = work.land(apart.groupBy("leader", "token").agg(F.count("*").alias("df"), several.alias("several"))
                          .where("several").drop("several"), "frequency")
    # A difference that only one class has comes first in the order but can't match another class.
    ranked = apart.drop("class").join(frequency, ["leader", "token"]).join(family, ["leader", "x"])
    surplus = F.floor((F.col("leader_size") - F.col("x_size")) * (100 - percent) / F.lit(float(100 + percent))) + 1
    least = F.greatest(F.lit(1), F.ceil((F.col("n_apart") + surplus) / 2))
    own = Window.partitionBy("leader", "x")
    place = F.row_number().over(own.orderBy("df", "token")) + F.col("n_apart") - F.count("*").over(own)
    ranked = work.land(ranked.withColumn("first", place <= F.col("n_apart") - least + 1)
                       .withColumn("place", place).where("first or unlike")
                       .select("leader", "token", "x", "class", "place", "n_apart", "x_size", "first", "unlike"), "ranked")
    index = ranked.where("first").select("leader", "token", F.col("class").alias("y_class"), F.col("x").alias("y"),
                                         F.col("place").alias("y_place"), F.col("n_apart").alias("y_apart"),
                                         F.col("x_size").alias("y_size"))
    # First the other classes that have a difference, then their texts: no class is compared with itself.
    others = index.select("leader", "token", "y_class").distinct()
    across = ranked.where("unlike").join(others, ["leader", "token"]).where("class <> y_class")
    # From a pair's first common difference on, both must have enough differences left to share.
    most = F.floor((F.col("x_size") + F.col("y_size")) * (100 - percent) / F.lit(100 + percent) + 1e-6)
    left = F.least(F.col("n_apart") - F.col("place"), F.col("y_apart") - F.col("y_place")) + 1
    found = (across.join(index, ["leader", "token", "y_class"])
             .where(2 * left >= F.col("n_apart") + F.col("y_apart") - most)
             .select("leader", "x", "y").distinct())

    differences = apart.groupBy("leader", "x").agg(F.collect_list("token").alias("x_apart"))
    found = (found.join(differences, ["leader", "x"]).join(differences.toDF("leader", "y", "y_apart"), ["leader", "y"])
             .join(x_size, "x").join(sizes.toDF("y", "y_size"), "y"))
    between = F.size("x_apart") + F.size("y_apart") - 2 * F.size(F.array_intersect("x_apart", "y_apart"))
    direct = found.where(_similar(F.col("x_size") + F.col("y_size"), between, percent)).select("x", "y")
    return by_leader.union(direct)


def _similar(both: F.Column, apart: F.Column, percent: int) -> F.Column:
    """Whether sets of `both` elements together, `apart` of them in one only, are similar enough."""
    return 100 * (both - apart) >= percent * (both + apart)
