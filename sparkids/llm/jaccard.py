"""Groups of texts whose sets of word n-grams are similar by Jaccard.

Two texts are linked when the n-grams they share are a given part of all they
have together. Equal sets are one set however many texts have them. Similar sets
are found in four steps, each exact:

1. Two similar sets share several of their first n-grams by hash. Only sets whose
   first n-grams occur in other sets that often go on.
2. N-grams get one global order, rare ones first. Two similar sets share one of
   their first n-grams in it, which puts them into one neighbourhood.
3. The sets of a neighbourhood form a prefix tree, common n-grams first. One set
   at a time walks the tree: sets with a common beginning share its overlap, and
   a subtree is left when what remains is too short to make its sets similar.
4. Sets that link to the leader of their neighbourhood, its most typical set, are
   in one group already and need no walk of their own.

A large neighbourhood is cut into parts, each with the leader. Sets that do not
reach the leader's group then walk the trees of all other parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkids.llm.components import connected_components
from sparkids.llm.rows import Scratch, stored
from sparkids.llm.words import slices, split_words, window_hashes
from sparkids.session import shuffle_partitions

GRAMS_AT_ONCE = 1_000_000
_SLICE_BYTES = 8 << 20


def _gram_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct n-grams in order, and each text's first."""
    words = split_words(texts, lower=True)
    hashes, at = window_hashes(words, length)
    owner = words.text_of()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    if len(short):  # fewer words than an n-gram has: all of them are one
        few = split_words(texts.take(pa.array(short)), lower=True)
        for size in range(1, length):
            some, at = window_hashes(few, size)
            whole = few.counts[few.text_of()[at]] == size
            hashes, owner = np.r_[hashes, some[whole]], np.r_[owner, short[few.text_of()[at][whole]]]
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][: len(hashes)]
    return hashes[new].view(np.int64), np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _overlap(size: Column | int, percent: int) -> Column | int:
    """How many n-grams a set of this size shares with any similar set, at least."""
    if isinstance(size, Column):
        return F.ceil(size * percent / 100)
    return -(-size * percent // 100)


def _more(size: Column | int) -> Column | int:
    """How many of its first n-grams by hash a set must share."""
    return F.greatest(F.lit(1), F.floor(size / 10)) if isinstance(size, Column) else max(1, size // 10)


def _sets(docs: DataFrame, length: int, percent: int, whole: bool) -> DataFrame:
    """``id``, ``key`` and ``check`` (a digest of the set), ``size`` and ``grams``:
    the whole set, or so many first n-grams that similar sets share enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                grams, first = _gram_sets(part.column("text"), length)
                digests, ends, kept, seen = [], [0], [], set()
                for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                    digest = hashlib.blake2b(grams[a:b].tobytes(), digest_size=16).digest()
                    size = b - a
                    head = 0 if digest in seen or not size else size if whole else size - _overlap(size, percent) + _more(size)
                    seen.add(digest)
                    digests.append(digest)
                    kept.append(grams[a : a + head])
                    ends.append(ends[-1] + head)
                keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                values = pa.array(np.concatenate([np.zeros(0, np.int64), *kept]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                    ["id", "key", "check", "size", "grams"],
                )

    schema = docs.select("id").schema.add("key", "long").add("check", "long").add("size", "long").add("grams", T.ArrayType(T.LongType()))
    return docs.select("id", "text").mapInArrow(run, schema)


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """One text (``id``) for each set whose first n-grams occur often enough in
    other sets."""
    everyone = Window.partitionBy("gram")
    grams = sets.select("key", F.explode("grams").alias("gram"))
    common = grams.withColumn("common", F.min("key").over(everyone) != F.max("key").over(everyone)).where("common")
    counts = common.groupBy("key").agg(F.count("*").alias("shared"))
    nodes = sets.where("size > 0").groupBy("key").agg(F.min("id").alias("id"), F.first("size").alias("size"))
    return nodes.join(counts, "key").where(F.col("shared") >= _more(_overlap(F.col("size"), percent))).select("key", "id")


def _ordered(sets: DataFrame, percent: int) -> DataFrame:
    """``node``, ``size``, ``grams``: the n-grams that other sets have too, each with
    the number of its sets, rare ones first. Sets with too few of them are left out."""
    grams = sets.select("node", "size", F.explode("grams").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("sets")).where("sets > 1")
    listed = F.array_sort(F.collect_list(F.struct("sets", "gram"))).alias("grams")
    ordered = grams.join(counts, "gram").groupBy("node", "size").agg(listed)
    return ordered.where(F.size("grams") >= _overlap(F.col("size"), percent))


def similar_sets(sets: Sequence[np.ndarray], sizes: Sequence[int], asking: Sequence[int], leader: int | None, percent: int) -> list[tuple[int, int]]:
    """Pairs that join the ``asking`` sets with all sets similar to them. Sets that
    are joined with the ``leader`` by then need not ask.

    ``sets`` holds n-grams as ascending numbers, common ones first; ``sizes`` also
    counts n-grams that no other set has.
    """
    root = list(range(len(sets)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    tree = _prefix_tree(sets, sizes)
    links = []
    for x in sorted(asking, key=lambda i: i != leader):
        if leader not in (None, x) and top(x) == top(leader):
            continue
        mine = set(sets[x].tolist())
        walk = [(tree, 0)]
        while walk:
            (grams, last, ends, children, least, longest), overlap = walk.pop()
            overlap += len(mine & grams)
            left = min(longest, len(sets[x]) - int(np.searchsorted(sets[x], last, "right")))
            if (100 + percent) * (overlap + left) < percent * (sizes[x] + least):
                continue
            for y in ends:
                if (100 + percent) * overlap >= percent * (sizes[x] + sizes[y]) and top(x) != top(y):
                    root[top(y)] = top(x)
                    links.append((x, y))
            walk += [(child, overlap) for child in children]
    return links


def _prefix_tree(sets: Sequence[np.ndarray], sizes: Sequence[int]) -> tuple:
    """Nodes are (n-grams from the parent to here, the last of them, sets that end
    here, children, the least size below, the most n-grams that follow below)."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
    top: tuple = (frozenset(), -1, [], [], min(sizes), max(map(len, sets)))
    open_ = [(top, 0, order)]
    while open_:
        (_, _, ends, children, _, _), depth, members = open_.pop()
        ends += [i for i in members if len(sets[i]) == depth]
        members = [i for i in members if len(sets[i]) > depth]
        start = 0
        while start < len(members):
            gram, end = sets[members[start]][depth], start + 1
            while end < len(members) and sets[members[end]][depth] == gram:
                end += 1
            first, last, some = sets[members[start]], sets[members[end - 1]], members[start:end]
            length = min(len(first), len(last))
            apart = np.flatnonzero(first[depth:length] != last[depth:length])
            to = depth + int(apart[0]) if len(apart) else length
            child = (frozenset(first[depth:to].tolist()), int(first[to - 1]), [], [], min(sizes[i] for i in some), max(len(sets[i]) for i in some) - to)
            children.append(child)
            open_.append((child, to, some))
            start = end
    return top


def _walk(percent: int):
    def run(group: pa.Table) -> pa.Table:
        """Links among the sets of one part of a neighbourhood."""
        group = group.combine_chunks()
        grams = group["grams"].chunk(0)
        lengths, pairs = grams.value_lengths().to_numpy(), grams.flatten()
        gram, counts = pairs.field("gram").to_numpy(), pairs.field("sets").to_numpy()
        distinct, one, place = np.unique(gram, return_index=True, return_inverse=True)
        rank = np.empty(len(distinct), np.int64)
        rank[np.lexsort((distinct, counts[one]))[::-1]] = np.arange(len(distinct))
        sets = [x[::-1] for x in np.split(rank[place], np.cumsum(lengths)[:-1])]
        nodes, sizes = group["node"].to_numpy(), group["size"].to_pylist()
        leader = np.flatnonzero(nodes == group["leader"][0].as_py()).tolist()
        asking = np.flatnonzero(group["asks"].to_numpy()).tolist()
        links = similar_sets(sets, sizes, asking, leader[0] if leader else None, percent)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": nodes[a], "b": nodes[b]})

    return run


def _groups(sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """``node`` and ``root`` of all sets that are linked with another one."""
    spark = sets.sparkSession
    first = F.slice("grams", F.lit(1), (F.size("grams") - _overlap(F.col("size"), percent) + 1).cast("int"))
    near = sets.select("node", F.explode(first).alias("gram")).select("node", "gram.gram")
    hoods = connected_components(near.join(near.groupBy("gram").agg(F.min("node").alias("least")), "gram").select("node", "least"), "node", "least")
    hoods = hoods.union(hoods.select("root", "root").distinct()).toDF("node", "hood")
    typical = F.aggregate("grams", F.lit(0).cast("long"), lambda total, x: total + x["sets"]) / F.col("size")
    sets = scratch.store(sets.join(hoods, "node").withColumn("typical", typical), "jaccard")
    whole = sets.groupBy("hood").agg(F.max_by("node", F.struct("typical", "node")).alias("leader"), F.sum(F.size("grams")).alias("total"))
    parts = F.ceil(F.col("total") / GRAMS_AT_ONCE).alias("parts")
    sets = sets.drop("typical").join(whole.select("hood", "leader", parts), "hood")
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    leads = F.when(F.col("node") == F.col("leader"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = sets.withColumn("part", F.explode(F.coalesce(leads, F.array(part)))).withColumn("asks", F.lit(True))
    dealt = dealt.repartition(shuffle_partitions(spark), "hood", "part")  # not by hood alone
    links = scratch.store(dealt.groupBy("hood", "part").applyInArrow(_walk(percent), "a long, b long"), "jaccard")
    large = sets.where("parts > 1")
    if not large.isEmpty():
        roots = connected_components(links)
        named = large.select("hood", "parts", "leader", "node", "size", "grams").join(roots.toDF("node", "root"), "node", "left")
        leaders = roots.toDF("leader", "leader_root")
        apart = F.coalesce("root", "node") != F.coalesce("leader_root", "leader")
        left = scratch.store(named.join(leaders, "leader", "left").where(apart).drop("root", "leader_root"), "jaccard")
        weight = left.groupBy("hood").agg(F.ceil(F.sum(F.size("grams")) / GRAMS_AT_ONCE).alias("turns"))
        turn = F.pmod(F.xxhash64("node", F.lit(1)), F.col("turns"))
        asking = left.join(weight, "hood").withColumn("turn", turn).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        asking = asking.where(F.pmod(F.xxhash64("node"), F.col("parts")) != F.col("part")).withColumn("asks", F.lit(True))
        asked = large.withColumn("part", part).join(weight, "hood").withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)))
        columns = ["hood", "part", "turn", "node", "size", "grams", "asks", F.lit(None).cast("long").alias("leader")]
        both = asking.select(*columns).union(asked.withColumn("asks", F.lit(False)).select(*columns))
        both = both.repartition(shuffle_partitions(spark), "hood", "part", "turn")
        links = links.union(both.groupBy("hood", "part", "turn").applyInArrow(_walk(percent), "a long, b long"))
    return connected_components(links)


def similar_texts(docs: DataFrame, length: int = 4, percent: int = 85, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` (distinct n-grams of ``length`` words) and
    ``component_id``, the smallest id that links lead to, the own one included.

    Words are runs of anything but ASCII white space, A-Z folded. A text with
    fewer than ``length`` words has all of them as its one n-gram. A text without
    words, or a null, has none and is linked with nothing. Repeated rows come back
    as often as they are given; a null id is a component's id only where there is
    no other.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    scratch = Scratch(docs.sparkSession)
    firsts = scratch.store(_sets(docs, length, percent, whole=False), "jaccard")
    sets = stored(firsts.drop("grams"), "jaccard")
    chosen = stored(_candidates(firsts, percent).select(F.col("id").alias("chosen")), "jaccard")
    scratch.remove()
    texts = docs.join(chosen, docs["id"].eqNullSafe(chosen["chosen"]), "left_semi")
    full = _sets(texts, length, percent, whole=True).where(F.size("grams") > 0).dropDuplicates(["key"]).select(F.col("key").alias("node"), "size", "grams")
    roots = _groups(scratch.store(_ordered(scratch.store(full, "jaccard"), percent), "jaccard"), percent, scratch)
    scratch.remove()
    nodes = sets.where("size > 0").groupBy("key", "check").agg(F.min("id").alias("first"))
    member = nodes.join(roots, nodes["key"] == roots["node"], "left").select("key", "check", "first", F.coalesce("root", "key").alias("root"))
    smallest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    found = member.join(smallest, "root").select("key", "check", "component_id")
    out = sets.join(found, ["key", "check"], "left")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id), F.col("size").alias("n_shingles"), component.alias("component_id"))
