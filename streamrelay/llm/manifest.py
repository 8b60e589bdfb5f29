"""A dataset manifest as a Merkle tree: one root digest for all rows, and a proof for each of them.

Rows are leaves.  Those of one source form a tree, and the roots of all sources form the tree
above them.  In each tree, every ARITY neighbours become the digest of their digests, until one
is left.  Whoever holds the root can check any single row with its proof: the digests of its
siblings on the way up.

Proofs are made by pointer jumping.  Each node first knows its parent and its own siblings.  Joined
with itself, the table of nodes doubles the distance of all pointers and appends the siblings of the
skipped stretch, so a tree of a billion leaves needs five joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamrelay.session import written

ARITY = 3
TOP = "top"  # names the tree above all sources; their own names start with = or -
NODE = ["tree", "level", "pos"]
STEP = "struct<before:binary, after:binary>"


def digest_of(columns: list[str]) -> Column:
    """A row's digest: SHA-256 over each column as text with its length in bytes before it, or ``-`` for null."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``pos``, their place within their ``tree`` from 0, and ``size``, the tree's number of rows.

    Rows are sorted over all tasks, and only each task's counts are added up, so a large tree is no
    single task's work.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = written(dealt.withColumn("_row", F.monotonically_increasing_id()), "leaves")
    dealt = dealt.withColumn("_part", F.shiftright("_row", 33))
    own = Window.partitionBy("tree")
    parts = dealt.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    parts = parts.select(
        "tree", "_part", F.sum("_n").over(own).alias("size"),
        (F.sum("_n").over(own.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"),
    )
    joined = dealt.join(written(parts, "leaf-counts"), ["tree", "_part"])
    return joined.withColumn("pos", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _runs(nodes: DataFrame) -> DataFrame:
    """Each ARITY neighbours of a tree as one row, at their parent's place; ``run`` holds them in order."""
    run = F.sort_array(F.collect_list(F.struct("pos", *[c for c in nodes.columns if c not in ("tree", "pos", "size")])))
    return nodes.groupBy("tree", F.floor(F.col("pos") / ARITY).alias("parent")).agg(run.alias("run"), F.max("size").alias("size"))


def _parents(runs: DataFrame) -> DataFrame:
    """The nodes that runs of more than one tree node become."""
    return runs.where("size > 1").select(
        "tree", F.col("parent").alias("pos"), F.ceil(F.col("size") / ARITY).alias("size"),
        F.sha2(F.array_join(F.col("run.digest"), ""), 256).alias("digest"),
    )


def _step(run: Column, i: Column) -> Column:
    """What stands before and after the run's i-th digest."""
    before, after = F.slice(run, F.lit(1), i), F.slice(run, i + 2, F.lit(ARITY))
    return F.struct(F.unhex(F.array_join(before, "")).alias("before"), F.unhex(F.array_join(after, "")).alias("after"))


def _climb(nodes: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """The roots of all trees (tree, level, digest), and a pointer from each node of ``level`` or above to its parent."""
    session = nodes.sparkSession
    roots = session.createDataFrame([], "tree string, level int, digest string")
    hops = session.createDataFrame([], f"tree string, level int, pos long, up struct<tree:string, level:int, pos:long>, proof array<{STEP}>")
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest:
        roots = roots.unionByName(nodes.where("size = 1").select("tree", F.lit(level).alias("level"), "digest"))
        if largest == 1:
            break
        runs = written(_runs(nodes.where("size > 1")), "runs")
        up = F.struct("tree", F.lit(level + 1).alias("level"), F.col("parent").alias("pos"))
        children = runs.select("tree", up.alias("up"), F.col("run.digest").alias("digests"), F.posexplode("run").alias("i", "child"))
        hops = hops.unionByName(
            children.select("tree", F.lit(level).alias("level"), "child.pos", "up", F.array(_step(F.col("digests"), F.col("i"))).alias("proof"))
        )
        nodes, level, largest = _parents(runs), level + 1, -(-largest // ARITY)
    return roots, hops


def _jumped(hops: DataFrame, depth: int) -> DataFrame:
    """Pointers from each node to the root of all, with the whole proof of its way there.

    In round k all pointers lead 2**k nodes up, or to the root.  Those that have reached it (``up`` is null) rest.
    """
    reach = 1
    while reach <= depth:
        # Only nodes this far up are pointed at, far fewer than there are pointers.
        above = hops.where((F.col("level") >= reach) | (F.col("tree") == TOP))
        above = above.select(F.struct(*NODE).alias("up"), F.col("up").alias("beyond"), F.col("proof").alias("onward"))
        going = hops.where("up is not null").join(above, "up")
        going = going.select(*NODE, F.col("beyond").alias("up"), F.concat("proof", "onward").alias("proof"))
        hops = written(hops.where("up is null").unionByName(going), "pointers")
        reach *= 2
    return hops


def manifest(rows: DataFrame, order: list[str], source: str = "source", leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (their source's), ``root`` and ``proof``, an array of steps with the siblings ``before`` and ``after``.

    ``rows`` has a digest in ``leaf`` (see ``digest_of``) and should else hold little, as all columns travel with it.
    Leaves stand by ``order`` within their source, and sources by name, a null one first.  Equal
    rows are leaves of their own; rows that tie in ``order`` stand by their digests.  A source with one row has that leaf as
    its subroot.  No rows give an empty result.
    """
    kept = rows.columns
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("-"))
    packed = rows.select(tree.alias("tree"), F.col(leaf).alias("digest"), F.struct(*order).alias("by"), F.struct(*kept).alias("row"))
    leaves = _numbered(written(packed, "digests"), ["by", "digest"])  # written, as sorting over tasks reads its input twice
    runs = written(_runs(leaves.drop("by")), "leaf-runs")
    roots, hops = _climb(_parents(runs), 1)
    alone = runs.where("size = 1").select("tree", F.lit(0).alias("level"), F.col("run")[0]["digest"].alias("digest"))
    subroots = written(roots.unionByName(alone), "subroots")

    top = _numbered(subroots.select(F.lit(TOP).alias("tree"), "digest", F.struct("tree", "level").alias("of")), ["of"])
    top = written(top, "sources")
    last, above = _climb(top.drop("of"), 0)
    root = last.first()
    # A subroot leads to its place among the sources, and the root nowhere.
    none = F.array().cast(f"array<{STEP}>").alias("proof")
    place = F.struct(F.lit(TOP).alias("tree"), F.lit(0).alias("level"), F.col("pos").alias("pos"))
    to_top = top.select("of.tree", "of.level", F.lit(0).cast("long").alias("pos"), place.alias("up"), none)
    end = last.select("tree", "level", F.lit(0).cast("long").alias("pos"), F.lit(None).cast("struct<tree:string, level:int, pos:long>").alias("up"), none)
    depth = (subroots.agg(F.max("level")).first()[0] or 0) + 1 + (root.level if root else 0)
    pointers = _jumped(written(hops.unionByName(above).unionByName(to_top).unionByName(end), "pointers"), depth)

    runs = runs.withColumn("level", F.when(F.col("size") > 1, 1).otherwise(0)).withColumnRenamed("parent", "pos")
    found = runs.join(pointers.where("level <= 1").drop("up"), NODE).join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    found = found.select("size", "subroot", "proof", F.col("run.digest").alias("digests"), F.posexplode("run").alias("i", "child"))
    own = F.when(F.col("size") > 1, F.array(_step(F.col("digests"), F.col("i")))).otherwise(none)
    return found.select(
        *[F.col("child.row")[c].alias(c) for c in kept], "subroot", F.lit(root.digest if root else None).cast("string").alias("root"),
        F.concat(own, "proof").alias("proof"),
    )


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one hex text, from the leaf to the root and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(_hex(step["before"]), _hex(step["after"]))), "")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof give: the manifest's, if the row is the one that was recorded."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(_hex(step["before"]), digest, _hex(step["after"])), 256))
