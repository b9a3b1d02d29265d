"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves, ordered within their group.  Every ``FANOUT`` consecutive
nodes become one node above until one is left, the group's subroot; subroots
become the root in the same way.  A row's proof holds its siblings on every
level, so anyone who has the root can check a single row.

Leaves lie in aligned runs of ``RUN`` rows.  A run computes its own subtree.
Then runs exchange as in a butterfly: in round r, each one swaps the root it
knows with runs that differ from it only in digit r (base ``FANOUT``) of their
number, and all of them hash the common ancestor.  After the last round every
run knows its whole upper proof; nothing has to be passed back down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.tables import small, stored

FANOUT = 8
LEVELS = 3
RUN = FANOUT ** LEVELS
PROOF = "array<struct<before:string,after:string>>"


def node(children: Column) -> Column:
    """The digest of an array of digests."""
    return F.sha2(F.array_join(children, ""), 256)


def record_digest(*values: str | Column) -> Column:
    """Digest of a record: each value as its byte count, a colon and its text, or ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that follows from a leaf and its proof; another leaf or proof gives another root."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def proof_digest(proof: str | Column = "proof") -> Column:
    """Digest of all siblings in a proof, level by level, left to right."""
    return node(F.transform(proof, lambda s: F.concat(s["before"], s["after"])))


def _parents(nodes: Column) -> Column:
    """The level above: one node for every FANOUT consecutive ones; the last may stand for fewer."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int")),
                       lambda i: node(F.slice(nodes, i * FANOUT + 1, FANOUT)))


def _siblings(nodes: Column, at: Column) -> Column:
    """The other nodes of the run of FANOUT that holds node ``at``, joined on either side of it."""
    first = F.floor(at / FANOUT).cast("int") * FANOUT
    return F.struct(F.array_join(F.slice(nodes, first + 1, at - first), "").alias("before"),
                    F.array_join(F.slice(nodes, at + 2, first + FANOUT - 1 - at), "").alias("after"))


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves with ``slot``, gapless from 0 in each group, and ``leaves``, the size of the group.

    Rows are dealt by range over group and order, so a group may span any
    number of tasks; only one count per task and group is summed up.
    """
    placed = stored(leaves.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
                    .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")), "ordered-leaves")
    counted = stored(placed.groupBy("group", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")), "leaf-counts")
    before = Window.partitionBy("group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("group")
    starts = counted.select("group", "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"), F.sum("_n").over(whole).alias("leaves"))
    return (placed.join(small(starts, counted.count(), 100), ["group", "_part"])
            .withColumn("slot", F.col("_start") + F.col("_row") - F.col("_first")).drop("_part", "_row", "_first", "_start"))


def _swap(runs: DataFrame, span: int) -> DataFrame:
    """One round: runs that know subtrees of ``span`` runs learn those of ``span * FANOUT``.

    Every run of a subtree knows its root.  It sends it to the runs at the same
    place in the sibling subtrees.  The last subtree may be smaller; its runs
    then also serve the places that it lacks.
    """
    group = F.floor(F.col("run") / (span * FANOUT)) * (span * FANOUT)
    start = F.floor(F.col("run") / span) * span
    places = F.sequence(F.col("run") - start, F.lit(span - 1).cast("long"), F.least(F.lit(span).cast("long"), F.col("runs") - start))
    subtrees = F.sequence(group, F.least(group + span * (FANOUT - 1), F.col("runs") - 1), F.lit(span).cast("long"))
    sent = (runs.select("group", "runs", "run", "top", "upper", start.alias("start"), F.explode(subtrees).alias("_to"), places.alias("_places"))
            .select("*", F.explode("_places").alias("_place"))
            .select("group", "runs", (F.col("_to") + F.col("_place")).alias("to"), "start", "top",
                    F.when(F.col("run") == F.col("_to") + F.col("_place"), F.struct("start", "upper")).alias("own"))
            .where((F.col("to") < F.col("runs"))))
    met = sent.groupBy("group", "runs", "to").agg(F.sort_array(F.collect_list(F.struct("start", "top"))).alias("met"), F.max("own").alias("own"))
    tops = F.col("met.top")
    at = ((F.col("own.start") - F.col("met")[0]["start"]) / span).cast("int")
    # A group of a single subtree is complete: its root has no siblings and is not hashed again.
    open_ = F.col("runs") > span
    return met.select("group", "runs", F.col("to").alias("run"), F.when(open_, node(tops)).otherwise(tops[0]).alias("top"),
                      F.when(open_, F.concat("own.upper", F.array(_siblings(tops, at)))).otherwise(F.col("own.upper")).alias("upper"))


def _trees(leaves: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """Runs of leaves (group, leaf, *keep) with their group's root (``top``) and the proof from the run to it (``upper``)."""
    # A run holds at most RUN rows, so no group of rows is large.
    runs = stored(_numbered(leaves, order).groupBy("group", "leaves", F.floor(F.col("slot") / RUN).alias("run"))
                  .agg(F.sort_array(F.collect_list(F.struct("slot", "leaf", *keep))).alias("rows")), "leaf-runs")
    runs = runs.withColumn("l0", F.col("rows.leaf"))
    for i in range(LEVELS):  # a level of one node is the group's root
        runs = runs.withColumn(f"l{i + 1}", F.when(F.col("leaves") > FANOUT ** i, _parents(F.col(f"l{i}"))).otherwise(F.col(f"l{i}")))
    known = stored(runs.select("group", F.ceil(F.col("leaves") / RUN).alias("runs"), "run", F.col(f"l{LEVELS}")[0].alias("top"),
                               F.array().cast(PROOF).alias("upper")), "run-roots")
    most, n_runs = known.agg(F.max("runs"), F.count("*")).first()
    span = 1
    while span < (most or 0):
        known = stored(_swap(known, span), "run-proofs")
        span *= FANOUT
    return runs.join(small(known.select("group", "run", "top", "upper"), n_runs, 8000), ["group", "run"])


def _proven(trees: DataFrame, keep: list[str], *above: str) -> DataFrame:
    """The rows of all runs, each with ``path``: its proof within the run, then ``upper``, then the columns ``above``."""
    def lower(at: Column) -> Column:
        steps = [F.when(F.col("leaves") > FANOUT ** i, _siblings(F.col(f"l{i}"), F.floor(at / FANOUT ** i).cast("int"))) for i in range(LEVELS)]
        return F.filter(F.array(*steps), lambda s: s.isNotNull())

    rows = F.transform("rows", lambda row, at: F.struct(*[row[c].alias(c) for c in keep], F.concat(lower(at), "upper", *above).alias("path")))
    others = [c for c in trees.columns if c not in ("rows", "upper", "leaves", "run", *above, *[f"l{i}" for i in range(LEVELS + 1)])]
    return trees.select(*others, F.inline(rows))


def with_proofs(rows: DataFrame, group: str = "lang", id_: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Add subroot, root and proof to rows that have a digest in ``leaf``.

    Leaves ascend by id within each value of ``group``; groups ascend by their
    UTF-8 bytes.  Nulls come first in both; rows with equal ids are ordered by
    their digests.  ``proof`` lists one (before, after) pair of joined sibling
    digests per level.  All other columns of ``rows`` stay and should be short,
    as they travel with the leaf; columns already named subroot, root or proof
    are replaced.  An empty table gives an empty result.
    """
    keep = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    # A text key in which null differs from every text and comes first.
    key = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    trees = _trees(rows.select(key.alias("group"), F.col(leaf).alias("leaf"), F.col(id_).alias("id"), F.struct(*keep).alias("row")),
                   ["id", "leaf"], ["row"])
    tops = _trees(trees.select("group", "top").distinct().select(F.lit("").alias("group"), F.col("top").alias("leaf"), F.col("group").alias("name")),
                  ["name"], ["name"])
    roots = stored(_proven(tops, ["name"]).select(F.col("name").alias("group"), F.col("top").alias("root"), F.col("path").alias("rest")), "group-proofs")
    return (_proven(trees.join(small(roots, roots.count(), 8000), "group"), ["row"], "rest")
            .select("row.*", F.col("top").alias("subroot"), "root", F.col("path").alias("proof")))
