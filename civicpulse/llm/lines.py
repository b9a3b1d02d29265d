"""Near-identical lines across a corpus, found by MinHash and removed but for one.

A line's signature is made of the smallest hashes of its character shingles,
one shingle per word start.  Lines that agree in a band of the signature are
candidates; the exact share of common 5-character shingles decides.  Links join
lines into components, and of each component only the first line of the corpus
stays.

Comparing texts is dear, so a large group of near copies gets by with few
comparisons a line.  Every line first meets the heads of its bands, then, if it
is still apart from a band's main component, the most alike of a few lines of
it.  Only lines that nothing joins yet then meet all others of their bands, and
of these pairs only those that small sketches of the lines don't rule out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.components import components
from civicpulse.llm.tables import forget, small, stored

BANDS, ROWS = 6, 4
#: Characters of a signed shingle: a word's start and a little of what follows.
SIGNED = 7
#: Lines of a band's main component that a line outside it meets before it meets all.
WITNESSES = 8
#: 64-bit words of a sketch.
SKETCH_WORDS = 16
_SPACE = " \t\r\x0b\x0c"


def _trimmed(line: str | Column) -> Column:
    """A line without the white space around it."""
    return F.btrim(line, F.lit(_SPACE))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank, with its position and a hash of its normalised text."""
    return (docs.select("id", F.posexplode(F.split(F.lower("text"), "\n")).alias("pos", "line"))
            .select("id", "pos", _trimmed("line").alias("line")).where("line <> ''")
            .select("id", "pos", "line", F.xxhash64("line").alias("key")))


def _shingles(line: str | Column) -> Column:
    """Distinct runs of 5 characters, as 64-bit hashes; a shorter line is one run."""
    runs = F.regexp_extract_all(line, F.lit("(?s)(?=(.{5}))"), F.lit(1))
    return F.array_distinct(F.transform(F.when(F.length(line) < 5, F.array(line)).otherwise(runs), lambda run: F.xxhash64(run)))


def _signatures(docs: DataFrame) -> DataFrame:
    """(key, m0, m1, ..., first, copies) for every different line.

    Each shingle is hashed once.  Row i of the signature holds the hash nearest
    to the i-th of evenly spread numbers, nearness being the exclusive or; any
    shingle is equally likely to be nearest, as with a hash function per row.
    """
    starts = F.regexp_extract_all("line", F.lit(rf"(?s)(?=(\S.{{0,{SIGNED - 1}}}))\S++"), F.lit(1))
    n = BANDS * ROWS
    marks = [(i * (1 << 32) // n + i * 0x9E3779 % (1 << 26)) - (1 << 31) for i in range(n)]
    least = [F.min(F.col("hash").bitwiseXOR(F.lit(mark).cast("int"))).alias(f"m{i}") for i, mark in enumerate(marks)]
    # Aggregated where the line is read: copies of a line merge before any shuffle.
    return (_lines(docs).select("id", "key", F.posexplode(starts).alias("nth", "shingle"))
            .select("id", "key", "nth", F.hash("shingle").alias("hash")).groupBy("key")
            .agg(*least, F.min("id").alias("first"), F.count_if(F.col("nth") == 0).alias("copies")))


def _alike(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets have at least ``percent`` of their union in common; each set is built once."""
    sizes = F.transform(F.array(F.struct(a.alias("a"), b.alias("b"))), lambda s: F.struct(
        F.size(F.array_intersect(s["a"], s["b"])).alias("both"), (F.size(s["a"]) + F.size(s["b"])).alias("all")))
    return F.exists(sizes, lambda n: 100 * n["both"] >= percent * (n["all"] - n["both"]))


def _sketches(texts: DataFrame) -> DataFrame:
    """(key, size, s0, s1, ...): how many shingles a line has, and for each of 1,024 classes of them whether their number is odd."""
    words = range(SKETCH_WORDS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("run").bitwiseAND(63).cast("int"))
    runs = texts.select("key", F.explode(_shingles("line")).alias("run")).select("key", bit.alias("bit"), F.pmod(F.shiftright("run", 6), F.lit(SKETCH_WORDS)).alias("word"))
    return runs.groupBy("key").agg(F.count("*").alias("size"), *[F.bit_xor(F.when(F.col("word") == i, F.col("bit")).otherwise(0)).alias(f"s{i}") for i in words])


def _other(sketches: DataFrame, key: str) -> DataFrame:
    """Sketches under the names that the second line of a pair has."""
    return sketches.select(F.col("key").alias(key), *[F.col(c).alias(f"_{c}") for c in sketches.columns if c != "key"])


def _apart() -> Column:
    """The least number of shingles that only one of two lines has: every class that is odd in one alone holds such a shingle."""
    return sum((F.bit_count(F.col(f"s{i}").bitwiseXOR(F.col(f"_s{i}"))) for i in range(1, SKETCH_WORDS)), F.bit_count(F.col("s0").bitwiseXOR(F.col("_s0"))))


def _may_be_alike(percent: int) -> Column:
    """False only where two sketches prove that less than ``percent`` of the union is in common."""
    return _apart() * (100 + percent) <= (F.col("size") + F.col("_size")) * (100 - percent)


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs of (key, head) whose lines are alike, with all their columns."""
    both = pairs.join(texts, "key").join(texts.select(F.col("key").alias("head"), F.col("line").alias("other")), "head")
    return both.where(_alike(_shingles("line"), _shingles("other"), percent)).select(pairs.columns)


def _merged(joined: DataFrame, links: DataFrame) -> DataFrame:
    """(key, component) after links between components; a line that no link joined before is its own component."""
    bridges = stored(components(links, "component", "_component"), "component-links")
    every = joined.union(bridges.select("id", "id")).distinct()
    wider = bridges.select(F.col("id").alias("component"), F.col("component").alias("least"))
    out = stored(every.join(wider, "component", "left").select("key", F.coalesce("least", "component").alias("component")), "line-components")
    forget(bridges)
    return out


def _placed(members: DataFrame, heads: DataFrame, joined: DataFrame) -> DataFrame:
    """(band, key, component, outside) for every line of a band; outside: not in the component of the band's head."""
    main = heads.join(joined.select(F.col("key").alias("head"), F.col("component").alias("main")), "head", "left").select("band", F.coalesce("main", "head").alias("main"))
    return (members.join(main, "band").join(joined, "key", "left").withColumn("component", F.coalesce("component", "key"))
            .select("band", "key", "component", (F.col("component") != F.col("main")).alias("outside")))


def _witnessed(placed: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """For lines outside, the most alike of a few lines of their bands' main components."""
    some = F.array(*[F.max_by("key", F.xxhash64("key", F.lit(i))) for i in range(WITNESSES)])
    inside = (placed.where("not outside").groupBy("band").agg(F.array_distinct(some).alias("some"), F.first("component").alias("_component"))
              .select("band", "_component", F.explode("some").alias("head")).join(_other(sketches, "head"), "head"))
    met = placed.where("outside").join(sketches, "key").join(inside, "band").where(_may_be_alike(percent))
    best = met.groupBy("key", "component").agg(F.min(F.struct((_apart() / (F.col("size") + F.col("_size"))).alias("apart"), "head", "_component")).alias("best"))
    return best.select("key", "best.head", "component", "best._component")


def _unmet(placed: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """All pairs of lines that share a band, are in different components and may be alike."""
    full = placed.join(sketches, "key")
    rest = full.select("band", *[F.col(c).alias(f"_{c}") for c in full.columns if c != "band"])
    # Of two lines in different components, one at least is outside that of the band's head.
    once = ~F.col("_outside") | (F.col("key") > F.col("_key"))
    return (full.where("outside").join(rest, "band").where((F.col("component") != F.col("_component")) & once & _may_be_alike(percent))
            .select("key", F.col("_key").alias("head"), "component", "_component").distinct())


def _near_lines(docs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """(key, component) for all lines that are joined to others by alike lines sharing a band."""
    bands = F.array(*[F.xxhash64(F.lit(b), *[f"m{b * ROWS + r}" for r in range(ROWS)]) for b in range(BANDS)])
    banded = signed.select("key", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(shared, "band"), "band-members")
    keys = stored(members.groupBy("key").agg(F.sum("n").alias("met")), "compared-lines")
    compared = small(keys, keys.count(), 64)
    texts = stored(_lines(docs).select("key", "line").join(compared.select("key"), "key").dropDuplicates(["key"]), "line-texts")
    sketches = stored(_sketches(texts), "line-sketches")

    # A band's head is the line that meets most others: of near copies the least changed, alike to most of them.
    heads = stored(members.join(compared, "key").groupBy("band").agg(F.max(F.struct("met", "key"))["key"].alias("head")), "band-heads")
    met = members.join(heads, "band").where("key <> head").select("key", "head").distinct()
    first = stored(met.join(sketches, "key").join(_other(sketches, "head"), "head").where(_may_be_alike(percent)).select("key", "head"), "head-pairs")
    joined = stored(components(_links(first, texts, percent), "key", "head").select(F.col("id").alias("key"), "component"), "head-components")
    used = [members, keys, texts, sketches, heads, first, joined]
    for meet in (_witnessed, _unmet):  # a large group is one component before all that is left meets
        placed = stored(_placed(members, heads, joined), "placed-lines")
        pairs = stored(meet(placed, sketches, percent), "close-pairs")
        joined = _merged(joined, _links(pairs, texts, percent))
        used += [placed, pairs, joined]
    forget(*used[:-1])
    return joined


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(key, component, keep): for every line with copies or near copies, its group and the id that keeps it.

    ``docs`` has id and text.  ``key`` is the hash of a line's trimmed,
    lower-cased text, ``keep`` the smallest id that holds a line of the group.
    """
    signed = stored(_signatures(docs), "line-signatures")
    joined = _near_lines(docs, signed, percent)
    # A line that occurs once and has no near copy needs no entry.
    several = stored(signed.select("key", "first", "copies").join(joined, "key", "left").where("copies > 1 or component is not null")
                     .select("key", F.coalesce("component", "key").alias("component"), "first"), "several-lines")
    forget(signed, joined)
    return several.join(several.groupBy("component").agg(F.min("first").alias("keep")), "component").select("key", "component", "keep")


def drop_repeated_lines(docs: DataFrame, percent: int = 80, text: str = "text", id_: str = "doc_id") -> DataFrame:
    """Remove every line but the first of each group of near-identical lines.

    Returns all rows and columns of ``docs`` with the shortened text, plus
    n_lines (lines that are not blank) and n_removed; columns already so named
    are replaced.  Lines are alike when at least ``percent`` of their distinct
    5-character runs agree, over any chain; white space around a line and
    letter case don't matter.  "First" goes by id, then position.  Blank lines
    and null texts stay as they are.  Ids must be unique and not null.
    """
    plain = docs.select(F.col(id_).alias("id"), F.col(text).alias("text"))
    known = stored(repeated_lines(plain, percent), "repeated-lines")
    places = stored(_lines(plain).select("id", "pos", "key").join(known, "key")
                    .select("id", "pos", "component", (F.col("id") == F.col("keep")).alias("here")), "line-places")
    # The document that keeps a group may hold several of its lines: the first stays.
    first = places.where("here").groupBy("component").agg(F.min("pos").alias("at"))
    gone = stored(places.join(first, "component").where("not here or pos <> at").groupBy("id").agg(F.collect_list("pos").alias("_gone"))
                  .withColumnRenamed("id", "_id"), "removed-lines")
    forget(known, places)
    total = gone.agg(F.coalesce(F.sum(F.size("_gone") * 4 + 32), F.lit(0))).first()[0]
    # Texts are split after the join, so that each moves once at most.
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    shorter = F.array_join(F.transform(left, lambda i: F.get(F.col("_lines"), i)), "\n")
    rest = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    return (docs.select(*rest).join(small(gone, total, 1), F.col(id_) == F.col("_id"), "left").withColumn("_lines", F.split(text, "\n"))
            .select(*[F.when(F.col("_gone").isNull(), F.col(text)).otherwise(shorter).alias(text) if c == text else F.col(c) for c in rest],
                    F.coalesce(F.size(F.filter("_lines", lambda line: _trimmed(line) != "")), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed")))
