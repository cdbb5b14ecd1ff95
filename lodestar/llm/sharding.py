"""Shards of near-equal bytes by k-d tree partitioning, in DataFrame operations only.

Documents are points in a space of metadata: size, language and source.  A node
is cut at the weighted median of its widest dimension until every leaf has its
share of the bytes.  Medians are found by descending a 63-bit sort key 16 bits
at a time over grouped sums, so nothing is sorted as a whole and the driver
sees at most 65,536 sums a node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.scratch import written

DIMENSIONS = ("by_size", "by_lang", "by_source")
STEPS = (48, 32, 16, 0)


def _place(column: str) -> Column:
    """A category as a position from 0 to 32,767; null comes first."""
    return F.coalesce(F.pmod(F.xxhash64(column), F.lit(32_767)) + 1, F.lit(0))


def _points(docs: DataFrame, most_common: int) -> DataFrame:
    """Size, position and tie-breaker of every document.

    Copies of a text take the position of the first source and language among
    them, so a cut separates at most the copies of one text.  Texts that make up
    more than one in ``most_common`` rows are fewer than ``most_common``: their
    positions are broadcast, and their rows are spread over all tasks.
    """
    rows = written(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("copy"),
        _place("lang").alias("by_lang"), _place("source").alias("by_source")), "rows")
    first = rows.groupBy("copy").agg(
        F.struct(F.min("by_lang").alias("by_lang"), F.min("by_source").alias("by_source")).alias("place"),
        F.count("*").alias("n"))
    common = F.col("n") * most_common > rows.count()
    hot = first.where(common).select("copy", F.col("place").alias("hot"))
    # A common text's rows look for their document's hash, and whatever that finds is not used.
    rows = rows.drop("by_lang", "by_source").join(F.broadcast(hot), "copy", "left").withColumn(
        "key", F.when(F.col("hot").isNull(), F.col("copy")).otherwise(F.xxhash64("doc_id")))
    rows = rows.join(first.where(~common).select(F.col("copy").alias("key"), "place"), "key", "left").withColumn(
        "place", F.coalesce("hot", "place"))
    tie = F.shiftleft(F.pmod("copy", F.lit(1 << 24)), 24) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 24))
    return rows.select("doc_id", "size", "text_crc32",
                       F.least((F.log2("size") * 800).cast("long"), F.lit(32_767)).alias("by_size"),
                       "place.by_lang", "place.by_source", tie.alias("tie"))


def _by_node(values: list[int]) -> Column:
    """The value that belongs to a row's node; nodes are numbered from 0."""
    return F.element_at(F.array(*(F.lit(v).cast("long") for v in values)), F.col("node") + 1)


def _cut(points: DataFrame, wanted: list[int]) -> list[int]:
    """Per node, the sort key up to which the bytes come closest to those wanted."""
    found, rest = [0] * len(wanted), list(wanted)
    for step in STEPS:
        inside = points
        if step < STEPS[0]:
            inside = points.where(F.shiftright("key", step + 16) == F.shiftright(_by_node(found), step + 16))
        digit = F.shiftright("key", step).bitwiseAND(F.lit(0xFFFF))
        sums: list[list] = [[] for _ in wanted]
        for row in inside.groupBy("node", digit.alias("digit")).agg(F.sum("size").alias("size")).collect():
            sums[row.node].append((row.digit, row.size))
        for node, digits in enumerate(sums):
            digits.sort()
            at = 0
            while at < len(digits) - 1 and digits[at][1] <= rest[node]:
                rest[node] -= digits[at][1]
                at += 1
            if digits:
                found[node] |= digits[at][0] << step
                if step == 0 and 2 * rest[node] < digits[at][1]:
                    found[node] -= 1
    return found


def balanced_shards(docs: DataFrame, shards: int = 8, per_slot_group: int = 20_000,
                    most_common: int = 1000) -> DataFrame:
    """Deal all documents into ``shards`` shards of near-equal bytes.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored.  Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and one
    more; null counts as empty), ``text_crc32``, ``shard`` from 0 and ``slot``,
    which numbers the documents of a shard from 0 without gaps.  Null languages
    and sources are a category of their own.  Copies of a text share a shard
    unless a cut falls among them.  With fewer documents than shards, some
    shards stay empty.
    """
    base = written(_points(docs, most_common), "points")
    points, leaves = base.withColumn("node", F.lit(0)), [shards]
    while max(leaves) > 1:
        extents = {r.node: r for r in points.groupBy("node").agg(
            F.sum("size").alias("size"), *(F.min(d).alias(f"low_{d}") for d in DIMENSIONS),
            *(F.max(d).alias(f"high_{d}") for d in DIMENSIONS)).collect()}
        axes, wanted = [], []
        for node, count in enumerate(leaves):
            r = extents.get(node)
            widths = [r[f"high_{d}"] - r[f"low_{d}"] if r else 0 for d in DIMENSIONS]
            axes.append(1 + widths.index(max(widths)))
            wanted.append(r.size * (count // 2) // count if r else 0)
        position = F.element_at(F.array(*DIMENSIONS), _by_node(axes).cast("int"))
        keyed = points.withColumn("key", F.shiftleft(position, 48) + F.col("tie"))
        cuts = _cut(keyed.select("node", "key", "size"), wanted)
        low, high, halves = [], [], []
        for count in leaves:
            low.append(len(halves))
            halves += [count // 2, count - count // 2] if count > 1 else [1]
            high.append(len(halves) - 1)
        side = F.when(F.col("key") <= _by_node(cuts), _by_node(low)).otherwise(_by_node(high))
        points, leaves = keyed.withColumn("node", side.cast("int")).select(*base.columns, "node"), halves
    dealt = points.withColumnRenamed("node", "shard")
    groups = 1 + base.count() // (shards * per_slot_group)
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    counts = dealt.groupBy("shard", "part").count().selectExpr(
        "shard", "part", "sum(count) over (partition by shard order by part) - count as before")
    return dealt.join(counts, ["shard", "part"]).selectExpr(
        "doc_id", "size", "text_crc32", "shard",
        "before + row_number() over (partition by shard, part order by doc_id) - 1 as slot")
