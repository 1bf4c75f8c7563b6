"""Dealing documents to shards of equal size while linked documents stay together.

Documents are linked if they have the same value in one of the given columns.  Each
starts in the shard that the least of its groups hashes to; a group larger than a shard
is spread over as many as it fills.  Balanced label propagation then moves documents: in
every round a document is drawn to the shard that holds most of its neighbours, and as
many of those drawn to a shard move as its quota has room for.  Half of them wait for
the next round, so that neighbours don't change places for ever.  Neighbours are
counted by group and shard, so a group's pairs are never formed, and the few groups that
hold a large share of all documents are looked up by broadcast.

Documents without links fill what is left of every quota, so the numbers of documents
differ by one at most.  If a shard is over its quota in the end, the last groups in it
are moved on together.

Defined results: a null is no link; repeated rows are documents of their own; with fewer
documents than shards the last shards stay empty; new columns replace existing ones of
the same name.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.llm.tables import stored
from newsframe.operators.common import positions

# A group with more than one in so many rows is joined by broadcast; there are no more such groups than this.
LARGE_SHARE = 1_000


def same_value(links: list[str]) -> Column:
    """The groups of a row: a digest for each linking column that is not null."""
    each = [F.sha2(F.concat(F.lit(f"{k}:"), F.col(c).cast("string")).cast("binary"), 256) for k, c in enumerate(links)]
    return F.filter(F.array(*[F.unhex(d) for d in each]), lambda g: g.isNotNull())


def join_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join ``rows`` with ``groups`` on ``group``; the few ``large`` groups are broadcast."""
    large = groups.where("large")
    others = rows.join(F.broadcast(large.select("group")), "group", "left_anti")
    return rows.join(F.broadcast(large), "group").unionByName(others.join(groups.where("not large"), "group"))


def linked_rows(items: DataFrame, quotas: list[int]) -> DataFrame:
    """``row, shard, groups`` of the items that share a group with another row, in their first shards."""
    members = items.select("row", F.explode("groups").alias("group"))
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "group", (F.col("n") * LARGE_SHARE > sum(quotas)).alias("large"),
        F.ceil(F.col("n") / max(*quotas, 1)).alias("spread"))
    first = F.min(F.struct("group", "spread"))
    part = F.xxhash64(first["group"]) + F.pmod(F.xxhash64("row"), first["spread"])
    return join_groups(members, stored(sizes, "groups")).groupBy("row").agg(
        F.pmod(part, F.lit(len(quotas))).cast("int").alias("shard"),
        F.array_sort(F.collect_list(F.struct("group", "large"))).alias("groups"))


def drawn_to(placed: DataFrame, room: list[int]) -> DataFrame:
    """Add ``to``, the shard with most neighbours among those with room and the own one.

    A document stays unless it gains.  Equal gains are decided by a hash of group and
    shard, so that a group's members agree.
    """
    members = placed.select("row", "shard", "groups", F.inline("groups"))
    tie = F.pmod(F.xxhash64("group", "shard"), F.lit(1 << 20)) / float(1 << 22)
    counts = members.groupBy("group", "large", "shard").agg(F.count(F.lit(1)).alias("n"))
    options = counts.groupBy("group", "large").agg(
        F.collect_list(F.struct(F.col("shard").alias("to"), "n", tie.alias("tie"))).alias("options"))
    votes = join_groups(members.drop("large"), options).select("row", "shard", "groups", F.inline("options"))
    own, has_room = F.col("to") == F.col("shard"), F.get(F.array(*[F.lit(r > 0) for r in room]), F.col("to"))
    sums = votes.where(has_room | own).repartition("row").groupBy("row", "shard", "groups", "to").agg(
        (F.sum(F.col("n") - own.cast("int")) + F.when(own, 0.5).otherwise(F.max("tie"))).alias("weight"))
    return sums.groupBy("row", "shard", "groups").agg(F.max_by("to", F.struct("weight", "to")).alias("to"))


def propagate(linked: DataFrame, quotas: list[int], rounds: int) -> DataFrame:
    """``linked`` with the shards after at most ``rounds`` rounds of moves under the quotas."""
    placed = stored(linked, "placed")
    for turn in range(rounds):
        held = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
        room = [q - held.get(s, 0) for s, q in enumerate(quotas)]
        wishes = stored(drawn_to(placed, room), "wishes")
        flows = wishes.where("shard != to").groupBy("to").count().collect()
        if not flows:
            break
        share = [0.0] * len(quotas)
        for flow in flows:
            share[flow["to"]] = min(0.5, room[flow["to"]] / flow["count"])
        chance = F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)
        moves = chance < F.get(F.array(*[F.lit(s) for s in share]), F.col("to"))
        placed = stored(wishes.select("row", F.when(moves, F.col("to")).otherwise(F.col("shard")).alias("shard"), "groups"),
                        "placed")
    return placed


def balanced_shards(docs: DataFrame, links: list[str], shards: int = 16, rounds: int = 12) -> DataFrame:
    """Replace the ``links`` columns by ``shard``, from 0, and ``slot``, the place in it, without gaps.

    Only digests of the linking columns are kept, so they may be whole texts; the other
    columns travel through the shuffles and should be small.
    """
    new = {c.lower() for c in [*links, "shard", "slot"]}
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in new])
    items = stored(docs.select(doc.alias("doc"), same_value(links).alias("groups"),
                               F.monotonically_increasing_id().alias("row")), "items")
    n = items.count()
    quotas = [n // shards + (s < n % shards) for s in range(shards)]
    placed = propagate(linked_rows(items, quotas), quotas, rounds).select("row", "shard", F.col("groups")[0]["group"].alias("group"))
    # Rows without links wait behind the last shard.
    ordered = items.select("row", "doc").join(placed, "row", "left").select(
        "doc", F.coalesce("shard", F.lit(shards)).alias("at"), F.coalesce("group", F.lit(b"")).alias("group"), "row")
    ranked = positions(ordered, ["at"], ["group", "row"], name="place")
    held = {r["at"]: r["count"] for r in ranked.groupBy("at").count().collect()}
    kept = [min(held.get(s, 0), q) for s, q in enumerate(quotas)]
    # The rest, shard by shard, fills the gaps one after the other.
    over = list(accumulate([held.get(s, 0) - k for s, k in enumerate(kept)], initial=0))
    gaps = list(accumulate([q - k for q, k in zip(quotas, kept)], initial=0))

    def of(values: list[int], at: Column) -> Column:
        return F.get(F.array(*[F.lit(v).cast("long") for v in values]), at)

    stays = F.col("place") < of([*kept, 0], F.col("at"))
    waiting = F.col("place") - of([*kept, 0], F.col("at")) + of(over, F.col("at"))
    filled = F.size(F.filter(F.array(*[F.lit(g).cast("long") for g in gaps[1:]]), lambda end: end <= F.col("waiting")))
    dealt = ranked.withColumn("waiting", F.when(~stays, waiting)).withColumn(
        "shard", F.when(stays, F.col("at")).otherwise(filled).cast("int"))
    slot = F.when(stays, F.col("place")).otherwise(
        of(kept, F.col("shard")) + F.col("waiting") - of(gaps, F.col("shard")))
    return dealt.select("doc.*", "shard", slot.cast("long").alias("slot"))
