"""URL rules by exact membership in a Bloom filter cascade, without joins.

A rule is ``host/path``: it fits its host and all subdomains if the URL's path
starts with the rule's.  The longest fitting rule decides (of equally long ones
that with the longer host).

The keys a URL could match are its host endings joined with the beginnings of its
path.  The first Bloom filter of a cascade holds the listed keys; the second the
keys of the corpus that pass the first by mistake; the third the listed keys that
pass the second, and so on until no mistake is left.  So the cascade is exact for
every key that the corpus holds.  Its first filter's error rate follows the ratio
of listed keys to corpus keys, which keeps the cascade a few bytes a rule.  The
filters are literals in the plan.

Defined results: a URL that is null or has no ``://`` has an empty host and path
and fits no rule; what fits no rule is allowed; a key listed for both verdicts is
allowed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.tables import stored, without

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL, both empty where it has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


class Filter:
    """One Bloom filter: its bits as a binary literal."""

    def __init__(self, keys: DataFrame, n_keys: int, rate: float, seed: int):
        self.seed = seed
        self.hashes = max(1, round(math.log2(1 / rate)))
        self.size = max(64, math.ceil(n_keys * self.hashes / math.log(2)))
        spots = keys.select(F.explode(F.array(*self._spots(F.col("key")))).alias("spot"))
        words = spots.groupBy(F.expr("spot div 8").alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1, cast(spot % 8 as int))")).alias("bits"))
        bits = bytearray(self.size // 8 + 1)
        for row in words.toLocalIterator():
            bits[row["at"]] = row["bits"]
        self.bits = F.lit(bits)

    def _spots(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.seed * 64 + k), key), F.lit(self.size))
                for k in range(self.hashes)]

    def may_hold(self, key: Column) -> Column:
        test = F.lit(True)
        for spot in self._spots(key):
            byte = F.substring(self.bits, F.shiftright(spot, 3).cast("int") + 1, F.lit(1))
            value = F.conv(F.hex(byte), 16, 10).cast("int")
            test = test & (F.getbit(value, (spot % 8).cast("int")) == 1)
        return test


def cascade(listed: DataFrame, universe: DataFrame) -> list[Filter]:
    """Filters that tell the keys of ``listed`` from all others in ``universe``.

    Both have one column ``key``; the universe may repeat keys.
    """
    encoded = stored(listed.distinct(), "listed-keys")
    n = encoded.count()
    if not n:
        return []
    n_all = universe.agg(F.approx_count_distinct("key")).first()[0]
    levels = [Filter(encoded, n, min(0.5, max(2.0 ** -40, n / max(n_all, 1))), 0)]
    mistaken = universe.where(levels[0].may_hold(F.col("key"))).distinct().join(encoded, "key", "left_anti")
    while True:
        encoded, others = stored(mistaken, "mistaken-keys"), encoded
        n = encoded.count()
        if not n:
            return levels
        levels.append(Filter(encoded, n, 0.5, len(levels)))
        mistaken = others.where(levels[-1].may_hold(F.col("key")))


def holds(levels: list[Filter], key: Column) -> Column:
    """Whether a key of the universe is listed."""
    out = F.lit(False)
    for level in reversed(levels):
        out = level.may_hold(key) & ~out
    return out


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every page; ``rules`` has ``rule, verdict``."""
    host, path = host_and_path(F.col(url_col))
    parsed = without(pages.withColumns({"_host": host, "_path": path}), ["host", "path", "rule", "verdict"])

    # Only host endings and path beginnings as long as some rule's can match.
    ending, beginning = F.substring_index("rule", "/", 1), F.expr("substr(rule, instr(rule, '/'))")
    shapes = rules.where("rule LIKE '%/%'").select(
        F.size(F.split(ending, r"\.")).alias("labels"), F.length(beginning).alias("chars")).distinct().collect()
    keys = F.array_distinct(F.array(F.lit(None).cast("string"), *[
        F.when((F.length("_path") >= s["chars"]) & (F.col("_host") != ""), F.concat(
            F.substring_index("_host", ".", -s["labels"]), F.substring("_path", 1, s["chars"]))) for s in shapes]))
    keyed = parsed.withColumn("_keys", F.filter(keys, lambda k: k.isNotNull()))

    universe = keyed.select(F.explode("_keys").alias("key"))
    listed = {v: cascade(rules.where(F.col("verdict") == v).select(F.col("rule").alias("key")), universe)
              for v in ("allow", "block")}
    fitting = F.filter("_keys", lambda k: holds(listed["allow"], k) | holds(listed["block"], k))
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(
        F.length(k).alias("length"), F.instr(k, "/").alias("host_length"), k.alias("rule"))))
    found = keyed.withColumn("rule", longest["rule"]).drop("_keys")
    blocked = F.col("rule").isNotNull() & ~holds(listed["allow"], F.col("rule"))
    return found.withColumn("verdict", F.when(blocked, "block").otherwise("allow")).withColumnsRenamed(
        {"_host": "host", "_path": "path"})


def rule_table(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    """Rules given as ``{"host/path": "block" or "allow"}``."""
    rows = [F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules.items()]
    return spark.range(1).select(F.inline(F.array(*rows)))
