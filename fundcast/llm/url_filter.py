"""URL filters whose block list is a cascade of Bloom filters.

Level 1 encodes the listed keys. Keys of the corpus that it lets through by mistake are encoded
in level 2, listed keys that level 2 takes for mistakes in level 3, and so on until no mistake is
left. Over the keys that it was built for, all keys of the corpus, the cascade is exact, and it is
small enough to stand in the plan as constants, so pages are judged without a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.session import fresh_work_path, materialize

#: Largest level of a cascade that is put into a plan, in bits: 16 MB. Longer lists are split.
MOST_BITS = 1 << 27


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def lowered(host: Column) -> Column:
    """A host with A-Z lower-cased."""
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return lowered(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class BloomLevel:
    number: int
    size: int
    hashes: int
    words: tuple[int, ...]

    def places(self, key: Column) -> list[Column]:
        one, two = F.xxhash64(key, F.lit(self.number)), F.xxhash64(key, F.lit(-1 - self.number))
        return [F.pmod(F.xxhash64(one, two + F.lit(i)), F.lit(self.size)) for i in range(self.hashes)]

    def holds(self, key: Column) -> Column:
        table = F.from_json(F.lit("[" + ",".join(map(str, self.words)) + "]"), "array<bigint>")  # folded to a constant
        bit = lambda at: F.getbit(F.get(table, F.shiftright(at, 6).cast("int")), at.bitwiseAND(F.lit(63)).cast("int")) == 1
        return reduce(Column.__and__, map(bit, self.places(key)))


def first_mistakes(listed: int, others: int) -> float:
    """The share of other keys that level 1 may let through."""
    return min(0.5, listed / others / math.sqrt(2)) if others else 0.5


def level_size(count: int, mistakes: float) -> tuple[int, int]:
    """Hashes and bits of a filter over ``count`` keys."""
    hashes = max(1, round(-math.log2(mistakes)))
    return hashes, max(64, math.ceil(count * hashes / math.log(2)))


def bloom_level(keys: DataFrame, number: int, count: int, mistakes: float) -> BloomLevel:
    """A filter over the column ``key`` that lets a share ``mistakes`` of other keys through."""
    hashes, size = level_size(count, mistakes)
    level = BloomLevel(number, size, hashes, ())
    places = keys.select(F.explode(F.array(*level.places(F.col("key")))).alias("at"))
    one = F.expr("shiftleft(1L, cast(at & 63 as int))")
    rows = places.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(one).alias("bits")).collect()
    words = [0] * (size // 64 + 1)
    for row in rows:
        words[row["word"]] = row["bits"]
    return BloomLevel(number, size, hashes, tuple(words))


def cascade(keys: DataFrame) -> list[BloomLevel]:
    """Levels that tell the listed keys of a complete key table (key, listed) from all others, without mistakes."""
    listed = keys.where("listed").count()
    others = keys.count() - listed
    levels: list[BloomLevel] = []
    encoded, other, count = keys.where("listed").select("key"), keys.where("not listed").select("key"), listed
    while count:
        mistakes = 0.5 if levels else first_mistakes(listed, others)
        levels.append(bloom_level(encoded, len(levels), count, mistakes))
        wrong = materialize(other.where(levels[-1].holds(F.col("key"))))
        encoded, other, count = wrong, encoded, wrong.count()
    return levels


def in_cascade(levels: list[BloomLevel], key: Column) -> Column:
    """Whether the key is listed: the first level that doesn't hold it decides."""
    found = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        found = F.when(level.holds(key), found).otherwise(F.lit(level.number % 2 == 1))
    return found


def blocked_keys(keys: DataFrame, blocked: DataFrame) -> DataFrame:
    """The column ``key`` of those keys whose ``host`` is in the table ``blocked``, or is a subdomain of a host in it."""
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    listed = blocked.select(lowered(F.col("host")).alias("domain")).where("domain <> ''").distinct()
    return keys.select("key", F.explode(domains).alias("domain")).join(listed, "domain", "left_semi").select("key").distinct()


def judge(pages: DataFrame, rules: list[Rule], bad_words: tuple[str, ...] = (), key: str = "page_id", url: str = "url",
          blocked: DataFrame | None = None, most_bits: int = MOST_BITS) -> DataFrame:
    """Per page its host, path, the longest rule that fits, and the verdict: block or allow.

    Where no rule fits, hosts in the column ``host`` of the table ``blocked`` are blocked with their subdomains, and so is a
    host with a part (between dots or hyphens) in ``bad_words``. What is
    blocked is decided once for each distinct key, host with as much of the path as rules look at, and
    encoded in a cascade; pages get their verdict from the cascade. Where a level would need more than ``most_bits``,
    keys are dealt over several cascades, and each takes its share of the pages in a pass of its own. URLs that are null or have no ``://``
    have an empty host and path and are allowed. Every row of ``pages`` gives one row.
    """
    host, path = url_parts(F.col(url))
    pages = pages.select(F.col(key).alias("page_id"), host.alias("host"), path.alias("path"))
    seen = max((len(r.path) for r in rules), default=0)
    parts = F.concat("host", F.lit(" "), F.substring("path", 1, seen))
    by_length = sorted(rules, key=lambda r: -len(r.host + r.path))

    def first(value) -> Column:
        return F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in by_length), F.lit(None).cast("string"))

    bad = F.arrays_overlap(F.split("host", r"[.-]"), F.array(*map(F.lit, bad_words))) if bad_words else F.lit(False)
    keys = pages.select(parts.alias("key"), "host", first(lambda r: r.verdict).alias("ruled"), bad.alias("bad")).distinct()
    if blocked is not None:
        keys = materialize(keys)
        keys = keys.join(blocked_keys(keys.where("ruled is null"), blocked).withColumn("named", F.lit(True)), "key", "left")
        keys = keys.withColumn("bad", F.col("bad") | F.coalesce("named", F.lit(False)))
    keys = materialize(keys.select("key", F.coalesce(F.col("ruled") == "block", "bad").alias("listed")))

    def verdicts(pages: DataFrame, keys: DataFrame) -> DataFrame:
        return pages.select(
            "page_id", "host", "path", first(lambda r: r.host + r.path).alias("rule"),
            F.when(in_cascade(cascade(keys), parts), "block").otherwise("allow").alias("verdict"),
        )

    listed = keys.where("listed").count()
    _, bits = level_size(listed, first_mistakes(listed, keys.count() - listed)) if listed else (0, 0)
    shares = math.ceil(1.2 * bits / most_bits)  # with room for uneven shares
    if shares <= 1:
        return verdicts(pages, keys)
    folder = fresh_work_path(pages.sparkSession, "url-verdicts")
    share = lambda of: F.pmod(F.xxhash64(of), F.lit(shares))
    for i in range(shares):
        verdicts(pages.where(share(parts) == i), keys.where(share(F.col("key")) == i)).write.mode("append").parquet(folder)
    return pages.sparkSession.read.parquet(folder)
