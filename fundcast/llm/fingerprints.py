"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of a text's passages.

A passage is a sentence or line of a paragraph, as a 64-bit digest whose low bits check the others.
Each digest is XORed into three cells of a small table. Tables of two versions subtract by XOR:
what they share vanishes, and peeling takes the rest out, from cells that hold a single digest.
Digests are split over levels by their hash, half in level 0, a quarter in level 1 and so on. Where a
level holds too many differences to peel, the digests are dealt over more and more tables until all
of them do, so that the differing digests of two texts are always found, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ends a passage: line breaks, or white space after a sentence.
BREAK = r"\n+|(?<=[.!?])\s+"
LEVELS = 8
#: Bits that choose a cell in each third of a table.
CELL_BITS = 3
#: Rounds of peeling; a table that isn't empty after them counts as too full.
ROUNDS = 6
CHECK_BITS = 20


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _table(entries: list[tuple[int, int]]) -> Column:
    return F.expr("array(" + ",".join(f"named_struct('mask',{mask}L,'value',{value}L)" for mask, value in entries) + ")")


def _choices(shift: int) -> list[tuple[int, int]]:
    return [(((1 << CELL_BITS) - 1) << shift, choice << shift) for choice in range(1 << CELL_BITS)]


def _cells() -> Column:
    """For each cell of a table, the digest bits that choose it."""
    return _table([place for third in range(3) for place in _choices(CHECK_BITS + CELL_BITS * third)])


def _splits() -> Column:
    """For each split of a set of digests into eight, the bits that choose the part: those that choose no cell."""
    return F.array(*(_table(_choices(shift)) for shift in range(CHECK_BITS + 3 * CELL_BITS, 64 - CELL_BITS, CELL_BITS)))


def _levels() -> Column:
    """For each level, the digest bits that choose it: one more zero halves the share."""
    ends = [(1 << i) if i < LEVELS - 1 else 0 for i in range(LEVELS)]
    return _table([(((1 << i) - 1 | end) << 40, end << 40) for i, end in enumerate(ends)])


def _in(digest: Column, place: Column) -> Column:
    return digest.bitwiseAND(place["mask"]) == place["value"]


def _sound(digest: Column) -> Column:
    """Whether a cell's content is a single digest."""
    low = F.lit((1 << CHECK_BITS) - 1)
    return (digest != 0) & (F.xxhash64(F.shiftright(digest, CHECK_BITS)).bitwiseAND(low) == digest.bitwiseAND(low))


def digests(text: Column) -> Column:
    """The distinct digests of a text's passages."""
    passages = F.filter(F.split(F.coalesce(text, F.lit("")), BREAK), lambda p: p != "")
    high = F.transform(passages, lambda p: F.shiftright(F.xxhash64(p), CHECK_BITS))
    low = lambda h: F.xxhash64(h).bitwiseAND(F.lit((1 << CHECK_BITS) - 1))
    return F.array_distinct(F.transform(high, lambda h: F.shiftleft(h, CHECK_BITS).bitwiseOR(low(h))))


def _cell_sums(found: Column) -> Column:
    """One table of digests."""
    cell = lambda place: F.aggregate(found, F.lit(0).cast("long"), lambda sum_, d: F.when(_in(d, place), sum_.bitwiseXOR(d)).otherwise(sum_))
    return F.transform(_cells(), cell)


def sketch(found: Column) -> Column:
    """The tables of all levels; ``found`` is a column of digests."""
    return F.transform(_levels(), lambda level: _once(F.filter(found, lambda d: _in(d, level)), _cell_sums))


def _peel(one: Column, two: Column) -> Column:
    """The digests that two tables differ in, or null if their difference doesn't peel."""
    places, none = _cells(), F.array().cast("array<long>")

    def without(cells: Column, singles: Column) -> Column:
        take = lambda cell, i: F.aggregate(singles, cell, lambda sum_, d: F.when(_in(d, F.get(places, i)), sum_.bitwiseXOR(d)).otherwise(sum_))
        return F.transform(cells, take)

    def step(state: Column, _: Column) -> Column:
        next_ = lambda s: F.when(F.size(s) == 0, state).otherwise(F.struct(without(state["cells"], s).alias("cells"), F.concat(state["found"], s).alias("found")))
        return _once(F.array_distinct(F.filter(state["cells"], _sound)), next_)

    start = F.struct(F.zip_with(one, two, lambda x, y: x.bitwiseXOR(y)).alias("cells"), none.alias("found"))
    empty = lambda state: F.when(F.forall(state["cells"], lambda c: c == 0), state["found"])
    return F.when(one == two, none).otherwise(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, empty))


def peeled(one: Column, two: Column) -> Column:
    """For each level, the digests that two sketches differ in, or null if its difference doesn't peel."""
    return F.zip_with(one, two, _peel)


def split_differences(one: Column, two: Column) -> Column:
    """The digests that only one of two columns of digests has.

    Both are split into eight parts with a table each. Parts whose difference doesn't peel are split again.
    """
    part = lambda a, b, found: F.struct(a.alias("one"), b.alias("two"), found.alias("found"))
    unknown = F.lit(None).cast("array<long>")

    def parts(whole: Column, places: Column) -> Column:
        own = lambda side, place: F.filter(whole[side], lambda d: _in(d, place))
        compared = lambda p: part(p["one"], p["two"], _peel(_cell_sums(p["one"]), _cell_sums(p["two"])))
        return F.transform(places, lambda place: _once(part(own("one", place), own("two", place), unknown), compared))

    def split(state: Column, places: Column) -> Column:
        sorted_ = lambda tried: F.struct(
            F.filter(tried, lambda p: p["found"].isNull()).alias("left"),
            F.concat(state["found"], F.flatten(F.transform(F.filter(tried, lambda p: p["found"].isNotNull()), lambda p: p["found"]))).alias("found"),
        )
        return F.when(F.size(state["left"]) == 0, state).otherwise(_once(F.flatten(F.transform(state["left"], lambda p: parts(p, places))), sorted_))

    # Digests that share all bits for parts and cells never peel: they are compared themselves.
    plain = lambda p: F.concat(F.array_except(p["one"], p["two"]), F.array_except(p["two"], p["one"]))
    start = F.struct(F.array(part(one, two, unknown)).alias("left"), F.array().cast("array<long>").alias("found"))
    return F.aggregate(_splits(), start, split, lambda s: F.concat(s["found"], F.flatten(F.transform(s["left"], plain))))


def differences(one: Column, two: Column, levels: Column) -> Column:
    """The digests that only one of two columns of digests has; ``levels`` is what their sketches gave."""
    return F.when(F.exists(levels, lambda found: found.isNull()), split_differences(one, two)).otherwise(F.flatten(levels))


def changed_passages(one: Column, two: Column) -> Column:
    """Which passages differ between two text columns, as their ``digests``: a struct of those ``removed`` and ``added``."""

    def compared(found: Column) -> Column:
        first, second = found["one"], found["two"]
        own = lambda differ: F.struct(F.array_intersect(first, differ).alias("removed"), F.array_intersect(second, differ).alias("added"))
        differ = _once(peeled(sketch(first), sketch(second)), lambda levels: differences(first, second, levels))
        return _once(differ, own)

    return _once(F.struct(digests(one).alias("one"), digests(two).alias("two")), compared)


def as_text(count: Column, tables: Column) -> Column:
    """A fingerprint as text: the number of passages, then each level's table, nothing for an empty one."""
    whole = lambda cells: F.base64(F.unhex(F.array_join(F.transform(cells, lambda c: F.lpad(F.hex(c), 16, "0")), "")))
    return F.concat_ws(".", count.cast("string"), F.transform(tables, lambda cells: F.when(F.forall(cells, lambda c: c == 0), "").otherwise(whole(cells))))


def _likeness(one: Column, two: Column, differ: Column) -> Column:
    """Shared passages over all passages of both, from their digests and those that differ."""
    both = F.size(one) + F.size(two)
    return F.when(both == 0, 1.0).otherwise(_once(F.size(differ), lambda n: (both - n) / (both + n)))


def fingerprinted(docs: DataFrame, versions: list[str]) -> DataFrame:
    """Replace each text column in ``versions`` by its fingerprint; compare the first with all others.

    Text column ``x`` becomes ``x_print``, and ``x_near`` is its likeness to the first version, from 0 to 1.
    Equal texts have equal fingerprints and likeness 1. A null text is empty; two empty
    texts are alike. Other columns are kept, and every row gives one row.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in versions]
    rows = docs.select(*rest, *(digests(F.col(v)).alias(f"{v}_found") for v in versions))
    rows = rows.select("*", *(sketch(F.col(f"{v}_found")).alias(f"{v}_tables") for v in versions))
    first, others = F.col(f"{versions[0]}_found"), versions[1:]
    rows = rows.select("*", *(peeled(F.col(f"{versions[0]}_tables"), F.col(f"{v}_tables")).alias(f"{v}_levels") for v in others))

    def near(v: str) -> Column:
        found = F.col(f"{v}_found")
        return _likeness(first, found, differences(first, found, F.col(f"{v}_levels")))

    return rows.select(
        *rest, *(as_text(F.size(f"{v}_found"), F.col(f"{v}_tables")).alias(f"{v}_print") for v in versions),
        *(near(v).alias(f"{v}_near") for v in others),
    )
