"""Documents linked by the Jaccard similarity of their word shingles, exactly.

Similar documents are partitioned into families first. Two sets that are similar enough
differ in few shingles; dealt by hash into more parts than that, they agree on a whole part.
Documents that share a part, directly or through others, are one family, so no link leaves a
family. Few unrelated documents share a part, as it holds several shingles.

A passage that many documents quote could fill whole parts and join them all in one family. So
parts are made without shingles that a sample finds in several documents: two sets without them differ
no more than before. Only documents that have too little else also use parts of the whole set. The
sample decides how large families get, never which documents are linked.

In a family, the token-group matrix says where to look: documents are put in groups, each
group's union of shingles is stored, and a document is compared with a group's members only
if its overlap with the union could still reach the threshold. Families too large for a
task are dealt into chunks, and every two chunks meet in one task.

Documents with equal sets are one node throughout, so exact copies cost nothing beyond the first step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.buckets import bucket_count, packed, text_rows, unpacked
from fundcast.llm.components import components, local_roots
from fundcast.llm.rolling import Ranges, byte_slices, joined_bytes, mixed
from fundcast.session import materialize

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD = np.ones(256, bool)
WORD[[9, 10, 11, 12, 13, 32]] = False
#: Documents of a group whose union is stored, and of a chunk that one task can hold.
GROUP, CHUNK = 64, 2048
#: Common shingles are drawn from one document in SAMPLE, but from LEAST_SAMPLE at least; the most frequent ones count.
SAMPLE, LEAST_SAMPLE, MOST_COMMON = 8, 4000, 1 << 18
#: Families are found by the low bytes of hashes; a clash only makes a family larger.
SHORT = 6
LOW = np.int64((1 << 8 * SHORT) - 1)
SETS = "doc_id long, n_shingles long, one long, two long"
EDGES = "one long, two long"
SIGNED = "bucket int, sign binary, node binary"
MEMBERS = "bucket int, family binary, cell binary, side binary, doc binary, size binary, tokens binary"
MEMBER_KINDS = {"family": "<i8", "cell": "<i8", "side": "<i8", "doc": "<i8", "size": "<i8"}
FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts in a row, and where each text's begin."""
    data, offsets = joined_bytes(column)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = WORD[data]
    turn = np.diff(inside)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # a word ends with its text
    begun, ended = turn == 1, turn == -1
    joint = edge & (inside[:-1] == 1) & (inside[1:] == 1)
    start, end = np.flatnonzero(begun | joint), np.flatnonzero(ended | joint)
    words = Ranges(LOWER[data]).of(start, end) if len(start) else np.zeros(0, np.uint64)
    first = np.searchsorted(start, offsets)
    found = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        own, n = words[a:b], max(b - a - width + 1, 1)
        tokens = np.full(n if b > a else 0, min(b - a, width), np.uint64)
        for i in range(min(width, b - a)):
            tokens = mixed(tokens * FACTORS[i % 3] + own[i : i + n])
        found.append(np.unique(tokens))
    sizes = np.cumsum([0, *map(len, found)])
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), sizes


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each text's values, modulo 2**64."""
    return np.diff(np.append(np.uint64(0), np.cumsum(values))[offsets])


def size_bands(threshold: int, most: int) -> np.ndarray:
    """The least sizes of bands of set sizes up to beyond ``most``. Sets that link lie in one band or in neighbouring ones."""
    lows = [threshold // (100 - threshold)]  # smaller sets link with equal ones only
    while len(lows) < 3 or lows[-3] <= most:
        lows.append(max(lows[-1] + 1, 100 * (lows[-1] - 1) // threshold + 1))
    return np.array(lows, np.int64)


def part_signs(tokens: np.ndarray, offsets: np.ndarray, threshold: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text and part of its set, a hash of the part's shingles; and the text's number.

    A set is dealt into parts three times: to meet sets of its own size band, of the next and of the one before. Parts leave out
    the sorted shingles ``common``. Two similar sets share at least ``shared`` parts, and the largest of these isn't among
    the ``shared`` - 1 smallest parts of either, so those are left out: small parts are what unrelated texts have in common if both
    quote a passage. A text with so little left that what it shares could be empty parts also has the parts
    of its whole set, and if need be the empty ones of these.
    """
    size, spread = np.diff(offsets), mixed(tokens ^ FACTORS[1])
    text = np.repeat(np.arange(len(size)), size)
    lows = size_bands(threshold, int(size.max(initial=0)))
    own = np.searchsorted(lows, size, "right") - 1
    rare = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] != tokens if len(common) else np.ones(len(tokens), bool)
    signs, owners = [], []
    for below, above in ((0, 0), (0, 1), (-1, 0)):  # bands of the smaller and the larger set
        small, large = own + below, own + above
        use = (small >= 0) & (100 * size >= threshold * lows[large]) & (threshold * size < 100 * lows[np.maximum(small, 0) + 1])
        differ = (lows[small + 1] + lows[large + 1] - 2) * (100 - threshold) // (100 + threshold)  # shingles, at most
        shared = 2 + 2 * differ // 5
        for whole in (0, 1):
            if not use.any():
                break
            parts = np.where(use, differ + shared, 0)
            begin = np.cumsum(parts) - parts
            row = use[text] & (rare | bool(whole))
            at = begin[text[row]] + ((spread[row] >> np.uint64(20)) % parts[text[row]].astype(np.uint64)).astype(np.int64)
            total = np.zeros(parts.sum(), np.uint64)
            np.add.at(total, at, mixed(tokens[row] + FACTORS[2]))
            held = np.bincount(at, minlength=len(total))
            owner = np.repeat(np.arange(len(size)), parts)
            least = np.zeros(len(size), np.int64)
            least[use] = held[np.lexsort((held, owner))][(begin + shared - 1)[use]]
            keep = held >= (least if whole else np.maximum(least, 1))[owner]
            use = use & (least == 0)
            code = (4 * small + 2 * (large - small) + whole)[owner].astype(np.uint64) << np.uint64(40)
            place = (np.arange(len(total)) - begin[owner]).astype(np.uint64) + code
            signs.append(mixed(total + mixed(place))[keep])
            owners.append(owner[keep])
    return (np.concatenate(signs), np.concatenate(owners)) if signs else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def common_shingles(texts: DataFrame, width: int, documents: int) -> np.ndarray:
    """Shingles that at least three documents of a sample have, sorted: the MOST_COMMON most frequent of them (2 MB)."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"token": shingle_sets(part.column("text"), width)[0].view(np.int64)})

    rows = texts.select("text").sample(min(1.0, max(1 / SAMPLE, LEAST_SAMPLE / max(documents, 1))), seed=11).mapInArrow(tokens, "token long")
    found = rows.groupBy("token").count().where("count > 2").orderBy(F.desc("count"), "token").limit(MOST_COMMON).select("token").toArrow()["token"]
    return np.sort(found.to_numpy().astype(np.int64).view(np.uint64))


def _short(values: np.ndarray) -> np.ndarray:
    """The low SHORT bytes of 64-bit numbers, a row for each."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SHORT]


def _long(data: np.ndarray) -> np.ndarray:
    """The numbers whose low bytes ``_short`` gave."""
    wide = np.zeros((len(data) // SHORT, 8), np.uint8)
    wide[:, :SHORT] = data.reshape(-1, SHORT)
    return wide.view("<i8").ravel()


def _stars(sign: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by sign and node, which ordered rows begin a new sign, and each row's first node."""
    order = np.lexsort((node, sign))
    new = np.append(True, sign[order][1:] != sign[order][:-1])[: len(order)]
    return order, new, node[order][np.flatnonzero(new)][np.cumsum(new) - 1]


def _edge_rows(one: np.ndarray, two: np.ndarray) -> pa.RecordBatch:
    differ = one != two
    nodes, root = local_roots(one[differ], two[differ])
    return pa.RecordBatch.from_pydict({"one": nodes[nodes != root], "two": root[nodes != root]})


def family_links(sizes: np.ndarray, tokens: list[np.ndarray], side: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """All links between the documents of a family; if both sides occur, only those from one to the other."""
    order = np.argsort(side, kind="stable")
    both = side.min() != side.max()
    every = np.concatenate([tokens[i] for i in order])
    begin = np.cumsum([0, *(sizes[order])])
    one, two = [], []
    for g in range(0, len(order), GROUP):
        high = min(g + GROUP, len(order))
        union, column = np.unique(every[begin[g] : begin[high]], return_inverse=True)
        member = np.zeros((high - g, len(union)), np.float32)
        member[np.repeat(np.arange(high - g), sizes[order[g:high]]), column] = 1
        rest = every[begin[g] :]
        at = np.minimum(np.searchsorted(union, rest), len(union) - 1)
        hit = union[at] == rest
        query = np.repeat(np.arange(len(order) - g), sizes[order[g:]])
        overlap = np.bincount(query[hit], minlength=len(order) - g)
        least = np.maximum(sizes[order[g:]], sizes[order[g:high]].min())
        opened = np.flatnonzero(100 * overlap >= threshold * least)  # others can't reach any member
        for part in range(0, len(opened), 256):
            rows = opened[part : part + 256]
            asked = np.zeros((len(rows), len(union)), np.float32)
            place = np.full(len(order) - g, -1)
            place[rows] = np.arange(len(rows))
            use = hit & (place[query] >= 0)
            asked[place[query[use]], at[use]] = 1
            common = (asked @ member.T).round().astype(np.int64)
            total = sizes[order[g + rows]][:, None] + sizes[order[g:high]][None, :] - common
            a, b = np.nonzero(100 * common >= threshold * total)
            a, b = g + rows[a], g + b
            keep = (a > b) & ((side[order[a]] != side[order[b]]) | (not both))
            one.append(order[a[keep]])
            two.append(order[b[keep]])
    return np.concatenate([*one, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate([*two, np.zeros(0, np.int64)]).astype(np.int64)


def link_documents(docs: DataFrame, width: int = 5, threshold: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the size of its shingle set, its component, and how many different sets it links with.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. The
    set holds the distinct shingles of ``width`` words, or the whole text if it has fewer. Two documents
    link if at least ``threshold`` percent of their joint shingles are common. Texts that are null or
    without words have empty sets and link with nothing. ``threshold`` is from 70 to 99. Keys are unique integers; rows
    without a key are left out, and copies of a row give one result row each.
    """
    if not 70 <= threshold < 100:
        raise ValueError("the threshold is a percentage from 70 to 99")
    buckets = bucket_count(docs, text)
    texts = text_rows(docs, buckets, key, text)
    sign_buckets = max(8, buckets // 2) | 1  # two copies share parts in most buckets, and each of those links them once more

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                tokens, offsets = shingle_sets(part.column("text"), width)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("key"), "n_shingles": np.diff(offsets),
                    "one": sums(mixed(tokens), offsets).view(np.int64), "two": sums(mixed(tokens ^ FACTORS[0]), offsets).view(np.int64),
                })

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                tokens, offsets = shingle_sets(part.column("text"), width)
                nodes = sums(mixed(tokens), offsets).view(np.int64) & LOW
                sign, owner = part_signs(tokens, offsets, threshold, common)
                order, new, first = _stars(sign, nodes[owner])
                near = _edge_rows(nodes[owner][order], first)
                none = np.zeros((near.num_rows, 0), np.uint8)
                home = np.mod(near.column(0).to_numpy(), sign_buckets)
                edges = np.stack([near.column(0).to_numpy(), near.column(1).to_numpy()], 1)
                yield from packed(home, {"sign": none, "node": edges})  # known already: they only pass through
                sign, first = sign[order][new], first[new]
                yield from packed((sign % np.uint64(sign_buckets)).astype(np.int64), {"sign": _short(sign // np.uint64(sign_buckets)), "node": _short(first)})

    def shared(table: pa.Table) -> pa.Table:
        known = pa.compute.equal(pa.compute.binary_length(table.column("sign")), 0)
        edges = unpacked(table.filter(known), {"node": "<i8"})[0].reshape(-1, 2)
        sign, node = map(_long, unpacked(table.filter(pa.compute.invert(known)), {"sign": "u1", "node": "u1"}))
        order, _, first = _stars(sign, node)
        return pa.Table.from_batches([_edge_rows(np.concatenate([edges[:, 0], node[order]]), np.concatenate([edges[:, 1], first]))])

    sets = materialize(texts.select("key", "text").mapInArrow(fingerprints, SETS))
    common = common_shingles(texts, width, sets.count())
    same = ["one", "two", "n_shingles"]
    nodes = materialize(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")))
    families = components(texts.select("key", "text").mapInArrow(parts, SIGNED).groupBy("bucket").applyInArrow(shared, EDGES))
    members = nodes.join(families, nodes["one"].bitwiseAND(F.lit(int(LOW))) == families["node"]).select("first", F.col("component").alias("family"))
    counts = members.groupBy("family").agg(F.ceil(F.count("*") / CHUNK).cast("long").alias("chunks"), F.count("*").alias("n")).where("n > 1")
    members = members.join(counts, "family").select(F.pmod("first", F.lit(buckets)).cast("int").alias("bucket"), "first", "family", "chunks")

    def gather(docs: pa.Table, members: pa.Table) -> pa.Table:
        found = []
        if members.num_rows:
            members = members.sort_by("first")
            first, family, chunks = (members.column(c).to_numpy() for c in ("first", "family", "chunks"))
            for batch in docs.filter(pa.compute.is_in(docs.column("key"), members.column("first").combine_chunks())).to_batches():
                for part in byte_slices(batch, "text"):
                    doc, once = np.unique(part.column("key").to_numpy(), return_index=True)
                    tokens, offsets = shingle_sets(part.column("text").take(pa.array(once)), width)
                    row = np.searchsorted(first, doc)
                    for i, (d, f, n) in enumerate(zip(doc.tolist(), family[row].tolist(), chunks[row].tolist())):
                        own, mine = int(mixed(np.array([d], np.int64).view(np.uint64))[0] % n), tokens[offsets[i] : offsets[i + 1]]
                        for other in range(n):
                            cell = min(own, other) * n + max(own, other)
                            found.append((hash((f, cell)) % buckets, f, cell, int(own > other), d, len(mine), mine.tobytes()))
        columns = list(zip(*found)) or [[]] * 7
        as_bytes = lambda values: pa.array([np.int64(v).tobytes() for v in values], pa.binary())
        return pa.table({"bucket": pa.array(columns[0], pa.int32()), **{n: as_bytes(c) for n, c in zip(MEMBER_KINDS, columns[1:6])}, "tokens": pa.array(columns[6], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        family, cell, side, doc, size = unpacked(table, MEMBER_KINDS)
        tokens = [np.frombuffer(x, np.uint64) for x in table.column("tokens").to_pylist()]
        order = np.lexsort((doc, cell, family))
        cuts = np.flatnonzero(np.append(True, (family[order][1:] != family[order][:-1]) | (cell[order][1:] != cell[order][:-1])))
        one, two = [], []
        for a, b in zip(cuts, np.append(cuts[1:], len(order))):
            rows = order[a:b]
            x, y = family_links(size[rows], [tokens[i] for i in rows], side[rows], threshold)
            one.append(doc[rows[x]])
            two.append(doc[rows[y]])
        one, two = np.concatenate([*one, np.zeros(0, np.int64)]), np.concatenate([*two, np.zeros(0, np.int64)])
        nodes, root = local_roots(one, two)
        ends, links = np.unique(np.concatenate([one, two]), return_counts=True)
        return pa.table({"one": nodes, "two": root, "links": links[np.searchsorted(ends, nodes)]})

    sent = texts.groupBy("bucket").cogroup(members.groupBy("bucket")).applyInArrow(gather, MEMBERS)
    links = materialize(sent.groupBy("bucket").applyInArrow(compare, "one long, two long, links long"))
    merged = components(links.select("one", "two")).withColumnRenamed("node", "first")
    counted = links.groupBy(F.col("one").alias("first")).agg(F.sum("links").alias("n_links"))
    nodes = nodes.join(merged, "first", "left").join(counted, "first", "left")
    return sets.join(nodes, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
