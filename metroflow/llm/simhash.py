"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are embedded by the number of set bits in each of their small
segments.  The Manhattan distance between two embeddings never exceeds the
number of differing bits, so fingerprints within reach of each other agree
fully on most groups of segments and meet in a grid cell over some choice of
groups.  Pairs that meet are verified on the fingerprints themselves.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from metroflow.llm.common import text_or_empty, word_blocks
from metroflow.llm.components import connected_components
from metroflow.session import staged

SEED = 42
SEGMENTS = 32  # of two bits each
LOW_BITS = 0x5555555555555555  # the lower bit of every segment
FEW = 32  # members up to which all pairs of a cell are compared in a join
BLOCK = 2000  # members of a larger cell that meet in one task
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash over word shingles as a signed integer; 0 without words."""
    counts, total, words = np.zeros((8, 256), dtype=np.int64), 0, []
    for _, words in word_blocks(text.lower(), shingle - 1):
        if len(words) < shingle:
            continue
        joined = b" ".join(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        spans = zip((ends - lengths)[: 1 - shingle or None].tolist(), ends[shingle - 1 :].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        for byte, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            counts[byte] += np.bincount(column, minlength=256)
        total += len(hashes)
    if not total:
        return int(np.uint64(xxh64_intdigest(b" ".join(words), SEED)).astype(np.int64)) if words else 0
    majority = (counts @ BITS) * 2 > total
    return int(np.packbits(majority.reshape(-1), bitorder="little").view("<i8")[0])


def fingerprint_column(text: str = "text", shingle: int = 3) -> Column:
    """SimHash of each text after lower-casing A-Z; null counts as empty."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    return hashed(text_or_empty(text).cast("binary"))


def segment_counts(fingerprints: Column) -> Column:
    """Set bits of every two-bit segment, packed into the segment's own two bits."""
    low = fingerprints.bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned(fingerprints, 1).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def grid_masks(distance: int) -> list[int]:
    """Bits of the segments that make up each grid.

    Of ``distance + 3`` groups of segments at most ``distance`` can differ
    between fingerprints in reach, so some choice of three groups agrees.
    """
    groups = [0] * (distance + 3)
    for segment in range(SEGMENTS):
        groups[segment % len(groups)] |= 3 << (2 * segment)
    unsigned = [reduce(int.__or__, chosen) for chosen in combinations(groups, 3)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in unsigned]


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints connected within ``distance``: fewer than there are members."""
    left, links = prints.view(np.uint64), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            current = reached.pop()
            near = np.bitwise_count(left ^ current) <= distance
            found = left[near]
            links += [(current, other) for other in found]
            reached.extend(found)
            left = left[~near]
    return np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64).tolist()


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of the distinct values in ``prints.print`` that connect all those within ``distance`` bits.

    Small cells of the grid compare their members in a join.  Large ones are
    dealt in blocks, every two of which meet in one task that returns only as
    many links as connect its members.
    """
    counts = segment_counts(F.col("print"))
    grids = F.array(*[F.struct(F.lit(i).alias("grid"), counts.bitwiseAND(F.lit(m)).alias("cell")) for i, m in enumerate(grid_masks(distance))])
    placed = prints.select("print", F.explode(grids).alias("at")).select("print", "at.*")
    shared = placed.groupBy("grid", "cell").agg(F.count("*").alias("members")).where("members > 1")
    members = staged(placed.join(shared, ["grid", "cell"]), "grid-cells")

    few = members.where(F.col("members") <= FEW).select("grid", "cell", F.col("print").alias("a"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = few.join(few.withColumnRenamed("a", "b"), ["grid", "cell"]).where((F.col("a") < F.col("b")) & (differing <= distance))

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("print"), blocks).cast("int")
    many = (
        members.where(F.col("members") > FEW)
        .select("grid", "cell", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("grid", "cell", "print", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    )

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(spanning_links(rows["print"].to_numpy(), distance), columns=["a", "b"], dtype="int64")

    links = many.groupBy("grid", "cell", "one", "two").applyInPandas(connect, "a long, b long")
    return pairs.select("a", "b").unionByName(links)


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``print`` (SimHash) and ``component_id`` of every row.

    Fingerprints that differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's
    own included.  Texts without words share fingerprint 0 and are linked like
    any other.  Null ids take part in linking but name no component unless all
    of its ids are null.  An empty table gives an empty result.
    """
    return group_fingerprints(docs.select("doc_id", fingerprint_column(shingle=shingle).alias("print")), distance)


def group_fingerprints(rows: DataFrame, distance: int = 3) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``print``, as ``near_duplicates`` does."""
    rows = staged(rows, "fingerprints")
    prints = staged(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(linked_fingerprints(prints.select("print"), distance))
    roots = prints.join(linked.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    roots = staged(roots, "fingerprint-roots")
    named = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = roots.select("print", "root").join(named, "root").select("print", "component_id")
    return rows.join(components, "print").select("doc_id", "print", "component_id")
