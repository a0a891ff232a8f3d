"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

Two fingerprints of 64 bits link when at most two bits differ.  Cut into three segments,
such a pair agrees fully on at least one of them and differs by at most two bits on the
next.  The key of a fingerprint therefore joins one exact segment with a fuzzy hash of the
following one: the indices of the codewords of the binary Golay code (23, 12) near it.  A
23-bit word has one or six such codewords, and two words at most two bits apart always
share one.  Equal keys are only candidates; the bit distance decides.

Equal fingerprints are merged before any key is made, so exact copies cost nothing.  Where
more than ``crowd`` different fingerprints share a key, pairing them would grow with the
square of the group.  Those fingerprints meet at pivots instead: each visits itself and its
64 one-bit neighbours, and all that meet at one pivot (65 at most) are within two bits.
"""

from __future__ import annotations

import itertools
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from feedmerge.operators.components import star_components
from feedmerge.sinks.shipping import ship_packages
from feedmerge.sinks.workspace import ensure_checkpoint_dir, new_run_dir

#: Widths of the fingerprint's segments, from the highest bit down.
SEGMENTS = (22, 21, 21)
#: Generator polynomial of the binary Golay code (23, 12).
GOLAY_GENERATOR = 0xC75
#: Shingles whose bits are counted at a time, which bounds memory on very long texts.
BLOCK = 65_536


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint: a bit is 1 if more than half of the shingle hashes have it set."""
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, BLOCK):
        hashes = np.array(
            [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), 42) for i in range(start, min(last, start + BLOCK))],
            dtype=">u8",
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint bigint)`` of every row; a text without words has fingerprint 0."""
    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col), fingerprint(text_col).alias("fingerprint"))


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of single bits; by syndrome, the errors to nearby codewords and their number."""
    def syndrome(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY_GENERATOR << (bit - 11)
        return word

    bits = np.array([syndrome(1 << i) for i in range(23)])
    errors: dict[int, list[int]] = {}
    for weight in range(5):
        for places in itertools.combinations(range(23), weight):
            found = errors.setdefault(int(np.bitwise_xor.reduce(bits[list(places)], initial=0)), [])
            if weight < 4 or found[0].bit_count() == 3:
                found.append(sum(1 << p for p in places))
    near, count = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for s, found in errors.items():
        near[s, :len(found)], count[s] = found, len(found)
    return bits, near, count


def golay_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of 23-bit words: the 12-bit indices of the codewords near each (6 columns), and how many count."""
    bits, near, count = _golay_tables()
    syndrome = np.zeros(len(words), np.int64)
    for i in range(23):
        syndrome ^= (words >> i & 1) * bits[i]
    return (words[:, None] ^ near[syndrome]) >> 11, count[syndrome]


@F.pandas_udf(ArrayType(LongType()))
def _golay_keys(fingerprint: pd.Series) -> pd.Series:
    f = fingerprint.to_numpy(np.int64).view(np.uint64)
    parts, low = [], 64
    for width in SEGMENTS:
        low -= width
        parts.append((f >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64))
    keys: list[list[int]] = [[] for _ in f]
    for i, exact in enumerate(parts):
        index, count = golay_indices(parts[(i + 1) % 3])
        packed = (exact[:, None] << 12 | index) << 2 | i
        for own, row, n in zip(keys, packed, count):
            own.extend(row[:n])
    return pd.Series(keys)


def near_duplicate_links(distinct: DataFrame, max_bits: int = 2, crowd: int = 64) -> DataFrame:
    """Links ``(a, b)`` between the ``node`` values of distinct ``(node, fingerprint)`` rows.

    Any two nodes whose fingerprints differ in at most ``max_bits`` (0 to 2) bits end up
    connected, directly or through other nodes, and only such pairs are linked.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("Golay keys find links of at most two differing bits")
    keyed = distinct.withColumn("key", F.explode_outer(_golay_keys("fingerprint")))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = keyed.join(sizes, "key").checkpoint()
    few = shared.filter(F.col("n") <= crowd)
    a, b = (few.select("key", F.col("node").alias(side), F.col("fingerprint").alias(f"f{side}")) for side in "ab")
    pairs = a.join(b, (a.key == b.key) & (F.col("a") < F.col("b")) & (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits))

    flips = F.array(F.lit(0).cast("bigint"), *[F.expr(f"shiftleft(1L, {i})") for i in range(64)])
    visits = (
        shared.filter(F.col("n") > crowd).select("node", "fingerprint").distinct()
        .select("node", F.explode(flips).alias("flip"), "fingerprint")
        .select("node", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("pivot"), (F.col("flip") == 0).alias("at_home"))
    )
    host = F.min("node") if max_bits == 2 else F.min(F.when(F.col("at_home"), F.col("node")))
    met = visits.groupBy("pivot").agg(F.collect_set("node").alias("nodes"), host.alias("a")).filter(F.size("nodes") > 1)
    crowded = met.select("a", F.explode("nodes").alias("b")).filter(F.col("a") != F.col("b"))
    return pairs.select("a", "b").unionByName(crowded if max_bits else crowded.limit(0)).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2, crowd: int = 64,
) -> DataFrame:
    """``(id, fingerprint bigint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own included.  NULL,
    empty and blank texts share fingerprint 0 and link like any other.  Rows with a NULL id
    keep their row; they take the component of their fingerprint if other rows have it.
    Repeated rows come back repeated; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_packages(docs.sparkSession, "feedmerge")
    prints = fingerprints(docs, id_col, text_col, shingle_words).toDF("id", "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("node")).filter(F.col("node").isNotNull())
    labels = star_components(near_duplicate_links(distinct, max_bits, crowd))
    components = distinct.join(labels, "node", "left").select("fingerprint", F.coalesce("label", "node").alias("component_id"))
    return prints.join(components, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2,
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Among rows of the same id one stays, and a row with a NULL id stays only where its group has
    no other.  Rows are told apart by a key of their own, so different texts may share an id.
    """
    spark = docs.sparkSession
    ship_packages(spark, "feedmerge")
    folder = new_run_dir(spark, "near_duplicates")
    # Written with their keys, since a second reading of docs could number the rows differently.
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    doc_id = F.col("doc")[id_col]
    ranked = rows.select(F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), "row").alias("rank"), F.col("doc")[text_col].alias("text"))
    prints = fingerprints(ranked, "rank", "text", shingle_words).groupBy("fingerprint").agg(F.min("rank").alias("rank")).checkpoint()
    distinct = prints.select(F.col("rank.row").alias("node"), "fingerprint", "rank")
    labels = star_components(near_duplicate_links(distinct.select("node", "fingerprint"), max_bits))
    kept = distinct.join(labels, "node", "left").groupBy(F.coalesce("label", "node")).agg(F.min("rank").alias("rank"))
    return rows.join(kept.select("rank.row"), "row", "left_semi").select("doc.*")
