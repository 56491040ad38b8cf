"""SimHash near-duplicates: 64-bit fingerprints compared exactly, tile by tile.

A document's fingerprint takes the majority of each bit over the hashes of its
word shingles, so similar texts get fingerprints that differ in few bits.  Two
documents are linked if at most ``max_bits`` bits differ.

No link is missed.  The 64 bits are cut into blocks, and two fingerprints with
``max_bits`` differing bits agree on at least ``blocks - max_bits`` of them;
so each distinct fingerprint is compared only with those that agree with it on
some such choice of blocks.  More blocks give longer keys and smaller groups;
their number follows from the number of fingerprints.  Within a group, tiles of
fingerprints in order of their number of one bits are compared by exclusive-or,
and pairs of tiles whose numbers lie too far apart are skipped.  Groups of
more than ``TILE_ROWS`` rows are dealt out as pairs of parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from costscope.llm.components import connected_components, local_components
from costscope.llm.groups import whole_groups
from costscope.llm.storage import stored
from costscope.llm.text import slices, text_bytes

SEED = 42

#: Rows of a group that one task compares with each other.
TILE_ROWS = 8192

#: Side of the squares in which exclusive-ors are computed.
SQUARE = 1024

#: Mean rows of a group of fingerprints that agree on a choice of blocks.
GROUP_ROWS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority of each bit over the XXH64 hashes of the text's shingles; 0 without any word."""
    words = text.lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends + 1 - lengths
    size = min(shingle_words, len(words))
    pairs = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(text[a:b], SEED) for a, b in pairs], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at : at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed long) of every row; a null text has no words."""
    return _with_fingerprint(docs.select("doc_id", "text"), shingle_words, ["doc_id"])


def _with_fingerprint(docs: DataFrame, shingle_words: int, columns: list[str], name: str = "fingerprint") -> DataFrame:
    """``columns`` of ``docs`` and the fingerprint of its texts."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            data, offsets = data.tobytes(), offsets.tolist()
            found = [fingerprint(data[a:b], shingle_words) for a, b in zip(offsets, offsets[1:])]
            yield batch.select(columns).append_column(name, pa.array(np.array(found, np.uint64).view(np.int64)))

    return docs.mapInArrow(compute, StructType([*docs.select(columns).schema, StructField(name, LongType())]))


def _blocks(n: int, max_bits: int) -> int:
    """Number of blocks for which groups have ``GROUP_ROWS`` rows on average, or the most that is sensible."""
    blocks = max_bits + 1
    while blocks < max_bits + 4 and n / 2 ** (64 * (blocks - max_bits) // blocks) > GROUP_ROWS:
        blocks += 1
    return blocks


def _close_pairs(rows: np.ndarray, columns: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints in the two arrays that differ in at most ``max_bits`` bits, square by square."""
    by = [np.argsort(np.bitwise_count(x), kind="stable") for x in (rows, columns)]
    for i in range(0, len(rows), SQUARE):
        left = by[0][i : i + SQUARE]
        low, high = np.bitwise_count(rows[left[[0, -1]]]).astype(int)
        for j in range(0, len(columns), SQUARE):
            right = by[1][j : j + SQUARE]
            least, most = np.bitwise_count(columns[right[[0, -1]]]).astype(int)
            if least - high > max_bits or low - most > max_bits:
                continue
            a, b = np.nonzero(np.bitwise_count(rows[left][:, None] ^ columns[right][None, :]) <= max_bits)
            yield left[a], right[b]


def link_fingerprints(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between ids of distinct fingerprints, enough to connect all that are close.

    ``nodes`` has ``id`` and ``fingerprint``, each fingerprint once.
    """
    blocks = _blocks(nodes.count(), max_bits)
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(2 ** edges[i + 1] - 2 ** edges[i] for i in chosen) for chosen in combinations(range(blocks), blocks - max_bits)]
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - 2**64 if m >= 2**63 else m))) for i, m in enumerate(masks)]
    rows = nodes.withColumn("key", F.explode(F.array(*keys)))
    large = rows.groupBy("key").count().where(F.col("count") > TILE_ROWS).select("key", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("parts"))
    rows = (
        rows.join(large, "key", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("id", "fingerprint", "part", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in whole_groups(batches, "key", "low", "high"):
            ids, prints = table["id"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
            first, part, low = (table[x].to_numpy() for x in ("low", "part", "high"))
            found = []
            for begin, end in zip(at.tolist(), at[1:].tolist()):
                if end - begin < 2:
                    continue
                here = np.arange(begin, end)
                left = right = here
                if first[begin] != low[begin]:
                    left, right = here[part[begin:end] == first[begin]], here[part[begin:end] == low[begin]]
                for a, b in _close_pairs(prints[left], prints[right], max_bits):
                    a, b = left[a] - begin, right[b] - begin
                    if (a != b).any():
                        root = local_components(a, b, end - begin)
                        moved = np.flatnonzero(root != np.arange(end - begin))
                        found.append((ids[begin + moved], ids[begin + root[moved]]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])

    return rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row of ``docs``.

    A component is all documents that links lead to, directly or through
    others; its id is its smallest ``doc_id``.  Documents without words share
    the fingerprint 0.  Rows with one ``doc_id`` count as one document each; a
    row without ``doc_id`` gets its fingerprint, and the component of the
    documents that share it.
    """
    prints = stored(fingerprints(docs, shingle_words))
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    roots = connected_components(link_fingerprints(nodes.select(F.col("fingerprint").alias("id"), "fingerprint"), max_bits))
    rooted = nodes.join(roots, nodes.fingerprint == roots.node, "left").select("fingerprint", "id", F.coalesce("root", "fingerprint").alias("root"))
    component = rooted.join(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with exactly one row of each component: that with the smallest ``doc_id``.

    Rows that share a ``doc_id``, or have none, are told apart by their texts; of
    equal rows one stays.  A row without ``doc_id`` stays only if no other row of its
    component has one.
    """
    prints = stored(fingerprints(docs, shingle_words))
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(link_fingerprints(nodes.select(F.col("fingerprint").alias("id"), "fingerprint"), max_bits))
    nodes = nodes.join(roots, nodes.fingerprint == roots.node, "left").withColumn("root", F.coalesce("root", "fingerprint"))
    best = F.min(F.struct(F.col("first_id").isNull().alias("no_id"), "first_id", "fingerprint")).alias("best")
    kept = nodes.groupBy("root").agg(best).select("root", F.col("best.first_id").alias("kept_id"), F.col("best.fingerprint").alias("kept_print"))
    fates = stored(nodes.select("fingerprint", "root").join(kept, "root").drop("root"))

    shared = stored(prints.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    gone = prints.join(fates, "fingerprint").where("doc_id <> kept_id").select("doc_id").union(shared)
    clear = docs.where("doc_id is not null").join(gone, "doc_id", "left_anti").select(docs.columns)
    if shared.isEmpty() and prints.where("doc_id is null").isEmpty():
        return clear

    unclear = docs.join(shared, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))
    row = F.struct(*docs.columns)
    one = _with_fingerprint(unclear, shingle_words, docs.columns, "_fingerprint").groupBy("doc_id", "_fingerprint").agg(F.min_by(row, F.xxhash64(*docs.columns)).alias("row"))
    chosen = fates.where("fingerprint = kept_print").select("kept_id", "kept_print")
    same = (one["_fingerprint"] == chosen.kept_print) & one.doc_id.eqNullSafe(chosen.kept_id)
    return clear.union(one.join(chosen, same, "left_semi").select("row.*"))
