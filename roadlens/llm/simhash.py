"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle search.

A fingerprint has a bit set where more than half of a document's shingle hashes
have it set. Two fingerprints that differ in at most ``2 r`` bits both have some
variant within ``r`` flipped bits of themselves in common. So every distinct
fingerprint is sent to all its variants, and fingerprints that meet at one are
linked. A variant can only meet fingerprints within ``r`` bits, which bounds
every group, however many documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadlens.operators.components import connected_components
from roadlens.sources.sinks import written

HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of one text.

    Words lie between ASCII white space, ``A-Z`` in lower case. A text with
    fewer words than a shingle counts as one shingle; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 4096 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of each row's whole text (NULL: no words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint((t.as_py() or "").encode(), shingle_words) for t in batch.column(1)]
            prints = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.record_batch([batch.column(0), prints], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _variants(value: Column, flips: int) -> Column:
    """All values within ``flips`` bits of ``value``."""
    bits = [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    masks = [0]
    for n in range(1, flips + 1):
        masks += [sum(chosen) for chosen in combinations(bits, n)]
    return F.transform(F.lit(np.array(masks, np.int64)), lambda mask: value.bitwiseXOR(mask))


def linked_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links between distinct fingerprints that connect all pairs within ``max_distance`` bits.

    Where several meet at a variant they are linked in a chain, not in all
    pairs; every chain link is itself within the distance.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: each side covers half of it")
    spread = prints.select("fingerprint", F.explode(_variants(F.col("fingerprint"), max_distance // 2)).alias("variant"))
    previous = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    met = spread.select("fingerprint", previous.alias("other")).filter("other IS NOT NULL")
    return met.filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints link at ``max_distance`` or fewer differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` reachable over links, for every row. Texts without
    words, NULL included, have fingerprint zero and link like any other. Rows
    with a NULL ``doc_id`` take part but never name a component, unless no row
    of it has an id. Only ``doc_id`` and ``text`` are read.
    """
    each = written(add_fingerprints(docs, shingle_words), "fingerprints")
    prints = written(each.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    parts = connected_components(linked_fingerprints(prints, max_distance)).withColumnRenamed("node", "fingerprint")
    parts = prints.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    parts = written(parts, "fingerprint-components")
    names = parts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = written(parts.join(names, "component").select("fingerprint", "component_id"), "component-names")
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return each.join(named, "fingerprint").select("doc_id", hexed.alias("fingerprint"), "component_id")
