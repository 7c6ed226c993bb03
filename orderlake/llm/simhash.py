"""Near duplicates by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all
word shingles. Fingerprints within ``max_bits`` of each other are linked. Cut into
``BLOCKS`` blocks, such a pair differs in at most ``max_bits`` of them, so it agrees on
all the others: joining on every choice of that many blocks finds each pair. The
Hamming distance of what meets is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.text import cut_lineage

BLOCKS = 7
SEED = 42


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The SimHash of one text as an unsigned integer; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    ends = (ends - 1)[words_per_shingle - 1:].tolist() or [len(joined)]
    hashed = xxhash.xxh64_intdigest
    ones, count = np.zeros(64, np.int64), len(ends)
    for at in range(0, count, 65536):
        hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts[at:at + 65536], ends[at:at + 65536])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` of each row; the fingerprint's bits as a signed long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words_per_shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


def near_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is within ``max_bits`` in one group of distinct fingerprints.

    Walks from print to print and compares each with those not reached yet, so a
    dense group needs few comparisons, and a group of n gives at most n - 1 links.
    """
    rest = prints
    while len(rest) > 1:
        open_, rest = [rest[0]], rest[1:]
        while open_ and len(rest):
            at = open_.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                for other in rest[near]:
                    yield int(at), int(other)
                open_.extend(rest[near])
                rest = rest[~near]


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` of each other."""
    edges = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = [(2**high - 2**low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - max_bits)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    keys = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                               for i, m in enumerate(signed)]))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left_keys, left_prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(k: np.ndarray, p: np.ndarray) -> pa.RecordBatch:
            bounds = np.flatnonzero(np.append(True, k[1:] != k[:-1])[:len(k)])
            sizes = np.diff(bounds, append=len(k))
            pairs = bounds[sizes == 2]
            pairs = pairs[np.bitwise_count(p[pairs] ^ p[pairs + 1]) <= max_bits]
            found = [(p[pairs], p[pairs + 1])]
            for start, size in zip(bounds[sizes > 2], sizes[sizes > 2]):
                if more := list(near_links(p[start:start + size], max_bits)):
                    found.append(tuple(np.array(more, np.uint64).T))
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:  # sorted by key; a key's rows may go on in the next batch
            k = np.concatenate([left_keys, batch.column(0).to_numpy()])
            p = np.concatenate([left_prints, batch.column(1).to_numpy().view(np.uint64)])
            cut = np.searchsorted(k, k[-1]) if len(k) else 0
            yield links(k[:cut], p[:cut])
            left_keys, left_prints = k[cut:], p[cut:]
        yield links(left_keys, left_prints)

    return (
        distinct.select(keys.alias("key"), "fingerprint").repartition("key").sortWithinPartitions("key")
        .mapInArrow(linked, "a long, b long").distinct()
    )


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    ``fingerprint`` is the signed long with the SimHash's bits, ``component_id`` the
    smallest document id reachable over links of at most ``max_bits`` (below ``BLOCKS``)
    differing bits. Exact copies share a fingerprint and take part once. Texts
    without words, null ones included, all have fingerprint 0 and are linked like any
    other. Words are folded over A-Z; a text shorter than a shingle is one shingle.
    Null ids never name a component of rows with ids. Other columns are ignored.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be below {BLOCKS}")
    prints = cut_lineage(fingerprints(docs, words_per_shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct, max_bits))
    joined = distinct.join(roots, distinct.fingerprint == roots.node, "left") \
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    lowest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = joined.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
