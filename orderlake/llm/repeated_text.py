"""Passages that repeat earlier documents, found with one FM-index per shard.

Every window of ``width`` words picks the few words in it with the smallest hash as its anchor,
so equal windows have equal anchors. Runs of windows with one anchor form a piece of text,
and pieces are dealt to shards by anchor: equal windows meet in one shard. Most anchors occur in
one document only; these are found first, and their text never moves. Each shard indexes its pieces,
streams them through backward search, and reports for each window in which document it occurs
first. Documents then drop the words of windows that an earlier document has.

Documents are grouped in blocks, and a block sends each distinct piece once. Copies within a
block therefore cost nothing more, and a passage that most documents share makes as many rows
as there are blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.fm_index import MatchIndex

ANCHOR_WORDS = 4
BYTES_PER_BLOCK = 8_000_000
BYTES_PER_SHARD = 8_000_000
LAST = 2**63 - 1


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


class Block:
    """Some documents and their runs of windows: the ``anchor`` of each, its ``doc``, and its words from ``begin`` to ``end``."""

    def __init__(self, texts: pa.ChunkedArray, width: int) -> None:
        hashes = _Hashes()
        self.joined, self.starts, lengths = [], [], []
        runs = [[np.empty(0, np.uint64)], *([np.empty(0, np.int64)] for _ in range(3))]
        for doc, text in enumerate(texts):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            self.joined.append(b" ".join(words))
            self.starts.append(np.append(0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)))
            lengths.append(len(words))
            if len(words) < width:
                continue
            v = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
            few = v[:len(v) - ANCHOR_WORDS + 1].copy()
            for i in range(1, ANCHOR_WORDS):
                few = few * np.uint64(0x9E3779B97F4A7C15) + v[i:len(v) - ANCHOR_WORDS + 1 + i]
            few ^= few >> np.uint64(29)
            few *= np.uint64(0xBF58476D1CE4E5B9)
            picks = np.lib.stride_tricks.sliding_window_view(few, width - ANCHOR_WORDS + 1).argmin(axis=1)
            picks += np.arange(len(picks))
            begins = np.flatnonzero(np.append(True, picks[1:] != picks[:-1]))
            ends = np.append(begins[1:], len(picks)) + width - 1
            for run, values in zip(runs, (few[picks[begins]], np.full(len(begins), doc), begins, ends)):
                run.append(values)
        self.lengths = np.array(lengths, np.int64)
        self.anchor, self.doc, self.begin, self.end = map(np.concatenate, runs)

    def pieces(self, anchors: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        """The runs with one of ``anchors``, their texts, and hashes of these."""
        at = np.flatnonzero(np.isin(self.anchor, anchors))
        texts = []
        for doc, begin, end in zip(self.doc[at].tolist(), self.begin[at].tolist(), self.end[at].tolist()):
            starts = self.starts[doc]
            texts.append(self.joined[doc][starts[begin]:starts[end] - 1])
        return at, texts, np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts))


def _ids(column: pa.ChunkedArray) -> np.ndarray:
    return column.fill_null(LAST).to_numpy()


def _numbers(column: pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(x.as_py(), kind) for x in column)])


def _by_group(groups: np.ndarray, names: list[str], *columns: np.ndarray) -> pa.Table:
    """One row per group, with its values of each column packed together."""
    order = np.argsort(groups, kind="stable")
    unique, begins = np.unique(groups[order], return_index=True)
    packed = [pa.array([x.tobytes() for x in np.split(c[order], begins[1:])][:len(unique)], pa.binary()) for c in columns]
    return pa.table([pa.array(unique.astype(np.int64)), *packed], names=names)


def first_documents(anchors: np.ndarray, first: np.ndarray, last: np.ndarray, pieces: list[bytes],
                    width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For windows that more than one document has: piece, offset, and the first document with the window.

    ``first`` and ``last`` are the smallest and largest document of each piece.
    """
    unique, group = np.unique(anchors, return_inverse=True)
    lowest, highest = np.full(len(unique), LAST), np.full(len(unique), -LAST - 1)
    np.minimum.at(lowest, group, first)
    np.maximum.at(highest, group, last)
    shared = np.flatnonzero((lowest < highest)[group])
    if not len(shared):
        return
    numbers = defaultdict(count(1).__next__)
    lengths, text = np.empty(len(shared), np.int64), []
    for i, piece in enumerate(shared):
        words = pieces[piece].split(b" ")
        lengths[i] = len(words)
        text += map(numbers.__getitem__, words)
        text.append(0)
    text = np.array(text, np.int64)
    ends = np.cumsum(lengths + 1) - 1
    index = MatchIndex(text, len(numbers) + 1, width)
    earliest = index.least(np.repeat(first[shared], lengths + 1))
    for found, offset, match in index.search(text, ends, lengths):
        piece, document = shared[found], earliest[match]
        repeated = document < last[piece]
        yield piece[repeated], offset[repeated], document[repeated]


def remove_repeats(docs: DataFrame, width: int = 13) -> DataFrame:
    """Drop every word of ``docs(doc_id, text)`` that lies in a window which an earlier document has.

    A window is ``width`` consecutive plain words, unchanged; earlier means a smaller ``doc_id``. Windows are
    judged on the texts as given. Returns one row per row: ``doc_id, n_words, n_removed, kept``, the words
    left joined by single blanks. Null and empty texts have no words. Rows that repeat an id don't
    count as earlier than each other; null ids come last. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, shards = int(size // BYTES_PER_BLOCK) + 1, int(size // BYTES_PER_SHARD) + 1
    blocked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                          F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    columns = ["anchors", "first", "last", "piece"]
    shard_of = lambda anchors: (anchors % np.uint64(shards)).astype(np.int64)
    own = lambda table: table["block"][0].as_py()

    def anchored(table: pa.Table) -> pa.Table:
        block, ids = Block(table["text"], width), _ids(table["doc_id"])
        order = np.lexsort((ids[block.doc], block.anchor))
        anchors, docs = block.anchor[order], ids[block.doc[order]]
        starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])[:len(anchors)])
        ends = np.append(starts[1:], len(anchors)) - 1 if len(starts) else starts
        unique = anchors[starts]
        found = _by_group(shard_of(unique), ["shard", "anchors", "several"], unique, docs[starts] < docs[ends])
        return found.add_column(1, "block", pa.array([own(table)] * len(found), pa.int64()))

    def shared(table: pa.Table) -> pa.Table:
        anchors, several = _numbers(table["anchors"], np.uint64), _numbers(table["several"], np.bool_)
        _, group, blocks_with = np.unique(anchors, return_inverse=True, return_counts=True)
        keep = (blocks_with[group] > 1) | several
        block = np.repeat(table["block"].to_numpy(), [len(x.as_py()) // 8 for x in table["anchors"]])
        return _by_group(block[keep], ["block", "anchors"], anchors[keep])

    def dealt(table: pa.Table, keep: pa.Table) -> pa.Table:
        block, ids = Block(table["text"], width), _ids(table["doc_id"])
        at, texts, hashes = block.pieces(_numbers(keep["anchors"], np.uint64))
        unique, example, number = np.unique(hashes, return_index=True, return_inverse=True)
        first, last = np.full(len(unique), LAST), np.full(len(unique), -LAST - 1)
        np.minimum.at(first, number, ids[block.doc[at]])
        np.maximum.at(last, number, ids[block.doc[at]])
        anchors = block.anchor[at[example]]
        found = _by_group(shard_of(anchors), ["shard", *columns, "example"], anchors, first, last, unique, example)
        packer = zstandard.ZstdCompressor(3)
        packed = [packer.compress(b"\n".join([texts[i] for i in np.frombuffer(x.as_py(), np.int64)])) for x in found["example"]]
        return found.drop(["example"]).append_column("texts", pa.array(packed, pa.binary())) \
            .add_column(1, "block", pa.array([own(table)] * len(found), pa.int64()))

    def searched(table: pa.Table) -> pa.Table:
        (anchors, piece), (first, last) = ([_numbers(table[c], kind) for c in names] for names, kind in
                                           ((("anchors", "piece"), np.uint64), (("first", "last"), np.int64)))
        unpacker = zstandard.ZstdDecompressor()
        texts = [t for x in table["texts"] for t in unpacker.decompress(x.as_py()).split(b"\n")]
        block = np.repeat(table["block"].to_numpy(), [len(x.as_py()) // 8 for x in table["piece"]])
        # Several blocks may have sent the same piece, which is indexed and searched once.
        unique, example, number = np.unique(piece, return_index=True, return_inverse=True)
        lowest, highest = np.full(len(unique), LAST), np.full(len(unique), -LAST - 1)
        np.minimum.at(lowest, number, first)
        np.maximum.at(highest, number, last)
        found = list(first_documents(anchors[example], lowest, highest, [texts[i] for i in example], width))
        at, offset, document = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*found) if found else ((), (), ())))
        senders, times = np.argsort(number, kind="stable"), np.bincount(number, minlength=len(unique))
        begins, repeats = (np.cumsum(times) - times)[at], times[at]
        offset, document = np.repeat(offset, repeats), np.repeat(document, repeats)
        at = senders[np.arange(len(offset)) - np.repeat(np.cumsum(repeats) - repeats - begins, repeats)]
        use = document < last[at]
        at, offset, document = at[use], offset[use], document[use]
        return _by_group(block[at], ["block", "anchors", "piece", "offset", "document"], anchors[at], piece[at], offset, document)

    def cleaned(table: pa.Table, repeats: pa.Table) -> pa.Table:
        block, ids = Block(table["text"], width), _ids(table["doc_id"])
        begins = np.append(0, np.cumsum(block.lengths + 1))
        change = np.zeros(begins[-1] + 1, np.int64)
        if len(repeats):
            at, _, hashes = block.pieces(_numbers(repeats["anchors"], np.uint64))
            piece, offset, document = _numbers(repeats["piece"], np.uint64), *(_numbers(repeats[c]) for c in ("offset", "document"))
            order = np.argsort(piece, kind="stable")
            piece, offset, document = piece[order], offset[order], document[order]
            low = np.searchsorted(piece, hashes)
            times = np.searchsorted(piece, hashes, "right") - low
            run = np.repeat(at, times)
            use = np.arange(len(run)) - np.repeat(np.cumsum(times) - times - low, times)
            repeated = document[use] < ids[block.doc[run]]
            start = (begins[block.doc[run]] + block.begin[run] + offset[use])[repeated]
            np.add.at(change, start, 1)
            np.add.at(change, start + width, -1)
        removed = np.cumsum(change) > 0
        counts, kept = [], []
        for doc, length in enumerate(block.lengths):
            drop = removed[begins[doc]:begins[doc] + length]
            counts.append(int(drop.sum()))
            text = block.joined[doc]
            if counts[-1]:
                text = b" ".join([w for w, d in zip(text.split(b" "), drop.tolist()) if not d])
            kept.append(text.decode("utf-8", "surrogatepass"))
        return pa.table([table["doc_id"], pa.array(block.lengths), pa.array(counts, pa.int64()), pa.array(kept, pa.string())],
                        names=["doc_id", "n_words", "n_removed", "kept"])

    grouped = blocked.groupBy("block")
    keep = grouped.applyInArrow(anchored, "shard long, block long, anchors binary, several binary") \
        .groupBy("shard").applyInArrow(shared, "block long, anchors binary")
    repeats = grouped.cogroup(keep.groupBy("block")).applyInArrow(
        dealt, "shard long, block long, anchors binary, first binary, last binary, piece binary, texts binary") \
        .groupBy("shard").applyInArrow(searched, "block long, anchors binary, piece binary, offset binary, document binary")
    return grouped.cogroup(repeats.groupBy("block")) \
        .applyInArrow(cleaned, "doc_id long, n_words long, n_removed long, kept string")
