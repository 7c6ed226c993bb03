"""A probabilistic suffix tree over words, learnt and applied with Spark.

The symbols are words, an end mark closing each text, and one symbol for every word
not seen in training. A context is a run of preceding words. Contexts that make up at
least ``min_share`` of all tokens are candidates, so their number is bounded at any
corpus size; one is retained if its next-symbol distribution diverges enough from
that of its longest proper suffix. Each token is scored in the longest retained suffix
of the words before it.

Distributions are smoothed down to the root: a context's own frequencies get
``1 - back_off`` of the mass, the distribution of its parent the rest. The root discounts
every known word and gives what that frees to the unseen symbol.

Counts grow with the corpus and stay distributed: words are dealt by hash to buckets,
each of which counts and scores its own words. The few words that are frequent enough
to be contexts would make hot buckets; their counts are sent to all tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import cut_lineage

TOKENS_PER_BUCKET = 2_000_000
BYTES_AT_ONCE = 3_000_000


@dataclass
class Tree:
    """What fits on one machine: frequent words, contexts and totals.

    Node 0 is the root. ``edges`` holds parent * K + word for node i + 1, sorted within each
    depth, where K is the number of frequent words; ``chains[d]`` maps a node to its
    suffix of length d + 1 (0 if it is shorter or not retained).
    """

    back_off: float
    total: int
    distinct: int
    discount: float
    frequent: np.ndarray
    frequent_counts: np.ndarray
    edges: list[np.ndarray] = field(default_factory=list)
    parents: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    retained: np.ndarray = field(default_factory=lambda: np.ones(1, bool))
    follow_keys: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    follow_counts: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def root(self, counts: np.ndarray) -> np.ndarray:
        """Probability at the root of words seen ``counts`` times; for 0, that of the unseen symbol."""
        total = max(self.total, 1)
        unseen = self.discount * self.distinct / total if self.total else 1.0
        return np.where(counts > 0, (counts - self.discount) / total, unseen)

    def depth(self) -> np.ndarray:
        depth = np.zeros(len(self.parents), np.int64)
        for node in range(1, len(depth)):
            depth[node] = depth[self.parents[node]] + 1
        return depth

    def chains(self) -> list[np.ndarray]:
        depth, result = self.depth(), []
        for d in range(1, len(self.edges) + 1):
            node = np.arange(len(depth))
            for _ in range(len(self.edges)):
                node = np.where(depth[node] > d, self.parents[node], node)
            result.append(np.where((depth[node] == d) & self.retained[node], node, 0))
        return result


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of ``wanted`` in sorted ``keys``; -1 where missing."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        # 0 is kept for the end mark.
        self[word] = value = xxhash.xxh3_64_intdigest(word) or 1
        return value


def _parts(batches: Iterator[pa.RecordBatch], text: int = 0) -> Iterator[pa.RecordBatch]:
    """The batches in runs of rows that hold about ``BYTES_AT_ONCE`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        runs = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
        starts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])[:len(runs)])
        for start, end in zip(starts, np.append(starts[1:], len(runs))):
            yield batch.slice(start, end - start)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts, end marks included, and the text that each belongs to."""
    hashes, values, lengths = _Hashes(), [], []
    for text in texts:
        words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
        values.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
        values.append(np.zeros(1, np.uint64))
        lengths.append(len(words) + 1)
    return np.concatenate([*values, np.empty(0, np.uint64)]), np.repeat(np.arange(len(lengths)), lengths)


def _contexts(tree: Tree, words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The longest candidate context of each token."""
    known, best = _find(tree.frequent, words), np.zeros(len(words), np.int64)
    node, first = best.copy(), 1
    for back, edges in enumerate(tree.edges, 1):
        before, same = np.full(len(words), -1), np.zeros(len(words), bool)
        before[back:], same[back:] = known[:-back], texts[back:] == texts[:-back]
        at = _find(edges, node * len(tree.frequent) + before)
        going = same & (before >= 0) & (node >= 0) & (at >= 0)
        node = np.where(going, at + first, -1)
        best = np.where(going, node, best)
        first += len(edges)
    return best


def _packed(*arrays: np.ndarray) -> list[bytes]:
    return [np.ascontiguousarray(a).tobytes() for a in arrays]


def _dealt(words: np.ndarray, buckets: int, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Entries dealt to buckets by word; each word is stored once with its number of entries."""
    bucket = (words % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((words, bucket))
    words, bucket, columns = words[order], bucket[order], [c[order] for c in columns]
    bounds = np.searchsorted(bucket, np.arange(buckets + 1))
    for b in range(buckets):
        if (low := bounds[b]) < (high := bounds[b + 1]):
            unique, repeats = np.unique(words[low:high], return_counts=True)
            yield b, _packed(unique, repeats.astype(np.int32), *(c[low:high].astype(np.int32) for c in columns))


def _unpacked(words: pd.Series, repeats: pd.Series, *columns: pd.Series) -> list[np.ndarray]:
    whole = np.concatenate([np.repeat(np.frombuffer(w, np.uint64), np.frombuffer(r, np.int32))
                            for w, r in zip(words, repeats)])
    return [whole, *(np.concatenate([np.frombuffer(x, np.int32) for x in c]).astype(np.int64) for c in columns)]


def _probabilities(tree: Tree, chains: list[np.ndarray], word: np.ndarray, n_words: int, node: np.ndarray,
                   seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """Smoothed probability of each entry's word after its context, and the word's count.

    ``word`` numbers the entries' words below ``n_words``; ``seen`` counts the entry's occurrences in
    training, 0 for others. Also returns, by depth, contexts with their counts and the parent's values.
    """
    counts = np.bincount(word, seen, n_words).astype(np.int64)[word]
    p, steps = tree.root(counts), []
    for chain in chains:
        context, size = chain[node], len(tree.parents)
        keys, at = np.unique(word * size + context, return_inverse=True)
        joint = np.bincount(at, seen, len(keys)).astype(np.int64)[at]
        steps.append((context, joint, p))
        inside = context > 0
        p = np.where(inside, tree.back_off * p + (1 - tree.back_off) * joint / np.maximum(tree.sizes[context], 1), p)
    return p, counts, steps


def grow_tree(docs: DataFrame, max_depth: int = 3, min_share: float = 4e-5, back_off: float = 0.4,
              min_gain: float = 10.0) -> Tree:
    """Learn the tree from all of ``docs(text)``; null texts count as empty.

    A context is retained if its own distribution explains the tokens after it better than its
    parent's by more than ``min_gain`` times the logarithm of their number, each token judged
    with itself left out. Contexts have up to ``max_depth`` words and make up ``min_share`` of all tokens at
    least: every task holds the tree, and this bounds it at any size of the corpus. No documents give a tree that knows only the unseen symbol.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            words, n = np.unique(tokens(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    texts = docs.select("text")
    vocabulary = cut_lineage(texts.mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct, once, twice = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    often = [(np.int64(r.word).view(np.uint64), r.n)
             for r in vocabulary.where(F.col("n") >= min_share * total).collect()]
    often.sort()
    tree = Tree(back_off, total, distinct, (once + 1) / (once + 2 * twice + 2),
                np.array([w for w, _ in often], np.uint64), np.array([n for _, n in often], np.int64))
    if not often:
        return tree

    size = len(often)
    tree.edges.append(np.arange(size, dtype=np.int64))
    tree.parents, tree.sizes = np.zeros(size + 1, np.int64), np.append(0, tree.frequent_counts)
    if size ** max_depth >= 2**63:
        raise ValueError(f"contexts of {max_depth} words need a larger min_share")

    def longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of two or more frequent words before a token, the last word first, as numbers to the base ``size``."""
        for batch in _parts(batches):
            words, of = tokens(batch.column(0))
            known, code = _find(tree.frequent, words), np.zeros(len(words), np.int64)
            for depth in range(1, max_depth + 1):
                before = np.full(len(words), -1)
                before[depth:] = np.where(of[depth:] == of[:-depth], known[:-depth], -1)
                code = np.where((code >= 0) & (before >= 0), code * size + before, -1)
                if depth > 1:
                    codes, n = np.unique(code[code >= 0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), depth)), pa.array(codes), pa.array(n)], ["depth", "code", "n"])

    # A context is no more frequent than its suffixes, so those of every context found are found as well.
    found = sorted(texts.mapInArrow(longer, "depth long, code long, n long").groupBy("depth", "code").agg(F.sum("n").alias("n"))
                   .where(F.col("n") >= min_share * total).collect())
    suffixes, first = np.arange(size), 1
    for depth in range(2, max_depth + 1):
        codes = np.array([r.code for r in found if r.depth == depth], np.int64)
        if not len(codes):
            break
        parents = first + np.searchsorted(suffixes, codes // size)
        suffixes, first = codes, len(tree.parents)
        tree.edges.append(parents * size + codes % size)
        tree.parents = np.append(tree.parents, parents)
        tree.sizes = np.append(tree.sizes, [r.n for r in found if r.depth == depth])

    tree.retained = np.ones(len(tree.parents), bool)
    buckets, everything = int(total // TOKENS_PER_BUCKET) + 1, tree.chains()
    names = ["words", "repeats", "node", "n"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            words, of = tokens(batch.column(0))
            unique, word = np.unique(words, return_inverse=True)
            codes, n = np.unique(word * len(tree.parents) + _contexts(tree, words, of), return_counts=True)
            rows = [(b, *x) for b, x in _dealt(unique[codes // len(tree.parents)], buckets, codes % len(tree.parents), n)]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["bucket", *names]), preserve_index=False)

    def gains(group: pd.DataFrame) -> pd.DataFrame:
        words, node, n = _unpacked(*(group[c] for c in names))
        unique, word = np.unique(words, return_inverse=True)
        _, _, steps = _probabilities(tree, everything, word, len(unique), node, n)
        frequent, out = _find(tree.frequent, unique)[word], []
        for context, joint, parent in steps:
            left_out = back_off + (1 - back_off) * (joint - 1) / np.maximum(tree.sizes[context] - 1, 1) / parent
            gain = np.bincount(context, n * np.log(left_out), len(tree.parents))
            out.append(pd.DataFrame({"node": np.arange(len(gain)), "word": -1, "n": 0, "gain": gain}))
            at = frequent >= 0
            out.append(pd.DataFrame({"node": context[at], "word": frequent[at], "n": n[at], "gain": 0.0})
                       .groupby(["node", "word"], as_index=False).sum())
        found = pd.concat(out)
        return found[(found.node > 0) & ((found.gain != 0) | (found.n > 0))]

    rows = texts.mapInArrow(summed, "bucket long, words binary, repeats binary, node binary, n binary") \
        .groupBy("bucket").applyInPandas(gains, "node long, word long, n long, gain double") \
        .groupBy("node", "word").agg(F.sum("n").alias("n"), F.sum("gain").alias("gain")).toArrow().to_pandas()
    gain = np.bincount(rows.node, rows.gain, len(tree.parents))
    tree.retained = gain > min_gain * np.log(np.maximum(tree.sizes, 2))
    tree.retained[0] = True
    follow = rows[rows.word >= 0]
    keys = (follow.node * size + follow.word).to_numpy(np.int64)
    order = np.argsort(keys)
    tree.follow_keys, tree.follow_counts = keys[order], follow.n.to_numpy(np.int64)[order]
    return tree


def _frequent_probabilities(tree: Tree, chains: list[np.ndarray], word: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Like ``_probabilities``, for frequent words, whose counts the tree holds itself."""
    p = tree.root(tree.frequent_counts[word])
    for chain in chains:
        context = chain[node]
        at = _find(tree.follow_keys, context * len(tree.frequent) + word)
        joint = np.where(at >= 0, tree.follow_counts[at] if len(tree.follow_counts) else 0, 0)
        p = np.where(context > 0, tree.back_off * p + (1 - tree.back_off) * joint / np.maximum(tree.sizes[context], 1), p)
    return p


def score_texts(docs: DataFrame, tree: Tree) -> DataFrame:
    """Score every row of ``docs(doc_id, text, held_out)`` with a tree grown from those not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, base_score, score``. ``n_known`` counts tokens seen in
    training; ``base_score`` is the add-one unigram's log10 probability and ``score`` the tree's, over the same
    symbols. A null or empty text is its end mark. Other columns are ignored.
    """
    buckets = int(tree.total // TOKENS_PER_BUCKET) + 1
    names = ["words", "repeats", "node", "of", "n"]
    log_all = np.log10(tree.total + tree.distinct + 1)
    sums = ["n_tokens", "n_known", "base_score", "score"]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chains = TaskContext.get().partitionId(), tree.chains()
        for number, batch in enumerate(_parts(batches, 1)):
            words, of = tokens(batch.column(1))
            count, node, known = batch.num_rows, _contexts(tree, words, of), _find(tree.frequent, words)
            often, rare = np.flatnonzero(known >= 0), np.flatnonzero(known < 0)
            add = lambda at, x: np.bincount(of[at], x, count)
            own = pd.DataFrame({
                "n_tokens": np.bincount(of, minlength=count), "n_known": np.bincount(of[often], minlength=count),
                "base_score": add(often, np.log10(tree.frequent_counts[known[often]] + 1) - log_all),
                "score": add(often, np.log10(_frequent_probabilities(tree, chains, known[often], node[often])))})
            held_out = np.array(batch.column(2).to_pylist(), bool)
            # Held-out texts are told by a negative number.
            number_of = np.where(held_out, -1 - np.arange(count), np.arange(count))[of[rare]]
            rows = [(b, *x) for b, x in _dealt(words[rare], buckets, node[rare], number_of, np.ones(len(rare)))]
            ids = pa.array([b for b, *_ in rows] + list(np.arange(count) % buckets), pa.int64())
            filled = lambda values, more, t: pa.array([*values, *more], t)
            nothing, none = [None] * count, [None] * len(rows)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([part * 2**32 + number] * len(ids), pa.int64())]
                + [filled([r[i + 1] for r in rows], nothing, pa.binary()) for i in range(len(names))]
                + [filled(none, range(count), pa.int64()),
                   pa.concat_arrays([pa.nulls(len(rows), batch.column(0).type), batch.column(0)]),
                   filled(none, held_out.tolist(), pa.bool_())]
                + [filled(none, own[c], pa.float64()) for c in sums],
                ["bucket", "batch", *names, "place", "doc_id", "held_out", *sums])

    def scored(group: pd.DataFrame) -> pd.DataFrame:
        columns = ["batch", "place", "doc_id", "held_out", *sums]
        texts, entries = group.loc[group.words.isna(), columns], group[group.words.notna()]
        if not len(entries):
            return texts.reindex(columns=[*columns, *packed])
        words, node, of, n = _unpacked(*(entries[c] for c in names))
        batch = np.repeat(entries.batch.to_numpy(), [len(x) // 4 for x in entries.of])
        unique, word = np.unique(words, return_inverse=True)
        p, counts, _ = _probabilities(tree, tree.chains(), word, len(unique), node, np.where(of >= 0, n, 0))
        batches, batch = np.unique(batch, return_inverse=True)
        places = np.where(of < 0, -1 - of, of)
        size = int(places.max()) + 1
        keys, at = np.unique(batch * size + places, return_inverse=True)
        values = [(keys % size).astype(np.int32), np.bincount(at, counts > 0),
                  np.bincount(at, np.log10(counts + 1.0) - log_all), np.bincount(at, np.log10(p))]
        bounds = np.searchsorted(keys // size, np.arange(len(batches) + 1))
        # One row for each batch of texts: a row for each text would repeat it in every bucket.
        parts = pd.DataFrame([(b, *_packed(*(v[low:high] for v in values)))
                              for b, low, high in zip(batches, bounds, bounds[1:])], columns=["batch", *packed])
        return pd.concat([texts, parts]).reindex(columns=[*columns, *packed])

    def added(group: pd.DataFrame) -> pd.DataFrame:
        texts, parts = group[group.places.isna()].sort_values("place"), group[group.places.notna()]
        result = texts[["doc_id", "held_out", *sums]].copy()
        if len(parts):
            places = np.concatenate([np.frombuffer(x, np.int32) for x in parts.places])
            for total, part in zip(sums[1:], packed[1:]):
                values = np.concatenate([np.frombuffer(x, np.float64) for x in parts[part]])
                result[total] += np.bincount(places, values, len(texts))
        return result

    packed = ["places", "known_parts", "base_parts", "score_parts"]
    numbers = ", ".join(f"{c} double" for c in sums)
    # Ids travel as strings: pandas would turn a column of long and null values into doubles.
    text_columns = f"doc_id string, held_out boolean, {numbers}"
    return docs.select(F.col("doc_id").cast("string"), "text", "held_out").mapInArrow(
        dealt, "bucket long, batch long, " + ", ".join(f"{c} binary" for c in names) + f", place long, {text_columns}") \
        .groupBy("bucket").applyInPandas(
            scored, f"batch long, place long, {text_columns}, " + ", ".join(f"{c} binary" for c in packed)) \
        .groupBy("batch").applyInPandas(added, text_columns) \
        .select(F.col("doc_id").cast(kind), "held_out",
                *[F.col(c).cast("long" if c.startswith("n_") else "double") for c in sums])
