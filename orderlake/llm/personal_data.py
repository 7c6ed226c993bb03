"""Personal data in texts: patterns, made consistent by a skip-chain conditional random field.

Patterns find e-mail and IP addresses, card and phone numbers. They miss what is written
unusually, such as a card number right next to another number. Every number and address of a
document is a node of a random field: neighbours are linked in a chain, and distant mentions of
the same digits or address share a skip edge, also with one that the patterns label. Loopy message passing spreads the labels, so
that a value is labelled alike wherever it occurs. What the patterns find is given and stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
ROUNDS = 10
SAME_VALUE = 1000  # mentions of one value are taken to differ in kind once in so many times, unless texts say otherwise

# Runs are taken whole (possessively): a shorter run could not match where the whole one fails.
EMAIL = re.compile(r"(?:[A-Za-z0-9._%+-]++@(?P<host>[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+))|[A-Za-z0-9._%+-]++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Mentions for the random field: addresses, and numbers without blanks.
MENTION = re.compile(r"[^\s@<>\"',;]++@[^\s@<>\"',;]++|(?<![0-9A-Za-z])[0-9][0-9.()-]{5,40}[0-9](?![0-9A-Za-z])")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in text.split("."))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, as (kind number, start, end), ordered by kind and start."""
    found = []
    if "@" in text:
        found += [(0, *m.span()) for m in EMAIL.finditer(text) if m["host"]]
    if re.search("[0-9]", text):
        found += [(1, *m.span()) for m in IP.finditer(text) if _is_ip(m[0])]
        found += [(2, *m.span()) for m in CARD.finditer(text)
                  if 16 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and passes_luhn(d)]
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _shape(text: str) -> str:
    """How a mention looks apart from its separators."""
    if "@" in text:
        return "address"
    if text.count(".") == 3:
        return "dotted" if all(text.split(".")) and _is_ip(text.replace("(", "").replace(")", "").replace("-", "")) else "other"
    digits = _digits(text)
    return f"{min(len(digits), 20)}{'+' if len(digits) >= 16 and passes_luhn(digits) else ''}"


def _identity(text: str) -> str:
    """Equal for mentions of one value: the address, or the last ten digits of a longer number."""
    return text.casefold().strip(".") if "@" in text else _digits(text)[-10:] if text.count(".") != 3 else text


@dataclass(frozen=True)
class Mentions:
    """The nodes of one document in order; ``labels`` is -1 where the patterns say nothing."""

    spans: list[tuple[int, int]]
    labels: np.ndarray
    shapes: list[str]
    chain: np.ndarray
    skips: np.ndarray


def mentions(text: str, base: list[Span]) -> Mentions:
    nodes = sorted((start, end, kind + 1) for kind, start, end in base)
    taken, at, free = nodes, 0, []
    for m in MENTION.finditer(text) if re.search("[0-9@]", text) else ():
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            free.append((*m.span(), -1))
    nodes = sorted(nodes + free)
    values = [_identity(text[start:end]) for start, end, _ in nodes]
    last, labelled, skips = {}, {}, []
    for i, value in enumerate(values):
        if value in last:
            skips.append((last[value], i))
        last[value] = i
        if nodes[i][2] >= 0:
            labelled.setdefault(value, i)
    # A label reaches every mention of its value directly, however many lie between.
    near = set(skips)
    for i, value in enumerate(values):
        if nodes[i][2] < 0 and value in labelled and (edge := tuple(sorted((labelled[value], i)))) not in near:
            skips.append(edge)
    n = len(nodes)
    return Mentions([(a, b) for a, b, _ in nodes], np.array([k for *_, k in nodes], np.int64),
                    [_shape(text[a:b]) for a, b, _ in nodes],
                    np.array([(i, i + 1) for i in range(n - 1)], np.int64).reshape(-1, 2),
                    np.array(skips, np.int64).reshape(-1, 2))


@dataclass(frozen=True)
class RandomField:
    """Log potentials: by shape and label, and for the labels at both ends of either kind of edge."""

    shapes: dict[str, np.ndarray]
    other: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, doc: Mentions) -> np.ndarray:
        """Label probabilities of each mention after loopy message passing."""
        node = np.array([self.shapes.get(s, self.other) for s in doc.shapes]).reshape(-1, len(LABELS))
        given = np.flatnonzero(doc.labels >= 0)
        node[given] = -50.0
        node[given, doc.labels[given]] = 0.0
        pairs = np.concatenate([doc.chain, doc.skips])
        table = np.concatenate([np.repeat(self.chain[None], len(doc.chain), 0), np.repeat(self.skip[None], len(doc.skips), 0)])
        source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
        table = np.concatenate([table, table.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), -len(pairs))
        messages = np.zeros((len(source), len(LABELS)))
        belief = node
        for _ in range(ROUNDS if len(pairs) else 0):
            sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + table, axis=1)
            sent -= np.logaddexp.reduce(sent, axis=1, keepdims=True)
            messages = 0.5 * messages + 0.5 * sent
            belief = node.copy()
            np.add.at(belief, target, messages)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))

    def spans(self, text: str, least: float = 0.9) -> tuple[list[Span], list[Span]]:
        """What the patterns find, and what the random field adds with a probability of ``least`` or more."""
        base = pattern_spans(text)
        doc = mentions(text, base)
        free = np.flatnonzero(doc.labels < 0)
        if not len(free):
            return base, []
        p = self.marginals(doc)
        return base, [(int(p[i].argmax()) - 1, *doc.spans[i]) for i in free if p[i].argmax() > 0 and p[i].max() >= least]


def fit_random_field(docs: DataFrame, smoothing: float = 1.0) -> RandomField:
    """Learn the potentials from all of ``docs(text)``, labelled by the patterns.

    Shapes and pairs of labels are few, so the counts that reach the driver are bounded. A
    mention of which the patterns say nothing counts as what they say of its value elsewhere in the
    text, else as none. On skip edges, only pairs that the patterns label at both ends count.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, int, int], int] = {}
        for batch in batches:
            for text in batch.column(0):
                doc = mentions(t := text.as_py() or "", pattern_spans(t))
                label = np.maximum(doc.labels, 0)
                for a, b in doc.skips:
                    if min(doc.labels[a], doc.labels[b]) < 0:
                        label[[a, b]] = max(doc.labels[a], doc.labels[b], label[a], label[b])
                keys = [(s, int(k), 0) for s, k in zip(doc.shapes, label)]
                keys += [("chain edge", int(label[a]), int(label[b])) for a, b in doc.chain]
                keys += [("skip edge", int(label[a]), int(label[b])) for a, b in doc.skips if min(doc.labels[a], doc.labels[b]) >= 0]
                for key in keys:
                    counts[key] = counts.get(key, 0) + 1
        columns = zip(*((*key, n) for key, n in counts.items())) if counts else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int32(), pa.int64()))],
                                         ["shape", "a", "b", "n"])

    rows = docs.select("text").mapInArrow(counted, "shape string, a int, b int, n long") \
        .groupBy("shape", "a", "b").agg(F.sum("n").alias("n")).collect()
    size, shapes = len(LABELS), {}
    edges = {"chain edge": np.zeros((size, size)), "skip edge": SAME_VALUE * np.eye(size)}
    for r in rows:
        if r.shape in edges:
            edges[r.shape][r.a, r.b] += r.n
        else:
            shapes.setdefault(r.shape, np.zeros(size))[r.a] += r.n
    share = sum(shapes.values(), np.full(size, smoothing))
    share = share / share.sum()

    def ratio(counts: np.ndarray) -> np.ndarray:
        """How much more often two labels meet than by chance; smoothed towards chance."""
        counts = counts + counts.T
        ends = (counts.sum(axis=1) + smoothing) / (counts.sum() + smoothing * size)
        chance = np.outer(ends, ends)
        return np.log((counts + smoothing * chance) / (counts.sum() + smoothing) / chance)

    # The labels of one value agree; how strongly is learnt from values that repeat.
    return RandomField({s: np.log((n + smoothing * share) / (n.sum() + smoothing)) for s, n in shapes.items()},
                       np.log(share), 0.5 * ratio(edges["chain edge"]), ratio(edges["skip edge"]))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(docs: DataFrame, field: RandomField) -> DataFrame:
    """Spans of personal data in every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, the numbers ``n_email, n_ip, n_card, n_phone`` of pattern matches, the matches
    as text in ``base`` and together with what the random field adds in ``spans``, as
    ``kind:start:end`` joined by commas, in code points with the end excluded. Null and empty
    texts have none. Other columns are ignored.
    """
    numbers = [f"n_{kind}" for kind in KINDS]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [field.spans(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)]
                + [pa.array([sum(s[0] == kind for s in base) for base, _ in both], pa.int64()) for kind in range(len(KINDS))]
                + [pa.array([_written(base) for base, _ in both], pa.string()),
                   pa.array([_written(base + added) for base, added in both], pa.string())],
                ["doc_id", *numbers, "base", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        found, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in numbers) + ", base string, spans string")


def redact(docs: DataFrame, field: RandomField) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in angle brackets.

    Overlapping spans are replaced together, under the kind of the first. Null texts stay null;
    all columns keep their names, types and order.
    """
    place = docs.columns.index("text")

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        base, added = field.spans(text)
        parts, at = [], 0
        for start, end, kind in sorted((s, e, k) for k, s, e in base + added):
            if start >= at:
                parts += [text[at:start], f"<{KINDS[kind]}>"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([clean(t.as_py()) for t in batch.column(place)], batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), texts)

    return docs.mapInArrow(cleaned, docs.schema)
