"""Languages of texts as mixtures, by expectation maximisation.

Each language is a distribution over hashed byte n-grams. A document is taken as
drawn from a mixture of languages; expectation maximisation estimates the shares.
Languages enter the mixture one by one as long as each raises the likelihood by
more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 16
MAX_LANGUAGES = 250
ROUNDS = 12


def ngram_buckets(text: str) -> np.ndarray:
    """Hash buckets of the text's n-grams of three and four bytes, A-Z folded."""
    b = np.frombuffer(b"  " + text.encode("utf-8", "surrogatepass").lower() + b"  ", np.uint8).astype(np.uint32)
    three = (b[:-2] * 0x9E3779B1 ^ b[1:-1] * 0x85EBCA77 ^ b[2:] * 0xC2B2AE3D)
    four = three[:-1] * np.uint32(31) ^ b[3:] * np.uint32(0x27D4EB2F)
    return np.concatenate([three, four]) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    """Smoothed n-gram probabilities, one row per language."""

    languages: tuple[str, ...]
    probabilities: np.ndarray

    def mixture(self, text: str, penalty: float = 3.0) -> dict[str, float]:
        """Shares of the languages in ``text``, summing to 1; empty if it has no letters.

        ``penalty`` times the logarithm of the n-gram count is what a further
        language must add to the log-likelihood.
        """
        if not self.languages or not any(map(str.isalpha, text)):
            return {}
        found, counts = np.unique(ngram_buckets(text), return_counts=True)
        p, n = self.probabilities[:, found], counts.sum()
        likelihoods = np.log(p) @ counts
        chosen, shares = [int(likelihoods.argmax())], np.ones(1)
        mixed, best = p[chosen[0]], likelihoods.max()
        while True:
            # The likelihood can rise only with languages whose mean ratio to the mixture is above 1.
            ratios = p @ (counts / mixed) / n
            others = [i for i in np.argsort(-ratios) if ratios[i] > 1 and i not in chosen]
            for other in others:
                part, weights = p[[*chosen, other]], np.append(shares * 0.9, 0.1)
                for _ in range(ROUNDS):
                    weights = weights * (part @ (counts / (weights @ part))) / n
                likelihood = np.log(weights @ part) @ counts
                if likelihood - best > penalty * np.log(n):
                    chosen, shares, mixed, best = [*chosen, int(other)], weights, weights @ part, likelihood
                    break
            else:
                break
        return {self.languages[i]: float(s) for i, s in zip(chosen, shares)}


def fit_languages(labelled: DataFrame, smoothing: float = 0.02) -> LanguageModel:
    """Learn from all rows of ``labelled(text, lang)``; rows with a null are ignored.

    What reaches the driver is one count per language and bucket, whatever the size
    of the corpus: at most ``MAX_LANGUAGES`` times ``BUCKETS``. Of more distinct labels, those with the most
    text are learnt; the others are taken for mistakes, and their texts get the label that fits them best.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                totals.setdefault(lang.as_py(), np.zeros(BUCKETS, np.int64))
                totals[lang.as_py()] += np.bincount(ngram_buckets(text.as_py()), minlength=BUCKETS)
        for lang, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(counts[at])],
                ["lang", "bucket", "n"])

    totals = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL") \
        .mapInArrow(counted, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")) \
        .groupBy("lang").agg(F.sum("n").alias("total"), F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("counts"))
    rows = sorted(totals.orderBy(F.desc("total"), "lang").limit(MAX_LANGUAGES).drop("total").collect())
    counts = np.zeros((len(rows), BUCKETS))
    for i, row in enumerate(rows):
        counts[i, row.buckets] = row.counts
    # Half of the mass that smoothing adds follows the n-grams of all languages.
    counts += smoothing * (0.5 + 0.5 * BUCKETS * counts.sum(axis=0) / max(counts.sum(), 1))
    return LanguageModel(tuple(r.lang for r in rows), counts / counts.sum(axis=1, keepdims=True))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, languages`` for every row of ``docs(doc_id, text)``.

    ``languages`` maps each language found to its share, ``lang_pred`` is the one with
    the largest share and ``score`` that share. Texts that are null or have no letters
    give ``und``, 0 and an empty map. Only the text is looked at, and all of it.
    """
    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [model.mixture(t.as_py() or "") for t in batch.column(1)]
            best = [max(s, key=s.get) if s else UNDETERMINED for s in shares]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(best, pa.string()),
                pa.array([min(1.0, s.get(b, 0.0)) for s, b in zip(shares, best)], pa.float64()),
                pa.array([list(s.items()) for s in shares], pa.map_(pa.string(), pa.float64())),
            ], ["doc_id", "lang_pred", "score", "languages"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        identified, f"doc_id {kind}, lang_pred string, score double, languages map<string,double>")
