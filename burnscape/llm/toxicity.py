"""Tags toxic words with a linear-chain conditional random field and scores documents.

Labels say which documents are toxic, not which words.  So words are labelled first: in a
toxic document, a word is labelled toxic if it, or its beginning, occurs in far more toxic
than clean documents.  The field learns from these labelled tokens how much that evidence
counts and how strongly neighbouring words share a label.  Forward and backward passes
then give every word of a text its probability, and the probabilities of a document's
words add up to its score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnscape.session import materialize

#: Labelled documents of each class that the model is fitted to, at most.
MAX_DOCUMENTS = 6_000
#: Of these, documents of each class whose tokens train the field.
MAX_TAGGED_DOCUMENTS = 150
#: Words and beginnings with the strongest evidence that are kept.
MAX_EVIDENCE = 20_000
MIN_TOXIC_DOCUMENTS = 3
#: Standard errors by which log-odds are lowered, so that chance is no evidence.
CAUTION = 2.0
#: Evidence from which a word counts at all, and labels a word of a toxic document as toxic.
LEAST_EVIDENCE = 2.0
BEGINNINGS = (4, 5)

_WORD = re.compile(r"[^\W\d_]+")


def _forms(word: str) -> list[str]:
    """A word and its beginnings, which are marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


@dataclass(frozen=True)
class Field:
    """Two labels, clean and toxic, along a chain of words.

    ``bias`` and ``gain`` turn a word's evidence into log-odds; ``stay`` and ``enter`` are
    the log weights of toxic after toxic and of a change of label, against clean after clean.
    """

    bias: float = -4.0
    gain: float = 1.0
    stay: float = 0.0
    enter: float = 0.0

    def messages(self, evidence: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's own odds of being toxic, and those that the words before and after it give.

        ``first`` marks the first word of each document.  The recursions run over all words
        at once and are repeated until nothing changes, which takes as many turns as words
        influence each other, not as many as there are words.
        """
        own = np.exp(np.clip(self.bias + self.gain * evidence, -30, 30))
        stay, enter = np.exp(self.stay), np.exp(self.enter)
        last = np.append(first[1:], True)

        def settled(shift: int, ends: np.ndarray) -> np.ndarray:
            odds = np.ones_like(own)
            while True:
                beyond = np.roll(odds * own, shift)
                fresh = np.where(ends, 1.0, (enter + beyond * stay) / (1.0 + beyond * enter))
                if np.allclose(fresh, odds, rtol=1e-9, atol=0):
                    return fresh
                odds = fresh

        return own, settled(1, first), settled(-1, last)

    def marginals(self, evidence: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability that each word is toxic, given its whole document."""
        if not len(evidence):
            return np.zeros(0)
        own, before, after = self.messages(evidence, first)
        odds = own * before * after
        return odds / (1.0 + odds)

    def expected(self, evidence: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Expected sums of the features: toxic words, their evidence, toxic pairs, changes."""
        own, before, after = self.messages(evidence, first)
        toxic = own * before * after / (1.0 + own * before * after)
        left, right = (own * before)[:-1], (own * after)[1:]
        clean, changes, both = np.ones_like(left), (left + right) * np.exp(self.enter), left * right * np.exp(self.stay)
        inner = ~first[1:]
        total = clean + changes + both
        return np.array([toxic.sum(), (toxic * evidence).sum(), (both / total)[inner].sum(), (changes / total)[inner].sum()])


def fit_field(evidence: np.ndarray, first: np.ndarray, toxic: np.ndarray, steps: int = 60) -> Field:
    """Maximum-likelihood weights for labelled words, kept finite by a small penalty."""
    inner = ~first[1:]
    a, b = toxic[:-1][inner], toxic[1:][inner]
    seen = np.array([toxic.sum(), (toxic * evidence).sum(), (a & b).sum(), (a ^ b).sum()], dtype=float)
    weights, pace, memory = np.array([-4.0, 1.0, 0.0, 0.0]), 0.2, np.zeros(4)
    scale = np.maximum(seen, 1.0)
    for _ in range(steps):
        slope = (seen - Field(*weights).expected(evidence, first)) / scale - 0.01 * weights
        memory = 0.9 * memory + 0.1 * slope**2
        weights = np.clip(weights + pace * slope / np.sqrt(memory + 1e-6), -12, 12)
        pace *= 0.98
    return Field(*map(float, weights))


@dataclass(frozen=True)
class ToxicityModel:
    """Evidence of words, the field, and the weights that turn a document's sums into its score."""

    evidence: dict[str, float]
    field: Field
    weights: tuple[float, float, float]

    def word_evidence(self, word: str) -> float:
        return max((self.evidence.get(f, 0.0) for f in _forms(word)), default=0.0)

    def tag(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The probability of each word of each text."""
        known: dict[str, float] = {}
        split = [_WORD.findall(t.lower()) for t in texts]
        for word in set().union(*split):
            known[word] = self.word_evidence(word)
        sizes = np.array([len(w) for w in split], dtype=np.int64)
        values = np.array([known[w] for words in split for w in words])
        first = np.zeros(len(values), dtype=bool)
        ends = np.cumsum(sizes)
        first[(ends - sizes)[sizes > 0]] = True
        return np.split(self.field.marginals(values, first), ends[:-1])

    def score(self, tagged: list[np.ndarray]) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(_sums(tagged) @ np.array(self.weights), -30, 30)))


def _sums(tagged: list[np.ndarray]) -> np.ndarray:
    """Of each document: 1, its expected toxic words on a log scale, and the likeliest word."""
    return np.array([(1.0, np.log1p(p.sum()), p.max(initial=0.0)) for p in tagged]).reshape(-1, 3)


def _fit_scores(sums: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method with a small penalty."""
    weights = np.zeros(3)
    for _ in range(30):
        p = 1.0 / (1.0 + np.exp(-np.clip(sums @ weights, -30, 30)))
        slope = sums.T @ (toxic - p) - 0.1 * weights
        bend = (sums * (p * (1 - p))[:, None]).T @ sums + 0.1 * np.eye(3)
        weights = weights + np.linalg.solve(bend, slope)
    return tuple(map(float, weights))


def sample_labelled(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``max_documents`` labelled documents of each class.

    They are chosen by a hash of their ids; documents with the same text count once.
    """
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", "toxic", F.xxhash64("doc_id").alias("place"))
    chosen = None
    for toxic in (0, 1):
        some = known.where(F.col("toxic") == toxic).orderBy("place", "doc_id").limit(max_documents)
        chosen = some if chosen is None else chosen.union(some)
    # At most 2 * max_documents rows of three numbers, so the texts need not move.
    found = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.select("text", "toxic", "place").dropDuplicates(["text"])


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts[toxic].update({f for w in set(_WORD.findall(text.lower())) for f in _forms(w)})
    forms = [f for f, n in counts[1].items()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(forms, pa.string()), pa.array([counts[1][f] for f in forms], pa.int64()), pa.array([counts[0][f] for f in forms], pa.int64())],
        ["form", "toxic", "clean"],
    )


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit the model to labelled texts, as ``sample_labelled`` gives them.

    Without documents of both classes there is no evidence, and every text scores the
    share of toxic documents, or nearly zero without any.
    """
    sample = materialize(sample, "labelled")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not n_clean or not n_toxic:
        share = (n_toxic + 0.01) / (n_clean + n_toxic + 1.0)
        return ToxicityModel({}, Field(), (float(np.log(share / (1 - share))), 0.0, 0.0))
    # A worker counts only forms that toxic documents hold, so clean ones are counted with them.
    spread = sample.repartition(8, "place")
    forms = spread.select("text", "toxic").mapInArrow(_count_forms, "form string, toxic bigint, clean bigint")
    sums = forms.groupBy("form").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(toxic / n_toxic) - F.log(clean / n_clean) - CAUTION * F.sqrt(1 / toxic + 1 / clean)
    strong = sums.where(F.col("toxic") >= MIN_TOXIC_DOCUMENTS).withColumn("odds", odds).where(F.col("odds") >= LEAST_EVIDENCE)
    top = strong.orderBy(F.desc(F.col("odds") * F.col("toxic")), "form").limit(MAX_EVIDENCE).collect()
    evidence = {r["form"]: r["odds"] for r in top}

    blank = ToxicityModel(evidence, Field(), (0.0, 0.0, 0.0))
    rows = [r for k in (0, 1) for r in sample.where(F.col("toxic") == k).orderBy("place").limit(MAX_TAGGED_DOCUMENTS).collect()]
    words = [[blank.word_evidence(w) for w in _WORD.findall(r["text"].lower())] for r in rows]
    kept = [(np.array(w), r["toxic"]) for w, r in zip(words, rows) if w]
    values = np.concatenate([w for w, _ in kept])
    first = np.concatenate([np.arange(len(w)) == 0 for w, _ in kept])
    labelled = np.concatenate([(w >= LEAST_EVIDENCE) & (toxic == 1) for w, toxic in kept])
    field = fit_field(values, first, labelled)

    tagger = ToxicityModel(evidence, field, (0.0, 0.0, 0.0))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _sums(tagger.tag(batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([batch["toxic"].cast(pa.int64()), pa.array(sums[:, 1]), pa.array(sums[:, 2])], ["toxic", "words", "most"])

    table = sample.select("text", "toxic").mapInArrow(summed, "toxic bigint, words double, most double").toPandas()
    sums = np.column_stack([np.ones(len(table)), table["words"], table["most"]])
    return ToxicityModel(evidence, field, _fit_scores(sums, table["toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``spans`` of every row of ``docs``.

    ``score`` is the probability that the document is toxic; ``spans`` has the start,
    exclusive end (in code points) and probability of each word that is toxic rather than
    not.  Null and empty texts score what a text without any toxic word does.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))

    def spans(text: str, tagged: np.ndarray) -> list[dict]:
        if tagged.max(initial=0.0) < 0.5:
            return []
        # Lower case can change a text's length, so places are taken from the text itself.
        words = list(_WORD.finditer(text))
        if len(words) != len(tagged):
            words = list(_WORD.finditer(text.lower()))
        return [{"start": w.start(), "end": w.end(), "probability": float(p)} for w, p in zip(words, tagged) if p >= 0.5]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part["text"].to_pylist()
                tagged = model.tag(texts)
                found = pa.array([spans(*pair) for pair in zip(texts, tagged)], span)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(model.score(tagged)), found], ["doc_id", "score", "spans"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"doc_id {id_type}, score double, spans array<struct<start:bigint,end:bigint,probability:double>>")
