"""Scores whole documents with a language model learned from the corpus.

Words are counted over all documents that may be learned from.  A gated recurrent network
reads a text word by word and predicts the class of the next word.  The most frequent
words have classes by rank, in which the network also predicts the word.  All others have
classes by their ending, in which a word's probability follows from its count; each such
class keeps the share of one count for words never seen.  So every text has a probability.

The network is fitted to every document.  They are dealt to shards that learn side by side,
and the weights are averaged after each round.  Every text is read as a whole: the state is
carried from window to window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnscape.llm.gated_network import WINDOW, GatedNetwork, Shape
from burnscape.session import materialize

#: Stands for the end of a document; no word can hold it.
END = "\n"
#: Words whose counts every worker holds. Counts of other words are joined.
SHARED_WORDS = 300_000
OPEN_CLASSES, MEMBERS, ENDINGS = 32, 32, 32
#: Documents in a shard, about, and the streams they are dealt to.
SHARD_DOCUMENTS, STREAMS = 4000, 128
#: Times that the shards' weights are averaged.
ROUNDS = 8
#: Learning steps that even a small corpus gets, by reading it again.
LEAST_STEPS = 300
_SEED = 42
_COUNTED_AT_ONCE, _SCORED_AT_ONCE = 300_000, 1000


def _texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    return docs.select(*columns, F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all documents: lower-case words, and one ``END`` for each document."""

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], ["word", "count"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(text.as_py().lower().split())
                counts[END.encode()] += 1
                if len(counts) > _COUNTED_AT_ONCE:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    return _texts(docs).mapInArrow(counted, "word string, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def _ending(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word.decode(errors="replace")[-2:], _SEED) % ENDINGS


@dataclass
class LanguageModel:
    """Shared words in order of frequency with their counts, totals, and the network.

    ``ending_totals`` has, for each class by ending, its words' counts plus one for each
    different word and one for words never seen.
    """

    words: list[bytes]
    counts: np.ndarray
    train_tokens: int
    vocabulary: int
    ending_totals: np.ndarray
    network: GatedNetwork

    def __post_init__(self) -> None:
        self._places = {w: i for i, w in enumerate(self.words)}
        frequent = OPEN_CLASSES * MEMBERS
        place = np.arange(len(self.words))
        endings = np.array([_ending(w) for w in self.words[frequent:]], dtype=np.int64)
        self._kinds = np.concatenate([place[:frequent] // MEMBERS, OPEN_CLASSES + endings])
        self._members = np.where(place < frequent, place % MEMBERS, 0)
        self._inputs = np.concatenate([place[:frequent], frequent + endings])

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def places(self, words: list[bytes]) -> np.ndarray:
        """The place of each shared word, and -1 less its ending's class for others."""
        get = self._places.get
        found = np.fromiter((get(w, -1) for w in words), dtype=np.int64, count=len(words))
        for i in np.flatnonzero(found < 0):
            found[i] = -1 - _ending(words[i])
        return found

    def coded(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The network's input, class and member of each word."""
        other = -1 - places
        shared = places >= 0
        at = np.where(shared, places, 0)
        return (
            np.where(shared, self._inputs[at], OPEN_CLASSES * MEMBERS + other),
            np.where(shared, self._kinds[at], OPEN_CLASSES + other),
            np.where(shared, self._members[at], 0),
        )

    def network_scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of the classes and frequent words of each text.

        ``texts`` are places, each with the end's as the last.
        """
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        sizes = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order])
        inputs, kinds, members = self.coded(flat)
        starts = np.cumsum(sizes) - sizes
        totals = np.zeros(len(texts))
        begin = self.coded(self.places([END.encode()]))[0][0]
        state = np.zeros((len(texts), self.network.shape.hidden), np.float32)
        for at in range(0, int(sizes[0]), WINDOW):
            rows = int(np.searchsorted(-sizes, -at))  # longer texts come first
            steps = min(WINDOW, int(sizes[0]) - at)
            cell = starts[:rows] + at + np.arange(steps)[:, None]
            real = at + np.arange(steps)[:, None] < sizes[:rows]
            cell = np.where(real, cell, 0)
            before = inputs[cell - 1]
            if at == 0:
                before[0] = begin
            states = self.network.advance(state[:rows], before)
            state = states[-1]
            found = self.network.log_probabilities(states[real], kinds[cell[real]], members[cell[real]])
            totals[:rows] += np.bincount(np.broadcast_to(np.arange(rows), real.shape)[real], found, rows)
        result = np.empty(len(texts))
        result[order] = totals
        return result


def _classes(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class and member of the words that are these inputs of the network."""
    ending = inputs - OPEN_CLASSES * MEMBERS
    return np.where(ending < 0, inputs // MEMBERS, OPEN_CLASSES + ending), np.where(ending < 0, inputs % MEMBERS, 0)


def _shards(docs: DataFrame, model: LanguageModel) -> DataFrame | None:
    """All documents as the network's inputs, one row a shard; none without documents."""
    number = -(-docs.count() // SHARD_DOCUMENTS)
    if not number:
        return None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            words = ([*text.as_py().lower().split(), END.encode()] for text in batch["text"])
            inputs = [model.coded(model.places(w))[0].astype(np.int16).tobytes() for w in words]
            yield pa.RecordBatch.from_arrays([batch["place"], pa.array(inputs, pa.binary())], ["place", "inputs"])

    def joined(table: pa.Table) -> pa.Table:
        return pa.table({"inputs": pa.array([b"".join(table.sort_by("place")["inputs"].to_pylist())], pa.binary())})

    # By id and text, so that copies of a text are spread and the shards don't depend on the files.
    placed = _texts(docs, F.xxhash64("doc_id", "text").alias("place")).mapInArrow(coded, "place bigint, inputs binary")
    return materialize(placed.groupBy(F.pmod("place", F.lit(number)).alias("shard")).applyInArrow(joined, "inputs binary"), "shards")


def _fit_network(network: GatedNetwork, shards: DataFrame) -> None:
    """Let every shard learn from the same weights, and go on from their average."""
    scale = 2.0**32  # whole numbers add up to the same sum in any order

    for part in range(ROUNDS):
        shared = shards.sparkSession.sparkContext.broadcast(network)

        def learned(shard) -> tuple[int, dict]:
            own = deepcopy(shared.value)
            words = np.frombuffer(shard["inputs"], np.int16)
            steps = max(2, -(-len(words) // STREAMS))
            inputs = np.resize(words, STREAMS * steps).reshape(STREAMS, steps).T
            kinds, members = _classes(inputs)
            passes = -(-LEAST_STEPS * WINDOW // steps)
            own.learn(inputs[:-1], kinds[1:], members[1:], passes, part=part, parts=ROUNDS)
            return 1, {k: np.rint(w * scale).astype(np.int64) for k, w in own.weights.items()}

        number, total = shards.rdd.map(learned).treeReduce(lambda a, b: (a[0] + b[0], {k: w + b[1][k] for k, w in a[1].items()}))
        network.weights = {k: (w / (number * scale)).astype(np.float32) for k, w in total.items()}


def fit_language_model(docs: DataFrame, counts: DataFrame) -> LanguageModel:
    """Fit the model to ``docs``, of which ``counts`` holds the word counts.

    Totals are over all words, and the network learns from every document.
    """
    totals = counts.agg(F.sum("count"), F.count("*")).first()
    first = F.when(F.col("word") == END, 0).otherwise(1)  # the end is always shared
    top = counts.orderBy(first, F.desc("count"), "word").limit(SHARED_WORDS).toArrow()
    words = [w.encode() for w in top["word"].to_pylist()] or [END.encode()]
    numbers = np.array(top["count"].to_pylist() or [0])
    ending = F.pmod(F.xxhash64(F.right("word", F.lit(2))), F.lit(ENDINGS))
    by_ending = counts.groupBy(ending.alias("ending")).agg((F.sum("count") + F.count("*")).alias("total")).collect()
    ending_totals = np.ones(ENDINGS)
    for r in by_ending:
        ending_totals[r["ending"]] += r["total"]
    for word, number in zip(words[: OPEN_CLASSES * MEMBERS], numbers if len(top) else []):
        ending_totals[_ending(word)] -= number + 1

    shape = Shape(OPEN_CLASSES * MEMBERS + ENDINGS, OPEN_CLASSES + ENDINGS, OPEN_CLASSES, MEMBERS)
    model = LanguageModel(words, numbers, totals[0] or 0, totals[1], ending_totals, GatedNetwork(shape))
    shards = _shards(docs, model)
    if shards is not None:
        _fit_network(model.network, shards)
    return model


def score_documents(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """The probability of every row of ``docs`` by the model and by word counts alone.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens that were
    counted), ``train_tokens``, ``base_score`` (sum of log10 of each token's smoothed share
    of all counts) and ``score`` (log10 of the model's probability).  Null texts count as
    empty, and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["n_tokens", "n_shared", "base", "model"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        end = model.places([END.encode()])
        logs = np.log10(model.counts + 1)
        per_token = np.log10(model.train_tokens + model.vocabulary + 1)
        endings = np.log10(model.ending_totals)
        for batch in (b.slice(at, _SCORED_AT_ONCE) for b in batches for at in range(0, b.num_rows, _SCORED_AT_ONCE)):
            split = [t.as_py().lower().split() for t in batch["text"]]
            places = [np.append(model.places(words), end) for words in split]
            network = model.network_scores(places) / np.log(10) if places else []
            rows: list[tuple] = []
            for found, words, by_network in zip(places, split, network):
                known = found[found >= 0]
                counted = logs[known].sum()
                _, kinds, _ = model.coded(found)
                by_count = logs[known[known >= OPEN_CLASSES * MEMBERS]].sum() - endings[kinds[kinds >= OPEN_CLASSES] - OPEN_CLASSES].sum()
                others = [words[i] for i in np.flatnonzero(found < 0)]
                rows.append((len(found), int((model.counts[known] > 0).sum()), counted - len(found) * per_token, by_network + by_count, others))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(list(c), k) for c, k in zip(columns, kinds))], ["doc_id", *names, "others"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens bigint, n_shared bigint, base double, model double, others array<string>"
    read = _texts(docs, "doc_id").mapInArrow(scored, schema).withColumn("row", F.monotonically_increasing_id())
    read = materialize(read, "scores")
    other = read.select("row", F.explode("others").alias("word")).join(counts, "word")
    found = other.groupBy("row").agg(F.count("*").alias("n_other"), F.sum(F.log10(F.col("count") + 1)).alias("counted"))
    counted = F.coalesce("counted", F.lit(0.0))
    return read.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_shared") + F.coalesce("n_other", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + counted).alias("base_score"),
        (F.col("model") + counted).alias("score"),
    )
