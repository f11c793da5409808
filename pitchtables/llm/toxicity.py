"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Every word of a text counts. Inverse document frequencies come from the whole table, and words
that toxic and other examples use alike weigh less, so that a few telling words in a long text
decide which examples are near. The examples lie in blocks of an inverted index. The lists of
scarce words are short and always read. For the words that many examples share, each block's
highest weights give a bound on what they can add, and only blocks that may still hold a nearest
example of some text are looked at, for a batch of texts together. So the neighbours are exact. They
vote by distance, all of equal distance alike. What a share of votes is worth is learned from the
examples themselves, each scored by the others, which calibrates the scores.

At most ``max_labelled`` labelled rows are collected, as numbers, and broadcast; every document is
scored in the scan's own tasks. Document frequencies are summed up by Spark for the examples' words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtables.llm.byte_words import ALPHANUMERIC, LOWER, WordHasher, slices
from pitchtables.llm.common import segments, text_bytes, training_row

#: Labelled rows that the model is fitted on, at most (the lowest by a hash of the id).
MAX_LABELLED = 2048
NEIGHBOURS = 9
BLOCK = 32
#: Words in more than this share of the examples have block bounds.
SHARED = 1 / 32
#: Texts compared together.
TEXTS = 64
#: Weight of a word that both kinds of examples use alike, and the standard errors from which a
#: difference between them counts in full.
PLAIN, TELLING = 0.05, 8.0
#: Cosines closer than this count as equal.
EQUAL = 1e-9
#: Document frequencies in one row on their way to the sum.
PART = 1 << 14

RESULT = ("doc_id bigint, score double, "
          "evidence array<struct<doc_id: bigint, similarity: double, toxic: int>>")


def bags(hasher: WordHasher, column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct word hashes of each text, ascending, and how often each occurs."""
    words, bounds = hasher.words(column)
    return [np.unique(words[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])]


def telling(examples: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Weight of each word by how unevenly the two kinds of examples use it.

    Repeated texts count once, or copies of one toxic text would make all its words telling.
    """
    _, first = np.unique([hash(words.tobytes()) for words, _ in examples], return_index=True)
    used = np.zeros((2, len(vocabulary)))
    for i in first:
        used[int(toxic[i]), np.searchsorted(vocabulary, examples[i][0])] += 1
    sizes = np.maximum(1, np.bincount(toxic[first], minlength=2))
    share = used.sum(0) / sizes.sum()
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / sizes).sum())
    return np.clip(np.abs(used[1] / sizes[1] - used[0] / sizes[0]) / error / TELLING, PLAIN, 1) ** 2


class Index:
    """Labelled examples by word, in blocks with their highest weights."""

    def __init__(self, vocabulary: np.ndarray, weight: np.ndarray, rare: float, ids: list,
                 examples: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, neighbours: int = NEIGHBOURS):
        self.vocabulary, self.weight, self.rare, self.neighbours = vocabulary, weight, rare, neighbours
        vectors = [self.vector(*e) for e in examples]
        # Examples that share their strongest word lie together, which keeps the bounds tight.
        strongest = [w[np.argmax(x)] if len(w) else -1 for w, x in vectors]
        order = np.lexsort((np.arange(len(examples)), strongest)) if examples else np.empty(0, np.int64)
        self.ids, self.toxic = [ids[i] for i in order], np.asarray(toxic, np.int64)[order]
        self.blocks = -(-len(order) // BLOCK)
        at = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        word = np.concatenate([vectors[i][0] for i in order]) if len(order) else np.empty(0, np.int64)
        value = np.concatenate([vectors[i][1] for i in order]) if len(order) else np.empty(0)
        # Words that many examples share: a full table, and its highest value in each block.
        shared = np.flatnonzero(np.bincount(word, minlength=len(vocabulary)) > SHARED * len(order))
        self.row = np.full(len(vocabulary), -1)
        self.row[shared] = np.arange(len(shared))
        table, common = np.zeros((len(shared), self.blocks * BLOCK)), self.row[word] >= 0
        table[self.row[word[common]], at[common]] = value[common]
        self.table = table.reshape(len(shared), self.blocks, BLOCK)
        self.highest = self.table.max(axis=2)       # of each word in each block
        # All others: lists of examples, word by word.
        at, word, value = at[~common], word[~common], value[~common]
        by_word = np.argsort(word, kind="stable")
        self.at, self.value = at[by_word], value[by_word]
        self.starts = np.searchsorted(word[by_word], np.arange(len(vocabulary) + 1))
        self.knots = np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def vector(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words that examples have, and their weights in a vector of length 1 over all words."""
        x = 1 + np.log(counts)
        if not len(self.vocabulary) or not len(words):
            return np.empty(0, np.int64), np.empty(0)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words
        x *= np.where(known, self.weight[at], self.rare)
        return at[known], x[known] / np.linalg.norm(x)

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], but: list[int] | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vector, the cosines and positions of its nearest examples, nearest first, with
        all that tie for the last place.

        Examples without a common word are never near. ``but`` names an example to leave out of each.
        """
        if not self.blocks:
            return [(np.empty(0), np.empty(0, np.int64))] * len(texts)
        words, weights = (np.concatenate(part) for part in zip(*texts))
        text = np.repeat(np.arange(len(texts)), [len(w) for w, _ in texts])
        size = self.starts[words + 1] - self.starts[words]
        lists = segments(self.starts[words], size)
        places = self.blocks * BLOCK
        cosine = np.bincount(np.repeat(text, size) * places + self.at[lists], self.value[lists] * np.repeat(weights, size),
                             len(texts) * places).astype(float).reshape(len(texts), self.blocks, BLOCK)
        query, common = np.zeros((len(texts), len(self.table))), self.row[words] >= 0
        query[text[common], self.row[words[common]]] = weights[common]
        if but is not None:
            cosine.reshape(len(texts), places)[np.arange(len(texts)), but] = -np.inf
        # No word takes anything away, so this many examples are at least so near.
        kth = min(self.neighbours, places)
        last = np.maximum(np.partition(cosine.reshape(len(texts), places), -kth, axis=1)[:, -kth], EQUAL)
        open_ = np.flatnonzero((cosine.max(axis=2) + query @ self.highest >= last[:, None] - EQUAL).any(axis=0))
        own = cosine[:, open_].reshape(len(texts), -1) + query @ self.table[:, open_].reshape(len(self.table), -1)
        at = (open_[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        kth = min(self.neighbours, own.shape[1])
        last = np.maximum(np.partition(own, -kth, axis=1)[:, -kth], 2 * EQUAL) if kth else last
        out = []
        for row, least in zip(own, last):
            found = np.flatnonzero(row >= least - EQUAL)
            found = found[np.argsort(-row[found], kind="stable")]
            out.append((row[found], at[found]))
        return out

    def votes(self, near: np.ndarray, place: np.ndarray) -> float:
        """Share of the votes for toxic, weighted by closeness; that of all examples without neighbours."""
        if not len(near):
            return float(self.toxic.mean()) if len(self.toxic) else 0.0
        weight = 1 / (1.05 - np.minimum(near, 1))
        return float(weight @ self.toxic[place] / weight.sum())

    def calibrate(self, examples: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Learn what shares of votes are worth: the rising steps that fit the examples' own labels best."""
        where = {i: at for at, i in enumerate(self.ids)}
        shares = np.array([self.votes(*near) for a in range(0, len(examples), TEXTS) for near in self.nearest(
            [self.vector(*e) for _, e in examples[a:a + TEXTS]], [where[i] for i, _ in examples[a:a + TEXTS]])])
        labels = self.toxic[[where[i] for i, _ in examples]]
        steps: list[list[float]] = []     # [sum of labels, number, sum of shares]
        for share in np.unique(shares):
            own = labels[shares == share]
            steps.append([float(own.sum()), len(own), share * len(own)])
            while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
                last = steps.pop()
                steps[-1] = [a + b for a, b in zip(steps[-1], last)]
        if steps:
            toxic, number, total = np.array(steps).T
            self.knots = total / number, toxic / number

    def scores(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[float, list[dict]]]:
        """Score and evidence of each text, given as words and their counts."""
        return [(float(np.interp(self.votes(near, place), *self.knots)),
                 [{"doc_id": self.ids[i], "similarity": min(1.0, c), "toxic": int(self.toxic[i])}
                  for c, i in zip(near[:self.neighbours].tolist(), place.tolist())])
                for a in range(0, len(texts), TEXTS) for near, place in self.nearest([self.vector(*t) for t in texts[a:a + TEXTS]])]


def _labelled(batches):
    hasher = WordHasher(ALPHANUMERIC, LOWER)
    for batch in batches:
        for a, b in slices(batch.column(1)):
            found = bags(hasher, batch.column(1).slice(a, b - a))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.array([w.tobytes() for w, _ in found], pa.binary()),
                 pa.array([c.astype(np.int32).tobytes() for _, c in found], pa.binary()), batch.column(2).slice(a, b - a)],
                names=["doc_id", "words", "counts", "toxic"])


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """Documents in the table, and how many hold each word of the sorted ``vocabulary``."""
    def count(batches):
        hasher, found = WordHasher(ALPHANUMERIC, LOWER), np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            found[-1] += batch.num_rows
            for a, b in slices(batch.column(0)):
                words, bounds = hasher.words(batch.column(0).slice(a, b - a))
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                own = np.flatnonzero(vocabulary[at] == words)
                pairs = np.unique((np.searchsorted(bounds, own, "right") - 1) * len(vocabulary) + at[own])
                found[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield from rows({i: found[i * PART:(i + 1) * PART] for i in range(-(-len(found) // PART))})

    def rows(parts):
        yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array([p.tobytes() for p in parts.values()], pa.binary())],
                                         names=["part", "counts"])

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
                counts = np.frombuffer(counts, np.int64)
                total[part] = total[part] + counts if part in total else counts
        if total:
            yield from rows(total)

    parts = (docs.select(text_bytes().alias("text")).mapInArrow(count, "part int, counts binary")
             .repartition("part").mapInArrow(add, "part int, counts binary").collect())  # one number for each word
    found = np.zeros(len(vocabulary) + 1, np.int64)
    for r in parts:
        found[r.part * PART:][:PART] = np.frombuffer(r.counts, np.int64)
    return int(found[-1]), found[:-1]


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Index:
    """Index labelled documents outside the held-out fold.

    ``docs`` has ``doc_id, text`` and ``labels`` ``doc_id, toxic``. Without toxic examples
    every document scores 0, also where there are no labels or documents at all.
    """
    chosen = (labels.filter(F.col("toxic").isNotNull() & training_row())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = (docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(_labelled, "doc_id bigint, words binary, counts binary, toxic int")
            .dropDuplicates(["doc_id"]).toArrow())
    ids, toxic = rows.column("doc_id").to_pylist(), (rows.column("toxic").to_numpy() == 1).astype(np.int64)
    examples = [(np.frombuffer(w.as_buffer(), np.uint64), np.frombuffer(c.as_buffer(), np.int32))
                for w, c in zip(rows.column("words"), rows.column("counts"))]
    vocabulary = np.unique(np.concatenate([w for w, _ in examples])) if examples else np.empty(0, np.uint64)
    if not len(vocabulary):
        return Index(vocabulary, np.empty(0), 1.0, ids, examples, toxic)
    total, found = document_frequencies(docs, vocabulary)
    idf = np.log((1 + total) / (1 + found)) + 1
    # A word that no example has is as rare as can be, and plain.
    index = Index(vocabulary, idf * telling(examples, toxic, vocabulary), (np.log((1 + total) / 2) + 1) * PLAIN ** 2, ids, examples, toxic)
    index.calibrate(list(zip(ids, examples)))
    return index


def toxicity(docs: DataFrame, index: Index) -> DataFrame:
    """``doc_id, score, evidence`` for every row, the evidence being the nearest examples.

    A text that shares no word with an example (an empty or null one included) has no evidence and
    scores what the share of toxic ones among all examples is worth. Repeated rows give repeated results, and
    an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(index))     # plain data; the class travels with the task
    kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))

    def run(batches):
        hasher, index = WordHasher(ALPHANUMERIC, LOWER), Index.__new__(Index)
        vars(index).update(shared.value)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                rows = index.scores(bags(hasher, batch.column(1).slice(a, b - a)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array([r[0] for r in rows], pa.float64()),
                     pa.array([r[1] for r in rows], kind)], names=["doc_id", "score", "evidence"])

    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(run, RESULT)
