"""Language-model scores of texts by online logistic mixing of bit predictors.

A text is a sequence of words, and each word a sequence of bits: the way down a Huffman tree
of the training text's frequent words. Every bit is predicted by several contexts (none, the
word before, the two before, the one before last), each with hashed counts from all training
texts. Logistic mixing combines them with weights gated by how much the contexts have seen,
and a last stage adapts the result to what such predictions were worth. Both are learned
online in every task over all its training text, then averaged by the bits seen.
Words outside the tree take its escape leaf and are then known from their own count or
spelled out by a second such model, whose contexts are the bytes before.

The tree's words, of which there is a fixed number, and the context tables, which have a
fixed size, are broadcast. All other words are joined by word; each has a small share of the
text, so no key is hot.
"""

from __future__ import annotations

import heapq
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtables.llm.common import mix64, segments, shuffle_partitions, text_bytes, training_row
from pitchtables.session import stored

#: Words of the tree besides the end, at most; each occurs at least twice in the training texts.
FREQUENT = 65_535
#: Distinct words a task counts before it passes them on.
HELD_WORDS = 400_000
#: Bits of the slot numbers in a context's table, for words and for spelling.
WORD_SLOTS, LETTER_SLOTS = 20, 16
#: How many bytes back the contexts of the spelling reach.
ORDERS = (1, 2, 3, 4, 6)
#: Bits a task learns mixing weights from, at least, where the rows hold that many; too few hardly move them.
LEARNED_BITS = 10_000_000
#: Words, or bytes of words, whose bits are worked on at a time; their arrays stay in the cache.
CHUNK = 1024
#: Counters in one row of a table on its way to the sum.
PART = 1 << 14
END = b""  # the end of a text; no word is empty
#: Spreads the numbers of tree nodes over all 64 bits.
MIXED = np.uint64(0x9E3779B97F4A7C15)
#: Multiplies hashed contexts; the highest bits are the slot.
SPREAD = 0xD6E8FEB86659FD93
#: Levels of the tree whose counts lie side by side in a context's table, so that one access to memory brings them all.
LEVELS = 3


class Shared:
    """A broadcast object whose class need not be installed on the executors."""

    def __init__(self, spark: SparkSession, value):
        self.data, self.loaded = spark.sparkContext.broadcast(cloudpickle.dumps(value)), None

    @property
    def value(self):
        if self.loaded is None:
            self.loaded = cloudpickle.loads(self.data.value)
        return self.loaded


class BitModel:
    """Counts of bits in hashed contexts, mixed into one prediction for each bit."""

    def __init__(self, contexts: int, slots: int):
        self.shift = np.uint64(64 - slots)
        self.counts = np.zeros((contexts, 2 << slots), np.uint32)
        self.evidence = None
        self.weights = np.full((2 * contexts + 1, contexts), 1 / contexts, np.float32)
        self.worth = np.tile(np.linspace(-12, 12, 49, dtype=np.float32), (2 * contexts + 1, 1))
        self.met = np.zeros(len(self.weights)), np.zeros(self.worth.size)  # bits that each row or value was learned from

    def slots(self, keys: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Where a context and the bits so far (both hashed) are counted."""
        return ((keys + node) * np.uint64(SPREAD) >> self.shift).view(np.int64)

    def count(self, contexts: list[np.ndarray], node: np.ndarray, bit: np.ndarray) -> None:
        for table, keys in zip(self.counts, contexts):
            np.add.at(table, self.slots(keys, node) * 2 + bit, np.uint32(1))

    @staticmethod
    def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
        """Log-odds in steps of 1/500, near zero for few counts, above two bits for whether a context saw nothing, little or more.

        With 16 bits for both, more of the tables stays in the processor's cache.
        """
        odds = np.rint(np.clip(np.log((ones + 0.1) / (zeros + 0.1)), -16, 16) * 500).astype(np.int16)
        return odds << 2 | np.minimum((zeros + ones + 2) // 3, 2).astype(np.int16)

    def learner(self) -> BitModel:
        """A new model that learns from the bits counted here, each predicted as if it hadn't been counted."""
        own = BitModel(len(self.counts), 64 - int(self.shift))
        own.counts, own.evidence = None, np.empty(self.counts.shape, np.int16)
        for found, table in zip(own.evidence, self.counts):
            zeros, ones = table.reshape(-1, 2).T.astype(np.int64)
            found[::2] = self._evidence(np.maximum(zeros - 1, 0), ones)
            found[1::2] = self._evidence(zeros, np.maximum(ones - 1, 0))
        return own

    def freeze(self) -> BitModel:
        """Turn the counts into the evidence that scoring looks up."""
        self.evidence = np.array([self._evidence(*table.reshape(-1, 2).T.astype(np.int64)) for table in self.counts])
        self.counts = self.met = None
        return self

    def _look_up(self, places):
        """Log-odds by context, and how much all contexts saw."""
        odds, gate = [], np.int16(0)
        for table, at in zip(self.evidence, places):
            found = table[at]
            odds.append((found >> 2) * np.float32(1 / 500))
            gate = gate + (found & 3)
        return odds, gate.astype(np.int64)

    def learn(self, contexts: list[np.ndarray], node: np.ndarray, bit: np.ndarray) -> None:
        """Online gradient steps over the bits, short ones at first; only for a ``learner``."""
        odds, gates = self._look_up(self.slots(keys, node) * 2 + bit for keys in contexts)
        bit, step = bit.astype(np.float32), int(np.clip(self.met[0].sum() / 256, 512, 4096))
        for i in range(0, len(bit), step):
            x, gate, b = [o[i:i + step] for o in odds], gates[i:i + step], bit[i:i + step]
            mixed, at, part = self._mix(x, gate)
            hits = np.bincount(gate, minlength=len(self.weights))
            error = b - 1 / (1 + np.exp(-mixed))
            for k, own in enumerate(x):
                self.weights[:, k] += step / 25_600 * np.bincount(gate, error * own, len(hits)) / (hits + 8)
            error = b - 1 / (1 + np.exp(-self._adapted(at, part)))
            near = at + (part >= 0.5)
            times = np.bincount(near, minlength=self.worth.size)
            self.worth += (0.5 * np.bincount(near, error, self.worth.size) / (times + 16)).reshape(self.worth.shape)
            for met, new in zip(self.met, (hits, times)):
                met += new

    def _mix(self, odds, gate: np.ndarray):
        """Mixed log-odds, and their place in the last stage: a knot and the way to the next one."""
        mixed = np.clip(sum(x * w[gate] for x, w in zip(odds, np.ascontiguousarray(self.weights.T))), -11.99, 11.99)
        place = (mixed + 12) * 2
        low = place.astype(np.int64)
        return mixed, gate * 49 + low, place - low.astype(place.dtype)

    def _adapted(self, at: np.ndarray, part: np.ndarray) -> np.ndarray:
        worth = self.worth.ravel()
        return worth[at] * (1 - part) + worth[at + 1] * part

    def score(self, contexts: list[np.ndarray], node: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """log10 probability of each bit."""
        mixed, at, part = self._mix(*self._look_up(self.slots(keys, node) for keys in contexts))
        final = (mixed + self._adapted(at, part)) * (0.5 - bit.astype(np.float32))  # log-odds of the other bit
        return np.log1p(np.exp(final)).astype(float) / -np.log(10)


class Tree:
    """Huffman tree of frequent words; leaf 0 stands for all others."""

    def __init__(self, ends: int, counts: dict[bytes, int], others: int):
        counts = {END: ends} | counts
        self.leaves = {w: i for i, w in enumerate(counts, 1)}
        self.n = np.array([0, *counts.values()])
        size = len(self.n)
        heap = [(n, i) for i, n in enumerate([others, *counts.values()])]
        heapq.heapify(heap)
        above, side = np.zeros(2 * size - 1, np.int64), np.zeros(2 * size - 1, np.int64)
        for node in range(size, 2 * size - 1):
            (n, a), (m, b) = heapq.heappop(heap), heapq.heappop(heap)
            above[a] = above[b] = node
            side[b] = 1
            heapq.heappush(heap, (n + m, node))
        depth, place = np.zeros((2, 2 * size - 1), np.int64)
        top = np.arange(2 * size - 1)   # the node whose slot comes first, ``place`` slots before
        for node in range(2 * size - 3, -1, -1):
            depth[node] = depth[above[node]] + 1
            if depth[node] % LEVELS:
                top[node], place[node] = top[above[node]], 2 * place[above[node]] + 1 + side[node]
        next_slot = np.uint64((pow(SPREAD, -1, 1 << 64) << 64 - WORD_SLOTS) % (1 << 64))
        number = top.astype(np.uint64) * MIXED + place.astype(np.uint64) * next_slot
        self.length = depth[:size]
        self.start = np.cumsum(self.length) - self.length
        self.node, self.bit = np.zeros((2, int(self.length.sum())), np.int64)
        at, place = np.arange(size), self.start + self.length - 1
        while len(at):
            self.node[place], self.bit[place] = above[at], side[at]
            at, place = above[at], place - 1
            inside = at < 2 * size - 2
            at, place = at[inside], place[inside]
        self.node = number[self.node]

    def read(self, words: list[bytes]) -> np.ndarray:
        return np.array([self.leaves.get(w, 0) for w in words], np.int64)

    def runs(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word with the word before and the one before that.

        The words are those of whole texts with their ends; nothing reaches across an end.
        """
        end = self.leaves[END]
        before = np.append(end, leaves[:-1])
        earlier = np.append(end, before[:-1])
        earlier[before == end] = end
        return leaves, before, earlier

    def distinct_runs(self, leaves: np.ndarray):
        """The runs that differ, and which of them each word has."""
        own, before, earlier = self.runs(leaves)
        runs, which = np.unique(own | before << 20 | earlier << 40, return_inverse=True)
        return (runs & 0xFFFFF, runs >> 20 & 0xFFFFF, runs >> 40), which

    def bits(self, leaves: np.ndarray, before: np.ndarray, earlier: np.ndarray):
        """``contexts, node, bit`` of the bits of all words in their runs and each word's first bit, by chunks of words."""
        keys = [np.zeros(len(leaves), np.uint64), mix64(before + (1 << 40)),
                mix64(before + (earlier << 20) + (2 << 40)), mix64(earlier + (3 << 40))]
        for i in range(0, len(leaves), CHUNK):
            own = leaves[i:i + CHUNK]
            length = self.length[own]
            at = segments(self.start[own], length)
            yield [np.repeat(k[i:i + CHUNK], length) for k in keys], self.node[at], self.bit[at], np.cumsum(length) - length


def letter_bits(words: list[bytes]):
    """``contexts, node, bit, word`` of the bits of all words, closing spaces included, by chunks of bytes."""
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)[1:] if words else np.zeros(0, np.uint8)
    length = np.array([len(w) + 1 for w in words], np.int64)
    for i in range(0, len(data), CHUNK):
        low = max(0, i - max(ORDERS))
        own = data[low:i + CHUNK].astype(np.uint64)
        word = np.searchsorted(np.cumsum(length), np.arange(low, low + len(own)), side="right")
        past, keys = np.zeros(len(own), np.uint64), []
        for back in range(1, max(ORDERS) + 1):
            inside = np.append(np.zeros(min(back, len(own)), bool), word[back:] == word[:-back])
            past = past * np.uint64(257) + np.where(inside, np.roll(own, back) + np.uint64(1), np.uint64(0))
            if back in ORDERS:
                keys.append(np.repeat(mix64(past + np.uint64(back << 56))[i - low:], 8))
        own = own[i - low:].astype(np.int64)[:, None]
        places = np.arange(8)
        node = ((1 << places) + (own >> (8 - places))).ravel().astype(np.uint64) * MIXED
        yield keys, node, (own >> (7 - places) & 1).ravel(), np.repeat(word[i - low:], 8)


def _count_words(batches):
    """Occurrences of each word in training rows; words of other rows count 0."""
    found: Counter = Counter()

    def out():
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                          names=["word", "n"])
    for batch in batches:
        for text, trains in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = text.lower().split()
            words.append(END)
            if trains:
                found.update(words)
            else:
                for w in words:
                    found.setdefault(w, 0)
            if len(found) > HELD_WORDS:
                yield out()
                found = Counter()
    yield out()


def _summed(rows: DataFrame, bits, model: BitModel) -> BitModel:
    """Fill the model's tables: the ``bits(values)`` are counted in each task, then one sum for each part."""
    shape, slots = model.counts.shape, 64 - int(model.shift)

    def tables(batches):
        own, used = BitModel(shape[0], slots), False
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                for contexts, node, bit, *_ in bits(batch.column(0).slice(i, 1024).to_pylist()):
                    own.count(contexts, node, bit)
                used = True
        for i, part in enumerate(own.counts.reshape(-1, PART) if used else ()):
            at = np.flatnonzero(part)  # a small partition fills few counters
            if len(at):
                yield row(i, at, part[at])

    def add(batches):
        total = {}
        for batch in batches:
            for part, at, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total.setdefault(part, np.zeros(PART, np.uint64))[np.frombuffer(at, np.uint16)] += np.frombuffer(counts, np.uint32)
        for part, counts in total.items():
            at = np.flatnonzero(counts)
            yield row(part, at, np.minimum(counts[at], 0xFFFFFFFF))

    def row(part, at, counts):
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([at.astype(np.uint16).tobytes()], pa.binary()),
             pa.array([counts.astype(np.uint32).tobytes()], pa.binary())], names=["part", "at", "counts"])

    kind, flat = "part int, at binary, counts binary", model.counts.reshape(-1, PART)
    for r in (rows.mapInArrow(tables, kind).repartition(shuffle_partitions(rows), "part")
              .mapInArrow(add, kind).collect()):  # the tables, whose size is fixed
        flat[r.part, np.frombuffer(r.at, np.uint16)] = np.frombuffer(r.counts, np.uint32)
    return model


def _learned(rows: DataFrame, bits, model: BitModel, expected: int) -> BitModel:
    """Learn the model's mixing from the ``bits(values)`` of all rows, about ``expected`` in all."""
    learner = Shared(rows.sparkSession, model.learner())

    def learn(batches):
        own = learner.value
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                for contexts, node, bit, *_ in bits(batch.column(0).slice(i, 1024).to_pylist()):
                    own.learn(contexts, node, bit)
        met = np.concatenate([np.repeat(own.met[0], own.weights.shape[1]), own.met[1]])
        at = np.flatnonzero(met)
        values = np.concatenate([own.weights.ravel(), own.worth.ravel()]).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(met[at]), pa.array((values * met)[at])],
                                         names=["place", "met", "value"])

    found = (rows.coalesce(max(1, expected // LEARNED_BITS)).mapInArrow(learn, "place bigint, met double, value double")
             .groupBy("place").agg((F.sum("value") / F.sum("met")).alias("value")).collect())  # one row for each weight
    for r in found:
        part, at = (model.weights, r.place) if r.place < model.weights.size else (model.worth, r.place - model.weights.size)
        part.flat[at] = r.value
    return model


def score_texts(docs: DataFrame, trains=None) -> DataFrame:
    """Score every ``doc_id, text`` row with a model of the rows where ``trains`` holds.

    A text is its words (runs without ASCII white space, A-Z lower-cased) and one end. Returns
    ``doc_id``, ``n_tokens`` (ends included), ``n_known`` (tokens met in training), ``train_tokens``,
    ``base_score`` (log10 of the smoothed shares of the text's tokens), ``score`` (the
    model's log10 probability) and ``bits_per_byte``. A null text is an empty one, of which only
    the end counts; repeated rows stay apart. Without training rows every word is unknown.
    """
    spark = docs.sparkSession
    trains = training_row(fold=1) if trains is None else trains
    texts = docs.select("doc_id", text_bytes().alias("text"), trains.alias("trains"))
    words = stored(texts.select("text", "trains").mapInArrow(_count_words, "word binary, n bigint")
                   .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    known = words.where("n > 0")
    spelled = known.where(F.length("word") > 0)
    ends = F.sum(F.when(F.length("word") == 0, F.col("n")))
    once = F.sum(((F.col("n") == 1) & (F.length("word") > 0)).cast("long"))
    total, distinct, ends, once = (x or 0 for x in known.agg(F.sum("n"), F.count(F.lit(1)), ends, once).first())
    frequent = {bytes(r.word): r.n for r in spelled.where("n > 1").orderBy(F.desc("n"), "word").limit(FREQUENT).collect()}
    others = total - ends - sum(frequent.values())
    tree = Tree(ends, frequent, others)
    shared_tree = Shared(spark, tree)

    def text_bits(values):
        tree = shared_tree.value
        return tree.bits(*tree.runs(tree.read([w for t in values for w in (*t.lower().split(), END)])))

    trained, spelled = texts.where("trains").select("text"), spelled.select("word")
    model = _summed(trained, text_bits, BitModel(4, WORD_SLOTS))
    _learned(trained, text_bits, model, int(tree.n @ tree.length + others * tree.length[0]))
    spelling = _summed(spelled, letter_bits, BitModel(len(ORDERS), LETTER_SLOTS))
    _learned(spelled, letter_bits, spelling, 64 * distinct)
    shared, letters = Shared(spark, model.freeze()), Shared(spark, spelling.freeze())
    unknown = (once + 1) / (others + 2)  # share of words that are new when they come, of those outside the tree

    def rate(batches):
        leaves = shared_tree.value.leaves
        for batch in batches:
            rare = [(w, n) for w, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if w not in leaves]
            if rare:
                own, n = zip(*rare)
                spell = np.zeros(len(own))
                for contexts, node, bit, word in letter_bits(own):
                    spell += np.bincount(word, letters.value.score(contexts, node, bit), len(own))
                seen = np.log10(np.maximum((1 - unknown) * np.array(n) / max(others, 1), 1e-300))
                value = np.logaddexp(seen * np.log(10), (np.log10(unknown) + spell) * np.log(10)) / np.log(10)
                value = np.where(np.array(n) > 0, value, np.log10(unknown) + spell)
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), pa.array(n, pa.int64()), pa.array(value)],
                                                 names=["word", "n", "value"])

    rated = stored(words.mapInArrow(rate, "word binary, n bigint, value double"), "word-scores")
    scale = total + 0.5 * (distinct + 1)

    def look_up(batches):
        tree, task, row = shared_tree.value, TaskContext.get().partitionId() << 40, 0
        base = np.log10((tree.n + 0.5) / scale)
        base[0] = 0
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                data = part.column(1).to_pylist()
                tokens = [[*t.lower().split(), END] for t in data]
                length = np.array([len(t) for t in tokens])
                first = np.cumsum(length) - length
                leaves = tree.read([w for t in tokens for w in t])
                runs, which = tree.distinct_runs(leaves)    # a run that repeats is scored once
                value = np.concatenate([np.add.reduceat(shared.value.score(contexts, node, bit), at)
                                        for contexts, node, bit, at in tree.bits(*runs)])[which]
                rare = [Counter(t[k] for k in np.flatnonzero(leaves[a:a + len(t)] == 0)) for t, a in zip(tokens, first)]
                columns = [np.arange(row, row + len(data)) + task, part.column(0), length, [len(t) for t in data],
                           np.add.reduceat((tree.n[leaves] > 0).astype(np.int64), first),
                           np.add.reduceat(base[leaves], first), np.add.reduceat(value, first),
                           [list(r) for r in rare], [list(r.values()) for r in rare]]
                row += len(data)
                kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.list_(pa.binary()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, kinds)],
                    names=["row", "doc_id", "n_tokens", "bytes", "n_known", "base", "value", "words", "times"])

    rows = stored(texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        look_up, "row bigint, doc_id bigint, n_tokens bigint, bytes bigint, n_known bigint, base double, value double, "
                 "words array<binary>, times array<bigint>"), "text-words")
    rare = (rows.select("row", F.explode(F.arrays_zip("words", "times")).alias("w"))
            .select("row", F.xxhash64("w.words").alias("key"), F.col("w.times").alias("k")))
    others = rated.select(F.xxhash64("word").alias("key"), "n", F.col("value").alias("v"))
    sums = (rare.join(others, "key").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("k")).otherwise(0)).alias("more_known"),
        F.sum(F.col("k") * F.log10((F.col("n") + 0.5) / scale)).alias("more_base"), F.sum(F.col("k") * F.col("v")).alias("more")))
    score = F.col("value") + F.coalesce("more", F.lit(0.0))
    return rows.join(sums, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), score.alias("score"),
        (-score / float(np.log10(2)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"))
