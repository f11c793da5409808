"""Benchmark passages inside documents, found under small edits.

Texts are compared as words without case and punctuation. Every document window as long as
a benchmark item is embedded by a random walk that reads a word, writes it out and, as a
hash of the word decides, moves on or stays (the CGK embedding): windows at a small edit
distance agree in most places. Several samples of places, over several walks, are looked up
among the items' own samples; matches are verified by their exact edit distance.

The longer a window, the fewer samples agree at the same share of edits. So long items are
looked up by several pieces: one of them has at most the whole item's share of edits. Each piece
found leads to a comparison with the whole item.

Windows that share too few word pairs with the items to be within the distance at all are
passed over before the walk.

Documents are searched in the scan's own tasks, without a shuffle. Items are broadcast in
blocks of bounded size, one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtables.llm.common import folded_words, mix64, segments

#: Least similarity: 1 - edits / words of the item.
SIMILARITY = 0.8
#: Walks, samples of each walk and places in a sample; more of either find more edited passages.
WALKS, SAMPLES, PLACES = 6, 10, 2
#: Samples that must agree before a window is compared; common words alone rarely reach it.
AGREED = 5
#: Words in one piece of an item at most; pieces of this length are found as surely as short items.
PIECE_WORDS = 60
#: Windows come in lengths that grow by this factor; an item counts by as many of its first words.
LENGTH_STEP = 1.15
#: Items, and bytes of their text, in one broadcast at most.
BLOCK_ITEMS, BLOCK_BYTES = 20_000, 16 << 20
#: Characters of text searched at a time.
BATCH_CHARS = 2 << 20
FILTER_BITS = 22

MATCHES = "array<struct<item_id: bigint, similarity: double, first_word: int>>"


def embed(words: np.ndarray, starts: np.ndarray, length: int, walk: int) -> np.ndarray:
    """Random walks over the windows ``words[start : start + length]``, one row each."""
    steps = 2 * length  # every second step moves on, so that most of the window is read
    at, out = np.zeros(len(starts), np.int64), np.zeros((steps, len(starts)), np.uint64)
    factors = mix64(np.arange(steps) + (walk << 32)) | np.uint64(1)
    with np.errstate(over="ignore"):
        for step, factor in enumerate(factors):
            inside = at < length
            word = np.where(inside, words[np.minimum(starts + at, len(words) - 1)], 0)
            out[step] = word
            at += (word * factor >> np.uint64(63)).astype(np.int64) | ~inside
    return out.T


def samples(embedded: np.ndarray, walk: int) -> np.ndarray:
    """A hash of each sample of places, one column for each sample."""
    length = embedded.shape[1]
    rng = np.random.default_rng([walk, length])
    with np.errstate(over="ignore"):
        return np.stack([
            mix64(embedded[:, rng.integers(0, length, PLACES)]
                  @ (mix64(np.arange(PLACES) + 1) | np.uint64(1)) + np.uint64(s)) for s in range(SAMPLES)], axis=1)


def edits(item: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int]:
    """Fewest edits between the item and any part of the region, and where that part ends.

    The fewest edits never fall from one word of the item to the next, so the count stops once
    it is above ``most``.
    """
    steps = np.arange(len(region) + 1)
    row, new = np.zeros((2, len(region) + 1), np.int64)
    for i, differs in enumerate(item[:, None] != region, 1):
        new[0] = i
        np.minimum(row[1:] + 1, row[:-1] + differs, out=new[1:])
        new -= steps
        np.minimum.accumulate(new, out=row)
        row += steps
        if i % 8 == 0 and row.min() > most:
            break
    return int(row.min()), int(row.argmin())


class Items:
    """A block of benchmark items, ready to be searched for."""

    def __init__(self, rows: list[tuple[int, str]], similarity: float = SIMILARITY):
        self.similarity = similarity
        bags = [(i, folded_words(t or "")) for i, t in rows]
        bags = [(i, w) for i, w in bags if w]
        self.ids = [i for i, _ in bags]
        self.codes = {w: c for c, w in enumerate(sorted({w for _, bag in bags for w in bag}), 1)}
        #: Each word's symbol; the first stands for all words that no item has.
        self.symbols = mix64(np.arange(1, len(self.codes) + 2))
        self.words = [self.symbols[[self.codes[w] for w in bag]] for _, bag in bags]
        #: Item, first word and end of each piece; short items are one piece.
        self.pieces = [(k, len(w) * i // n, len(w) * (i + 1) // n) for k, w in enumerate(self.words)
                       for n in [-(-len(w) // PIECE_WORDS)] for i in range(n)]
        lengths = [end - first for _, first, end in self.pieces]
        sizes, size = [], float(min(lengths, default=1))
        while size <= max(lengths, default=0):
            sizes.append(int(size))
            size = max(size + 1, size * LENGTH_STEP)
        self.groups: dict[int, tuple[int, list]] = {}
        #: Word pairs of the items, and those that an item repeats within a few words.
        self.pairs, self.repeated = np.zeros((2, 1 << FILTER_BITS), bool)
        for length, limit in zip(sizes, [*sizes[1:], np.inf]):
            own = [p for p, n in enumerate(lengths) if length <= n < limit]
            if not own:
                continue
            flat = np.concatenate([self.words[k][first:first + length] for k, first, _ in map(self.pieces.__getitem__, own)])
            hashes = [samples(embed(flat, np.arange(len(own)) * length, length, w), w) for w in range(WALKS)]
            order = [np.argsort(h, axis=0, kind="stable") for h in hashes]
            # Word pairs that an edited piece still shares with its window: an edit costs two at most.
            least = min(length - 1 - 2 * self.allowed(lengths[p]) for p in own)
            self.groups[length] = (least, [(np.take_along_axis(h, o, 0), np.array(own)[o])
                                           for h, o in zip(hashes, order)])
        for w in self.words:
            self.pairs[self._pair(w)] = True
            self.repeated[self._pair(w)[self._stutters(w)]] = True

    @staticmethod
    def _pair(words: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (words[:-1] * np.uint64(3) + words[1:]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FILTER_BITS)

    def _stutters(self, words: np.ndarray) -> np.ndarray:
        """Which word pairs also stand up to three places earlier."""
        pair = self._pair(words)
        again = np.zeros(len(pair), bool)
        for back in (1, 2, 3):
            again[back:] |= pair[back:] == pair[:-back]
        return again

    def allowed(self, length: int) -> int:
        """Most edits that leave an item of so many words similar enough."""
        return int((1 - self.similarity) * length + 1e-9)

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of (start, piece) whose samples agree."""
        pair = self._pair(words)
        # Texts that repeat a few words on and on would pass by their number of pairs alone.
        common = (self.pairs[pair] & (words[:-1] != self.symbols[0]) & (words[1:] != self.symbols[0])
                  & (~self._stutters(words) | self.repeated[pair]))
        seen = np.append(0, np.cumsum(common))
        found = [np.empty(0, np.int64)]
        for length, (least, tables) in self.groups.items():
            starts = np.arange(len(words))
            ends = np.minimum(starts + length - 1, len(seen) - 1)
            starts = starts[seen[ends] - seen[starts] >= least]
            if not len(starts):
                continue
            for walk, (hashes, pieces) in enumerate(tables):
                own = samples(embed(words, starts, length, walk), walk)
                for s in range(SAMPLES):
                    low = np.searchsorted(hashes[:, s], own[:, s])
                    many = np.searchsorted(hashes[:, s], own[:, s], side="right") - low
                    found.append(np.repeat(starts, many) * len(self.pieces) + pieces[segments(low, many), s])
        pairs, agreed = np.unique(np.concatenate(found), return_counts=True)
        pairs = pairs[agreed >= AGREED]
        return zip((pairs // len(self.pieces)).tolist(), (pairs % len(self.pieces)).tolist())

    def search(self, texts: list[str]) -> list[list[dict]]:
        """For each text its items with similarity and the first word's position, by item."""
        get, codes, counts = self.codes.get, [], []
        for text in texts:
            words = folded_words(text)
            codes += [get(w, 0) for w in words]
            codes.append(0)  # keeps neighbouring texts apart
            counts.append(len(words) + 1)
        out: list[list[dict]] = [[] for _ in texts]
        if not self.ids or len(codes) < 2:
            return out
        words, ends = self.symbols[codes], np.cumsum(counts)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for start, piece in self.candidates(words):
            item, before, end = self.pieces[piece]
            text, own = int(np.searchsorted(ends, start, side="right")), self.words[item]
            slack = self.allowed(len(own))
            # Edits before a piece move it as well.
            reach = slack + (self.allowed(end - before) if before else 0)
            start -= before
            known = best.get((text, item))
            if known and (known[0] == 0 or start <= known[2] + slack):
                continue
            first = int(ends[text]) - counts[text]
            low = max(first, start - reach)
            count, end = edits(own, words[low:min(int(ends[text]) - 1, start + len(own) + reach)], slack)
            if count <= slack and (not known or count < known[0]):
                best[text, item] = (count, max(0, low + end - len(own) - first), start)
        for (text, item), (count, at, _) in sorted(best.items()):
            out[text].append({"item_id": self.ids[item], "similarity": 1 - count / len(self.words[item]),
                              "first_word": at})
        return out


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's ``item_id, text`` rows in blocks small enough to broadcast."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        if len(block) >= BLOCK_ITEMS or size > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text or "")
    yield block


def matches(docs: DataFrame, items: list[tuple[int, str]], similarity: float = SIMILARITY) -> Column:
    """The items of a block that the ``text`` column holds, as an array of ``MATCHES``.

    Items and texts without words (null or empty) match nothing; an item that occurs several
    times in a text is reported once, at its most similar place.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Items(items, similarity))

    @F.pandas_udf(MATCHES)
    def find(text: pd.Series) -> pd.Series:
        out, batch, size = [], [], 0
        for t in text:
            batch.append(t)
            size += len(t)
            if size >= BATCH_CHARS:
                out += shared.value.search(batch)
                batch, size = [], 0
        return pd.Series(out + shared.value.search(batch), dtype=object)

    return find.asNondeterministic()(F.coalesce("text", F.lit("")))


def leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, item_id, similarity, first_word`` for every benchmark item in a document.

    Documents without a leak have no row. Repeated documents repeat their rows.
    """
    found = None
    for block in item_blocks(benchmark):
        part = (docs.select("doc_id", matches(docs, block, similarity).alias("found"))
                .select("doc_id", F.inline("found")))
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark item."""
    for block in item_blocks(benchmark):
        docs = docs.filter(F.size(matches(docs, block, similarity)) == 0)
    return docs
