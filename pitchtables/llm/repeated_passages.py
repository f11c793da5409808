"""Removal of passages that stand earlier already, in the same document or another one.

A passage counts from a given number of words on, the window. Suffix automata of the corpus tell
how long a match with earlier text ends at each word; windows inside such matches are repeats.

No automaton of a whole corpus fits anywhere, so the corpus is cut into shards that need not know
each other. Every window is named after its anchor, the least hash among its runs of a few words.
Equal windows have equal anchors, and neighbours mostly share theirs, so windows travel as short
segments to the shard of their anchor. Only segments whose anchor occurs more than once travel,
be it within the segment: a phrase said again and again may repeat windows that near.

A shard's automaton grows in document order, and each new word shows at once how much of the text
before it is known. Of equal segments a task sends the earliest only, and every segment that isn't
answered for is a repeat; so a passage that stands in a third of all documents costs each task one
segment. Around such a passage many different windows have one anchor: these travel singly,
to shards of their own hashes.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtables.llm.byte_words import NOT_SPACE, WordHasher, slices
from pitchtables.llm.common import mix64, segments, text_bytes
from pitchtables.session import stored

#: Words in the runs that anchors are chosen from.
RUN = 8
#: Windows in one segment at most.
SEGMENT = 63
#: An anchor that occurs more often sends its windows singly.
FREQUENT = 1000
#: About how many segments one shard gets, and how many a task holds back to find equal ones.
SHARD, HELD = 4000, 60_000


class Cutter:
    """Cuts texts into segments of windows with a common anchor."""

    def __init__(self, window: int):
        self.window, self.run = window, min(RUN, window)
        self.hasher = WordHasher(NOT_SPACE)

    def cut(self, column: pa.Array):
        """Word hashes and their bounds per row; then per segment its row, first word, windows, anchor,
        and whether the anchor occurs in it more than once."""
        words, bounds = self.hasher.words(column)
        count = len(words) - self.window + 1
        if count < 1:
            none = np.empty(0, np.int64)
            return words, bounds, none, none, none, none, none.astype(bool)
        runs = np.zeros(len(words) - self.run + 1, np.uint64)
        for i in range(self.run):
            runs = mix64(runs + words[i:i + len(runs)])
        least, width = runs, 1
        while width < self.window - self.run + 1:
            step = min(width, self.window - self.run + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        row = np.repeat(np.arange(len(column)), np.diff(bounds))[:count]
        place = np.arange(count)
        inside = bounds[row + 1] - place >= self.window
        new = np.ones(count, bool)
        new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
        begin = np.maximum.accumulate(np.where(new, place, 0))
        first = np.flatnonzero(inside & ((place - begin) % SEGMENT == 0))
        known = np.append(0, np.cumsum(inside))
        stop = np.append(first[1:], count)
        windows = known[stop] - known[first]
        span = windows + self.window - self.run     # runs in a segment
        hits = runs[segments(first, span)] == np.repeat(least[first], span)
        twice = np.add.reduceat(hits, np.cumsum(span) - span, dtype=np.int64) > 1 if len(first) else np.empty(0, bool)
        return words, bounds, row[first], first, windows, least[first].view(np.int64), twice


def _anchors(window: int):
    def run(batches):
        cutter = Cutter(window)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                _, _, row, _, _, anchor, twice = cutter.cut(part.column(1))
                number = np.arange(len(row)) - np.searchsorted(row, row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), part.column(0).take(pa.array(row)), pa.array(number, pa.int32()), pa.array(twice)],
                    names=["anchor", "doc", "segment", "twice"])
    return run


def _suspects(cutter: Cutter, part: pa.RecordBatch):
    """The cut texts of a batch ``doc, text, marks``, and which of the segments are marked, and how."""
    words, bounds, row, first, count, anchor, _ = cutter.cut(part.column(1))
    marks = part.column(2)
    flat = np.asarray(marks.flatten())
    at = np.searchsorted(row, np.repeat(np.arange(len(part)), np.asarray(marks.value_lengths().fill_null(0)))) + flat // 2
    return words, bounds, row[at], first[at], count[at], anchor[at], flat % 2 == 1


def _send(window: int, shards: int):
    """The earliest of equal suspect segments, as ``shard, doc, start, words``."""
    def batch(held: dict) -> pa.RecordBatch:
        shard, doc, start = zip(*held.values())
        return pa.RecordBatch.from_arrays(
            [pa.array(shard, pa.int64()), pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(list(held), pa.binary())],
            names=["shard", "doc", "start", "words"])

    def run(batches):
        cutter, held = Cutter(window), {}
        for full in batches:
            for a, b in slices(full.column(1)):
                part = full.slice(a, b - a)
                words, bounds, row, first, count, anchor, single = _suspects(cutter, part)
                times = np.where(single, count, 1)      # a frequent anchor's windows go one by one
                begin = segments(first, times)
                size = np.repeat(np.where(single, 1, count), times) + window - 1
                row, key = np.repeat(row, times), np.repeat(anchor.view(np.uint64), times)
                alone = np.repeat(single, times)
                if alone.any():
                    own = np.zeros(int(alone.sum()), np.uint64)
                    for i in range(window):
                        own = mix64(own + words[begin[alone] + i])
                    key[alone] = own
                shard = (mix64(key) % np.uint64(shards)).tolist()
                docs = np.asarray(part.column(0))[row].tolist()
                starts = (begin - bounds[row]).tolist()
                data = words.tobytes()
                for s, doc, start, i, n in zip(shard, docs, starts, (begin * 8).tolist(), (size * 8).tolist()):
                    text = data[i:i + n]
                    seen = held.get(text)
                    if seen is None or (doc, start) < seen[1:]:
                        held[text] = (s, doc, start)
                    if len(held) >= HELD:
                        yield batch(held)
                        held = {}
        if held:
            yield batch(held)
    return run


class Automaton:
    """Suffix automaton of word sequences that tells, for each added word, what was known before."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _split(self, state: int, word: int, target: int) -> int:
        """A state for the part of ``target`` that is one word longer than ``state``."""
        copy = len(self.next)
        self.next.append(dict(self.next[target]))
        self.length.append(self.length[state] + 1)
        self.link.append(self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def matches(self, words: list[int]) -> list[int]:
        """Add a sequence. For each word: how many words up to it also stand earlier in a row."""
        nexts, links, lengths, last, found = self.next, self.link, self.length, 0, []
        for word in words:
            target = nexts[last].get(word)
            if target is not None:      # everything since the sequence's start is known
                if lengths[target] != lengths[last] + 1:
                    target = self._split(last, word, target)
                last = target
                found.append(lengths[last])
                continue
            new, state = len(nexts), last
            nexts.append({})
            lengths.append(lengths[last] + 1)
            links.append(0)
            while state >= 0 and word not in nexts[state]:
                nexts[state][word] = new
                state = links[state]
            if state >= 0:
                target = nexts[state][word]
                if lengths[target] != lengths[state] + 1:
                    target = self._split(state, word, target)
                links[new] = target
            last = new
            found.append(lengths[links[new]])
        return found


def _first_windows(window: int):
    """A shard's answer: which windows of its segments stand nowhere earlier, as bits from ``start`` on."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc", "ascending"), ("start", "ascending")])
        automaton, bits = Automaton(), []
        for words in table.column("words"):
            matches = automaton.matches(np.frombuffer(words.as_buffer(), np.int64).tolist())
            bits.append(sum(1 << i for i, n in enumerate(matches[window - 1:]) if n < window))
        return pa.table({"doc": table.column("doc"), "start": table.column("start"), "bits": pa.array(bits, pa.int64())})
    return run


def _keep(window: int):
    def run(batches):
        cutter = Cutter(window)
        for full in batches:
            for a, b in slices(full.column(1)):
                part = full.slice(a, b - a)
                words, bounds, row, first, count, _, _ = _suspects(cutter, part)
                repeat = np.zeros(len(words) + 1, bool)
                repeat[segments(first, count)] = True
                starts, bits = (np.asarray(part.column(i).flatten()) for i in (3, 4))
                own = np.repeat(np.arange(len(part)), np.asarray(part.column(3).value_lengths().fill_null(0)))
                for i in range(SEGMENT):
                    at = np.flatnonzero((bits >> i) & 1)
                    repeat[bounds[own[at]] + starts[at] + i] = False
                cover = np.zeros(len(words) + window + 1, np.int64)
                at = np.flatnonzero(repeat)
                cover[at] += 1
                cover[at + window] -= 1
                stay = np.cumsum(cover)[:len(words)] == 0
                kept = [b" ".join(compress(text.as_py().split(), stay[i:j])) for text, i, j in zip(part.column(1), bounds, bounds[1:])]
                size, left = np.diff(bounds), np.diff(np.append(0, np.cumsum(stay))[bounds])
                yield pa.RecordBatch.from_arrays(
                    [part.column(5), pa.array(size), pa.array(size - left), pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept"])
    return run


def _ordered(docs: DataFrame) -> DataFrame:
    """``doc, text, doc_id``, where ``doc`` is unique and ascends with doc_id."""
    rows = docs.select("doc_id", text_bytes().alias("text"))
    if rows.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return rows.select(F.col("doc_id").alias("doc"), "text", "doc_id")
    return stored(rows.orderBy("doc_id", "text").select(F.monotonically_increasing_id().alias("doc"), "text", "doc_id"),
                  "ordered-documents")


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Every document without the words that lie in a repeated window.

    Takes ``doc_id, text`` (other columns are ignored). Words stand between ASCII white space. A
    window is ``window`` words in a row; it is a repeat if the same words in a row also start
    earlier in the same document or in one with a smaller doc_id. That is judged on the texts as
    they come. Returns ``doc_id, n_words, n_removed`` and ``kept``, the other words joined by
    single spaces.

    A null text has no words. Rows with one doc_id are documents of their own, ordered by text,
    and a null doc_id comes first; so a repeated row is a repeat as a whole. An empty table gives
    an empty result.
    """
    texts = _ordered(docs)
    anchors = stored(texts.select("doc", "text").mapInArrow(_anchors(window), "anchor bigint, doc bigint, segment int, twice boolean"), "passage-anchors")
    repeated = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("near")).where("n > 1 or near")
    marked = anchors.join(repeated, "anchor").select(
        "doc", (F.col("segment").cast("bigint") * 2 + (F.col("n") > FREQUENT).cast("int")).alias("mark"))
    suspects = stored(marked.groupBy("doc").agg(F.collect_list("mark").alias("marks")), "passage-suspects")
    total = suspects.agg(F.sum(F.size("marks"))).first()[0] or 0
    answers = (texts.join(suspects, "doc").select("doc", "text", "marks")
               .mapInArrow(_send(window, total // SHARD + 1), "shard bigint, doc bigint, start int, words binary")
               .groupBy("shard").applyInArrow(_first_windows(window), "doc bigint, start int, bits bigint")
               .where("bits <> 0").groupBy("doc").agg(F.collect_list(F.struct("start", "bits")).alias("first")))
    found = stored(suspects.join(answers, "doc", "left"), "passage-repeats")
    return (texts.join(found, "doc", "left")
            .select("doc", "text", "marks", F.col("first.start").alias("starts"), F.col("first.bits").alias("bits"), "doc_id")
            .mapInArrow(_keep(window), "doc_id bigint, n_words bigint, n_removed bigint, kept string"))
