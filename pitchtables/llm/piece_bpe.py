"""Encoding and decoding with a SentencePiece BPE model, by vectorised merge rounds.

A batch of texts is cut into words (a piece never continues across a space), and the
distinct words not met before are encoded together: their characters lie in one flat numpy
array, each round finds every word's lowest-ranked pair, merges it from the left in all
words at once and compacts the array, until no pair is left to merge. Texts are then
assembled from the words' ids.

Everything happens inside the scan's own tasks: no shuffle, and memory bounded by a batch
of texts and a bounded cache of words.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtables.llm.byte_words import slices
from pitchtables.llm.common import segments

SPACE = "▁"  # how the model writes a space
#: Words a task remembers; beyond it the cache starts anew.
CACHE_WORDS = 150_000
#: Bytes of text encoded at a time.
BATCH_BYTES = 1 << 20
NO_PAIR = np.iinfo(np.int32).max


def load_model(path: str) -> dict:
    """Read a SentencePiece BPE model file into the arrays that encoding needs.

    ``chars``/``char_ids``  characters that occur in pieces and their symbols;
    ``keys``/``merged``     pairs of symbols (as left * n + right) that join into a piece;
    ``rank``/``steady``     the piece's rank, and whether all of a word's pairs of that rank
                            may merge in one round: no pair that such a merge creates ranks
                            as low.
    """
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    norm = model.normalizer_spec
    if (model.trainer_spec.model_type != pb.TrainerSpec.BPE or norm.precompiled_charsmap
            or norm.remove_extra_whitespaces or not norm.add_dummy_prefix
            or not model.trainer_spec.byte_fallback):
        raise ValueError("expected a BPE model with byte fallback, a leading space and no normalisation")
    names = [p.piece for p in model.pieces]
    kinds = np.array([p.type for p in model.pieces])
    symbols = {names[i]: i for i in np.flatnonzero(kinds == 1)}
    if any(SPACE in s.lstrip(SPACE) for s in symbols):
        raise ValueError("pieces that continue across a space are not supported")
    pieces = dict(symbols)
    for char in sorted({c for s in pieces for c in s}):
        symbols.setdefault(char, len(names) + len(symbols))
    order = {s: i for i, s in enumerate(sorted({-model.pieces[i].score for i in pieces.values()}))}
    n, pairs = max(symbols.values()) + 1, []
    for s, i in pieces.items():
        for cut in range(1, len(s)):
            if s[:cut] in symbols and s[cut:] in symbols:
                pairs.append((symbols[s[:cut]] * n + symbols[s[cut:]], i, order[-model.pieces[i].score]))
    keys, merged, rank = np.array(sorted(pairs), np.int64).reshape(-1, 3).T
    of_symbol = np.full(n, -1)
    of_symbol[merged] = rank
    unsteady = {int(r) for part in (keys // n, keys % n) for r in of_symbol[part][rank <= of_symbol[part]]}
    steady = np.ones(len(order) + 1, bool)
    steady[list(unsteady)] = False
    chars = sorted(c for c in symbols if len(c) == 1)
    raw = {i: bytes([int(names[i][3:5], 16)]) for i in np.flatnonzero(kinds == 6)}
    shown = [raw.get(i, b"" if kinds[i] == 3 else b" \xe2\x81\x87 " if kinds[i] == 2
                     else s.replace(SPACE, " ").encode()) for i, s in enumerate(names)]
    return {
        "n": n, "pieces": len(names), "keys": keys, "merged": merged.astype(np.int32),
        "rank": rank.astype(np.int32), "steady": steady,
        "chars": np.array([ord(c) for c in chars]), "char_ids": np.array([symbols[c] for c in chars], np.int32),
        "bytes": np.array([{b: i for i, b in raw.items()}[bytes([b])] for b in range(256)], np.int32),
        "shown": b"".join(shown), "shown_len": np.array([len(s) for s in shown]),
    }


class Encoder:
    """Encodes and decodes batches of texts with the arrays of :func:`load_model`."""

    def __init__(self, model: dict):
        self.m = model
        self.char_symbol = np.full(0x110000, -1, np.int32)
        self.char_symbol[model["chars"]] = model["char_ids"]
        # Pairs are looked up in a table of 2^22 slots; keys that share a slot follow each other.
        self.slot_of = lambda key: (key * 0x9E3779B97F4A7C1 >> 20) & ((1 << 22) - 1)
        slots = self.slot_of(model["keys"])
        self.order = np.argsort(slots, kind="stable")
        self.first = np.full(1 << 22, -1, np.int32)
        self.first[slots[self.order][::-1]] = np.arange(len(slots), dtype=np.int32)[::-1]
        self.keys = np.append(model["keys"][self.order], -1)
        self.most = int(np.bincount(slots).max())
        self.shown = np.frombuffer(model["shown"], np.uint8)
        self.shown_at = np.cumsum(model["shown_len"]) - model["shown_len"]
        self._forget()

    def _forget(self):
        self.index: dict[str, int] = {}
        self.ids, self.at, self.size = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the model's pair arrays, -1 where the two don't join."""
        key = np.where((left < 0) | (right < 0), -2, left.astype(np.int64) * self.m["n"] + right)
        at = self.first[self.slot_of(key)]
        found = np.where(self.keys[at] == key, at, -1)
        for step in range(1, self.most):
            open_ = np.flatnonzero((found < 0) & (at >= 0))
            if not len(open_):
                break
            next_ = np.minimum(at[open_] + step, len(self.keys) - 1)
            found[open_] = np.where(self.keys[next_] == key[open_], next_, -1)
        return np.where(found >= 0, self.order[found], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has. Words carry their leading spaces."""
        flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        symbol = self.char_symbol[flat]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        char = np.where(symbol < 0, flat, 0)  # characters unknown to the model keep their code point
        done = []
        while len(symbol):
            pair = np.full(len(symbol), -1)
            pair[:-1] = self.pairs(symbol[:-1], symbol[1:])
            pair[:-1][word[:-1] != word[1:]] = -1
            rank = np.where(pair >= 0, self.m["rank"][pair], NO_PAIR)
            start = np.flatnonzero(np.diff(word, prepend=-1))
            length = np.diff(np.append(start, len(word)))
            low = np.repeat(np.minimum.reduceat(rank, start), length)
            ended = low == NO_PAIR
            if ended.any():
                done.append((word[ended], symbol[ended], char[ended]))
                live = ~ended
                symbol, word, char, pair, rank, low = (x[live] for x in (symbol, word, char, pair, rank, low))
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == low)
            # In a run of overlapping pairs (aaaa) every second one merges.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            first = np.diff(word[at], prepend=-1) != 0
            at = at[first | (self.m["steady"][rank[at]] & (place % 2 == 0))]
            symbol[at] = self.m["merged"][pair[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            symbol, word, char = symbol[keep], word[keep], char[keep]
        if not done:
            return np.empty(0, np.int32), np.zeros(len(words), np.int64)
        word, symbol, char = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        word, symbol, char = word[order], symbol[order], char[order]
        lost = np.flatnonzero((symbol < 0) | (symbol >= self.m["pieces"]))
        if len(lost):  # spelled out as UTF-8 bytes
            code = {int(i): int(c) for i, c in zip(self.m["char_ids"], self.m["chars"]) if i >= self.m["pieces"]}
            spelled = [chr(char[i] if symbol[i] < 0 else code[int(symbol[i])]).encode() for i in lost]
            count = np.ones(len(symbol), np.int64)
            count[lost] = [len(s) for s in spelled]
            into = segments((np.cumsum(count) - count)[lost], count[lost])
            symbol, word = np.repeat(symbol, count), np.repeat(word, count)
            symbol[into] = self.m["bytes"][np.frombuffer(b"".join(spelled), np.uint8)]
        return symbol, np.bincount(word, minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each has."""
        if len(self.index) > CACHE_WORDS:
            self._forget()
        index, known, codes, counts = self.index, len(self.index), [], []
        for text in texts:
            text = text.replace(SPACE, " ")
            # A word's own leading space is left out of its key; further spaces stay in it.
            words = (text.split(" ") if "  " not in text and text[-1:] != " " and text[:1] != " "
                     else [w[1:] for w in re.findall(" +[^ ]*", " " + text)]) if text else []
            codes += [index.setdefault(w, len(index)) for w in words]
            counts.append(len(words))
        if len(index) > known:
            ids, size = self.encode_words([SPACE + w.replace(" ", SPACE) for w in list(index)[known:]])
            self.at = np.append(self.at, len(self.ids) + np.cumsum(size) - size)
            self.ids, self.size = np.append(self.ids, ids), np.append(self.size, size)
        codes = np.array(codes, np.int64)
        size = self.size[codes]
        ends = np.append(0, np.cumsum(size))[np.cumsum(counts)] if counts else np.empty(0, np.int64)
        return self.ids[segments(self.at[codes], size)], np.diff(ends, prepend=0)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of id sequences laid end to end."""
        size = self.m["shown_len"][ids]
        raw = self.shown[segments(self.shown_at[ids], size)].tobytes()
        ends = np.append(0, np.cumsum(size))[np.append(0, np.cumsum(counts))].tolist()
        return [raw[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(ends, ends[1:])]


def _encoded(model: dict):
    def run(batches):
        encoder = Encoder(model)
        for batch in batches:
            for start, end in slices(batch.column(1), BATCH_BYTES):
                ids, counts = encoder.encode(batch.column(1).slice(start, end - start).to_pylist())
                offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.ListArray.from_arrays(offsets, ids.astype(np.int32)),
                     pa.array(encoder.decode(ids, counts), pa.string())],
                    names=["doc_id", "ids", "decoded"])
    return run


def encode_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, decoded``: each text's piece ids and the text that they decode to.

    ``model_file`` is read once, where the job is built. The ids equal those of the
    sentencepiece library without begin and end ids; a null or empty text has none. Rows are
    independent: repeated ids or texts give repeated results, an empty table an empty one.
    """
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(_encoded(load_model(model_file)), "doc_id bigint, ids array<int>, decoded string"))
