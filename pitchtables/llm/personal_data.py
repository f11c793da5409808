"""Personal data in texts: fixed patterns, and further spans found by weak supervision.

E-mail addresses, IP addresses, payment cards and international phone numbers are what
their patterns and checks say. Access tokens have no such form: several unreliable labelers
(a pattern, a list of cue words, the characters around) vote on every long run of letters
and digits, expectation-maximisation estimates how far each can be trusted, and the
resulting probabilities train a logistic span classifier that decides.

Spans never leave the scan's tasks; the model is fitted on counts of vote and feature
patterns, of which there are at most 512 whatever the input.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# The parts before the @ are extended by hand: a pattern would try every start of a long run.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9])[A-Za-z0-9_-]{16,}+")
#: Words that announce a credential.
CUES = re.compile(r"token|secret|passw|api.?key|credential|bearer", re.I)
LABELERS, FEATURES = 4, 5


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of everything that the fixed patterns match, by kind, then start."""
    found, last = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in LOCAL:
                start -= 1
            if start < m.start():
                found.append(("email", start, last := m.end()))
    if not DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) < 256 and len(p.lstrip("0")) < 4
                                                                  for p in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in m.group()) <= 15:
            found.append(("phone", *m.span()))
    return found


def candidates(text: str) -> list[tuple[int, int, int]]:
    """``start, end, pattern`` of possible tokens; the pattern's bits are votes, then features."""
    out = []
    for m in CANDIDATE.finditer(text) if DIGIT.search(text) else ():
        run, before = m.group(), text[max(0, m.start() - 24):m.start()]
        digits = sum(map(str.isdigit, run))
        if digits == 0 or digits == len(run):
            continue
        bits = (bool(re.fullmatch("[0-9a-fA-F]{24,}", run)), bool(CUES.search(before)),
                before.rstrip(" \"'")[-1:] in ("=", ":"), digits * 6 >= len(run) and len(run) >= 20,
                len(run) >= 32, digits * 4 >= len(run), before[-1:] in ("\"", "'"), "=" in before,
                run.islower() or run.isupper())
        out.append((m.start(), m.end(), sum(b << i for i, b in enumerate(bits))))
    return out


def estimate(patterns: dict[int, int], rounds: int = 50) -> np.ndarray:
    """Probability that each of the 512 patterns marks a token.

    Expectation-maximisation over the labelers' votes gives every pattern seen a probability;
    a logistic regression on all its bits learns these. Labelers start out as better than chance.
    """
    if not patterns:
        return np.zeros(1 << (LABELERS + FEATURES))
    bits = np.arange(1 << (LABELERS + FEATURES))[:, None] >> np.arange(LABELERS + FEATURES) & 1
    seen = np.array(sorted(patterns))
    count, votes = np.array([patterns[p] for p in seen], float), bits[seen, :LABELERS]
    share, hit, alarm = 0.5, np.full(LABELERS, 0.8), np.full(LABELERS, 0.2)
    for _ in range(rounds):
        yes = share * np.prod(np.where(votes, hit, 1 - hit), axis=1)
        no = (1 - share) * np.prod(np.where(votes, alarm, 1 - alarm), axis=1)
        true = yes / (yes + no)
        share = (count @ true + 1) / (count.sum() + 2)
        hit = ((count * true) @ votes + 4) / (count @ true + 5)
        alarm = ((count * (1 - true)) @ votes + 1) / (count @ (1 - true) + 5)
    x = np.column_stack([np.ones(len(seen)), bits[seen]])
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps with a ridge
        p = 1 / (1 + np.exp(-x @ weights))
        curve = (x * (count * p * (1 - p))[:, None]).T @ x + np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (count * (true - p)) - weights)
    return 1 / (1 + np.exp(-np.column_stack([np.ones(len(bits)), bits]) @ weights))


def _patterns(batches):
    found = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            found.update(p for _, _, p in candidates(text))
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.int64())],
                                     names=["pattern", "n"])


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, added``: spans as arrays of ``kind, start, end`` in code points, end exclusive.

    ``base`` holds what the fixed patterns match, by kind as in ``KINDS``, then start; ``added``
    the access tokens (kind ``token``). A null or empty text has none; repeated rows repeat.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.select("text").mapInArrow(_patterns, "pattern int, n bigint").groupBy("pattern").agg(F.sum("n"))
    token = estimate(dict(map(tuple, counted.collect()))) >= 0.5  # at most 512 rows
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches):
        for batch in batches:
            base, added = [], []
            for text in batch.column(1).to_pylist():
                base.append([{"kind": k, "start": a, "end": b} for k, a, b in base_spans(text)])
                added.append([{"kind": "token", "start": a, "end": b} for a, b, p in candidates(text) if token[p]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, span), pa.array(added, span)],
                                             names=["doc_id", "base", "added"])

    kind = "array<struct<kind: string, start: int, end: int>>"
    return texts.mapInArrow(run, f"doc_id bigint, base {kind}, added {kind}")
