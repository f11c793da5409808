"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII punctuation and control characters become spaces, A-Z become a-z; digits, letters
#: and every byte of a non-ASCII character stay.
FOLD = bytes(ord(chr(i).lower()) if i < 128 and chr(i).isalnum() else i if i >= 128 else 32
             for i in range(256))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


#: Words of 64 bits in the filter of :func:`few_rows`.
FILTER_WORDS = 1 << 18


def few_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``doc_id, text`` rows whose id is in ``ids``, and a few others.

    Ids are looked up in a bit filter of at most ``FILTER_WORDS`` rows whatever the input, so
    it may be broadcast and texts that are not wanted stay out of later shuffles; as the
    filter fills up it only lets more of them through.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_WORDS * 64))
    word, bit = (slot / 64).cast("int").alias("word"), (slot % 64).cast("int").alias("bit")
    words = (ids.select(word, bit).groupBy("word")
             .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    return (docs.select("doc_id", "text", word, bit).join(F.broadcast(words), "word")
            .filter(F.expr("(shiftright(bits, bit) & 1L) = 1L")).select("doc_id", "text"))


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, empty for null."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def training_row(doc_id: str | Column = "doc_id", fold: int = 0, folds: int = 5) -> Column:
    """True for rows outside the held-out fold: crc32 of the id as text, modulo ``folds``.

    A null id counts as the text ``""`` (crc32 0), so it lies in fold 0.
    """
    text = F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str)
                      else doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds != fold


def folded_words(text: str) -> list[bytes]:
    """Words of a text without case and ASCII punctuation, as UTF-8 bytes."""
    return text.lower().encode().translate(FOLD).split()


def mix64(x: np.ndarray) -> np.ndarray:
    """A fixed bijective mix of 64-bit integers (multiply and xor-shift rounds)."""
    x = x.astype(np.uint64, copy=True)
    with np.errstate(over="ignore"):
        x ^= x >> np.uint64(30)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return x


def segments(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of many ranges laid end to end: ``starts[i] .. starts[i] + lengths[i]``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
