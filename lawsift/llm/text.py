"""Column expressions over the words of a text, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
WINDOW = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, WORD_GAP), "")


def window_hashes(words: Column) -> Column:
    """A 64-bit hash of every window of 8 words; texts of fewer words are one window.

    Hashes of 2, 4 and then 8 words are built from pairs of the hashes before them, which
    costs a few operations a word instead of one pass over 8 words for each window.
    """

    def paired(hashes: Column, apart: int) -> Column:
        n = F.size(hashes) - apart
        return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, 1 + apart, n), lambda a, b: F.xxhash64(a, b))

    single = F.transform(words, lambda w: F.xxhash64(w))
    eights = let(single, lambda one: let(paired(one, 1), lambda two: let(paired(two, 2), lambda four: paired(four, 4))))
    return F.when(F.size(words) >= WINDOW, eights).otherwise(F.array(F.xxhash64(words)))


def short_window_hashes(words: Column, length: int) -> Column:
    """The hash of every window of ``length`` words, equal to ``window_hashes`` of a text of so few words."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - (length - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, length)))
