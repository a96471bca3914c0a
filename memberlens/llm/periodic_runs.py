"""Runs: stretches of a text that repeat a few words over and over, found while the words arrive.

A square is a sequence of words followed at once by its copy; squares of one period that overlap form a run.
:class:`RunFinder` takes a text word by word. Periods are dealt into dyadic classes, those from 2 ** k up to
2 ** (k + 1). For each class, catchers stand over completed blocks of 2 ** k words that begin every half block. Each
new word completes a suffix as long as the block; if the two are equal, their distance is the period of a possible
square, which from then on is compared word by word until it ends. A class has two catchers at a time, so a text of
n words takes about n log n steps and little memory beside its words.

Inside a run of a short period, every block equals many suffixes. A longer period that is worth reporting also has a
block across the end of such a run, so catchers rest while a short run covers their suffix. This holds for runs
of at least four periods, the shortest that are looked for.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_EXPONENT = 4
MIN_LENGTH = 6
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
#: Suffixes are compared by hashes modulo this prime; equal ones are confirmed word by word.
_PRIME = (1 << 61) - 1
_BASE = 0x1B873593CC9E2D51 % _PRIME
#: Times a text is split at rare words before its stretches are searched.
_SPLITS = 4


class RunFinder:
    """Finds the runs of a growing text; ``runs`` has (start, length, period) of those that have ended."""

    def __init__(self, min_exponent: int = MIN_EXPONENT, min_length: int = MIN_LENGTH):
        if min_exponent < 4:
            raise ValueError("runs must repeat their period four times or more")
        self.min_exponent, self.min_length = min_exponent, min_length
        self.runs: list[tuple[int, int, int]] = []
        self.words: list[int] = []
        self.open: dict[int, int] = {}  # period: start of the stretch that still repeats with it
        self._numbers: dict[object, int] = {}
        self._sums, self._powers = [0], {}
        self._classes: list[tuple[int, int, list]] = [(1, 1, [])]  # words of a block, distance of blocks, catchers

    def append(self, word: object) -> None:
        """Takes the next word of the text."""
        number, words, sums = self._numbers.setdefault(word, len(self._numbers) + 1), self.words, self._sums
        end = len(words)
        if ended := [p for p in self.open if words[end - p] != number]:
            self._close(ended, end)
        words.append(number)
        sums.append((sums[end] * _BASE + number) % _PRIME)
        end += 1
        covered = [(8 * period, end - start) for period, start in self.open.items()]
        for block, step, catchers in self._classes:
            start = end - 2 * block
            if start < 0:
                break
            if start == 0:
                self._classes.append((2 * block, block, []))
            if start % step == 0:  # this block is far enough behind to be watched; the last but two is too far behind
                catchers.append((start, words[start], words[start + block - 1]))
                if len(catchers) * step > block:
                    del catchers[0]
            for low, high in covered:
                if low <= block <= high:
                    break
            else:
                for start, first, last in catchers:
                    if last == number and first == words[end - block]:
                        self._catch(start, end, block)

    def finish(self) -> list[tuple[int, int, int]]:
        """Ends the text; all runs by start, then period."""
        self._close(list(self.open), len(self.words))
        return sorted(self.runs, key=lambda run: (run[0], run[2]))

    def _catch(self, start: int, end: int, block: int) -> None:
        """Opens the period between a block and the text's last words if they are equal and no open run implies it."""
        words, sums, period = self.words, self._sums, end - block - start
        if any(period % p == 0 and low <= start for p, low in self.open.items()):
            return
        power = self._powers.setdefault(block, pow(_BASE, block, _PRIME))
        if (sums[start + block] - sums[start] * power - sums[end] + sums[end - block] * power) % _PRIME:
            return
        if words[start:start + block] != words[end - block:end]:
            return
        while start and words[start - 1] == words[start - 1 + period]:
            start -= 1
        self.open[period] = start

    def _close(self, periods: list[int], end: int) -> None:
        """Ends stretches; those long enough are runs, unless a shorter period explains them."""
        starts = {period: self.open.pop(period) for period in sorted(periods)}
        for period, start in starts.items():
            if end - start >= max(self.min_length, self.min_exponent * period) and not any(
                    period % p == 0 and low <= start for p, low in starts.items() if p < period):
                self.runs.append((start, end - start, period))


def find_runs(words: Sequence, min_exponent: int = MIN_EXPONENT, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, by start, then period.

    A run has at least ``min_length`` words and ``min_exponent`` (4 or more) times its smallest period, and no
    neighbouring word extends it. Each of its words occurs ``min_exponent`` times in it, so a text is first split at
    words that are too rare, and only what remains is read word by word.
    """
    found = []
    for low, high in _repetitive(words, min_exponent, min_length):
        finder = RunFinder(min_exponent, min_length)
        for word in words[low:high]:
            finder.append(word)
        found += [(low + start, length, period) for start, length, period in finder.finish()]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repetitive(words: Sequence, times: int, min_length: int) -> list[tuple[int, int]]:
    """Stretches that hold all runs, without most words that occur fewer than ``times`` times in their stretch."""
    stretches = [(0, len(words))]
    for _ in range(_SPLITS):
        parts = []
        for low, high in stretches:
            stretch = words[low:high]
            counts = Counter(stretch)
            edges = [low - 1, *(i for i, w in enumerate(stretch, low) if counts[w] < times), high]
            parts += [(a + 1, b) for a, b in zip(edges, edges[1:]) if b - a > min_length]
        if parts == stretches:
            break
        stretches = parts
    return stretches


def collapsed(words: Sequence, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that any run contains after its first period."""
    kept, at = [], 0
    for low, high in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:low]
        at = max(at, high)
    return kept + list(words[at:])


def periodic_runs(docs: DataFrame, min_exponent: int = MIN_EXPONENT, min_length: int = MIN_LENGTH) -> DataFrame:
    """doc_id, runs and collapsed text of every row of ``docs``.

    Words are separated by ASCII white space and numbered from 0. ``runs`` lists start, length and period (see
    :func:`find_runs`); ``collapsed`` has the words that :func:`collapsed` keeps, joined by single spaces. A missing
    text counts as empty: no runs, empty text.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            runs, texts = [], []
            for text in batch["text"]:
                words = text.as_py().split()
                found = find_runs(words, min_exponent, min_length)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                texts.append(b" ".join(collapsed(words, found)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(runs, kind), pa.array(texts, pa.binary())], ["doc_id", "runs", "collapsed"])

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    rows = docs.select(F.col("doc_id").cast("bigint"), text)
    return rows.mapInArrow(scanned, f"doc_id bigint, runs {RUNS}, collapsed binary").withColumn(
        "collapsed", F.col("collapsed").cast("string"))


def strongest_run(runs: Column) -> Column:
    """The run that repeats its period most often, of equal ones the first, then the shortest; null if there is none."""
    def better(best: Column, run: Column) -> Column:
        ahead, behind = run["length"] * best["period"], best["length"] * run["period"]
        first = F.struct(run["start"], run["period"]) < F.struct(best["start"], best["period"])
        return F.when(best.isNull() | (ahead > behind) | ((ahead == behind) & first), run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), better)
