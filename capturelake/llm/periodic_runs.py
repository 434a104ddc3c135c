"""Stretches of words that repeat themselves with a fixed period, found by internal pattern matching.

A run is a stretch of words with smallest period ``q`` that holds its period three times and cannot be
extended. Texts become word numbers, joined with a separator of its own after each document. A run of
period ``q`` holds a block of ``b <= q < 2b`` words that starts at a multiple of ``b``, and the same
block again ``q`` words on. So for each power of two every block asks where it occurs in the window
next to it. The blocks of one length are ranges of the suffix array; a wavelet tree over that array
gives the next occurrence after a place. Three or more occurrences in a window form a progression:
its difference is a period of the block, and where the stretches of that period around the block and
around its occurrences begin and end gives the only two candidates. Candidates are extended by the
ranks that built the suffix array. Blocks and candidates stay in proportion to the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words, and three periods.
MIN_WORDS = 24
#: Words of short documents that are looked at together; a longer document goes alone.
BLOCK_WORDS = 1 << 16


class SuffixRanks:
    """Ranks of all factors whose length is a power of two, and the suffix array they end in."""

    def __init__(self, ids):
        import numpy as np

        n = len(ids)
        order = np.argsort(ids, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = self._class_starts(ids[order])
        self.levels = [rank]
        while True:
            held = np.bincount(rank, minlength=n)
            active = np.flatnonzero(held[rank] > 1)
            if not len(active):
                break
            step = 1 << len(self.levels) - 1
            after = np.where(active + step < n, rank[np.minimum(active + step, n - 1)] + 1, 0)
            keys = rank[active] * (n + 1) + after
            order = np.argsort(keys, kind="stable")
            keys, active = keys[order], active[order]
            rank = rank.copy()
            rank[active] += self._class_starts(keys) - self._class_starts(keys // (n + 1))
            self.levels.append(rank)
        self.suffixes = np.empty(n, np.int64)
        self.suffixes[rank] = np.arange(n)

    @staticmethod
    def _class_starts(values):
        import numpy as np

        new = np.r_[True, values[1:] != values[:-1]]
        return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))

    def common_after(self, i, j):
        """Number of equal words from places ``i`` and ``j > i`` on."""
        import numpy as np

        n, total = len(self.suffixes), np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.levels))):
            a, b = i + total, j + total
            same = (b < n) & (self.levels[k][np.minimum(a, n - 1)] == self.levels[k][np.minimum(b, n - 1)])
            total += same << k
        return total

    def common_before(self, i, j):
        """Number of equal words before places ``i`` and ``j > i``."""
        import numpy as np

        total = np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.levels))):
            a, b = i - total - (1 << k), j - total - (1 << k)
            same = (a >= 0) & (self.levels[k][np.maximum(a, 0)] == self.levels[k][np.maximum(b, 0)])
            total += same << k
        return total


class WaveletTree:
    """Order statistics over ranges of an array of numbers below its length."""

    def __init__(self, values):
        import numpy as np

        self.zeros = []
        for bit in reversed(range(max(1, len(values).bit_length()))):
            ones = values >> bit & 1
            self.zeros.append((bit, np.r_[0, np.cumsum(1 - ones)]))
            values = np.r_[values[ones == 0], values[ones == 1]]

    def below(self, lo, hi, bound):
        """How many numbers in ``[lo, hi)`` are below ``bound``."""
        import numpy as np

        count = np.zeros(len(lo), np.int64)
        for bit, zeros in self.zeros:
            left, right = zeros[lo], zeros[hi]
            one = (bound >> bit & 1).astype(bool)
            count += np.where(one, right - left, 0)
            lo, hi = np.where(one, zeros[-1] + lo - left, left), np.where(one, zeros[-1] + hi - right, right)
        return count

    def ranked(self, lo, hi, rank):
        """The number with ``rank`` smaller ones in ``[lo, hi)``; where there is none the result means nothing."""
        import numpy as np

        value = np.zeros(len(lo), np.int64)
        for bit, zeros in self.zeros:
            left, right = zeros[lo], zeros[hi]
            one = rank >= right - left
            rank = np.where(one, rank - right + left, rank)
            value |= one.astype(np.int64) << bit
            lo, hi = np.where(one, zeros[-1] + lo - left, left), np.where(one, zeros[-1] + hi - right, right)
        return value


def candidate_periods(ranks: SuffixRanks, min_words: int):
    """Pairs ``(block start, period)`` that hold every run's period beside one of its blocks."""
    import numpy as np

    n, tree, found = len(ranks.suffixes), None, []
    # The shortest blocks also find the periods below their own length.
    first = max(0, ((min_words + 2) // 3).bit_length() - 1)
    for level in range(first, len(ranks.levels)):
        size = 1 << level
        starts = np.arange(0, n, size)
        lo = ranks.levels[level][starts]
        hi = lo + np.bincount(ranks.levels[level], minlength=n)[lo]
        starts, lo, hi = (x[hi - lo > 1] for x in (starts, lo, hi))
        if not len(starts):
            continue
        tree = tree or WaveletTree(ranks.suffixes)
        near = tree.below(lo, hi, np.minimum(starts + size, n))
        far = tree.below(lo, hi, np.minimum(starts + 2 * size, n))
        if level == first:
            own = tree.below(lo, hi, starts)
            close = near - own > 1
            found.append((starts[close], tree.ranked(lo, hi, own + 1)[close] - starts[close]))
        some = far > near
        starts, lo, hi, near, far = (x[some] for x in (starts, lo, hi, near, far))
        here, last = tree.ranked(lo, hi, near), tree.ranked(lo, hi, far - 1)
        few = far - near <= 2
        found += [(starts[few], here[few] - starts[few]), (starts[few], last[few] - starts[few])]
        starts, here, step = starts[~few], here[~few], (tree.ranked(lo, hi, near + 1) - here)[~few]
        found += [(starts, (here - ranks.common_before(here, here + step)) - (starts - ranks.common_before(starts, starts + step))),
                  (starts, (here + ranks.common_after(here, here + step)) - (starts + ranks.common_after(starts, starts + step)))]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts, periods = (np.concatenate(x) for x in zip(*found))
    real = (periods > 0) & (starts + periods < n)
    return starts[real], periods[real]


def maximal_runs(ids, min_words: int = MIN_WORDS):
    """Arrays ``start, length, period`` of all runs in word numbers, by start and then period.

    ``min_words`` is 1 or more. Documents are kept apart by numbers that occur once.
    """
    import numpy as np

    ranks = SuffixRanks(ids)
    at, period = candidate_periods(ranks, min_words)
    start = at - ranks.common_before(at, at + period)
    stop = at + period + ranks.common_after(at, at + period)
    long = stop - start >= np.maximum(min_words, 3 * period)
    runs = np.unique(np.column_stack([start, stop, period])[long], axis=0)
    # A stretch is also found under multiples of its period, which come later.
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]


def collapsed_words(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of each run only the first period."""
    import numpy as np

    if not runs:
        return b" ".join(words)
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period:start + length] = True
    return b" ".join([w for w, d in zip(words, dropped.tolist()) if not d])


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every document.

    Words are what white space of ASCII separates, numbered from 0. ``runs`` has ``start, length,
    period`` by start and then period; ``collapsed`` is the text with one period of each run, words
    joined by single spaces. Null and empty texts have no words and no runs, rows with equal ids are
    kept apart, and other columns are ignored.
    """
    def found(batches):
        import numpy as np
        import pyarrow as pa

        run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

        def result(block):
            number: dict = {}
            sizes = np.array([len(words) for _, words in block])
            ids = np.fromiter((number.setdefault(w, len(number)) for _, words in block for w in (*words, None)), np.int64,
                              sizes.sum() + len(block))
            stops = np.cumsum(sizes + 1)
            ids[stops - 1] = len(number) + np.arange(len(block))
            start, length, period = maximal_runs(ids, min_words)
            document = np.searchsorted(stops, start, "right")
            runs: list = [[] for _ in block]
            first = stops - sizes - 1
            for d, run in zip(document.tolist(), zip((start - first[document]).tolist(), length.tolist(), period.tolist())):
                runs[d].append(run)
            texts = [collapsed_words(words, r).decode() for (_, words), r in zip(block, runs)]
            rows = [[dict(zip(("start", "length", "period"), run)) for run in r] for r in runs]
            return pa.RecordBatch.from_arrays([pa.array([d for d, _ in block], pa.int64()), pa.array(sizes, pa.int64()),
                                               pa.array(rows, run_type), pa.array(texts)], names=["doc_id", "n_words", "runs", "collapsed"])

        for batch in batches:
            block, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or "").encode().split()
                if block and held + len(words) > BLOCK_WORDS:
                    yield result(block)
                    block, held = [], 0
                block.append((doc_id, words))
                held += len(words) + 1
            if block:
                yield result(block)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        found, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_summaries(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document the number of its runs, its strongest run, and hashes of all runs and of the collapsed text.

    The strongest run has the greatest length by period; of equal ones the first, then that of the smaller
    period. Without runs its columns are null.
    """
    def stronger(x, y):
        left, right = x["length"] * y["period"], y["length"] * x["period"]
        return F.when(left > right, -1).when(left < right, 1).when(x["start"] != y["start"], F.signum(x["start"] - y["start"]).cast("int")) \
            .otherwise(F.signum(x["period"] - y["period"]).cast("int"))

    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    best = F.try_element_at(F.array_sort("runs", stronger), F.lit(1))
    return repeated_runs(docs, min_words).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[best[c].alias(c) for c in ("start", "length", "period")],
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
