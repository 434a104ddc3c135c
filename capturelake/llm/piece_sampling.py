"""Sampling several distinct segmentations of each text from a SentencePiece vocabulary.

The lattice of a text has an edge for every vocabulary piece at every place. Pieces are weighted by
their rank, suffix sums turn the weights into chances of each next piece, and a path through the
lattice is one segmentation. Distinct paths are drawn without replacement by Gumbel top-k: each set
of paths that share a beginning carries the largest perturbed log-probability among its members, and
a best-first (A-star) search always splits the set with the highest value, so paths come out in the
order of their perturbed values. Of k paths, each gets an inclusion score: the logarithm of the
chance that it beats the next best value left in the search. Random numbers come from the row key,
so results do not depend on how rows are dealt over tasks.
"""

from __future__ import annotations

import math
import os
from array import array
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.llm.rows import read_table, row_key

SAMPLES = 2
#: States kept for repeated words; the table starts afresh beyond it.
MAX_STATES = 1_000_000
#: Chances are compared as parts of this number.
ONE = 1 << 32
#: Ends of units up to this length share their states.
MEMO_CHARS = 24
SCALE = 20.0
PAIR_CODES = 2048
#: Texts are sampled together up to about this many characters.
GROUP_CHARS = 500_000


def uniform(seed, step):
    """Uniform numbers in (0, 1) from 64-bit seeds and step numbers, by a mixing hash."""
    import numpy as np

    with np.errstate(over="ignore"):
        x = seed + np.uint64(0x9E3779B97F4A7C15) * (np.asarray(step).astype(np.uint64) + np.uint64(1))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)).astype(np.float64) / (1 << 52) + 2.0 ** -54


def pair_codes(text: str):
    """Small numbers for the characters of a text; the last one stands for all rarer characters."""
    import numpy as np

    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes == ord("▁"), PAIR_CODES - 2, np.minimum(codes, PAIR_CODES - 1))


class Lattice(dict):
    """First lattice state of each unit of text; units are cut where no piece can cross."""

    def __init__(self, model_path: str):
        import numpy as np
        import sentencepiece

        self.model = m = sentencepiece.SentencePieceProcessor(model_file=model_path)
        plain = [i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        # A factor per character changes no chance, and keeps sums over long units in range.
        pieces = {p: (SCALE ** len(p) / (1.0 - m.get_score(i)), i) for i in plain for p in [m.id_to_piece(i)]}
        # Weight and id of each piece; None for strings with which a piece only begins.
        self.pieces = {p[:n]: None for p in pieces for n in range(1, len(p))} | pieces
        self.longest = max(map(len, pieces))
        self.crossed = np.zeros((PAIR_CODES, PAIR_CODES), bool)
        self.crossed[-1] = self.crossed[:, -1] = True
        for p in pieces:
            codes = pair_codes(p)
            self.crossed[codes[:-1], codes[1:]] = True
        self.bytes = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.reset()

    def units(self, text: str) -> list[str]:
        """The normalised text, cut between characters that never stand side by side in a piece."""
        import numpy as np

        text = self.model.normalize(text)
        codes = pair_codes(text)
        cuts = (np.flatnonzero(~self.crossed[codes[:-1], codes[1:]]) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)]) if a < b]

    def reset(self):
        import numpy as np

        self.clear()
        self.sums = array("d", [1.0])  # over all ways from a state to the end of its unit; state 0 is that end
        self.settled, self.size = 1, 0
        # Sorted over all states: the state times ONE, plus its edges' chances so far as parts of ONE.
        self.chance_to = np.empty(0, np.int64)
        self.after, self.emitted = np.empty(0, np.int32), np.empty(0, np.int32)
        self.log_chance = np.empty(0)
        self.spelled: list[list[int]] = []  # ids of characters outside the vocabulary; emitted as -1, -2, ...
        self.fresh: tuple[array, array, array, array] = array("d"), array("i"), array("i"), array("i")

    def __missing__(self, unit: str) -> int:
        size, found_in = len(unit), self.pieces.get
        weights, after, emitted, edges = self.fresh
        states, sums = [0] * (size + 1), [1.0] * (size + 1)
        for at in range(size - 1, -1, -1):
            rest = unit[at:] if size - at <= MEMO_CHARS else None
            known = self.get(rest) if rest else None
            if known is None:
                total, before = 0.0, len(weights)
                for end in range(at + 1, size + 1):
                    found = found_in(unit[at:end], False)
                    if found:
                        weight, piece = found
                        weight *= sums[end]
                        total += weight
                        weights.append(weight)
                        after.append(states[end])
                        emitted.append(piece)
                    elif found is False:
                        break
                if not found_in(unit[at]):
                    raw = [self.bytes[b] for b in unit[at].encode("utf-8", "replace")]
                    total += sums[at + 1]
                    weights.append(sums[at + 1])
                    after.append(states[at + 1])
                    emitted.append(raw[0] if len(raw) == 1 else -len(self.spelled) - 1)
                    if len(raw) > 1:
                        self.spelled.append(raw)
                known = len(self.sums)
                self.sums.append(total)
                edges.append(len(weights) - before)
                if rest:
                    self[rest] = known
                elif not 1e-100 < total < 1e100:  # only the next few sums are ever looked at again
                    for i in range(at + 1, min(size, at + self.longest) + 1):
                        sums[i] /= total
                    total = 1.0
                sums[at] = total
            else:
                sums[at] = self.sums[known]
            states[at] = known
        return states[0]

    def settle(self):
        """Appends the edges of new states to the arrays, which keep room for more."""
        import numpy as np

        weights, after, emitted, edges = (np.frombuffer(a, a.typecode) for a in self.fresh)
        if not len(weights):
            return
        ends = np.cumsum(edges) - 1
        chance = weights / np.repeat(np.add.reduceat(weights, ends - edges + 1), edges)
        # Whole numbers, so that no rounding depends on the states that came before.
        summed = np.cumsum((chance * ONE).astype(np.int64))
        within = np.clip(summed - np.repeat(np.r_[0, summed[ends[:-1]]], edges), 1, ONE)
        within[ends] = ONE
        begin, self.size = self.size, self.size + len(weights)
        new = {"chance_to": np.repeat(np.arange(self.settled, self.settled + len(edges)), edges) * ONE + within,
               "after": after, "emitted": emitted, "log_chance": np.log(np.maximum(chance, 1e-300))}
        for name, values in new.items():
            held = getattr(self, name)
            if self.size > len(held):
                room = np.full(self.size + self.size // 4, np.iinfo(np.int64).max if name == "chance_to" else 0, held.dtype)
                room[:begin] = held[:begin]
                setattr(self, name, room)
                held = room
            held[begin:self.size] = values
        self.settled += len(edges)
        self.fresh = array("d"), array("i"), array("i"), array("i")

    def edges_of(self, edge: int) -> range:
        """All edges that leave the same state as this one."""
        import numpy as np

        state = (int(self.chance_to[edge]) - 1) // ONE
        return range(*np.searchsorted(self.chance_to, [state * ONE, (state + 1) * ONE], "right").tolist())

    def walk(self, starts, seeds):
        """Random edges from each start to the end of its unit, flat, and the number of edges of each."""
        import numpy as np

        state, active, steps, counts = starts.copy(), np.flatnonzero(starts), [], np.zeros(len(starts), np.int64)
        while len(active):
            here = state[active]
            edge = np.searchsorted(self.chance_to, here * ONE + (uniform(seeds[active], len(steps)) * ONE).astype(np.int64), "right")
            steps.append((active, edge))
            counts[active] += 1
            state[active] = self.after[edge]
            active = active[state[active] > 0]
        first = np.cumsum(counts) - counts
        flat = np.empty(int(counts.sum()), np.int64)
        for n, (active, edge) in enumerate(steps):
            flat[first[active] + n] = edge
        return flat, counts

    def ids(self, edges):
        """Piece ids along a path."""
        import numpy as np

        emitted = self.emitted[edges]
        if not (emitted < 0).any():
            return emitted.astype(np.int32)
        return np.array([i for e in emitted.tolist() for i in ((e,) if e >= 0 else self.spelled[-e - 1])], np.int32)


@lru_cache(maxsize=1)
def load_lattice(model_path: str) -> Lattice:
    return Lattice(model_path)


def below(location, limit, chance):
    """A Gumbel number around ``location`` given that it is at most ``limit``."""
    import numpy as np

    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        return np.where(np.isneginf(location), -np.inf, location - np.log(np.exp(location - limit) - np.log(chance)))


class Search:
    """The best-first search over the segmentations of one text: paths found and the sets left to split."""

    def __init__(self, seed: int, starts):
        self.seed, self.starts = seed, starts
        self.paths, self.left, self.barred, self.units = [], [], [], []

    def add(self, lattice: Lattice, edges, counts, value: float, since: int, barred: list[int]):
        """Takes in a path; from step ``since`` on, the paths that leave it there become sets to split."""
        import numpy as np

        chance = lattice.log_chance[edges]
        used = np.exp(chance[since:])
        if len(used):
            used[0] += np.exp(lattice.log_chance[barred]).sum()
        rest = 1.0 - used
        with np.errstate(divide="ignore", invalid="ignore"):
            location = (np.cumsum(chance) - chance)[since:] + np.log(np.where(rest > 1e-12, rest, 0.0))
        draw = uniform(np.uint64(self.seed ^ (7919 * (len(self.paths) + 1))), np.arange(since, len(edges)))
        self.left.append(np.r_[np.full(since, -np.inf), below(location, value, draw)])
        self.barred.append({since: barred} if barred else {})
        self.paths.append((edges, float(chance.sum())))
        self.units.append(np.repeat(np.arange(len(counts)), counts))

    def best(self) -> tuple[float, int, int]:
        """Value, path and step of the best set left."""
        return max((float(g.max()), -p, int(g.argmax())) for p, g in enumerate(self.left) if len(g)) if any(map(len, self.left)) \
            else (-math.inf, 0, 0)


def sample_group(lattice: Lattice, texts: list[str], seeds: list[int], samples: int):
    """For each text a list of ``(ids, log probability, log inclusion)``, at most ``samples`` of them."""
    import numpy as np

    units = [lattice.units(t) for t in texts]
    starts = [np.fromiter(map(lattice.__getitem__, u), np.int64, len(u)) for u in units]
    lattice.settle()
    searches = [Search(s, u) for s, u in zip(seeds, starts)]
    # (search, value, kept edges, their units, first unit to draw, first state, barred edges)
    tasks = [(s, -math.log(-math.log(float(uniform(np.uint64(s.seed), 0)))), np.empty(0, np.int64), None, s.starts, []) for s in searches]
    for turn in range(samples):
        begins = [t[4] for t in tasks]
        sizes = [len(b) for b in begins]
        draws = [uniform_seeds(t[0].seed, turn, n) for t, n in zip(tasks, sizes)]
        flat, counts = lattice.walk(np.concatenate(begins or [np.empty(0, np.int64)]), np.concatenate(draws or [np.empty(0, np.uint64)]))
        unit_ends = np.cumsum(sizes)
        edge_ends = np.r_[0, np.cumsum(counts)]
        for (search, value, kept, kept_counts, _, barred), n, end in zip(tasks, sizes, unit_ends.tolist()):
            mine = counts[end - n:end]
            edges = np.r_[kept, flat[edge_ends[end - n]:edge_ends[end]]]
            if kept_counts is not None:  # the first drawn unit goes on where the kept part ends
                mine = np.r_[kept_counts[:-1], kept_counts[-1] + mine[0], mine[1:]]
            search.add(lattice, edges, mine, value, max(0, len(kept) - 1), barred)
        tasks = []
        for search in searches if turn + 1 < samples else []:
            open_edges: list[int] = []
            while not open_edges:  # rounding can leave a set that has no path
                value, p, step = search.best()
                if value == -math.inf:
                    break
                edges, unit = search.paths[-p][0], search.units[-p]
                search.left[-p][step] = -np.inf
                barred = [*search.barred[-p].get(step, []), int(edges[step])]
                open_edges = [e for e in lattice.edges_of(edges[step]) if e not in barred]
            if not open_edges:
                continue
            weights = np.cumsum(np.exp(lattice.log_chance[open_edges]))
            pick = float(uniform(np.uint64(search.seed ^ 104729), turn)) * weights[-1]
            edge = open_edges[min(int(np.searchsorted(weights, pick, "right")), len(open_edges) - 1)]
            u = int(unit[step])
            kept_counts = np.bincount(unit[:step + 1], minlength=u + 1)
            tasks.append((search, value, np.r_[edges[:step], edge], kept_counts, np.r_[lattice.after[edge], search.starts[u + 1:]], barred))
    out = []
    for search in searches:
        bar = search.best()[0]
        rows = []
        for edges, log_prob in search.paths:
            x = log_prob - bar
            inclusion = 0.0 if x > 3 else x if x < -30 else math.log(-math.expm1(-math.exp(x)))
            rows.append((lattice.ids(edges), round(log_prob, 6), round(inclusion, 6)))
        out.append(rows)
    return out


def uniform_seeds(seed: int, turn: int, n: int):
    """Seeds for the units of one text."""
    import numpy as np

    return (uniform(np.uint64(seed ^ (15485863 * (turn + 1))), np.arange(n)) * 2.0 ** 63).astype(np.uint64)


def sampled_segmentations(docs: DataFrame, model_path: str, samples: int = SAMPLES) -> DataFrame:
    """``doc_id, sample, ids, log_prob, log_inclusion``: up to ``samples`` distinct segmentations of each text.

    Texts with fewer segmentations give fewer rows, empty and null texts one row without ids. Equal
    rows get equal samples; columns other than ``doc_id`` and ``text`` are ignored.
    """
    schema = "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double"

    def sampled(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        lattice = load_lattice(model_path)
        for batch in batches:
            ids, seeds = (c.to_pylist() for c in batch.columns[:2])
            sizes = pc.fill_null(pc.utf8_length(batch.column(2)), 0).to_pylist()
            begin = 0
            while begin < len(ids):
                end, chars = begin, 0
                while end < len(ids) and (end == begin or chars + sizes[end] <= GROUP_CHARS):
                    chars, end = chars + sizes[end], end + 1
                if len(lattice.sums) > MAX_STATES:
                    lattice.reset()
                texts = [t or "" for t in batch.column(2).slice(begin, end - begin).to_pylist()]
                found = sample_group(lattice, texts, [s & (1 << 64) - 1 for s in seeds[begin:end]], samples)
                rows = [(i, n, *row) for i, each in zip(ids[begin:end], found) for n, row in enumerate(each)]
                doc, number, pieces, log_prob, inclusion = zip(*rows)
                offsets = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(number, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(pieces))),
                     pa.array(log_prob, pa.float64()), pa.array(inclusion, pa.float64())],
                    names=["doc_id", "sample", "ids", "log_prob", "log_inclusion"])
                begin = end

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(row_key()).alias("seed"), "text").mapInArrow(sampled, schema)


def decoded(samples: DataFrame, model_path: str) -> DataFrame:
    """The ``text`` that the ``ids`` of each row stand for, beside its other columns."""
    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        model = load_lattice(model_path).model
        return ids.map(lambda each: model.decode([int(i) for i in each]))

    return samples.withColumn("text", decode("ids"))


def segmentations_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document of ``documents``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sampled_segmentations(read_table(spark, tables_dir, "documents"), path)
