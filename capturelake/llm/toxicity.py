"""Scoring toxicity with a subsequence string kernel, Nystroem landmarks and a linear SVM.

Landmarks are beginnings of words that stand in many toxic and few clean documents of a labelled
sample. A word's kernel value with a landmark sums over the subsequences of letters they share, with
a discount for every letter in between and a small one for other characters, so insults with inserted
or changed letters, also one in every gap, and unseen endings still match. The kernel of a text with a landmark adds up those of the words in all its
sentences; the landmarks' own kernel matrix turns these values into coordinates (Nystroem), in which
a linear support vector machine is trained on the labelled texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.llm.rows import read_table, saved

FOLDS = 5
#: Bound on the labelled documents of each class that the model is fitted on.
SAMPLE_PER_CLASS = 4_000
LANDMARKS = 64
STEM_LETTERS = range(4, 9)
#: Letters per shared subsequence, and the discounts of each letter and each other character in its span.
ORDER, DECAY, MARK_DECAY = 4, 0.9, 0.95
#: Marks where a word begins, for landmarks are beginnings of words.
START = "^"
#: A letter that no word holds. Kernel values below that of a landmark with it in every gap count as none.
STRANGE = "\uffff"
WIDTH = 24
#: Further matches of a landmark in one text add nothing.
ENOUGH = 4.0


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold whose labels are never learned from; null ids do."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def subsequence_kernel(letters, landmark: str):
    """Gap-weighted kernel of each word (rows of code points, 0 beyond its end) with a landmark."""
    import numpy as np

    target = np.array([ord(c) for c in landmark], letters.dtype)
    size, square = len(target), DECAY * DECAY
    ends = np.zeros((ORDER, size + 1, len(letters)), np.float32)
    ends[0] = 1
    total = np.zeros(len(letters), np.float32)
    inside = (letters >= ord("a")) & (letters <= ord("z")) | (letters >= 0xC0) & ((letters < 0x2000) | (letters >= 0x2C00))
    for column, decay in zip(letters.T, np.where(inside, np.float32(DECAY), np.float32(MARK_DECAY)).T):
        same = (column == target[:, None]) * np.float32(square)
        total += (same * ends[ORDER - 1, :-1]).sum(axis=0)
        for q in range(ORDER - 1, 0, -1):
            carried = np.zeros(len(letters), np.float32)
            for j in range(size):
                carried = DECAY * carried + same[j] * ends[q - 1, j]
                ends[q, j + 1] = decay * ends[q, j + 1] + carried
    return total


def letters_of(words: list[str]):
    import numpy as np

    return np.array(words, f"<U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH)


def most_possible(counts: dict, landmark: str):
    """Upper bound of :func:`subsequence_kernel` from how often each word holds each letter of the landmark.

    It takes every choice of the letters to stand in order and without gaps in the word.
    """
    square = DECAY * DECAY
    ends = [1.0] + [0.0] * (ORDER - 1)
    total = 0.0
    for letter in landmark:
        here = square * counts[letter]
        total = total + here * ends[ORDER - 1]
        for q in range(ORDER - 1, 0, -1):
            ends[q] = DECAY * ends[q] + here * ends[q - 1]
    return total


class Landmarks:
    """Kernel values of words and texts with a fixed list of landmarks."""

    def __init__(self, stems: list[str]):
        self.stems = [START + s for s in stems]
        letters = letters_of(self.stems)
        self.full = [float(subsequence_kernel(letters[i:i + 1], s)[0]) for i, s in enumerate(self.stems)]
        gapped = letters_of([START + STRANGE.join(s) for s in stems])
        self.floors = [0.999 * float(subsequence_kernel(gapped[i:i + 1], s)[0]) / self.full[i] for i, s in enumerate(self.stems)]

    def suspicious(self, words: set[str]) -> dict:
        """Kernel values, as shares of a full match, of those words that reach the floor for a landmark."""
        import numpy as np

        windows = [(w, (START + w)[i:i + WIDTH]) for w in words for i in range(0, max(1, len(w) - WIDTH // 2), WIDTH // 2)]
        found: dict = {}
        for begin in range(0, len(windows), 100_000):
            part = windows[begin:begin + 100_000]
            letters = letters_of([piece for _, piece in part])
            counts = {c: (letters == ord(c)).sum(axis=1, dtype=np.float32) for c in set("".join(self.stems))}
            for n, (stem, floor) in enumerate(zip(self.stems, self.floors)):
                possible = np.flatnonzero(most_possible(counts, stem) >= 0.999 * floor * self.full[n])
                if len(possible):
                    share = np.minimum(subsequence_kernel(letters[possible], stem) / self.full[n], 1)
                    for i, value in zip(possible[share >= floor].tolist(), share[share >= floor].tolist()):
                        row = found.setdefault(part[i][0], np.zeros(len(self.stems), np.float32))
                        row[n] = max(row[n], value)
        return found

    def values(self, texts: list[str | None]):
        """A row per text: its words' values for each landmark, added up to at most ``ENOUGH``."""
        import numpy as np

        words = [(t or "").lower().split() for t in texts]
        known = self.suspicious(set().union(*words))
        out = np.zeros((len(texts), len(self.stems)), np.float32)
        for row, own in zip(out, words):
            for w in filter(known.__contains__, own):
                row += known[w]
        return np.minimum(out, ENOUGH)

    def coordinates(self):
        """Matrix that turns kernel values into Nystroem coordinates."""
        import numpy as np

        letters = letters_of(self.stems)
        kernel = np.array([subsequence_kernel(letters, s) / f for s, f in zip(self.stems, self.full)])
        values, vectors = np.linalg.eigh((np.minimum(kernel, 1) + np.minimum(kernel, 1).T) / 2)
        return vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0.1))) @ vectors.T


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of a bounded sample of labelled documents outside the held-out fold, copies once."""
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").withColumn("draw", F.xxhash64("doc_id"))
    picked = [known.where(F.col("toxic") == c).orderBy("draw", "doc_id").limit(SAMPLE_PER_CLASS) for c in (0, 1)]
    # Two classes of a few thousand ids at most, whatever the corpus holds.
    found = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").where("text is not null")
    return saved(found.groupBy(F.xxhash64("text").alias("h")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
                 .select("text", "toxic"))


def choose_landmarks(sample: DataFrame, count: int = LANDMARKS) -> list[str]:
    """Word beginnings that most toxic and hardly any clean documents hold, none the beginning of another."""
    def stems(batches):
        import pyarrow as pa

        for batch in batches:
            own = [list({w[:n] for w in set(t.lower().split()) for n in STEM_LETTERS if len(w) >= n}) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.list_(pa.string())), batch.column(1)], names=["stems", "toxic"])

    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return []
    each = sample.select("text", F.col("toxic").cast("int")).mapInArrow(stems, "stems array<string>, toxic int")
    share = F.col("bad") / sizes[1]
    best = (each.select("toxic", F.explode("stems").alias("stem")).groupBy("stem")
            .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("clean"))
            .where((F.col("bad") >= max(3, sizes[1] // 100)) & (F.col("clean") / sizes[0] <= 0.25 * share))
            .orderBy(F.desc(share - F.col("clean") / sizes[0]), F.desc(F.length("stem")), "stem").limit(50 * count))
    chosen: list[str] = []
    for row in best.collect():
        stem = row["stem"]
        if len(chosen) < count and not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    return chosen


def train_svm(points, labels, penalty: float = 0.001):
    """Weights and intercept of a linear SVM with squared hinge loss, by Newton steps on the active rows."""
    import numpy as np

    x, y = np.c_[points, np.ones(len(points))], np.where(np.asarray(labels) > 0, 1.0, -1.0)
    w = np.zeros(x.shape[1])
    keep = penalty * np.diag(np.r_[np.ones(x.shape[1] - 1), 1e-6])
    for _ in range(50):
        active = y * (x @ w) < 1
        inside = x[active]
        step = np.linalg.solve(keep + inside.T @ inside / len(x) + 1e-9 * np.eye(len(w)), keep @ w - inside.T @ (y[active] - inside @ w) / len(x))
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[float], float]:
    """Landmarks, the SVM's weight of each kernel value, and its intercept; no landmarks without both classes."""
    import numpy as np

    sample = labelled_sample(docs, labels)
    stems = choose_landmarks(sample)
    if not stems:
        return [], [], -1.0
    turn = Landmarks(stems).coordinates()

    def described(batches):
        import pyarrow as pa

        landmarks = Landmarks(stems)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(landmarks.values(batch.column(0).to_pylist()).tolist(), pa.list_(pa.float64())),
                                              batch.column(1)], names=["values", "toxic"])

    # A bounded sample of short rows.
    rows = sample.select("text", F.col("toxic").cast("int")).mapInArrow(described, "values array<double>, toxic int").collect()
    weights, intercept = train_svm(np.array([r["values"] for r in rows]) @ turn, [r["toxic"] for r in rows])
    return stems, (turn @ weights).tolist(), intercept


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of each document.

    Null and empty texts score like texts without suspicious words. Where the labels lack a class all
    scores are below one half. Only ``doc_id`` and ``text`` of the documents are read.
    """
    stems, weights, intercept = fit(docs, labels)

    def scored(batches):
        import numpy as np
        import pyarrow as pa

        landmarks = Landmarks(stems) if stems else None
        for batch in batches:
            texts = batch.column(2).to_pylist()
            margins = (landmarks.values(texts) @ np.array(weights) if landmarks else np.zeros(len(texts))) + intercept
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(1 / (1 + np.exp(-3 * margins)), pa.float64())],
                                             names=["doc_id", "held_out", "score"])

    chances = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text").mapInArrow(
        scored, "doc_id long, held_out boolean, score double")
    return chances.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document of ``documents``, learned from ``labels``."""
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
