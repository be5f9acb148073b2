"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row are
bound into one vector by multiplying the letters' vectors, each rotated by its
place; a text is the sum of its trigram vectors, and a language is the sum of
its training texts. A text gets the language whose vector lies at the smallest
angle to its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.text import byte_slices, mix

DIMENSIONS = 1024
UNKNOWN = "und"
SLICE_BYTES = 1 << 19
#: Distinct trigrams that are bound into vectors at a time.
BLOCK_GRAMS = 8192

RESULT = "struct<lang_pred: string, score: double>"


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The vector of each code point; 0 stands for a gap between words."""
    columns = np.arange(DIMENSIONS, dtype=np.uint64)
    seeds = mix(letters.astype(np.uint64))[:, None] + columns
    return np.where(mix(seeds) >> np.uint64(63), 1, -1).astype(np.float32)


def letters_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with one 0 per gap, and where each text's begin."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    used = np.flatnonzero(np.bincount(points)) if len(points) else np.empty(0, np.int64)
    lower = np.zeros(int(used.max()) + 1 if len(used) else 1, np.uint32)
    for point in used.tolist():
        if chr(point).isalpha():
            lower[point] = ord(chr(point).lower()[0])
    letters = lower[points]
    kept = letters > 0
    kept[1:] |= letters[:-1] > 0
    firsts = starts[:-1][starts[:-1] < starts[1:]]
    kept[firsts] = letters[firsts] > 0  # what stands before a text is no letter of its own
    return letters[kept], np.concatenate([[0], np.cumsum(kept)])[starts]


def profiles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of the texts (0 for those without a trigram), and whether each has a letter."""
    letters, at = letters_of(data, bounds)
    texts = len(bounds) - 1
    has_letter = np.bincount(np.repeat(np.arange(texts), np.diff(at)), letters > 0, texts) > 0
    if not has_letter.any():
        return np.zeros((texts, DIMENSIONS), np.float32), has_letter
    owner = np.repeat(np.arange(texts), np.diff(at))
    alphabet, coded = np.unique(np.concatenate([[0], letters]), return_inverse=True)
    padded = np.concatenate([[0], coded[1:], [0, 0]])  # a text's first and last letters have gaps around them
    before = np.where(np.concatenate([[True], owner[1:] != owner[:-1]]), 0, padded[:-3])
    after = np.where(np.concatenate([owner[1:] != owner[:-1], [True]]), 0, padded[2:-1])
    size = len(alphabet)
    grams, index = np.unique((before * size + padded[1:-2]) * size + after, return_inverse=True)
    vectors = np.concatenate([letter_vectors(some) for some in np.array_split(alphabet, size // 1024 + 1)])
    summed = np.zeros((texts, DIMENSIONS), np.float32)
    for start in range(0, len(grams), BLOCK_GRAMS):  # scripts with many letters have very many trigrams
        some = grams[start:start + BLOCK_GRAMS]
        own = (index >= start) & (index < start + len(some))
        counts = np.bincount(owner[own] * len(some) + index[own] - start, minlength=texts * len(some)).reshape(texts, -1)
        bound = np.roll(vectors[some // size // size], 2, axis=1)
        bound *= np.roll(vectors[some // size % size], 1, axis=1)
        bound *= vectors[some % size]
        summed += counts.astype(np.float32) @ bound
    return summed / np.maximum(np.linalg.norm(summed, axis=1, keepdims=True), 1e-9), has_letter


def fit(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their unit vectors from rows (text, lang).

    Rows without a language teach nothing. Each task sums its own texts, and
    the sums meet per language and dimension.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.asarray(batch.column(1).to_pylist(), dtype=object)
            for first, last, data, bounds in byte_slices(batch.column(0), SLICE_BYTES):
                vectors, _ = profiles(data, bounds)
                for lang in set(langs[first:last]):
                    sums[lang] = sums.get(lang, 0) + vectors[langs[first:last] == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))],
                                         names=["lang", "vector"])

    parts = texts.toDF("text", "lang").filter("lang IS NOT NULL").mapInArrow(bundle, "lang string, vector array<double>")
    rows = (parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "x"))).alias("xs"))
            .select("lang", F.col("xs.x").alias("vector")).orderBy("lang").collect())
    vectors = np.array([r["vector"] for r in rows]).reshape(len(rows), DIMENSIONS)
    return [r["lang"] for r in rows], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def predict(languages: list[str], prototypes: np.ndarray):
    """A column function from text to ``RESULT``; the score is the cosine, at least 0.

    Null texts, texts without a letter and models without a language give
    ``und`` with the score 0. Equal cosines go to the first language by name.
    """

    @F.arrow_udf(RESULT)
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, _, data, bounds in byte_slices(texts, SLICE_BYTES):
            vectors, has_letter = profiles(data, bounds)
            if not languages:
                names += [UNKNOWN] * len(vectors)
                scores += [0.0] * len(vectors)
                continue
            cosines = np.round(vectors.astype(np.float64) @ prototypes.T, 9)  # the same whatever texts are in the batch
            best = cosines.argmax(axis=1)
            names += [languages[b] if known else UNKNOWN for b, known in zip(best, has_letter)]
            scores += np.where(has_letter, np.clip(cosines.max(axis=1), 0, 1), 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang_pred", "score"])

    return predicted.asNondeterministic()
