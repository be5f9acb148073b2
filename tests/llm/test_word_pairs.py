"""Word pairs counted in shards, compared with plain Python."""

import random
from collections import Counter
from pathlib import Path

import numpy as np

from wakeline.llm import tables, word_pairs

TEXTS = [" ".join(random.Random(i).choices("red green blue cyan pink grey".split(), k=50)) for i in range(12)] + ["", None, "alone", " \n"]


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 255, 256, 1 << 40, (1 << 64) - 1], np.uint64)
    assert (word_pairs.unpack(word_pairs.pack(numbers, numbers[::-1]), 6, 2) == [numbers, numbers[::-1]]).all()
    assert word_pairs.unpack(word_pairs.pack(numbers[:0]), 0, 1).shape == (1, 0)


def test_counts_equal_plain_python(spark):
    texts = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    vocabulary = word_pairs.fit_vocabulary(texts)
    assert len(vocabulary.hashes) == 6  # "alone" stands in one text only
    expected = Counter()
    for text in TEXTS:
        words = ["/", *((text or "").replace("alone", "?").split()), "/"]
        expected.update(zip(words, words[1:]))
    rows = word_pairs.count_pairs(texts, vocabulary, 5).collect()
    counts = [c for r in rows for c in word_pairs.unpack(r.data, r.n, 2)[1].tolist()]
    assert sorted(counts) == sorted(expected.values())


def test_steps_store_one_vocabulary(spark):
    hashes = np.arange(500_000, dtype=np.uint64) << np.uint64(40)
    vocabulary = word_pairs.Vocabulary(hashes, np.arange(2, 500_002, dtype=np.uint32))
    texts = spark.createDataFrame([(t,) for t in TEXTS], "text string")

    def stored() -> int:
        return sum(f.stat().st_size for f in Path(spark.sparkContext._temp_dir).iterdir() if f.is_file())

    before = stored()
    for _ in range(2):
        word_pairs.count_pairs(texts, vocabulary, 2)
    assert stored() - before < 1.5 * (vocabulary.hashes.nbytes + vocabulary.numbers.nbytes)


def test_members_are_exact_and_have_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (2, "b")], "id long, text string")
    found = tables.texts_in(rows, "id", spark.createDataFrame([(2,), (9,)], "id long"))
    assert [r.text for r in found.collect()] == ["b", "b"]
