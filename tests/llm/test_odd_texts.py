"""Texts, pages and columns that jobs meet rarely, and plain versions of what they compute. All texts are made up for the tests."""

import itertools
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wakeline.llm import bpe, jaccard, language, mixing, pages, tables
from wakeline.llm.text import byte_slices


def language_profiles(texts):
    return np.concatenate([language.profiles(data, bounds)[0] for _, _, data, bounds in byte_slices(pa.array(texts), 1 << 19)])


def test_profile_matches_plain_python_and_no_other_text():
    texts = [" the cat, sat", "abc", " the cat, sat", "", "1 2", "Ça va\n", None, " é", "abc "]
    found = language_profiles(texts)
    for text, vector in zip(texts, found):
        letters = re.sub("\0+", "\0", "".join(c.lower() if c.isalpha() else "\0" for c in text or "")).lstrip("\0")
        total = np.zeros(language.DIMENSIONS)
        for gram in (letters and zip("\0" + letters, letters, letters[1:] + "\0")) or ():
            one, two, three = language.letter_vectors(np.array([ord(c) for c in gram]))
            total += np.roll(one, 2) * np.roll(two, 1) * three
        assert np.allclose(vector, total / max(np.linalg.norm(total), 1e-9), atol=1e-5)
    assert np.array_equal(found[0], found[2]) and np.array_equal(found[0], language_profiles(texts[:1])[0])


def test_memory_for_scripts_with_many_letters():
    text = "".join(chr(c) for c in np.random.default_rng(1).integers(0x4E00, 0x9FA5, 350_000))
    tracemalloc.start()
    language_profiles([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6


@pytest.mark.parametrize("page, text", [
    ("<form id=f><header>Menu</header><article><h1>H</h1><p>Story</article><footer>f</footer></form>", "H Story"),
    ("<form><label>Mail</label><p>Subscribe</p></form><p>Story</p>", "Story"),
    ("<div class='layout has-sidebar'><p>Story</p><div class=sidebar>Links</div></div>", "Story"),
    ("<div id='page' class='no-comments'><p>Story</p><div class='post-comments'>First!</div></div>", "Story"),
    ("<div class='article-header'><h1>Head</h1></div><p>Story</p><div class='site-header'>Site</div>", "Head Story"),
    ("<p><img alt=it's src=a>One</p><p title=don't>Two</p><p>It's three", "One Two It's three"),
    ("<p title='a > b'>One</p><p data-x=\">\">Two", "One Two"),
    ("<div>" * 300 + "Deep" + "</div>" * 300 + "<p>End", "Deep End"),
])
def test_main_text_of_unusual_pages(page, text):
    assert " ".join(t for _, t in pages.blocks(page)) == text


@pytest.mark.parametrize("junk", ["<a ", "<!", "<a b='", "<div>", "<p><b>", "</x>", "<script ", "<form>", "<div class=x>t"])
def test_broken_markup_takes_seconds(junk):
    start = time.monotonic()
    for _ in pages.blocks(junk * (1_000_000 // len(junk))):
        pass
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("text", ["a" + " " * 120_000 + "b  c", " \n" * 60_000, "x" + "　" * 60_000 + "\n<|endoftext|>"])
def test_long_blanks_are_encoded(text):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = bpe.Codec(bpe.read_definition(path)).encode(text.encode(), []).tolist()
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("percent", [30, 50, 67, 90])
def test_similar_sets_share_a_band(percent):
    rule = jaccard.Rule(percent=percent)
    for small, large in itertools.combinations_with_replacement(range(1, 130), 2):
        if 100 * small >= percent * large:
            assert set(rule.bands(small)) & set(rule.bands(large)), (small, large)


def test_clashing_column_names(spark):
    rows = spark.createDataFrame([(i if i else None, i, "x", i) for i in range(9)], "doc_id long, _id long, row string, id long")
    ids = spark.createDataFrame([(3,), (5,), (None,)], "id long")
    assert {r._id for r in tables.rows_in(rows, "doc_id", ids).collect()} == {3, 5}
    rest = tables.rows_not_in(rows, "doc_id", ids)
    assert rest.columns == rows.columns and {r._id for r in rest.collect()} == {0, 1, 2, 4, 6, 7, 8}


def test_mix_weighs_sources_and_takes_words_near_their_targets(spark):
    rng, sizes = random.Random(5), {"a": 400, "b": 100, "c": 700, "d": 20, None: 300}
    docs = [(s, " ".join(["w"] * rng.randint(1, 60))) for s, n in sizes.items() for _ in range(n)]
    table = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(docs)], "doc_id long, source string, text string")
    words = {s: sum(len(t.split()) for own, t in docs if own == s) for s in sizes}
    weight = dict(zip(sizes, (1, 2, 3, 1, 2)))
    target, open_, left = {}, set(sizes), sum(words.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * words[s]}
        if not full:
            break
        target |= {s: 3.0 * words[s] for s in full}
        left, open_ = left - sum(target[s] for s in full), open_ - full
    target |= share
    found = {r.source: r.target for r in mixing.plan_mix(table)[1].collect()}
    assert found == pytest.approx(target)
    mixed = mixing.mix(table).groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()
    assert all(abs(r.n - target[r.source]) < 0.15 * target[r.source] for r in mixed)


def test_one_row_of_every_group_stays(spark):
    words = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join(words[1:]), " ".join(words[::-1])
    rows = [(5, text), (3, near), (5, text), (None, text), (None, other), (None, other), (9, "few"), (9, "few"), (9, "more words"), (8, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(3, near), (0, other), (9, "few"), (9, "more words"), (8, "")])
