"""Corpus operators against brute force, round trips and held-out accuracy, with odd rows.

All texts here are made up for the tests.
"""

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wakeline.llm import bpe, jaccard, language, mixing, neighbours, pages, perplexity, quality_rules, unigram, url_lists

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of river old stone house light and walks under green to water makes small bread in north wind".split()


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i, 120), "en", "a" if i % 3 else "b", 1) for i in range(60)]
    rows += [(100 + i, prose(i, 120).upper().replace(" ", "!! "), "en", "a", 1) for i in range(10)]  # shouting
    rows += [(200, None, None, None, None), (201, "", "en", "a", 0), (202, " \n\t", "en", None, 3), (203, "one", "en", "b", 3),
             (204, prose(0, 120), "en", "a", 1), (205, prose(0, 119) + " end", None, "b", 1), (206, prose(9, 30_000), "en", "c", 1),
             (206, prose(9, 30_000), "en", "c", 1)]
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def trusted(spark):
    return spark.createDataFrame([(i,) for i in range(50)], "doc_id long")


def test_quality_counts_match_plain_python(docs, trusted):
    for row in quality_rules.judge_documents(docs, trusted).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        places = {}
        for i in range(len(words) - 2):
            places.setdefault(tuple(words[i:i + 3]), []).append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
        assert (row.quality.n_words, row.quality.n_repeat_words) == (len(words), len(repeated))
        assert row.quality.word_chars == sum(map(len, words))


def test_quality_filters_drop_shouting_and_keep_prose(docs, trusted):
    long_enough = docs.filter("doc_id < 200")
    for keep in (quality_rules.keep_good, perplexity.keep_fluent):
        kept = keep(long_enough, trusted)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == set(range(60))


def test_classifier_knows_word_order(spark):
    rows = []
    # Made-up words with the same first and last letters, and characters with similar bytes: letters alone don't tell the order.
    for lang, blank, words in (("xx", " ", [f"na{w}an" for w in WORDS]), ("yy", "", [chr(0x5000 + i % 4 * 16 + i // 4 * 1024) for i in range(20)])):
        lines = [random.Random(i).sample(words, 8) for i in range(6)]
        for i in range(80):
            text = [w for line in random.Random(i).choices(lines, k=40) for w in line]
            if i >= 60:
                random.Random(i).shuffle(text)
            rows.append((i if lang == "xx" else 100 + i, blank.join(text), lang, "a", 1))
    trusted = spark.range(40).union(spark.range(100, 140))
    kept = perplexity.keep_fluent(spark.createDataFrame(rows, DOCS), trusted)
    assert {r.doc_id for r in kept.collect()} == {*range(60), *range(100, 160)}


@pytest.fixture(scope="module")
def two_languages(spark):
    other = [w[::-1] + "ou" for w in WORDS]  # a made-up language
    rows = [(i, prose(i, 120), "en", "a", 1) for i in range(60)]
    rows += [(100 + i, " ".join(random.Random(i).choices(other, k=120)), "xx", "a", 1) for i in range(60)]
    return spark.createDataFrame(rows, DOCS)


def test_classifier_keeps_a_language_without_trusted_text(spark, two_languages):
    assert perplexity.keep_fluent(two_languages, spark.range(50)).count() == 120


@pytest.mark.parametrize("few", [0, 3])
def test_quality_rules_keep_a_language_with_few_trusted_texts(spark, two_languages, few):
    assert quality_rules.keep_good(two_languages, spark.range(50).union(spark.range(100, 100 + few))).count() == 120


def test_quality_target_counts_every_trusted_text(spark):
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit("en").alias("lang"))
    ratios = quality_rules.fit_log_ratios(docs, docs.select("doc_id"))
    assert abs(ratios).max() < 1e-6  # where all texts are trusted, the target is the corpus


@pytest.mark.parametrize("rule", [jaccard.Rule(), jaccard.Rule(3, 90)])
def test_similar_groups_match_all_pairs(spark, docs, rule):
    edited = []
    for i in range(80):  # copies of a few texts with a growing number of changed words
        words = prose(1000 + i % 3, 100 + i % 7).split()
        for k in random.Random(i).sample(range(100), i % 9):
            words[k] = f"w{i}x{k}"
        edited.append((1000 + i, " ".join(words)))
    both = docs.select("doc_id", "text").union(spark.createDataFrame(edited, "doc_id long, text string")).dropDuplicates(["doc_id"])
    table = both.toArrow()
    sets = dict(zip(table["doc_id"].to_pylist(), rule.sets(table["text"].combine_chunks())))
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if group[a] != group[b] and rule.similar(sets[a], sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = jaccard.similar_groups(both, rule).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(x) for i, x in sets.items()}


def test_texts_that_are_not_quite_similar_are_hardly_compared(spark, monkeypatch):
    rows = []
    for i in range(60):  # any two share about three quarters of their shingles
        words = [f"w{k}" for k in range(754)]
        for k in random.Random(i).sample(range(4, 750, 5), 12):
            words[k] = f"own{i}x{k}"
        rows.append((i, " ".join(words)))
    compared, linked = [], jaccard.linked
    monkeypatch.setattr(jaccard, "linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    found = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.count() == 60 and sum(compared) < 60


def test_mix_meets_targets(docs):
    sizes, rates = mixing.plan_mix(docs)
    found = {r.source: r for r in rates.collect()}
    total = sum(r.source_size for r in found.values())
    assert sum(r.target for r in found.values()) == pytest.approx(total)
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in found.values())
    mixed = mixing.mix(docs.withColumn("rate", F.lit("own")))
    assert mixed.columns == [*docs.columns, "rate"]
    assert mixed.groupBy("doc_id").count().filter("doc_id <> 206 AND count > 3").count() == 0


def test_language_of_held_out_text(spark):
    words = {"xx": "thing other that with there".split(), "yy": "être où leçon garçon déjà".split()}
    rows = [(" ".join(random.Random(i).choices(words[k], k=12)), k) for i in range(40) for k in words]
    model = language.fit(spark.createDataFrame(rows[:40], "text string, lang string"))
    odd = [(None, "und"), ("", "und"), ("12 !?", "und")]
    tested = spark.createDataFrame(rows[40:] + odd, "text string, lang string")
    assert tested.filter(language.predict(*model)("text")["lang_pred"] != F.col("lang")).count() == 0


def test_bpe_matches_the_tokenizers_library(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, definition = Tokenizer.from_file(path), bpe.read_definition(path)
    odd = docs.sparkSession.createDataFrame([(1, "a  b\n\n c  d<|endoftext|> it's 12,5 你好 \U0001f600  " * 60)], "doc_id long, text string")
    rows = bpe.encode_documents(docs.select("doc_id", "text").union(odd), definition).withColumn("back", bpe.decode(definition)("token_ids"))
    for row in rows.collect():
        assert row.token_ids == plain.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_unigram_counts_match_every_segmentation():
    vocabulary = unigram.Vocabulary({"a": -3.0, "b": -3.5, "ab": -4.0, "ba": -5.0, "aba": -7.5, "▁a": -2.0})

    def best(word):
        if not word:
            return 0.0, 0
        heads = [(vocabulary.scores[word[:k]], 1, k) for k in range(1, len(word) + 1) if word[:k] in vocabulary.scores]
        heads += [(vocabulary.unknown, len(word[0].encode()), 1)] if word[0] not in vocabulary.scores else []
        return max((s + best(word[k:])[0], n + best(word[k:])[1]) for s, n, k in heads)

    words = ["".join(w) for n in range(1, 6) for w in itertools.product("abé", repeat=n)]
    counts = unigram.count_pre_tokens(words, vocabulary)
    scored = {w: best(w) for w in words}
    assert sum(counts[w] != scored[w][1] for w in words) == 0


def test_neighbours_recall_and_unusable_vectors(spark):
    random_ = np.random.default_rng(1)
    vectors = random_.normal(size=(1500, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8), (9004, [None] * 8), (9005, [1.0])]
    found = neighbours.search(spark.createDataFrame(rows + odd, "vec_id long, v array<double>"), F.col("vec_id") % 100 == 0, vector="v").toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        distance = np.linalg.norm(vectors - vectors[query], axis=1)
        distance[query] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & set(own["vec_id"]))
        assert np.allclose(own.sort_values("rank")["score"], distance[own.sort_values("rank")["vec_id"]])
    assert len(found) == 150 and hits >= 135


def test_neighbours_are_complete_among_small_leaves(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 8)
    monkeypatch.setattr(neighbours, "calibrate", lambda tree, indexed, k: 1)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(2).normal(size=(200, 4)))]
    found = neighbours.search(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") < 20)
    assert found.count() == 200


def test_main_text_leaves_furniture_out(spark):
    page = ("<html><head><title>t</title><script>x='</p>'</script></head><body><nav><a>Home</a></nav><div class='cookie-notice'>ok?</div>"
            "<div class=box>Same on every page</div><article><h1>T &amp; {0}</h1><p>One  <b>bo</b>ld<p>Two {0}</article>"
            "<section id=comments><p>first!</p></section><footer>f</footer></body></html>")
    rows = [(i, "https://a.example/x", page.format(i)) for i in range(8)] + [(90, None, None), (91, "https://b.example", "")]
    found = {r.page_id: r.main_text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"T & {i} One bold Two {i}" for i in range(8)} | {90: "", 91: ""}


def test_main_text_of_repeated_captures(spark):
    page = "<html><body><article><p>Story {0}</p><p>End {0}</p></article></body></html>"
    rows = [(i, "https://a.example/x", page.format(i % 2)) for i in range(30)] + [(100 + i, "https://b.example/x", page.format(7)) for i in range(6)]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.main_text for r in found} == {i: f"Story {i % 2} End {i % 2}" for i in range(30)} | {100 + i: "Story 7 End 7" for i in range(6)}


def test_main_text_of_marked_bodies_and_articles():
    page = "<html><body class='has-sidebar'><article class='post comments-open'><p>Story<div class='sidebar'>Links</div></article></body></html>"
    assert [text for _, text in pages.blocks(page)] == ["Story"]


def test_url_lists_hold_only_while_listed(spark):
    changes = spark.createDataFrame([("Bad.example", "2024-01-05", True), ("bad.example", "2024-02-01", False), ("ok.example/ads", "2024-01-01", True),
                                     (None, "2024-01-01", True)], "entry string, day string, listed boolean")
    asked = [(1, "http://www.bad.example/x?q", "2024-01-04"), (2, "http://www.bad.example/x", "2024-01-05"), (3, "https://bad.example", "2024-02-01"),
             (4, "http://ok.example:80/ads/1", "2024-03-01"), (5, "http://ok.example/adsense", "2024-03-01"), (6, None, None)]
    found = url_lists.filter_captures(spark.createDataFrame(asked, "page_id long, url string, fetched_at string"), changes).collect()
    assert {r.capture_id: r.entry for r in found} == {1: None, 2: "bad.example", 3: None, 4: "ok.example/ads", 5: None, 6: None}


def test_empty_tables(docs, trusted):
    none = docs.limit(0)
    assert quality_rules.keep_good(none, trusted).count() == 0
    assert perplexity.keep_fluent(none, trusted).count() == 0
    assert jaccard.similar_groups(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert language.fit(none.select("text", "lang"))[0] == []


def test_pipeline_runs_over_the_sample(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids"] and found.count() > 0
