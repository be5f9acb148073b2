"""Token counts under a unigram vocabulary, shared along a trie of pre-tokens.

The best segmentation of a pre-token extends the best segmentations of its
prefixes. So the distinct pre-tokens of a batch are put in order, which walks
their trie depth first: the scores of a shared prefix are computed once, and
only the current branch is held. The count at each pre-token's end is stored,
and a document's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from os.path import commonprefix

import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

SPACE = "▁"
#: Flattens the head of the Zipf-Mandelbrot law, 1 / (offset + rank).
RANK_OFFSET = 100
#: Score of a character outside the vocabulary, below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Pre-tokens whose counts a worker remembers before it starts anew.
MEMORY = 500_000

#: Blanks go with the word after them; no piece of a usable vocabulary crosses such a border.
_PRE_TOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass
class Vocabulary:
    scores: dict[str, float]

    def __post_init__(self):
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("a piece with a blank after a letter crosses pre-tokens")
        self.longest: dict[str, int] = {}
        for piece in self.scores:
            self.longest[piece[-1]] = max(self.longest.get(piece[-1], 0), len(piece))
        self.unknown = min(self.scores.values()) - UNKNOWN_PENALTY
        self.counts: dict[str, int] = {}


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces of a sentencepiece model file, without control and byte pieces.

    Files of merged vocabularies hold ranks, not probabilities. A piece gets the
    log-probability that the Zipf-Mandelbrot law gives its rank.
    """
    with open(path, "rb") as file:
        model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
    plain = (i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return Vocabulary({model.id_to_piece(i): -math.log(RANK_OFFSET + rank) for rank, i in enumerate(plain)})


def count_pre_tokens(words: list[str], vocabulary: Vocabulary) -> dict[str, int]:
    """Tokens in the best segmentation of each word.

    Characters outside the vocabulary count as their UTF-8 bytes. Of equally
    good segmentations the one with the longer last piece holds.
    """
    scores, longest, unknown = vocabulary.scores, vocabulary.longest, vocabulary.unknown
    counts, previous = {}, ""
    best, tokens = [0.0], [0]
    for word in sorted(words):
        shared = len(commonprefix((previous, word)))
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            letter = word[end - 1]
            top, count = None, 0
            for start in range(max(0, end - longest.get(letter, 0)), end):
                score = scores.get(word[start:end])
                if score is not None and (top is None or best[start] + score > top):
                    top, count = best[start] + score, tokens[start] + 1
            if letter not in scores and (top is None or best[end - 1] + unknown > top):
                top, count = best[end - 1] + unknown, tokens[end - 1] + len(letter.encode())
            best.append(top)
            tokens.append(count)
        counts[word] = tokens[-1]
        previous = word
    return counts


def count_tokens(vocabulary: Vocabulary):
    """A column function from text to its number of tokens; null and empty texts have 0."""

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        totals = []
        for first in range(0, len(texts), 500):
            split = [_PRE_TOKEN.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts[first:first + 500].to_pylist()]
            if len(vocabulary.counts) > MEMORY:
                vocabulary.counts.clear()
            vocabulary.counts.update(count_pre_tokens(list({w for words in split for w in words} - vocabulary.counts.keys()), vocabulary))
            totals += [sum(map(vocabulary.counts.__getitem__, words)) for words in split]
        return pa.array(totals, pa.int64())

    return counted.asNondeterministic()
