"""Byte-level BPE encoding and decoding that encodes shared passages once.

Texts are cut into chunks where a rolling hash over the last words says so, so
a passage that several documents share gives the same chunks in all of them.
Each worker encodes a chunk once and reuses its ids. A join between two chunks
is checked by encoding the words on both sides of it together; where that
differs from the separate encodings, the chunks are encoded as one, and the
check goes on with the next join.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.text import IS_BLANK, byte_slices, shingle_hashes, word_hashes

#: One word in so many ends a chunk, as the hash of the words before it decides.
CHUNK_WORDS = 128
WINDOW_WORDS = 3
#: Bytes of chunk text that a worker remembers before it starts anew.
MEMORY_BYTES = 16 << 20

#: How byte-level BPE splits text before merging (a public, fixed pattern).
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Blanks in a row, in characters, that are long.
LONG = 50_000
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG)


def byte_letters() -> dict[str, int]:
    """The printable stand-in for each byte in vocabulary files of this kind."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Codec:
    """Encoder and decoder of one vocabulary file (tokenizer JSON, byte-level BPE)."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): rank
                 for token, rank in parsed["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.pieces = {rank: token for token, rank in ranks.items()} | {i: s.encode() for s, i in special.items()}
        self.chunks: dict[bytes, np.ndarray] = {}
        self.held = 0

    def encode_whole(self, text: bytes) -> np.ndarray:
        """Ids of a text. Very long runs of blanks, which the pattern can't match, are encoded apart.

        All of a run but its last blank is one piece; the last may belong to the word after it.
        """
        whole, parts, start = text.decode(), [], 0
        for run in LONG_BLANKS.finditer(whole) if len(text) > LONG else ():
            end = run.end() - (run.end() < len(whole))
            parts.append(self.encoding.encode_to_numpy(whole[start:run.start()], allowed_special="all"))
            parts.append(np.array(self.encoding._encode_single_piece(whole[run.start():end]), np.uint32))
            start = end
        return np.concatenate([*parts, self.encoding.encode_to_numpy(whole[start:], allowed_special="all")])

    def encode_chunk(self, chunk: bytes) -> np.ndarray:
        ids = self.chunks.get(chunk)
        if ids is None:
            if self.held > MEMORY_BYTES:
                self.chunks, self.held = {}, 0
            ids = self.chunks[chunk] = self.encode_whole(chunk)
            self.held += len(chunk)
        return ids

    @lru_cache(maxsize=100_000)
    def joins(self, left: bytes, right: bytes) -> bool:
        """Whether two neighbouring words have the same ids together as apart."""
        apart = np.concatenate([self.encode_whole(left), self.encode_whole(right)])
        return np.array_equal(self.encode_whole(left + right), apart)

    def encode(self, text: bytes, cuts: list[int]) -> np.ndarray:
        """Ids of a text, given the places before a blank where it may be cut."""
        parts, start = [], 0
        for cut in [*cuts, len(text)]:
            if cut < len(text) and not self.joins(last_word(text, start, cut), first_word(text, cut)):
                continue
            parts.append(self.encode_chunk(text[start:cut]))
            start = cut
        return np.concatenate(parts)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


_FIRST_WORD = re.compile(rb"\s*\S*")


def last_word(text: bytes, start: int, end: int) -> bytes:
    """The last word of ``text[start:end]`` with the blank before it."""
    return text[max(text.rfind(b" ", start, end), start):end]


def first_word(text: bytes, start: int) -> bytes:
    return _FIRST_WORD.match(text, start).group()


@lru_cache(maxsize=4)
def codec(definition: str) -> Codec:
    """One codec per vocabulary and worker process."""
    return Codec(definition)


def chunk_ends(data: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
    """Per text, the offsets of single blanks between words that end a chunk.

    A cut depends on the three words before it alone, so equal passages are cut
    alike wherever they stand.
    """
    words, begins, at = word_hashes(data, bounds)
    if len(words) <= WINDOW_WORDS:
        return [[]] * (len(bounds) - 1)
    rolling, _ = shingle_hashes(words, np.array([0, len(words)]), WINDOW_WORDS)
    word = WINDOW_WORDS + np.flatnonzero(rolling[:-1] % np.uint64(CHUNK_WORDS) == 0)
    owner = np.searchsorted(at, word, side="right") - 1
    blank = begins[word] - 1
    fit = (word >= at[owner] + WINDOW_WORDS) & (data[blank] == 0x20) & ~IS_BLANK[data[blank - 1]]
    places, owner = (blank - bounds[owner])[fit].tolist(), owner[fit]
    first = np.searchsorted(owner, np.arange(len(bounds)))
    return [places[a:b] for a, b in zip(first[:-1], first[1:])]


def read_definition(path: str) -> str:
    """The tokenizer file's content, read where the job starts and sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(definition: str):
    """A column function from text to its ids; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        own, parts = codec(definition), []
        for _, _, data, bounds in byte_slices(texts):
            raw = data.tobytes()
            parts += [own.encode(raw[a:b], cuts).astype(np.int32)
                      for a, b, cuts in zip(bounds[:-1], bounds[1:], chunk_ends(data, bounds))]
        ends = np.cumsum([0, *map(len, parts)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.empty(0, np.int32), *parts]))

    return encoded.asNondeterministic()  # evaluated once, also where several columns derive from it


def decode(definition: str):
    """A column function from ids back to text; bytes that are no UTF-8 become U+FFFD."""

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        own = codec(definition)
        return pa.array([own.decode(x) for x in ids.to_pylist()], pa.string())

    return decoded.asNondeterministic()


def encode_documents(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """The documents with one more column ``token_ids``, replacing one of that name."""
    return docs.withColumn("token_ids", encode(definition)(F.col(text)))
