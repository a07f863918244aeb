"""SentencePiece encoding by prefix table, and decoding.

Merging pairs step by step gives every prefix of a word exactly one last token. The encoder walks the
word once: an automaton reports the vocabulary pieces that end at each position, and the piece that
may follow the last token of the prefix before it is that position's last token. The ids are then read
backwards from the end of the word.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.rolling import blocks as text_blocks
from panelforge.sources.tables import read_table

SPACE = "▁"
CACHED_WORDS = 100_000
CACHED_PAIRS = 400_000
CACHED_LENGTH = 64
BLOCK_BYTES = 1_000_000


class PieceEncoder:
    """Encodes text as the SentencePiece library does for a merge-type model, without begin or end ids."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = library.normalize
        self.ids, self.scores, self.bytes = {}, {}, {}
        self.unknown = library.unk_id()
        self.automaton = ahocorasick.Automaton()
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i)):
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
        self.pieces = {i: piece for piece, i in self.ids.items()}
        for piece, i in self.ids.items():
            if self.merged(piece) == [piece]:
                # The dictionary tells which tokens may follow, as far as that is known.
                self.automaton.add_word(piece, (i, len(piece), {}))
        self.automaton.make_automaton()
        self.known_pairs = 0
        # Where a character only ever starts pieces, no piece crosses the place before it: texts can be
        # cut there and the parts encoded one by one.
        inner = {b for piece in self.ids for a, b in zip(piece, piece[1:]) if a != b}
        self.starts = np.array([chr(b) not in inner for b in range(128)] + [False] * 128)
        self.space_starts = SPACE not in inner
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short string by the definition: merge the best-scored pair, leftmost first."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when they stand side by side."""
        self.known_pairs += 1
        a, b = self.pieces[left], self.pieces[right]
        return self.merged(a + b) == [a, b]

    def word(self, word: str) -> list[int]:
        """The ids of one word, from the last token of each of its prefixes."""
        last: list[tuple[int, int, dict[int, bool]] | None] = [None] * (len(word) + 1)
        done = -1
        for end, found in self.automaton.iter(word):
            if end != done:
                # A prefix that ends in an unknown character has no entry: anything may follow it.
                left = last[end + 1 - found[1]]
                if left is not None:
                    fits = left[2].get(found[0])
                    if fits is None:
                        fits = left[2][found[0]] = self.fits(left[0], found[0])
                    if not fits:
                        continue
                last[end + 1], done = found, end
        if self.known_pairs > CACHED_PAIRS:
            for _, _, known in self.automaton.values():
                known.clear()
            self.known_pairs = 0
        ids, at = [], len(word)
        while at:
            if last[at] is None:
                at -= 1
                data = word[at].encode()
                ids += [self.bytes[b] for b in reversed(data)] if self.bytes else [self.unknown]
            else:
                token, length, _ = last[at]
                ids.append(token)
                at -= length
        return ids[::-1]

    def known_word(self, word: str) -> bytes:
        """The ids of a word as packed 32-bit numbers, from the cache if it is there."""
        ids = self.known.get(word) or self.older.get(word)
        if ids is None:
            ids = array("i", self.word(word)).tobytes()
            if len(word) <= CACHED_LENGTH:
                if len(self.known) >= CACHED_WORDS:
                    self.older, self.known = self.known, {}
                self.known[word] = ids
        return ids

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text. All texts are cut into words together, and every different word is encoded once."""
        if not texts:
            return pa.array([], pa.list_(pa.int32()))
        joined = pa.array([self.normalize(t) for t in texts], pa.large_string())
        _, offsets, data = joined.buffers()
        offsets = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
        data = np.frombuffer(data, np.uint8)[: offsets[-1]] if data else np.empty(0, np.uint8)
        starts = self.starts[data]
        if self.space_starts:
            mark = [np.roll(data == b, -k) for k, b in enumerate(SPACE.encode())]
            at = np.flatnonzero(mark[0] & mark[1] & mark[2])
            for k in range(3):
                starts[at + k] = True
        cut = np.append(starts, True)
        cut[1:-1] &= ~starts[:-1]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        words = [self.known_word(w) for w in parts.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, words), np.int64, len(words)) // 4
        flat = np.frombuffer(b"".join(words), np.int32)
        # Put each part's ids in place: they lie in ``flat`` from where its word begins.
        word = parts.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[word])])
        ids = flat[np.repeat((np.cumsum(sizes) - sizes)[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(cuts, offsets)], pa.int32()), ids)


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=2)
def _library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in blocks of about a megabyte, one empty block if there are none."""
    found = [b.column("text") for b in text_blocks([pa.record_batch([texts], ["text"])], "text", BLOCK_BYTES)]
    yield from found or [texts]


def _encode(texts: pa.Array, model: bytes) -> pa.ListArray:
    return _encoder(model).encode([t or "" for t in texts.to_pylist()])


def _decode(arrays: pa.ListArray, model: bytes) -> pa.Array:
    library = _library(model)
    ends, ids = arrays.offsets.to_numpy(), arrays.values.to_numpy()
    return pa.array([library.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())


def encode_pieces(text: Column, model: bytes) -> Column:
    """Token ids of ``text`` as an array. NULL and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_encode(block, model) for block in _blocks(texts)])

    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text that the library reads from an array of token ids; NULL gives an empty text."""

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        return _decode(arrays, model)

    return decode(ids)


def encode_and_decode(text: Column, model: bytes) -> Column:
    """``(ids, decoded)`` of ``text`` as a struct, in one step: the ids need not travel to be decoded."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = [_encode(block, model) for block in _blocks(texts)]
        decoded = [_decode(block, model) for block in ids]
        return pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(decoded)], ["ids", "decoded"])

    return both(text)


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file; by default ``piece_bpe_32k.model`` in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode them again, and report digests of the ids and of the decoded text."""
    model = read_model()
    coded = read_table(spark, folder, "documents").select("doc_id", encode_and_decode(F.col("text"), model).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", ","), 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
