"""Packing documents into training sequences of several lengths, almost without padding.

Every document goes to the tier of the shortest sequence that holds it (by default 512, 1024, 2048 or 4096
tokens); longer documents first give whole sequences of the longest tier. A tier's sequence starts with
one of its own documents, its gap is filled with the largest documents of shorter tiers that fit, and the
last few tokens with the start of one more document, whose rest is packed later. Sequences are dealt to
step groups of equal token counts, so that every training step costs the same.

Each task packs the documents it reads, as they come, and holds a small pool of them; no document is
shuffled. Only the last sequence of a task can have padding.
"""

from __future__ import annotations

import os
import struct
from bisect import bisect_right, insort
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from string import ascii_letters
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.tables import documents, text_batches, utf8

TIERS = (512, 1024, 2048, 4096)
#: Tokens of a step group.
STEP_TOKENS = 64 * 4096
#: Token that ends every document.
END_ID = 2
#: Tokens kept in the pool, so that a gap finds documents that fit.
POOL_TOKENS = 1 << 18
#: Signs that often end a word.
CLOSING = ".,;:!?)%&*$#"
#: Words whose ids a worker process remembers before it forgets those that it has not met for as long.
KNOWN_WORDS = 1 << 18
#: Bytes of the longest word that is remembered.
LONGEST_KNOWN = 64

PIECES = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, tier int, step_group bigint"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Spelling(dict):
    """For ``str.translate``: how a tokenizer's vocabulary spells each letter; a null character for all other signs."""

    def __init__(self, normal: Callable[[str], str], parts: Callable[[str], list]):
        super().__init__()
        self._normal, self._parts = normal, parts

    def __missing__(self, code: int) -> str:
        letter = self._normal(chr(code))
        # The small form of a capital sigma depends on its place in the word.
        self[code] = found = "".join(p for p, _ in self._parts(letter)) if letter.isalpha() and chr(code) != "\u03a3" else "\0"
        return found


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit bytes, encoded when first met.

    For tokenizers that never join text across white space, so that a text's ids are those of its words.
    Most words are letters with or without closing punctuation. Where the tokenizer parts the two and
    spells letters one by one, these go straight to its vocabulary, which takes a third of the time.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._earlier: dict[bytes, bytes] = {}
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._vocabulary = self._tokenizer.model
        normal, parts = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        lower = ascii_letters.lower()
        self._direct = bool(normal and parts) and normal.normalize_str(ascii_letters) == lower and [p for p, _ in parts.pre_tokenize_str(f"{lower}{CLOSING}")] == [lower, CLOSING]
        self._spelling = Spelling(normal.normalize_str, parts.pre_tokenize_str) if self._direct else {}

    def _encoded(self, word: bytes) -> bytes:
        text = word.decode()
        if self._direct:
            letters = text.rstrip(CLOSING)
            if letters.isalpha() and is_normalized("NFC", letters):
                if letters != text:
                    stem = letters.encode()
                    return (self.get(stem) or self._encoded(stem)) + self[word[len(stem) :]]
                spelt = text.lower() if text.isascii() else text.translate(self._spelling)
                if "\0" not in spelt:
                    return _packed([t.id for t in self._vocabulary.tokenize(spelt)])
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        found = self._earlier.get(word) or self._encoded(word)
        if len(word) > LONGEST_KNOWN:
            return found
        if len(self) >= KNOWN_WORDS:
            self._earlier = dict(self)
            self.clear()
        self[word] = found
        return found

    def of_text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The words known for a tokenizer; they stay in the worker process from one task to the next."""
    return WordIds(tokenizer_json)


class Packer:
    """Packs a stream of documents; every method that adds or ends gives the pieces of finished sequences."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, first_sequence: int):
        self.tiers, self.step_tokens = sorted(tiers), step_tokens
        self.sequence = self.group = first_sequence
        self.room: dict[int, int] = {}  # tokens left in each open step group
        self.pool: list[tuple] = []  # (length, order, number of the document, start, ids, tokens of the document)
        self.held = self.order = 0

    def add(self, document: object, ids: bytes) -> Iterator[tuple]:
        tokens, longest, start = len(ids) // 4, self.tiers[-1], 0
        while tokens - start >= longest:
            yield from self._sequence([(longest, 0, document, start, ids[4 * start : 4 * (start + longest)], tokens)], longest)
            start += longest
        if start < tokens:
            self._hold(document, start, ids[4 * start :], tokens)
        while self.held > POOL_TOKENS:
            yield from self._fill()

    def end(self) -> Iterator[tuple]:
        while self.held:
            yield from self._fill()

    def _hold(self, document: object, start: int, ids: bytes, tokens: int) -> None:
        self.order += 1
        insort(self.pool, (len(ids) // 4, self.order, document, start, ids, tokens), key=lambda p: p[:2])
        self.held += len(ids) // 4

    def _take(self, at: int) -> tuple:
        piece = self.pool.pop(at)
        self.held -= piece[0]
        return piece

    def _fill(self) -> Iterator[tuple]:
        """One sequence: the longest piece held, then the longest that fit, then the start of the shortest."""
        pieces = [self._take(-1)]
        tier = next(t for t in self.tiers if pieces[0][0] <= t)
        if pieces[0][0] + self.held < tier:
            tier = self.tiers[-1]
        gap = tier - pieces[0][0]
        while gap and self.pool:
            fits = bisect_right(self.pool, gap, key=lambda p: p[0])
            piece = self._take(max(0, fits - 1))
            if piece[0] > gap:
                _, _, document, start, ids, tokens = piece
                self._hold(document, start + gap, ids[4 * gap :], tokens)
                piece = (gap, 0, document, start, ids[: 4 * gap], tokens)
            pieces.append(piece)
            gap -= piece[0]
        yield from self._sequence(pieces, tier)

    def _sequence(self, pieces: list[tuple], tier: int) -> Iterator[tuple]:
        group = next((g for g, room in self.room.items() if room >= tier), None)
        if group is None:
            group, self.group = self.group, self.group + 1
            self.room[group] = max(self.step_tokens, tier)
        self.room[group] -= tier
        if not self.room[group]:
            del self.room[group]
        offset = 0
        for length, _, document, start, ids, tokens in pieces:
            yield document, start, length, ids, tokens, self.sequence, offset, tier, group
            offset += length
        self.sequence += 1


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """The pieces of all sequences: the document's id, ``start`` and ``length`` of the piece in the document's
    tokens, its ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``, the ``offset`` in the
    sequence, the sequence's length ``tier``, and its ``step_group``.

    The tokenizer file is read where the job starts and sent to the tasks. Every token lies in one piece.
    A null or empty text is its end token alone; repeated rows and null ids are packed as they come; an
    empty table gives an empty result. Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = np.array([end_id], "<u4").tobytes()
    id_type = docs.schema[id_column].dataType
    texts = docs.select(F.col(id_column).alias("id"), utf8(F.col(text_column)).alias("text"))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = word_ids(tokenizer_json), Packer(tiers, step_tokens, TaskContext.get().partitionId() << 40)
        names = ["id", *(c.split()[0] for c in PIECES.split(", "))]
        kinds = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]

        def batch(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], names)

        pieces: list[tuple] = []
        for part in batches:
            kinds[0] = part.schema.field("id").type
            for ids, column in text_batches([part], ("id", "text")):
                for document, text in zip(ids, column):
                    pieces.extend(packer.add(document, words.of_text(text) + end))
                    if len(pieces) >= 2000:
                        yield batch(pieces)
                        pieces = []
        pieces.extend(packer.end())
        if pieces:
            yield batch(pieces)

    return texts.mapInArrow(pack, f"id {id_type.simpleString()}, {PIECES}").withColumnRenamed("id", id_column)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the folder's documents in sequences of at most 4096 tokens, with a checksum of its token ids."""
    pieces = pack_documents(documents(spark, folder), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "tier", "step_group")
