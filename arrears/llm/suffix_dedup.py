"""Removing long repeated passages: every byte inside a 100-byte string that also starts earlier.

Substrings are sorted into buckets by bucket-pointer refinement. The first buckets hold equal 32-byte
grams; a bucket is refined by the bucket identifiers at later offsets, and the identifiers just refined
serve the next step (32 bytes, 64, then 100). Identifiers are 64-bit numbers made from the identifiers
they join, so tasks agree on them without an exchange. In each final bucket the smallest position is the
original; all others are repeats.

Not every position has to be sorted. Anchors, the grams with the locally smallest identifier, are chosen
so that each 100-byte string holds one, and equal strings hold the same. Sorting the anchors with their
whole surroundings settles the inside of repeated passages. Only where equal anchors have different
surroundings, at the edges of passages, are single positions sorted: in the task that gathers the
surroundings of an anchor, or in a shuffle of their own where an anchor has very many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from arrears.llm.tables import documents, utf8
from arrears.session import stored

#: Bytes of a string that counts as repeated, of a first bucket's gram, and of what a string can hold before its anchor.
REPEAT, GRAM = 100, 32
BEFORE = REPEAT - GRAM
#: Bytes of text whose identifiers are worked out together.
CHUNK_BYTES = 1 << 18
#: Positions that a task compares among themselves before they are shuffled.
COMBINED = 1 << 20
#: Different surroundings of one anchor that are sorted in one task.
GATHERED = 1 << 13
#: Surroundings whose identifiers are worked out together.
TOGETHER = 1 << 10

_BYTES = np.random.default_rng(11).integers(1, 1 << 64, 257, np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64((1 << 64) - 1)

#: ``at`` is where an anchor or string stands, or where a span to remove starts; ``end`` is where its surroundings or the span end.
POSITIONS = "bucket bigint, refined bigint, id bigint, at int, end int, kind tinyint"
NAMES = [c.split()[0] for c in POSITIONS.split(", ")]
#: What a row of POSITIONS is: an anchor or string to compare, a span to remove, an anchor whose strings are to be compared one by one.
COMPARE, REMOVE, INSPECT = 0, 1, 2


def _join(left: np.ndarray, right: np.ndarray, offset: int) -> np.ndarray:
    """Identifiers of the strings that ``left`` begins and ``right`` continues ``offset`` bytes later."""
    joined = left[: len(left) - offset][: len(right) - offset] * _ODD + right[offset:][: len(left) - offset]
    joined ^= joined >> np.uint64(32)
    return joined * _ODD


def _sliding(of: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``of`` (minimum or maximum) over every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = of(values[:-step], values[step:])
        done += step
    return values


class Chunk:
    """Some documents, one behind the other with gaps between, and the bucket identifiers of their bytes."""

    def __init__(self, texts: list[bytes], ids: np.ndarray):
        gap = bytes(REPEAT)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ids, self.lengths = ids, lengths
        self.starts = REPEAT + np.concatenate(([0], np.cumsum(lengths + REPEAT)[:-1]))
        self.bytes = _BYTES[np.frombuffer(gap + gap.join(texts) + gap + gap, np.uint8)]
        self.bytes[:REPEAT] = _BYTES[256]
        for end in (self.starts + lengths).tolist():
            self.bytes[end : end + REPEAT] = _BYTES[256]
        self.bytes[-REPEAT:] = _BYTES[256]

        short, at = {1: self.bytes}, 1
        while at < 64:
            short[2 * at] = _join(short[at], short[at], at)
            at *= 2
        self.gram = short[GRAM]
        self.string = _join(short[64], _join(short[32], short[4], 32), 64)
        self.before = _join(short[64], short[4], 64)

    def _inside(self, size: int, n: int) -> np.ndarray:
        """Whether ``size`` bytes from each of the first ``n`` positions lie in one document."""
        change = np.zeros(n + 1, np.int32)
        fit = self.lengths >= size
        np.add.at(change, self.starts[fit], 1)
        np.add.at(change, (self.starts + self.lengths - size + 1)[fit], -1)
        return np.cumsum(change[:-1]) > 0

    def anchors(self) -> dict[str, np.ndarray]:
        """All anchors, with the identifier of everything that strings around them can hold."""
        grams = np.where(self._inside(GRAM, len(self.gram)), self.gram, _NONE)
        least = _sliding(np.minimum, grams, BEFORE + 1)
        least[~self._inside(REPEAT, len(least))] = 0
        most = _sliding(np.maximum, least, BEFORE + 1)  # over the strings that hold the gram BEFORE bytes later
        at = np.flatnonzero(grams[BEFORE : BEFORE + len(most)] == most) + BEFORE
        document = np.searchsorted(self.starts, at, "right") - 1
        start = at - self.starts[document]
        around = _join(self.before[at - BEFORE], self.string[at], 0)
        return {"bucket": self.gram[at], "refined": around, "id": self.ids[document], "at": start, "end": np.minimum(start + REPEAT, self.lengths[document])}

    def strings(self, around: list[np.ndarray] | None = None) -> dict[str, np.ndarray]:
        """All 100-byte strings, or those around given anchors, an array of anchors for each document."""
        if around is None:
            at = np.arange(len(self.string))
        else:
            at = np.concatenate([s + np.asarray(a, np.int64) for s, a in zip(self.starts, around)])
            at = np.unique((at[:, None] - np.arange(BEFORE + 1)).ravel())
        at = at[self._inside(REPEAT, len(self.string))[at]]
        document = np.searchsorted(self.starts, at, "right") - 1
        start = at - self.starts[document]
        return {"bucket": self.string[at], "refined": _join(self.gram[at], self.gram[at + BEFORE], 0), "id": self.ids[document], "at": start, "end": start + REPEAT}


def merged(ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans of each document in order, those that overlap or touch made one."""
    order = np.lexsort((start, ids))
    ids, start, end = ids[order], start[order], end[order]
    new = np.ones(len(ids), bool)
    new[1:] = ids[1:] != ids[:-1]
    base = np.cumsum(new) << 32  # keeps the running maximum within a document
    reach = np.maximum.accumulate(base + end) - base
    new[1:] |= start[1:] > reach[:-1]
    first = np.flatnonzero(new)
    return ids[first], start[first], reach[np.append(first[1:], len(ids)) - 1] if len(first) else end


def _rows(kind: int, bucket: np.ndarray, refined: np.ndarray, ids: np.ndarray, at: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    columns = [bucket.view(np.int64), refined.view(np.int64), ids, at.astype(np.int32), end.astype(np.int32), np.full(len(ids), kind, np.int8)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], NAMES)


def _compare(rows: dict[str, np.ndarray], before: int) -> tuple[np.ndarray, np.ndarray, list[pa.RecordBatch]]:
    """Of sorted rows, which start a bucket and which a refined bucket; all others are repeats, given as spans.

    Rows at the same place of the same document are one row that was read twice, not a repeat.
    """
    bucket, refined, ids, at, end = (rows[n] for n in NAMES[:5])
    new = np.ones(len(ids), bool)
    new[1:] = bucket[1:] != bucket[:-1]
    original = new.copy()
    original[1:] |= refined[1:] != refined[:-1]
    leader = np.flatnonzero(original)[np.cumsum(original) - 1]
    again = ~original & ((ids != ids[leader]) | (at != at[leader]))
    spans = []
    if again.any():
        ids, start, end = merged(ids[again], np.maximum(at[again] - before, 0), end[again])
        spans.append(_rows(REMOVE, ids * 31 + start, ids, ids, start, end))
    return new, original, spans


def _combined(found: list[dict[str, np.ndarray]], before: int) -> Iterator[pa.RecordBatch]:
    """Of equal rows in one task only the first goes on to be compared with other tasks.

    Columns are taken out of ``found`` one by one, so that the rows are never in memory twice.
    """
    if found:
        rows = {n: np.concatenate([f.pop(n) for f in found]) for n in NAMES[:5]}
        order = np.lexsort((rows["at"], rows["id"], rows["refined"], rows["bucket"]))
        for n in NAMES[:5]:
            rows[n] = rows[n][order]
        _, original, spans = _compare(rows, before)
        yield _rows(COMPARE, *(c[original] for c in rows.values()))
        yield from spans


def _chunks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Row numbers of texts that can hold a repeat, in groups of about CHUNK_BYTES."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    rows = np.flatnonzero(sizes >= REPEAT)
    return (part for part in np.split(rows, np.flatnonzero(np.diff(np.cumsum(sizes[rows]) // CHUNK_BYTES)) + 1) if len(part))


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of whole texts (``id, text``)."""
    found, held = [], 0
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(), batch.column(1)
        for part in _chunks(texts):
            found.append(Chunk(texts.take(pa.array(part)).to_pylist(), ids[part]).anchors())
            held += len(found[-1]["id"])
            if held >= COMBINED:
                yield from _combined(found, BEFORE)
                found, held = [], 0
    yield from _combined(found, BEFORE)


def _surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of given anchors, from ``id, text, anchors``; an anchor is ``2 * place``, plus 1 if it has very many.

    For these, the strings around them are given one by one.
    """

    def with_text(rows: pa.RecordBatch, texts: list[bytes | None]) -> pa.RecordBatch:
        return rows.append_column("text", pa.array(texts, pa.binary()))

    for batch in batches:
        ids, texts = batch.column(0).to_numpy(), batch.column(1)
        for part in _chunks(texts):
            own = texts.take(pa.array(part)).to_pylist()
            anchors = [np.asarray(a, np.int64) for a in batch.column(2).take(pa.array(part)).to_pylist()]
            frequent = [a[a % 2 == 1] // 2 for a in anchors]
            if any(map(len, frequent)):
                for rows in _combined([Chunk(own, ids[part]).strings(frequent)], 0):
                    yield with_text(rows, [None] * rows.num_rows)
            rare = [a[a % 2 == 0] // 2 for a in anchors]
            number, at = np.repeat(ids[part], [len(r) for r in rare]), np.concatenate(rare)
            pairs = [(text, a) for text, r in zip(own, rare) for a in r.tolist()]
            bucket = np.fromiter((xxh64_intdigest(text[a : a + GRAM]) for text, a in pairs), np.uint64, len(pairs))
            around = [text[max(0, a - BEFORE) : a + REPEAT] for text, a in pairs]
            yield with_text(_rows(INSPECT, bucket, bucket, number, np.maximum(at - BEFORE, 0), at), around)


def _inspect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the strings in the surroundings of each anchor, which arrive together, and pass other rows on."""

    def strings(table: pa.Table) -> dict[str, np.ndarray]:
        ids, at = table.column("id").to_numpy(), table.column("at").to_numpy()
        rows = Chunk(table.column("text").to_pylist(), np.arange(len(ids))).strings()
        rows["at"] = rows["at"] + at[rows["id"]]
        rows["end"], rows["id"] = rows["at"] + REPEAT, ids[rows["id"]]
        return rows

    def settled(table: pa.Table) -> Iterator[pa.RecordBatch]:
        """Whole buckets, a few at a time; only the strings of a large one are held together, not what they are made from."""
        buckets = table.column("bucket").to_numpy()
        starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        starts = starts[np.append(True, np.diff(starts // TOGETHER) > 0)].tolist()
        for first, after in zip(starts, [*starts[1:], len(buckets)]):
            parts = [strings(table.slice(a, min(TOGETHER, after - a))) for a in range(first, after, TOGETHER)]
            rows = {n: np.concatenate([p.pop(n) for p in parts]) for n in NAMES[:5]}
            order = np.lexsort((rows["at"], rows["id"], rows["refined"], rows["bucket"]))
            for n in NAMES[:5]:
                rows[n] = rows[n][order]
            yield from _compare(rows, 0)[2]

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        inspected = pc.equal(batch.column(5), INSPECT)
        yield batch.filter(pc.invert(inspected)).drop_columns(["text"])
        waiting.append(batch.filter(inspected))
        if sum(b.num_rows for b in waiting) >= GATHERED:
            table = pa.Table.from_batches(waiting)
            buckets = table.column("bucket").to_numpy()
            cut = int(np.flatnonzero(buckets == buckets[-1])[0])
            if cut:
                yield from settled(table.slice(0, cut))
                waiting = table.slice(cut).to_batches()
    if any(b.num_rows for b in waiting):
        yield from settled(pa.Table.from_batches(waiting))


def _settle(before: int):
    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare rows that arrive sorted by bucket, refined bucket, id and place.

        The first row of a refined bucket is the original and the others are repeats. Where one bucket
        holds several refined ones, their originals are to be inspected. Only the originals of the last
        bucket and of its last refined bucket stay in memory between batches, however large a bucket is.
        """
        last = None
        for batch in batches:
            span = pc.equal(batch.column(5), REMOVE)
            yield batch.filter(span)
            part = batch.filter(pc.invert(span))
            if not part.num_rows:
                continue
            rows = {n: part.column(i).to_numpy() for i, n in enumerate(NAMES[:5])}
            if last:
                rows = {n: np.concatenate((last[n], c)) for n, c in rows.items()}
            new, original, spans = _compare(rows, before)
            yield from spans
            inspect = original & ~new
            inspect[np.flatnonzero(new)[np.cumsum(new) - 1][inspect]] = True
            yield _rows(INSPECT, *(c[inspect] for c in rows.values()))
            kept = np.unique([np.flatnonzero(new)[-1], np.flatnonzero(original)[-1]])
            last = {n: c[kept] for n, c in rows.items()}

    return settle


def _by_bucket(positions: DataFrame) -> DataFrame:
    return positions.repartition("bucket").sortWithinPartitions("bucket", "refined", "id", "at")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``id, spans`` of the bytes to remove, from rows of ``id`` (whole numbers, one for each row) and ``text`` (bytes).

    A span is ``start * 2**32 + end``; spans of one document may overlap. Documents without any are left out.
    """
    spans = lambda rows: rows.filter(F.col("kind") == REMOVE).select("id", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("end")).alias("span"))
    inside = stored(_by_bucket(texts.mapInArrow(_anchors, POSITIONS)).mapInArrow(_settle(BEFORE), POSITIONS))
    inspected = inside.filter(F.col("kind") == INSPECT).select("bucket", "id", "at")
    frequent = inspected.groupBy("bucket").count().filter(F.col("count") > GATHERED).select("bucket", F.lit(1).alias("many"))
    anchor = 2 * F.col("at") + F.coalesce("many", F.lit(0))
    anchors = inspected.join(frequent, "bucket", "left").groupBy("id").agg(F.collect_set(anchor).alias("anchors"))
    around = texts.join(anchors, "id").select("id", "text", "anchors").mapInArrow(_surroundings, f"{POSITIONS}, text binary")
    # In one step: two would keep two Python processes for each task.
    edges = _by_bucket(around).mapInArrow(lambda batches: _settle(0)(_inspect(batches)), POSITIONS)
    return stored(spans(inside).union(spans(edges)).groupBy("id").agg(F.collect_set("span").alias("spans")))


def span_table(spans: Iterable[int] | None) -> list[tuple[int, int]]:
    """Ascending ``(start, end)`` pairs that neither overlap nor touch."""
    packed = np.asarray(list(spans) if spans is not None else [], np.int64)
    _, start, end = merged(np.zeros(len(packed), np.int64), packed >> 32, packed & 0xFFFFFFFF)
    return list(zip(start.tolist(), end.tolist()))


def kept_bytes(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    edges = [0, *(e for span in removed for e in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def whole_characters(text: bytes, removed: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans without characters that they cover only in part."""
    inner = []
    for start, end in removed:
        while start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while start < end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        inner.append((start, end))
    return inner


def _numbered(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc`` (the row) and ``id``, a whole number that no other row has, ascending with the id column (null last).

    Ids that are such numbers already are taken as they are. Otherwise the rows are numbered by id, then by a
    hash of the text, equal ones in any order, and stored, so that every later step sees the same numbers.
    """
    own = F.col(id_column).cast("long")
    rows = docs.select(F.struct("*").alias("doc"), own.alias("id"))
    if docs.groupBy(own.alias("id")).agg(F.count("*").alias("n")).filter("id is null or n > 1").isEmpty():
        return rows
    # The last sort column deals very many equal rows to several tasks.
    tied = rows.withColumn("tie", F.monotonically_increasing_id())
    ordered = tied.orderBy(F.col("id").asc_nulls_last(), F.xxhash64(utf8(F.col("doc")[text_column])), "tie")
    return stored(ordered.select("doc", F.monotonically_increasing_id().alias("id")))


def _with_spans(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc`` (the row), ``text`` (bytes) and ``spans`` (null where nothing repeats)."""
    rows, text = _numbered(docs, id_column, text_column), utf8(F.col("doc")[text_column]).alias("text")
    return rows.join(repeated_spans(rows.select("id", text)), "id", "left").select("doc", text, "spans")


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every repeated passage cut out of the text, which keeps its first place.

    First is the place in the document of the smallest id (null last), then the earliest. A character that
    a passage covers only in part stays. Rows that share an id, or have none, are documents of their own, in
    the order of a hash of their texts; of equal ones, one keeps its text. Null, empty and short texts are
    unchanged.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([kept_bytes(t, whole_characters(t, span_table(s))).decode() for t, s in zip(texts, spans)], dtype=object)

    found = _with_spans(docs, id_column, text_column)
    text = F.when(F.col("spans").isNull(), F.col("doc")[text_column]).otherwise(cut("text", "spans"))
    return found.withColumn("kept", text).select(*[F.col("kept").alias(c) if c == text_column else F.col("doc")[c].alias(c) for c in docs.columns])


def repeats_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: its bytes, how many of them repeat earlier ones, in how many runs, and a digest of the rest."""

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    def summary(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, packed in zip(texts, spans):
            removed = span_table(packed)
            rows.append((len(text), sum(b - a for a, b in removed), len(removed), hashlib.sha256(kept_bytes(text, removed)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = _with_spans(documents(spark, folder).select("doc_id", "text"), "doc_id", "text")
    return found.select(F.col("doc")["doc_id"].alias("doc_id"), summary("text", "spans").alias("s")).select("doc_id", "s.*")
