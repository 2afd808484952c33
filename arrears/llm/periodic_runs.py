"""Periodic runs: stretches of a text in which the same few words repeat three times or more.

A run with period p is found through string synchronising sets. At each dyadic scale t, a position is chosen
if the least hash of the t-word strings around it is its own or the one t words later. Whether a position is
chosen depends only on the 2t words from it, so in a run a chosen position is chosen again p words on, with the
same context. Equal-context pairs at distances from 1.5t to 3t therefore propose every period of that size,
and extending a pair to both sides gives the run. Strings that repeat with a period of t/3 or less are left
out of the choice, so that no stretch is crowded with chosen positions; they are runs found at smaller scales,
or, with periods below eight words, by comparing the text with itself a few words on.

Texts are independent. A task works on several at once, whole, longest first, so that larger scales touch only
the texts long enough for them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.tables import utf8

#: A run is at least this many words long and repeats its period at least so often.
LEAST_WORDS, LEAST_REPEATS = 24, 3
#: Periods below this are found by direct comparison; the first scale covers those from 1.5 times itself.
DIRECT, FIRST_SCALE = 8, 4
#: Bytes of text that are searched together.
CHUNK_BYTES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint64((1 << 64) - 1)


class Runs(NamedTuple):
    """Runs in a line of words: first word, length, smallest period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _ODD
    return values ^ (values >> np.uint64(29))


def _equal_stretches(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every maximal stretch with the given period (words ``period`` apart are identical)."""
    same = np.zeros(max(len(words) - period, 0) + 2, np.int8)
    same[1:-1] = words[period:] == words[: len(words) - period]
    edges = np.flatnonzero(np.diff(same))
    return edges[::2], edges[1::2] - edges[::2] + period


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class Line:
    """Texts as one line of word identifiers, longest first, each followed by a word that occurs nowhere else.

    ``strings[k]`` identifies the strings of 2**k words, as far as there are texts that long.
    """

    def __init__(self, words: np.ndarray, ends: np.ndarray):
        lengths = np.diff(np.concatenate(([-1], ends))) - 1
        self.reach = lambda least: int(ends[np.searchsorted(-lengths, -least, "right") - 1]) + 1 if lengths[0] >= least else 0
        self.words, self.strings = words, [_mixed(words)]
        while size := self.reach(2 << (len(self.strings) - 1)):
            half = 1 << (len(self.strings) - 1)
            last = self.strings[-1][:size]
            self.strings.append(_mixed(last[:-half] * _ODD + last[half:]))

    def _same(self, k: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether equal strings of 2**k words start at ``a`` and ``b``, where ``a < b``."""
        strings = self.strings[k]
        inside = (a >= 0) & (b < len(strings))
        return inside & (strings[np.where(inside, a, 0)] == strings[np.where(inside, b, 0)])

    def extended(self, a: np.ndarray, period: np.ndarray) -> Runs:
        """The maximal stretches around ``a`` with the given periods."""
        left, right = a.copy(), a.copy()
        for k in [len(self.strings) - 1, *range(len(self.strings) - 1, -1, -1)]:
            step = 1 << k
            right += step * self._same(k, right, right + period)
            left -= step * self._same(k, left - step, left - step + period)
        return Runs(left, right - left + period, period)

    def chosen(self, k: int, periodic: np.ndarray) -> np.ndarray:
        """The synchronising set of scale 2**k; ``periodic`` marks where highly periodic strings start."""
        scale = 1 << k
        size = self.reach(LEAST_REPEATS * 3 * scale // 2) - scale
        if size <= scale:
            return np.empty(0, np.int64)
        hashes = np.where(periodic[:size], _LAST, self.strings[k][:size])
        least = _window_minimum(hashes, scale + 1)
        return np.flatnonzero((least != _LAST) & ((least == hashes[: len(least)]) | (least == hashes[scale:])))

    def pairs(self, k: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First position and distance of equal-context pairs at distances from 1.5 to 3 times 2**k."""
        context = self.strings[k + 1]
        chosen = chosen[chosen < len(context)]
        chosen = chosen[np.argsort(context[chosen], kind="stable")]
        keys, found, lag = context[chosen], [], 1
        while len(chosen) > lag:
            apart = chosen[lag:] - chosen[:-lag]
            near = (keys[lag:] == keys[:-lag]) & (apart < 3 << k)
            if not near.any():
                break
            fits = near & (2 * apart >= 3 << k)
            found.append((chosen[:-lag][fits], apart[fits]))
            lag += 1
        return tuple(np.concatenate(c) for c in zip(*found)) if found else (chosen[:0], chosen[:0])


def find_runs(words: np.ndarray, ends: np.ndarray) -> Runs:
    """All runs of a ``Line``, by start, then period; none crosses the end of a text.

    A run is maximal, at least ``LEAST_WORDS`` long and ``LEAST_REPEATS`` times its smallest period.
    """
    line, parts, tiny = Line(words, ends), [], []
    for period in range(1, DIRECT):
        start, length = _equal_stretches(words, period)
        stretches = Runs(start, length, np.full(len(start), period))
        tiny.append(stretches)
        enough = length >= max(LEAST_WORDS, LEAST_REPEATS * period)
        parts.append(Runs(*(c[enough] for c in stretches)))
    k = FIRST_SCALE.bit_length() - 1
    while len(line.strings) > k + 1 and line.reach(LEAST_REPEATS * 3 * (1 << k) // 2):
        scale = 1 << k
        marks = np.zeros(len(words) + 1, np.int32)
        for runs in tiny + parts[DIRECT - 1 :]:
            dense = (runs.period * 3 <= scale) & (runs.length >= scale)
            np.add.at(marks, runs.start[dense], 1)
            np.add.at(marks, (runs.start + runs.length - scale + 1)[dense], -1)
        first, period = line.pairs(k, line.chosen(k, np.cumsum(marks[:-1]) > 0))
        runs = line.extended(first, period)
        enough = runs.length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * runs.period)
        parts.append(Runs(*(c[enough] for c in runs)))
        k += 1
    start, length, period = (np.concatenate(c) for c in zip(*parts))
    # The same stretch is also found with multiples of its period, which come later in this order.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    order = np.lexsort((period[new], start[new]))
    return Runs(start[new][order], length[new][order], period[new][order])


def _searched(texts: list[bytes]) -> Iterator[tuple[int, list[bytes], Runs]]:
    """Number, words and runs of each text that has runs."""
    split = {i: words for i, t in enumerate(texts) if len(words := t.split()) >= LEAST_WORDS}
    order = sorted(split, key=lambda i: -len(split[i]))
    if not order:
        return
    ends = np.cumsum([len(split[i]) + 1 for i in order]) - 1
    line = np.fromiter((h for i in order for h in (*map(hash, split[i]), 0)), np.int64, ends[-1] + 1).view(np.uint64)
    line[ends] = _mixed(np.arange(1, len(ends) + 1, dtype=np.uint64))
    runs = find_runs(line, ends)
    at = np.searchsorted(ends, runs.start)
    cuts = np.flatnonzero(np.diff(at)) + 1
    for part in np.split(np.arange(len(at)), cuts):
        if len(part):
            number = at[part[0]]
            first = ends[number - 1] + 1 if number else 0
            yield order[number], split[order[number]], Runs(runs.start[part] - first, runs.length[part], runs.period[part])


def _collapsed(words: list[bytes], runs: Runs) -> bytes:
    """The words without those that repeat in a run, joined by spaces."""
    marks = np.zeros(len(words) + 1, np.int64)
    np.add.at(marks, runs.start + runs.period, 1)
    np.add.at(marks, runs.start + runs.length, -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(marks[:-1]) == 0).tolist())


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``runs`` by start, then period, and ``collapsed``, the text with each run cut to its first period.

    ``collapsed`` joins the kept words by one space. Starts and lengths count words between ASCII white space.
    A null or empty text has no runs and an empty ``collapsed``; repeated rows and null ids are reported as they
    come; an empty table gives an empty result. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), utf8(F.col(text_column)).alias("text"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(np.diff(np.frombuffer(batch.column(1).buffers()[1], np.int32, len(batch) + 1, 4 * batch.column(1).offset)), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(sizes // CHUNK_BYTES)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                own = part.column(1).to_pylist()
                runs: list[list[dict]] = [[] for _ in own]
                kept: list[bytes | None] = [None] * len(own)
                for i, words, found in _searched(own):
                    runs[i] = [{"start": s, "length": n, "period": p} for s, n, p in zip(*(c.tolist() for c in found))]
                    kept[i] = _collapsed(words, found)
                collapsed = [b" ".join(t.split()) if k is None else k for t, k in zip(own, kept)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return texts.mapInArrow(search, f"id {id_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string").withColumnRenamed("id", id_column)


def summary(found: DataFrame) -> DataFrame:
    """``found`` (see ``periodic_runs``) with the number of runs, the one that repeats most often, and digests.

    The most repeated run has the greatest length for its period; ties go to the first start, then the least period.
    """
    # Exact comparison of fractions: a/b > c/d where a*d > c*b.
    better = lambda r, best: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    best = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), lambda b, r: F.when(better(r, b), r).otherwise(b))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumns({"n_runs": F.size("runs").cast("long"), "best": best}).select(
        *[c for c in found.columns if c not in ("runs", "collapsed")],
        "n_runs",
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
