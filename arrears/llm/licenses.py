"""License scan: find license notices in whole texts with a positional index on rare words.

Every template has a mandatory key phrase. The index files each template under the one word of its key
phrase that the fewest documents of the corpus contain (the highest inverse document frequency), so
ordinary text meets no index entry at all. Where a document holds an indexed word, the entry's relative
position fixes where the phrase would start, the other words must stand at their places, and the rest of
the template is compared along the same alignment for the score. A phrase cannot occur without its rarest
word, so no place is missed.

Words are runs of digits, ASCII letters (lower-cased) and non-ASCII characters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.tables import documents, text_batches, utf8

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class Template(NamedTuple):
    """A license notice: its label, its mandatory key phrase, and the words around it (``{}`` marks the phrase)."""

    label: str
    key: str
    text: str = "{}"
    base: bool = False


#: Notices that are reported wherever their exact words stand.
BASE_TEMPLATES = (
    Template("mit", "under the mit license", base=True),
    Template("apache-2", "apache license version 2", base=True),
    Template("cc-by-nc", "cc by nc", base=True),
)

#: Wording of common public licenses and of the notices that point to them.
NOTICE_TEMPLATES = (
    Template("mit", "permission is hereby granted free of charge", "{} to any person obtaining a copy of this software and associated documentation files"),
    Template("gpl", "gnu general public license", "licensed under the {} version"),
    Template("lgpl", "gnu lesser general public license", "licensed under the {} version"),
    Template("agpl", "gnu affero general public license", "licensed under the {} version"),
    Template("bsd", "redistribution and use in source and binary forms", "{} with or without modification are permitted"),
    Template("mpl-2", "mozilla public license", "subject to the terms of the {} v 2 0"),
    Template("isc", "permission to use copy modify and or distribute this software", "{} for any purpose with or without fee is hereby granted"),
    Template("unlicense", "free and unencumbered software", "this is {} released into the public domain"),
    Template("cc-by-sa", "cc by sa", "licensed under {}"),
    Template("cc-by-nd", "cc by nd", "licensed under {}"),
)

TEMPLATES = BASE_TEMPLATES + NOTICE_TEMPLATES

MATCHES = "array<struct<label:string,base:boolean,start:bigint,n_words:int,score:double>>"


def _words(text: str) -> list[bytes]:
    return WORD.findall(text.encode().lower())


def document_frequency(texts: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many rows of ``texts`` (one binary column, ``text``) each vocabulary word stands.

    Each task counts its own rows; only one number per vocabulary word leaves it.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for (column,) in text_batches(batches, ("text",)):
            for text in column:
                seen.update(vocabulary.intersection(WORD.findall(text.lower())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

    rows = texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r["word"]): r["n"] for r in rows}


def positional_index(templates: Iterable[Template], frequency: dict[bytes, int]) -> dict[bytes, list[tuple]]:
    """Rarest key word -> [(template number, word's place in the key phrase, key words, words before, words after)]."""
    index: dict[bytes, list[tuple]] = {}
    for number, t in enumerate(templates):
        before, _, after = t.text.partition("{}")
        key = _words(t.key)
        place = min(range(len(key)), key=lambda i: (frequency.get(key[i], 0), -len(key[i]), i))
        index.setdefault(key[place], []).append((number, place, key, _words(before), _words(after)))
    return index


def _matches(words: list[bytes], index: dict[bytes, list[tuple]], templates: tuple[Template, ...]) -> list[dict]:
    found = []
    for at, word in enumerate(words):
        for number, place, key, before, after in index.get(word, ()):
            start = at - place
            if start < 0 or words[start : start + len(key)] != key:
                continue
            end = start + len(key)
            same = sum(a == b for a, b in zip(reversed(before), reversed(words[max(0, start - len(before)) : start])))
            same += sum(a == b for a, b in zip(after, words[end : end + len(after)]))
            t = templates[number]
            score = (len(key) + same) / (len(key) + len(before) + len(after))
            found.append({"label": t.label, "base": t.base, "start": start, "n_words": len(key), "score": score})
    return found


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """One row per input row: the id, ``n_words`` of the text, and ``matches``, every place of a key phrase.

    ``start`` counts words from 0; ``score`` is the share of the template's words that stand at their
    relative places. A null or empty text has no words and no matches; repeated rows and null ids are
    reported as they come; an empty table gives an empty result. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), utf8(F.col(text_column)).alias("text"))
    vocabulary = {w for t in templates for w in _words(t.key)}
    index = positional_index(templates, document_frequency(texts.select("text"), vocabulary))
    rare = set(index)
    id_type = docs.schema[id_column].dataType
    out = pa.schema([("n_words", pa.int64()), ("matches", pa.list_(pa.struct([("label", pa.string()), ("base", pa.bool_()), ("start", pa.int64()), ("n_words", pa.int32()), ("score", pa.float64())])))])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, matches = [], []
            for text in batch.column(1).to_pylist():
                words = WORD.findall(text.lower())
                counts.append(len(words))
                matches.append([] if rare.isdisjoint(words) else _matches(words, index, templates))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, out[0].type), pa.array(matches, out[1].type)], ["id", "n_words", "matches"])

    return texts.mapInArrow(scan, f"id {id_type.simpleString()}, n_words bigint, matches {MATCHES}").withColumnRenamed("id", id_column)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: word count, the exact base notices with their first and last place, and all license labels."""
    found = scan_licenses(documents(spark, folder))
    base = F.filter("matches", lambda m: m["base"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(base, lambda m: m["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"),
    )
