"""Operators over documents against brute force, exact round trips and defined results for odd rows."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrears.llm import licenses, merkle, mixing, packing, sharding, simhash, suffix_dedup, toxicity


def test_license_places_match_a_plain_search(docs, no_docs, texts):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert set(found) == set(texts)
    for i, text in texts.items():
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        phrase = "under the mit license".split()
        places = [p for p in range(len(words)) if words[p : p + 4] == phrase]
        assert found[i].n_words == len(words)
        assert [m.start for m in found[i].matches if m.base] == places
    assert licenses.scan_licenses(no_docs).count() == 0


def test_shards_are_contiguous_gapless_and_even(spark, docs, no_docs):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(7).alias("id"), (F.col("id") % 50).alias("size"))
    placed = sharding.byte_balanced_shards(rows, "id", "size", 7, parts=8).collect()
    shards = [[r for r in placed if r.shard == s] for s in range(7)]
    assert len(placed) == 3000
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards)
    assert all(max(r.id for r in a) <= min(r.id for r in b) for a, b in zip(shards, shards[1:]))
    totals = [sum(r.size for r in s) for s in shards]
    assert max(totals) - min(totals) <= 2 * 50
    assert sharding.byte_balanced_shards(docs.select("doc_id", "n_chars"), "doc_id", "n_chars", 3).count() == docs.count()
    assert sharding.byte_balanced_shards(no_docs.select("doc_id", "n_chars"), "doc_id", "n_chars", 3).count() == 0


def test_merkle_fingerprints_locate_edits(spark):
    text = "".join(f"line {i}\n" for i in range(100))
    rows = [(text, text), (text, text.replace("line 40\n", "line xx\n")), (None, ""), ("", "a")]
    one, other = merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))
    got = spark.createDataFrame(rows, "a string, b string").select(one == other, merkle.likeness(one, other), merkle.edited_pieces(one, other)).collect()
    assert [r[0] for r in got] == [True, False, True, False]
    assert got[0][1] == 1.0 and 0.95 < got[1][1] < 1 and got[3][1] == 0
    assert got[0][2] == [] and got[1][2] == [40]


def test_merkle_fingerprints_locate_insertions(spark):
    from tests.llm.conftest import prose

    words = prose(21, 1500).split()
    one_line, lines = " ".join(words), "\n".join(words)
    rows = [(t, s.join([*t.split(s)[:700], "inserted", *t.split(s)[700:]])) for t, s in ((one_line, " "), (lines, "\n"))]
    one, other = merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))
    got = spark.createDataFrame(rows, "a string, b string").select(merkle.pieces(F.col("b")).alias("p"), merkle.edited_pieces(other, one).alias("new"), merkle.edited_pieces(one, other).alias("old"), merkle.likeness(one, other).alias("like")).collect()
    for r in got:
        assert 1 <= len(r.new) <= 4 and len(r.old) <= 4 and r.like > 0.95
        assert any("inserted" in r.p[i] for i in r.new)
        assert "".join(r.p) in rows[0] + rows[1]


def test_near_duplicate_groups_match_brute_force(docs, no_docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = {r.id: r.fingerprint & (2**64 - 1) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= simhash.MOST_BITS:
                    group[a] = min(group[a], group[b])
    assert {r.id: r.component_id for r in rows} == group
    assert group[2] == group[3] == 1 and group[5] == group[6] == 4
    kept = simhash.keep_one_of_each_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_ids_do_not_decide_which_near_duplicates_are_dropped(spark, texts):
    from tests.llm.conftest import prose

    apart = [prose(seed, 200) for seed in (31, 32, 33, 34, 35)]
    rows = [(None, texts[1]), (None, texts[3]), (9, texts[3]), (5, apart[0]), (5, apart[1]), (5, apart[1])]
    rows += [(None, apart[2]), (None, apart[2]), (None, apart[3]), (None, f"{apart[4]} "), (None, apart[4])]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert sorted((str(r.doc_id), r.text.strip()) for r in kept) == sorted([("9", texts[3]), ("5", apart[0]), ("5", apart[1]), *(("None", t) for t in apart[2:])])


def test_links_in_a_large_group_are_complete():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**64, 4, np.uint64)
    prints = np.unique([c ^ (np.uint64(1) << np.uint64(b)) ^ (np.uint64(1) << np.uint64(d)) for c in centres for b in range(20) for d in range(b)])
    edges = simhash.Links(np.zeros(len(prints), np.int64), prints, 4).find()
    assert len(edges) == len(prints) - 4


def _brute_spans(texts: dict[int, str | None]) -> dict[int, bytes]:
    seen, kept = set(), {}
    for i in sorted(texts):
        text = (texts[i] or "").encode()
        removed = bytearray(len(text))
        for a in range(len(text) - 99):
            if text[a : a + 100] in seen:
                removed[a : a + 100] = b"\1" * 100
            seen.add(text[a : a + 100])
        kept[i] = bytes(b for b, r in zip(text, removed) if not r)
    return kept


@pytest.mark.parametrize("gathered", [1 << 13, 0])
def test_repeated_passages_match_brute_force(docs, no_docs, texts, gathered, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "GATHERED", gathered)
    spans = {r.id: suffix_dedup.span_table(r.spans) for r in suffix_dedup.repeated_spans(docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))).collect()}
    want = _brute_spans(texts)
    assert {i: suffix_dedup.kept_bytes((t or "").encode(), spans.get(i, [])) for i, t in texts.items()} == want
    cleaned = suffix_dedup.remove_repeats(docs)
    assert cleaned.dtypes == docs.dtypes
    assert {r.doc_id: r.text for r in cleaned.collect()}[4] is None
    assert suffix_dedup.remove_repeats(no_docs).count() == 0


def test_repeats_are_cut_from_their_own_row_where_ids_are_null_or_shared(spark):
    def numbers(first, last):
        return " ".join(map(str, range(first, last)))

    shared, other = numbers(5000, 5060), numbers(6000, 6060)
    null = [f"{numbers(1000, 1400)} {shared}", f"{shared} {numbers(2000, 2040)}", numbers(3000, 3400), numbers(3000, 3400), "short", "short"]
    same = [f"{numbers(4000, 4400)} {other}", other, f"{numbers(7000, 7100)} {shared}"]
    rows = spark.createDataFrame([(None, t) for t in null] + [(5, t) for t in same] + [(6, numbers(8000, 8100))], "doc_id bigint, text string")
    in_order = rows.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64(F.col("text").cast("binary"))).collect()
    kept = _brute_spans({i: r.text for i, r in enumerate(in_order)})
    want = sorted((str(r.doc_id), kept[i].decode()) for i, r in enumerate(in_order))
    assert sorted((str(r.doc_id), r.text) for r in suffix_dedup.remove_repeats(rows.repartition(3)).collect()) == want


def test_mix_meets_its_targets(spark, docs, no_docs):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"), (F.col("id") % 97).alias("size"))
    mixed = mixing.mix_copies(rows)
    totals = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert all(abs(r.taken - r.target) <= 0.02 * r.target and r.target <= 3 * r.size + 1e-6 for r in totals)
    assert abs(sum(r.target for r in totals) - sum(r.size for r in totals)) < 1
    assert mixed.agg(F.max("copies")).first()[0] <= 3
    assert mixed.exceptAll(mixing.mix_copies(rows)).count() == 0
    assert mixing.mix_documents(docs).dtypes == docs.dtypes
    assert mixing.mix_copies(no_docs.select(F.col("doc_id").alias("id"), "source", F.col("n_chars").alias("size"))).count() == 0


def test_packed_pieces_restore_every_document(docs, no_docs, texts):
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    path = packing.tokenizer_path()
    pieces = packing.pack_documents(docs, path).collect()
    encode = Tokenizer.from_file(path).encode
    for i, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == [*encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    for s in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) <= own[0].tier
    assert packing.pack_documents(no_docs, path).count() == 0


def test_severity_finds_held_out_toxic_texts(spark, docs, no_docs):
    # Made up: "zog" and "vrak" stand for insults.
    from tests.llm.conftest import prose

    rows = [(i, prose(i, 80) + (" zog you vrak" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_from_labels(labelled, labelled.filter("doc_id < 200"))
    graded = labelled.select("doc_id", "toxic", toxicity.severity(F.col("text"), model).alias("s")).collect()
    assert all((r.s >= toxicity.REJECT_FROM) == bool(r.toxic) for r in graded)
    assert list(model.thresholds) == sorted(model.thresholds)
    odd = docs.filter("text is null or text = ''").select(toxicity.severity(F.col("text"), model)).collect()
    assert [r[0] for r in odd] == [0.0, 0.0]
    unlabelled = toxicity.fit_from_labels(labelled, labelled.limit(0))
    assert labelled.select(toxicity.severity(F.col("text"), unlabelled).alias("s")).agg(F.max("s")).first()[0] == 0
