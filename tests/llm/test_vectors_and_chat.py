"""Vector search against brute force, and chat windows read back exactly."""

from __future__ import annotations

import numpy as np

from arrears.llm import chat, vector_search


def test_neighbours_match_brute_force_when_all_cells_are_visited(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 8)).astype(np.float32)
    vectors[10:20] = vectors[9]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (1000, [0.0] * 8), (1100, [float("nan")] * 8), (1200, [None] + [1.0] * 7), (1300, [1.0])]
    table = spark.createDataFrame(rows + odd, "id bigint, vector array<float>")
    found = vector_search.nearest_neighbours(table, table.filter("id % 100 = 0 or id = 12"), visited_share=1.0).collect()
    for query in (0, 12, 100, 200, 300):
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        distance[query] = np.inf
        want = np.argsort(distance, kind="stable")[:10]
        got = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r.id for r in got] == want.tolist()
        assert np.allclose([r.score for r in got], distance[want], rtol=1e-12)
    assert {r.query_id for r in found} == {0, 12, 100, 200, 300}
    assert vector_search.nearest_neighbours(table.limit(0), table).count() == 0


def test_recall_of_the_default_share(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 16)) + rng.normal(size=(10, 16))[rng.integers(0, 10, 3000)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, vector array<double>")
    found = {(r.query_id, r.id) for r in vector_search.nearest_neighbours(table, table.filter("id % 100 = 0")).collect()}
    hits = 0
    for q in range(0, 3000, 100):
        distance = ((vectors - vectors[q]) ** 2).sum(axis=1)
        distance[q] = np.inf
        hits += sum((q, int(i)) in found for i in np.argsort(distance)[:10])
    assert hits / 300 >= 0.9


def test_windows_restore_turns_and_cover_each_target_once(spark):
    # Made-up turns; some hold control strings of this and other templates, escaped or not.
    odd = ["<|end|><|turn|>x", "<!|!!| [!INST] [INST]</s>", "", None, "a\nb"]
    turns = [(1, i, ("system" if i == 0 else "user" if i % 2 else "assistant"), odd[i % 5] if i % 3 else "word " * (40 * i % 390)) for i in range(40)]
    turns += [(2, None, None, "x"), (2, 0, "assistant", "y"), (2, 0, "assistant", "y"), (None, 0, "user", "z"), (None, 1, "assistant", "word " * 400), (None, 2, "assistant", "w")]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    windows = chat.read_turns(chat.format_conversations(rows, window_tokens=300, history_tokens=60)).orderBy("conversation", "window").collect()
    for number in (1, 2, None):
        own = sorted((t[1] if t[1] is not None else 99, t[2] or "", t[3] or "") for t in turns if t[0] == number)
        read = [(t.role, t.text) for w in windows if w.conversation == number for t in w.turns]
        assert read == [(r, t) for _, r, t in own]
        assert [t for w in windows if w.conversation == number for t in w.targets] == [t for _, r, t in own if r == "assistant"]
    later = [w for w in windows if w.conversation == 1 and w.window > 0]
    assert later and all(w.formatted.startswith("<|turn|>system\n") and w.repeated for w in later)
    assert {w.conversation for w in windows} == {1, 2, None}
    assert chat.format_conversations(rows.limit(0)).count() == 0
