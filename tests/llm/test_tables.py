"""Joins, rules and mixes over whole tables against brute force on rows that these tests make up."""

import random

import numpy as np
import pyarrow as pa

from pitlane.llm import mixing, shingle_join, url_rules, vector_links

DOCS = "doc_id long, text string, source string"


def groups(n, pairs):
    label = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_members_of_cells_are_found_once(spark, monkeypatch):
    joined, join = [], shingle_join._join_blocks
    monkeypatch.setattr(shingle_join, "_join_blocks", lambda members, *more: joined.append(members) or join(members, *more))
    docs = spark.createDataFrame([(i, f"one two three four five six {i // 2}", None) for i in range(6)], DOCS)
    assert {x.component_id for x in shingle_join.near_duplicates(docs, shingle_join.Jaccard(3, 50)).collect()} == {0}
    assert all("Generate" not in members._jdf.queryExecution().optimizedPlan().toString() for members in joined) and len(joined) == 2


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_DOCS", 8)  # so that groups are split into blocks
    r = random.Random(5)
    base = [[f"w{r.randint(0, 500)}" for _ in range(n)] for n in (60, 200, 12, 3)]
    texts = [None, "", " ", "one", "ONE", "one two"]
    for _ in range(90):
        w = list(r.choice(base))
        for _ in range(r.randint(0, 3)):
            w[r.randrange(len(w))] = f"w{r.randint(0, 500)}"
        texts.append(" ".join(w))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    pairs = [(i, j) for j in range(len(sets)) for i in range(j) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    out = {x.doc_id: (x.n_shingles, x.component_id) for x in shingle_join.near_duplicates(docs, shingle_join.Jaccard(3, 90)).collect()}
    assert out == {i: (len(sets[i]), label) for i, label in enumerate(groups(len(sets), pairs))}
    assert shingle_join.near_duplicates(docs.limit(0)).count() == 0


def test_short_texts_whose_shingle_hashes_agree_in_some_bits_link(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(11)) for i in range(20000)]
    column, alike = pa.array(texts), []
    for row, _, values, at in shingle_join._sets(column, 3):
        low = values.astype(np.uint16).reshape(-1, 9)
        alike += [texts[row + i] for i, few in enumerate(low) if len(set(few.tolist())) < 9]
    docs = spark.createDataFrame([(2 * i + k, t + " more" * k, None) for i, t in enumerate(alike) for k in (0, 1)], DOCS)
    out = {x.doc_id: x.component_id for x in shingle_join.near_duplicates(docs, shingle_join.Jaccard(3, 90)).collect()}
    assert alike and out == {i: i - i % 2 for i in range(2 * len(alike))}


def test_unique_texts_stay_whatever_their_ids(spark):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(30))
    rows = [(1, text(1)), (2, text(1) + " more"), (None, text(1)), (None, text(2)), (None, text(2)), (None, text(3)), (7, text(4)), (7, text(5)), (7, text(6)), (3, text(6)), (None, None), (None, " ")]
    kept = shingle_join.drop_near_duplicates(spark.createDataFrame([(i, t, None) for i, t in rows], DOCS)).collect()
    assert sorted((x.doc_id or 0, x.text or "") for x in kept) == sorted([(1, text(1)), (0, text(2)), (0, text(3)), (7, text(4)), (7, text(5)), (3, text(6)), (0, ""), (0, " ")])


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "PER_PIVOT", 20)
    monkeypatch.setattr(vector_links, "BLOCK", 16)
    r = np.random.default_rng(4)
    centres = r.normal(size=(12, 16))
    rows = [(i, [float(x) for x in np.float32(centres[i % 12] + r.normal(size=16) * 0.25)], i % 3 % 2) for i in range(200)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, rows[0][1], None), (205, [], 1)]
    units = [np.array(v) / np.linalg.norm(v) if i < 201 else None for i, v, _ in rows]
    pairs = [(i, j) for j in range(201) for i in range(j) if rows[i][2] == rows[j][2] and units[i] @ units[j] >= 0.93]
    label = groups(len(rows), pairs)
    out = {x.vec_id: (x.n_links, x.component_id, x.kept) for x in vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert pairs and out == {i: (sum(i in p for p in pairs), label[i], label[i] == i) for i in range(len(rows))}


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("example", "/", "block"), ("good.example", "/open/", "allow")], "host string, path string, verdict string")
    urls = [None, "no scheme", "http://GOOD.example/open/x?q", "http://a.good.example/closed", "http://badexample/", "http://x.example", "http://x.example/#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = {x.page_id: (x.host, x.path, x.rule, x.verdict) for x in url_rules.judge_urls(pages, rules).collect()}
    assert out[0] == out[1] == ("", "", None, "allow") and out[2] == ("good.example", "/open/x", "good.example/open/", "allow")
    assert [out[i][3] for i in (3, 4, 5, 6)] == ["block", "allow", "allow", "block"]


def test_mix_meets_its_targets(spark):
    r = random.Random(6)
    rows = [(i, "w " * r.randint(0, 9), s) for i, s in enumerate(r.choices(["a", "b", "c", None], [8, 1, 1, 2], k=2000))] + [(5000, None, "a")]
    docs = spark.createDataFrame(rows, DOCS)
    out = {x.doc_id: x for x in mixing.mix_report(docs).collect()}
    again = {x.doc_id: x for x in mixing.mix_report(docs.repartition(3)).collect()}
    assert out == again and len(out) == len(rows)
    for source in ("a", "b", "c", None):
        own = [out[i] for i, _, s in rows if s == source]
        assert abs(sum(x.taken for x in own) - own[0].target) <= 30 and own[0].target <= 2 * own[0].source_size
    assert all(x.taken <= 2 * x.size for x in out.values())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.where("text is not null").count() == sum(x.taken // x.size for x in out.values() if x.size)
    assert mixing.mix_report(docs.limit(0)).count() == 0


def test_further_columns_keep_their_names_and_values(spark):
    names = ["row_id", "doc", "copies", "mix_id", "mix_source", "mix_order", "mix_copy", "leader"]
    text = "one two three four five six seven"
    rows = [(i, text if i < 2 else f"{text} {i} " * 2, "s", *(f"{n}{i}" for n in names)) for i in range(6)] + [(6, None, None, *(f"{n}6" for n in names))]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long, text string, source string", *(f"{n} string" for n in names)]))
    for out, ids in ((shingle_join.drop_near_duplicates(docs), {0, 2, 3, 4, 5, 6}), (mixing.mix_documents(docs), set(range(6)))):
        found = out.collect()
        assert out.columns == docs.columns and {r.doc_id for r in found} <= ids and {tuple(r) for r in found} <= set(rows)
