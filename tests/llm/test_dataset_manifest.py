"""The manifest against a tree that is built row by row, on documents that this test makes up."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from pitlane.llm import dataset_manifest as dm


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and for each node its siblings from the bottom up."""
    ways, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for i in runs:
            for k, own in enumerate(members[i : i + 3]):
                for m in own:
                    ways[m] += [x for j, x in enumerate(nodes[i : i + 3]) if j != k]
        nodes, members = [digest(*nodes[i : i + 3]) for i in runs], [sum(members[i : i + 3], []) for i in runs]
    return nodes[0], ways


def test_manifest_matches_a_plain_tree(spark):
    r = random.Random(8)
    ids = r.sample(range(-5000, 5000), 1900) + [2**62, -(2**62)]
    rows = [(i, r.choice(["a", "a", "a", "b", "é", None]), r.choice(["en", None]), r.choice([7, None]), r.choice(["", "x\ny", "ü\n", None, "long " * 50])) for i in ids]
    rows += [(10**6, "one", "en", 1, "a group of its own"), (5, "twice", None, 1, "x"), (5, "twice", None, 1, "x"), (6, "twice", None, 2, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn("leaf", F.lit("clash"))
    leaf = lambda row: digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    groups = {}
    for row in sorted(rows, key=lambda row: row[0]):
        groups.setdefault(row[1], []).append(leaf(row))
    trees = [tree(groups[g]) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    root, tops = tree([subroot for subroot, _ in trees])
    want = sorted((node, subroot, root, digest(*way, *top)) for (subroot, ways), top, g in zip(trees, tops, sorted(groups, key=lambda g: (g is not None, (g or "").encode()))) for node, way in zip(groups[g], ways))
    manifest = dm.build_manifest(docs).cache()
    assert sorted(map(tuple, manifest.select("leaf", "subroot", "root", dm.siblings_digest()).collect())) == want

    changed = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    out = dm.verify_documents(changed, manifest).collect()
    lost = {i for i, _, _, _, text in rows if i % 2 == 0 and "\n" in (text or "")}
    assert len(out) == len(rows) and {x.doc_id for x in out if not x.verified} == lost and all((x.folded_root == root) == x.verified for x in out)
    assert dm.build_manifest(docs.limit(0)).count() == 0


def test_documents_without_an_id_or_a_group_have_leaves(spark):
    docs = spark.createDataFrame([(None, None, None, None, None), (None, None, None, None, "x"), (1, None, "en", 1, "y")], "doc_id long, source string, lang string, n_chars long, text string")
    manifest = dm.build_manifest(docs)
    assert manifest.count() == 3 and manifest.select("root").distinct().count() == 1
    assert dm.verify_documents(docs.where("doc_id = 1"), manifest).first().verified
