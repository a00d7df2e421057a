"""The manifest's digests and proofs, compared with a plain recursive version; the documents are made up."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from cadastro.llm.merkle_manifest import build_manifest, fold, path_digest, row_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def fields(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_and_siblings(nodes):
    if len(nodes) == 1:
        return nodes[0], [""]
    runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
    root, above = root_and_siblings([digest(*run) for run in runs])
    return root, ["".join(run[:k] + run[k + 1 :]) + above[i] for i, run in enumerate(runs) for k in range(len(run))]


def rows(sizes):
    for lang, size in sizes.items():
        yield from ((i * 3, lang, None if i % 5 == 4 else f"Só {i}" * (i % 3)) for i in range(size))


def test_every_proof_leads_to_the_root(spark):
    sizes = {None: 9, "": 1, "de": 8, "en": 600, "pt": 65} | {f"x{i}": 2 for i in range(7)}
    docs = spark.createDataFrame(rows(sizes), "id int, lang string, root string").repartition(5)
    manifest = build_manifest(docs.withColumn("digest", row_digest(docs.columns)), "lang", "id")
    found = manifest.proofs().select(
        "held.id", "held.lang", "digest", "subroot", path_digest(F.col("path")), fold(F.col("digest"), F.col("path")),
        fold(F.sha2(F.lit("other"), 256), F.col("path")),
    ).collect()
    trees = {lang: root_and_siblings([fields(*r) for r in rows({lang: size})]) for lang, size in sizes.items()}
    root, above = root_and_siblings([tree[0] for tree in trees.values()])
    assert manifest.root == root
    expected = []
    for (lang, (subroot, siblings)), more in zip(trees.items(), above, strict=True):
        expected += [(r[0], lang, fields(*r), subroot, digest(s + more), root) for r, s in zip(rows({lang: sizes[lang]}), siblings, strict=True)]
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(expected, key=str)
    assert root not in {r[6] for r in found}


def test_intervals_of_a_level_cover_each_leaf_once(spark):
    docs = spark.createDataFrame(rows({"en": 70, "pt": 3}), "id int, lang string, text string")
    nodes = build_manifest(docs.withColumn("digest", row_digest(docs.columns)), "lang", "id").nodes().collect()
    for level, runs in enumerate([70, 9, 2, 1]):
        found = sorted((n["first"], n["last"]) for n in nodes if n["tree"] == 0 and n["level"] == level)
        assert len(found) == runs and found[0][0] == 0 and found[-1][1] == 70
        assert all(a[1] == b[0] for a, b in zip(found, found[1:], strict=False))


def test_repeated_rows_one_row_and_none(spark):
    docs = spark.createDataFrame([(None, None)] * 9, "id int, lang string").withColumn("digest", row_digest(["id", "lang"]))
    same = fields(None, None)
    manifest = build_manifest(docs, "lang", "id")
    assert manifest.root == digest(digest(*[same] * 8), digest(same))
    assert manifest.proofs().count() == 9
    one = build_manifest(docs.limit(1), "lang", "id")
    assert one.root == same and one.proofs().select(F.size("path")).first()[0] == 0
    empty = build_manifest(docs.limit(0), "lang", "id")
    assert empty.root is None and empty.proofs().count() == 0
