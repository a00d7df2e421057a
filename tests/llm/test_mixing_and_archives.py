"""Source targets, balanced sampling, WARC round trips and the pipeline on invented rows."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from cadastro.llm.mixing import mix_sources, settle
from cadastro.llm.warc import read_warc, with_revisits, write_warc

DOC = "doc_id long, text string, source string"


def targets(sizes):
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, target = set(), {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        total = sum(weights[s] for s in sizes if s not in full)
        target = {s: 2 * sizes[s] if s in full else left * weights[s] / total for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > 2 * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_targets_and_is_repeatable(spark, monkeypatch):
    monkeypatch.setattr("cadastro.llm.mixing.GROUP_DOCS", 40)
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 30), rng.choice(["a", "a", "a", "B", "é", None, "c"])) for i in range(3_000)]
    rows += [(5_000, None, "a"), (5_001, "x y", "only"), (5_002, "x", "only"), (5_002, "x", "only"), (None, "n", "a")]
    docs = spark.createDataFrame(rows, DOC)
    mixed = mix_sources(docs).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    assert len(mixed) == len(rows)
    sizes, taken = {}, {}
    for r in mixed:
        assert r.taken in (0, r.size, 2 * r.size)
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    expected = targets(sizes)
    for r in mixed:
        assert r.target == pytest.approx(expected[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - expected[s]) <= 31 for s in sizes)


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(2)
    sizes = rng.integers(0, 500, 400).astype(float)
    chances = np.full(400, 0.3)
    flown = settle(sizes, chances, 7, last=False)
    assert ((flown > 0) & (flown < 1)).sum() <= 2
    assert flown.sum() == pytest.approx(chances.sum()) and flown @ sizes == pytest.approx(chances @ sizes)
    assert set(settle(sizes, chances, 7, last=True)) == {0.0, 1.0}


def test_chances_are_kept_on_average():
    picks = sum(settle(np.array([5.0, 1, 9, 3, 3, 7, 2, 8]), np.full(8, 0.5), seed, last=False) for seed in range(3_000))
    assert np.allclose(picks / 3_000, 0.5, atol=0.05)


def test_archives_round_trip(spark, scratch):
    rng = random.Random(3)
    pages = [(i, rng.choice([None, f"http://x/{i}", "a\nb"]), rng.choice([None, "", "é\r\n\r\n", "same", "x" * 70_000, f"<p>{i}"])) for i in range(80)]
    holder = {}
    for i, _, html in pages:
        holder[html or ""] = max(i, holder.get(html or "", 0))
    records = with_revisits(spark.createDataFrame(pages, "id long, url string, html string"), "id", "html").selectExpr(
        "concat('urn:', id) record_id", "url target_uri", "html payload", "payload_sha1", "concat('urn:', first_key) refers_to")
    write_warc(records.limit(0), f"{scratch}/warc")
    assert read_warc(spark, f"{scratch}/warc").count() == 0
    write_warc(records, f"{scratch}/warc")
    found = {r.record_id: r for r in read_warc(spark, f"{scratch}/warc").collect()}
    assert len(found) == len(pages) and not list(Path(f"{scratch}/warc").glob("_*"))
    for i, url, html in pages:
        r, body, first = found[f"urn:{i}"], (html or "").encode(), holder[html or ""]
        assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", f"urn:{first}"))
        assert r.payload == ((html or "") if first == i else None)
        assert r.target_uri == (url and " ".join(url.split()))

    # The same records as others write them: without the size field, and not compressed.
    members = [b"WARC/1.1" + r for f in Path(f"{scratch}/warc").glob("*.gz") for r in gzip.decompress(f.read_bytes()).split(b"WARC/1.1")[1:]]
    for name, body in (("a.warc.gz", b"".join(map(gzip.compress, members))), ("a.warc", b"".join(members))):
        folder = Path(scratch, name + "-folder")
        folder.mkdir()
        (folder / name).write_bytes(body)
        kept = read_warc(spark, str(folder)).where("record_type = 'response'").collect()
        assert {r.record_id: r for r in kept} == {k: r for k, r in found.items() if r.record_type == "response"}


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, "ab"), (2, "ab"), (3, "abc"), (4, "abc")], "id long, html string")
    assert {r.id: r.first_key for r in with_revisits(pages, "id", "html", min_bytes=3).collect()} == {1: None, 2: None, 3: 4, 4: None}


def test_pipeline_stages(spark, scratch):
    rng = random.Random(4)

    def text(n):
        return " ".join(f"w{rng.randint(0, 9_999)}" for _ in range(n))

    clean, item, twin = text(80), text(20), text(90)
    rows = [(1, clean), (2, twin), (3, twin), (3, twin), (4, text(60) + " " + item), (5, "short"), (6, None), (7, "again and " * 60),
            (8, text(70) + " mail a@b.cc")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = [{1, 2, 3, 4, 8}, {1, 2, 4, 8}, {1, 2, 8}, {1, 2, 8}]
    for (_, stage), ids in zip(corpus_pipeline.STAGES[:-1], kept, strict=True):
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert {r.doc_id for r in docs.collect()} == ids
    texts = {r.doc_id: r for r in docs.collect()}
    assert texts[1].text == clean and texts[8].text.endswith(" mail <EMAIL>") and texts[8].n_chars == len(texts[8].text)
    mixed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in mixed} <= {1, 2, 8} and all(r.taken > 0 for r in mixed)
    assert corpus_pipeline.mix(spark, docs.limit(0), scratch).count() == 0
