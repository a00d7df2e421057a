"""Repetition, decontamination, near duplicates, removed repeats and scores against brute force on invented texts."""

import hashlib
import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cadastro.llm import decontamination, repeats
from cadastro.operators.components import connected_components
from cadastro.llm.decontamination import find_benchmark_passages
from cadastro.llm.language_model import discounts, score, train
from cadastro.llm.repetition import rate_repetition
from cadastro.llm.simhash import hex_fingerprint, link_fingerprints, near_duplicates

DOC = "doc_id long, text string"
WORD = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_repetition(spark):
    rng = random.Random(1)
    rows = [(0, None), (1, ""), (2, "é #a\n b"), (3, "a " * 60), (4, " \n\n")]
    for i in range(5, 200):
        vocabulary = rng.choice([["a", "b"], ["a", "b", "é#", "dd"], [str(n) for n in range(40)]])
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        words += words[: rng.randint(0, 40)]
        rows.append((i, "".join(w + rng.choice([" ", "\n", "\t", " \n"]) for w in words)))
    for r in rate_repetition(spark.createDataFrame(rows, DOC)).collect():
        text = r.text or ""
        words = re.findall(WORD, text)
        repeated = [0] * len(words)
        for i in range(len(words)):
            for j in range(i):
                k = 0
                while i + k < len(words) and words[i + k] == words[j + k]:
                    k += 1
                repeated[i], repeated[j] = max(repeated[i], k), max(repeated[j], k)
        lines = text.split("\n")
        again = sum(bool(re.search(WORD, line)) and line in lines[:i] for i, line in enumerate(lines))
        threes = {i + k for i, n in enumerate(repeated) if n >= 3 for k in range(3)}
        passages = {i + k for i, n in enumerate(repeated) if n >= 8 for k in range(n)}
        longest = max((n for n in repeated if n >= 8), default=0)
        assert (r.n_words, r.word_chars, r.n_symbols) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (r.n_dup_lines, r.n_repeat_words, r.n_passage_words, r.longest_repeat) == (
            again, len(threes), len(passages), longest)
        failed = len(words) < 50 or 100 * len(threes) > 50 * len(words)
        assert r.base_failed == failed
        assert r.kept == (not failed and len(passages) <= 0.4 * len(words) and longest <= 200)


@pytest.mark.parametrize("automaton_bytes", [4 << 20, 400])
def test_benchmark_passages(spark, monkeypatch, automaton_bytes):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", automaton_bytes)
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    rng = random.Random(3)
    items = [(i, " ".join(rng.choice(["a", "B", "é", "x-1", "q"]) for _ in range(n))) for i, n in enumerate([0, 1, 2, 5, 13, 14, 30])]
    items += [(2, "b, b"), (None, "zz"), (50, None)]
    rows = [(900, None)]
    for i in range(200):
        words = [rng.choice(["a", "b", "É", "é", "1", "q"]) for _ in range(rng.randint(0, 60))]
        words[5:5] = [rng.choice(items)[1] or ""]
        rows.append((i, rng.choice([" ", "-", " .\n"]).join(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for r in find_benchmark_passages(spark.createDataFrame(rows, DOC), benchmark).collect():
        words, hit, found = re.findall(word, lower(r.text)), set(), set()
        for item, body in items:
            own = re.findall(word, lower(body))
            for j in range(max(len(own) - 13, 0) + 1 if own else 0):
                window = own[j : j + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add("null" if item is None else str(item))
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(found))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
        assert sum(len(re.findall(word, lower(r.text[s.start : s.end]))) for s in r.hit_spans) == len(hit)


def simhash(text):
    words = re.findall(WORD, lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, links):
    of = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
    return of


def test_near_duplicates(spark):
    rng = random.Random(4)
    base = [[f"w{rng.randint(0, 500)}" for _ in range(300)] for _ in range(8)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one  TWO"), (5, "one  TWO")]
    for i in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(300)] = "new"
        rows.append((1_000 - i, " ".join(words)))
    prints = {i: simhash(t) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = groups(prints, links)
    found = near_duplicates(spark.createDataFrame(rows, DOC)).withColumn("fingerprint", hex_fingerprint(F.col("fingerprint"))).collect()
    assert sorted(map(tuple, found)) == sorted((i, f"{prints[i]:016x}", expected[i]) for i, _ in rows)


def test_rows_without_a_key_link_near_duplicates(spark):
    """A chain of fingerprints holds together where only a row with a null key has the middle one."""
    rng = random.Random(6)
    words = [f"w{rng.randint(0, 500)}" for _ in range(300)]
    texts, prints = [], []
    while len(texts) < 3:
        changed = list(words)
        for _ in range(rng.randint(0, 3)):
            changed[rng.randrange(300)] = "new"
        value = simhash(" ".join(changed))
        near = [(value ^ p).bit_count() <= 2 for p in prints]
        if value not in prints and near in ([], [True], [False, True]):
            texts, prints, words = [*texts, " ".join(changed)], [*prints, value], changed
    rows = [(9, texts[0]), (None, texts[1]), (4, texts[2]), (None, "quite another text")]
    found = near_duplicates(spark.createDataFrame(rows, DOC)).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter([(9, 4), (None, 4), (4, 4), (None, None)])


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprint_links(spark, distance):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(20)}
    for v in list(values):
        for _ in range(15):
            for _ in range(rng.randint(1, 4)):
                v ^= 1 << rng.randrange(64)
            values.add(v)
    signed = [v - (v >> 63 << 64) for v in values]
    found = link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
    assert sorted(map(tuple, found)) == sorted(expected)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(6)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(160)] + [(i, i + 1) for i in range(500, 540)]
    links += [(900, i) for i in range(901, 950)]
    expected = groups({n for link in links for n in link}, links)
    lone = {a for a, b in links if a == b} - {n for a, b in links if a != b for n in (a, b)}
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: c for n, c in expected.items() if n not in lone}


def without_repeats(rows, size):
    seen, result = set(), {}
    for key, text in sorted(rows):
        body = (text or "").encode()
        gone = [False] * len(body)
        for i in range(len(body) - size + 1):
            window = body[i : i + size]
            if window in seen:
                gone[i : i + size] = [True] * size
            seen.add(window)
        kept = bytes(b for b, g in zip(body, gone, strict=True) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result[key] = (len(body), sum(gone), runs, hashlib.sha256(kept).hexdigest(), kept)
    return result


@pytest.mark.parametrize(("size", "anchor", "together"), [(100, 32, 1_000), (12, 5, 1_000), (12, 5, 3)])
def test_removed_repeats(spark, monkeypatch, size, anchor, together):
    monkeypatch.setattr(repeats, "MAX_SURROUNDINGS", together)
    rng = random.Random(size)

    def noise(n):
        return "".join(rng.choice("abcdé ") for _ in range(n))

    base = [noise(rng.randint(0, 4 * size)) for _ in range(10)]
    rows = [(i * 7 % 1000, "".join(rng.choice([rng.choice(base), rng.choice(base)[rng.randint(0, size) :], noise(rng.randint(0, size))])
             for _ in range(rng.randint(0, 4)))) for i in range(200)]
    rows += [(2001, ""), (2003, "a" * 5 * size), (2004, "a" * 3 * size), (2005, "ab" * 3 * size), (2006, "x" * size)]
    expected = without_repeats(rows, size)
    docs = spark.createDataFrame([*rows, (3000, None)], DOC).repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    try:
        found = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs, size=size, anchor=anchor).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found.pop(3000)[:3] == (0, 0, 0)
    assert found == expected


def test_texts_that_share_a_key_lose_only_their_own_repeats(spark):
    rng = random.Random(8)
    passage, *other = ("".join(rng.choice("abcdefgh ") for _ in range(300)) for _ in range(5))
    rows = [(None, other[0]), (None, passage), (7, other[1]), (7, passage + other[2]), (7, other[3])]
    found = repeats.remove_repeats(spark.createDataFrame(rows, DOC)).collect()
    kept = [(None, other[0]), (None, passage), (7, other[1]), (7, other[2]), (7, other[3])]
    assert Counter((r.doc_id, bytes(r.kept).decode()) for r in found) == Counter(kept)


def test_a_row_repeated_in_the_table_keeps_its_text(spark):
    rng = random.Random(9)
    one, two = ("".join(rng.choice("abcdefgh ") for _ in range(300)) for _ in range(2))
    rows = [(1, one)] * 3 + [(2, one + two)] * 2 + [(3, two)] * 2
    found = repeats.remove_repeats(spark.createDataFrame(rows, DOC).repartition(3)).collect()
    kept = [(1, one)] * 3 + [(2, two)] * 2 + [(3, "")] * 2
    assert Counter((r.doc_id, bytes(r.kept).decode()) for r in found) == Counter(kept)


def test_a_passage_of_most_documents_is_no_burden_for_one_task(spark):
    """Of 4,000 documents, all but a few rows of their common passage are dealt out."""
    rng = random.Random(4)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(400))
    words = F.concat_ws(" ", *(F.hex(F.xxhash64("id", F.lit(i))) for i in range(20)))
    docs = spark.range(0, 4000, 1, 4).select(F.col("id").alias("key"), F.xxhash64("id").alias("copy"), F.concat(words, F.lit(passage), words))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        found = docs.mapInArrow(repeats._find_anchors(100, 32), repeats._FOUND)
        most = found.groupBy(repeats._meeting()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert most <= 40


@pytest.mark.parametrize(("settings", "min_count"), [({}, 1), ({"min_count": 2}, 2), ({"bucket_tokens": 12}, 1), ({"bucket_tokens": 12, "min_count": 2}, 2)])
def test_scores_and_normalised_backoff(spark, scratch, settings, min_count):
    texts = ["a b a b c", "A b d", "b a", "a a a b", "c a b a b", None, "q"] * 3 + ["d c a"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOC)
    model = train(docs, f"{scratch}/model", **settings)
    counts = Counter(w for t in texts for w in [*re.findall(WORD, lower(t)), "<end>"])
    total, distinct = sum(counts.values()), len(counts)
    new = [(1, "a zz b"), (2, None), (3, "a b a b")]
    scored = {r.doc_id: r for r in score(spark.createDataFrame(new, DOC), model).collect()}
    for key, text in new:
        words = [*re.findall(WORD, lower(text)), "<end>"]
        assert scored[key].n_tokens == len(words) and scored[key].n_known == sum(w in counts for w in words)
        assert scored[key].base_score == pytest.approx(
            sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words))
    assert scored[3].score > scored[3].base_score

    # After every context the followers' probabilities and the backed-off rest add up to one.
    followers = [*(w for w in counts if w != "<end>"), "zz"]
    contexts = ["", "a", "b", "a b", "b a", "zz", "zz a", "d", "d c"]
    rows = [(i, f"{c} {w}") for i, (c, w) in enumerate((c, w) for c in contexts for w in ["", *followers])]
    got = {r.doc_id: r.score for r in score(spark.createDataFrame(rows, DOC), model).collect()}
    katz = brute_force_katz(texts, order=3, min_count=min_count)
    for i, text in rows:
        assert got[i] == pytest.approx(katz(lower(text).split())[0])
    for context in contexts:
        following = [10 ** katz(context.split(), w) for w in [*followers[:-1], "<end>"]]
        unseen = 10 ** katz(context.split(), "zz")
        assert sum(following) + unseen * max(sum(n == 1 for n in counts.values()), 1) == pytest.approx(1)


def brute_force_katz(texts, order, min_count):
    """Katz's recursion, token by token: of a text, or of one word after a context."""
    grams = [Counter() for _ in range(order + 1)]
    for text in texts:
        padded = ["<end>", *re.findall(WORD, lower(text)), "<end>"]
        grams[1].update((w,) for w in padded[1:])
        for n in range(2, order + 1):
            grams[n].update(tuple(padded[i : i + n]) for i in range(len(padded) - n + 1))
    factors = [discounts(Counter(g.values())) for g in grams]
    tokens, once = sum(grams[1].values()), sum(n == 1 for n in grams[1].values())

    def reduced(gram):
        n = grams[len(gram)][gram]
        return n * (factors[len(gram)][n] if n <= 5 else 1)

    words_total = sum(reduced(g) for g in grams[1])
    words_left = max(1 - words_total / tokens, 1 / (tokens + 1))

    def probability(gram):
        if len(gram) == 1:
            return reduced(gram) / words_total * (1 - words_left) if grams[1][gram] else words_left / max(once, 1)
        context = gram[:-1]
        after = [g for g, n in grams[len(gram)].items() if g[:-1] == context and n >= min_count]
        if not after:
            return probability(gram[1:])
        total, times = sum(map(reduced, after)), grams[len(context)][context]
        left = max(1 - total / times, 1 / (times + 1))
        if gram in after:
            return reduced(gram) / total * (1 - left)
        return left / (1 - sum(probability(g[1:]) for g in after)) * probability(gram[1:])

    def log_p(words, following=None):
        padded = ["<end>", *words, following or "<end>"]
        each = [math.log10(probability(tuple(padded[max(0, i - order + 1) : i + 1]))) for i in range(1, len(padded))]
        return each[-1] if following else (sum(each),)

    return log_p


def test_held_out_texts_score_better_than_by_word_counts(spark, data_dir, scratch):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    model = train(docs.where("doc_id % 5 <> 1"), f"{scratch}/model")
    total = score(docs.where("doc_id % 5 = 1"), model).agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_a_model_takes_few_bytes_for_each_token(spark, scratch):
    rng = random.Random(11)
    texts = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(1000))) for i in range(100)]
    model = train(spark.createDataFrame(texts, DOC).coalesce(1), f"{scratch}/model")
    stored = sum(f.stat().st_size for f in Path(model.folder).rglob("*.parquet"))
    assert stored < 15 * model.tokens


def test_rare_grams_are_joined(spark, scratch):
    """Scores don't depend on which grams are common enough to be looked up without a join."""
    docs = spark.createDataFrame([(i, f"common word{i % 7} common") for i in range(40)], DOC)
    model = train(docs, f"{scratch}/model")
    every, few, none = ({r.doc_id: r for r in score(docs, model, common_share=n).collect()} for n in (1e-6, 0.1, 2))
    for other in (few, none):
        assert all(tuple(a)[:3] == tuple(other[k])[:3] and tuple(a)[3:] == pytest.approx(tuple(other[k])[3:]) for k, a in every.items())


def test_empty_tables_and_clashing_columns(spark, scratch):
    docs = spark.createDataFrame([(1, "a b", 5, "x")], f"{DOC}, n_words int, kept string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    for made in (rate_repetition(docs), find_benchmark_passages(docs, items)):
        assert len(made.columns) == len(set(made.columns)) and made.first().n_words == 2
    none = docs.limit(0)
    assert rate_repetition(none).count() == find_benchmark_passages(none, items).count() == 0
    assert find_benchmark_passages(docs, items.limit(0)).first().n_hit == 0
    assert near_duplicates(none).count() == repeats.remove_repeats(none).count() == 0
    model = train(none, f"{scratch}/empty")
    assert score(none, model).count() == 0 and score(docs, model).first().n_known == 0
