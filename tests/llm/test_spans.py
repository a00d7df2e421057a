"""Personal data, secrets and licences against plain Python versions. All personal data and secrets are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cadastro.llm import spans as span_finder
from cadastro.llm.licence_scan import find_licences, signature
from cadastro.llm.licence_templates import TEMPLATES
from cadastro.llm.personal_data import BASE_KINDS, find_personal_data, mask_personal_data
from cadastro.llm.secret_scan import LEDGER_SCHEMA, scan_history


def luhn(digits):
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits), 1)]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits(match):
    return re.sub("[^0-9]", "", match)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}
SECRET = {
    "assign": (
        r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        lambda m: len(m[1]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def texts(parts, n, seed):
    rng = random.Random(seed)
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(n)]
    return [None, "", "é😀 " + made[-1], *made]


def test_personal_data_equals_plain_search(spark):
    parts = ["a.b@c-d.e", "@", "x", ".", "_", "é", " ", "4111 1111 1111 1111", "4111-1111-1111-1112", "+", "(", ")", "-",
             "+49 30 1234567", "1.2.3.4", "256.", "77", "0", "\n", "😀"]
    rows = list(enumerate(texts(parts, 400, 1)))
    found = find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    for row in found:
        text = row.text or ""
        expected = [
            (kind, m.start(), m.end())
            for kind, (pattern, passes) in PERSONAL.items()
            for m in re.finditer(pattern, text)
            if passes(m[0])
        ]
        assert [tuple(s)[:3] for s in row.personal_data if s.kind in BASE_KINDS] == expected, text


def test_scores_follow_checks_and_context(spark):
    text = "iban GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32; ssn 123-45-6789, part 123-45-6789"
    (row,) = find_personal_data(spark.createDataFrame([(text,)], "text string")).collect()
    kinds = [(s.kind, text[s.start : s.end]) for s in row.personal_data]
    assert kinds == [("iban", "GB82 WEST 1234 5698 7654 32"), ("national_id", "123-45-6789")]


def test_many_matches_keep_their_places(spark):
    n = 2 * span_finder.BLOCK + 3
    (row,) = find_personal_data(spark.createDataFrame([("é a@b.cc" * n,)], "text string")).collect()
    assert [(s.start, s.end) for s in row.personal_data] == [(8 * i + 2, 8 * i + 8) for i in range(n)]


def test_long_runs_do_not_stall(spark):
    rows = [("1" * 50_000,), ("1 " * 50_000,), ("a" * 50_000,), ("+1" + "(" * 50_000,), ("f" * 50_000,)]
    assert [len(r.personal_data) for r in find_personal_data(spark.createDataFrame(rows, "text string")).collect()] == [0] * 5


def test_masking_covers_overlaps_and_leaves_the_rest(spark):
    rows = [("call +1.2.3.4 555 66 or a@b.cc!",), ("clean",), ("",), (None,)]
    masked = mask_personal_data(spark.createDataFrame(rows, "text string")).collect()
    assert [r.text for r in masked] == ["call <PHONE> or <EMAIL>!", "clean", "", None]


def test_secrets_equal_plain_search_and_are_scanned_once(spark, scratch):
    parts = ["token", "PassWord", "api_key", "=", ":", " ", '"', "abc", "defghi", "/", "AKIA", "ABCDEFGH12345678", "0a1b2c3d4e5f", "é", "\n"]
    rows = list(enumerate(texts(parts, 300, 2)))
    rows += [(1_000 + i, text) for i, text in rows]
    ledger = f"{scratch}/ledger"
    history = spark.createDataFrame(rows, "doc_id int, text string")
    first = {r.doc_id: r for r in scan_history(history.where("doc_id < 200"), ledger).collect()}
    every = {r.doc_id: r for r in scan_history(history, ledger).collect()}
    assert len(every) == len(rows) and all(every[k].secrets == r.secrets for k, r in first.items())
    entries = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    assert entries.count() == entries.select("blob").distinct().count() == len({t or "" for _, t in rows})
    for row in every.values():
        expected = sorted(
            (m.start(), rank, m.end(), kind)
            for rank, (kind, (pattern, passes)) in enumerate(SECRET.items())
            for m in re.finditer(pattern, row.text or "")
            if passes(m)
        )
        assert [tuple(s) for s in row.secrets if s.kind in SECRET] == expected, row.text


def pairs(text):
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return set(zip(words, words[1:], strict=False))


def test_licences_equal_all_comparisons(spark):
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, "one"), (3, "no licence here at all")]
    for i, body in enumerate(list(TEMPLATES.values()) * 6, 4):
        words = body.split()
        for _ in range(rng.randint(0, len(words) // 4)):
            words[rng.randrange(len(words))] = rng.choice(["the", "license", "x"])
        rows.append((i, "Title\n" * rng.randint(0, 1) + " ".join(words) + "\nlast line" * rng.randint(0, 1)))
    for row in find_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect():
        assert {s.licence: pytest.approx(s.score) for s in row.licences} == best_licences(row.text or ""), row.text


def best_licences(text):
    """Every run of sentences and lines against every template; the better of two overlapping matches counts."""
    parts = [p for p in re.split(r"(?<=[.!?])\s+|\n", text) if re.search(r"[^\W_]", p)]
    matches = []
    for i in range(len(parts)):
        for j in range(i + 1, len(parts) + 1):
            a = pairs(" ".join(parts[i:j]))
            for name, b in TEMPLATE_PAIRS.items():
                if (dice := 2 * len(a & b) / (len(a) + len(b))) >= 0.8:
                    matches.append((dice, name.split(":")[0], i, j))
    kept = []
    for dice, name, i, j in sorted(matches, reverse=True):
        if not any(k < j and i < m and (d > dice or n == name) for d, n, k, m in kept):
            kept.append((dice, name, i, j))
    return {name: dice for dice, name, *_ in reversed(kept)}


TEMPLATE_PAIRS = {name: pairs(body) for name, body in TEMPLATES.items()}


def test_licences_inside_longer_texts(spark):
    """Texts of several paragraphs and notices within a line are found, each under its own name."""
    around = "\n\n".join(f"Chapter {i} tells of {i + 1} ships and {i + 2} harbours." for i in range(40))
    mit = re.sub(r"(conditions:|Software\.) (?=The above|THE SOFTWARE)", r"\1\n\n", TEMPLATES["MIT:text"])
    assert mit.count("\n\n") == 2
    notice = (
        "This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {}General Public\n"
        "License as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version."
    )
    expected = {
        mit: ["MIT"],
        "We sail. Released under the MIT License. Have fun.": ["MIT"],
        TEMPLATES["BSD-2-Clause:text"].replace(". ", ".\n\n"): ["BSD-2-Clause"],
        TEMPLATES["BSD-3-Clause:text"].replace(". ", ".\n\n"): ["BSD-3-Clause"],
        notice.format("program", "", "2"): ["GPL-2.0"],
        notice.format("program", "", "3"): ["GPL-3.0"],
        notice.format("library", "Lesser ", "2.1"): ["LGPL-2.1"],
        notice.format("program", "Affero ", "3"): ["AGPL-3.0"],
    }
    for name in ("EPL-2.0", "Artistic-2.0", "Unlicense:text", "Zlib:text", "BSL-1.0", "BSL-1.0:text", "CC0-1.0"):
        expected[TEMPLATES[name].replace(". ", ".\n\n")] = [name.split(":")[0]]
    for name in ("CC-BY-4.0", "CC-BY-SA-4.0:work", "CC-BY-NC-4.0:work"):
        expected[f"We sail. {TEMPLATES[name]} Have fun."] = [name.split(":")[0]]
    rows = [(f"{around}\n\n{body}\n\n{around}", names) for body, names in expected.items()]
    for row in find_licences(spark.createDataFrame(rows, "text string, names array<string>")).collect():
        assert [s.licence for s in row.licences] == row.names, row.text


def test_signature_is_met_by_every_match():
    own = [f"{i} {i + 1}" for i in range(10)]
    assert len(signature(own, 0.8)) == 4 and len(signature(own[:1], 0.8)) == 1


def test_empty_tables_and_clashing_columns(spark, scratch):
    docs = spark.createDataFrame([(1, "a@b.cc", "mine")], "doc_id int, text string, blob string")
    for made in (
        find_personal_data(docs.withColumn("personal_data", F.lit(1))),
        find_licences(docs.withColumn("licences", F.lit(1))),
        scan_history(docs.withColumn("secrets", F.lit(1)), f"{scratch}/clash"),
    ):
        assert len(made.columns) == len(set(made.columns)) and made.count() == 1
        assert made.columns.count("text") == 1
    none = docs.limit(0)
    assert find_personal_data(none).count() == find_licences(none).count() == mask_personal_data(none).count() == 0
    assert scan_history(none, f"{scratch}/none").count() == 0
