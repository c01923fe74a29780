"""Quality, licence and secret scans and vector search on small made-up rows."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from cabspark.llm import license_scan, permutation_index, quality, secret_scan
from tests.llm.test_duplicates import prose


def test_quality_classifier_separates_held_out_junk(spark):
    rng = random.Random(1)
    samples = [(prose(rng, 60), 1) for _ in range(150)] + [(prose(rng, 30).upper().replace(" ", "!! "), 0) for _ in range(50)]
    samples += [(" ".join([prose(rng, 1)] * 40), 0) for _ in range(50)]
    model = quality.train_quality(samples)
    held = [(0, prose(rng, 80), 1), (1, prose(rng, 20).upper().replace(" ", "!! "), 0), (2, " ".join([prose(rng, 1)] * 50), 0), (3, None, 1), (4, "", 1)]
    docs = spark.createDataFrame(held, "doc_id long, text string, score int")
    scores = [r.fresh for r in quality.score_quality(docs, model, "fresh").orderBy("doc_id").collect()]
    assert scores[0] > 0.7 and scores[1] < 0.3 and scores[2] < 0.3
    assert scores[3] == scores[4] and 0 < scores[3] < 1


def test_quality_without_two_classes_scores_their_share():
    assert quality.train_quality([])[1] == 0
    assert quality.train_quality([("a", 1)] * 8)[1] > 1


def test_licences_are_found_whatever_their_typography(spark):
    texts = [
        "Some prose. Released under the MIT license! More prose.",
        "* LICENSED under the Apache-License, version 2.0.\nint main() {}",
        "\n\n".join(["Intro.", license_scan.NOTICES[4][1].replace("without limitation", ""), "End."]),
        "They were released under the bridge. A license to sing.", None, "", "license",
        "Released under the MIT License. Released under the MIT License. Licensed under CC BY-NC 4.0.",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    found = license_scan.license_notices(docs).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "MIT"), (1, "Apache-2.0"), (2, "MIT"), (7, "CC-BY-NC-4.0"), (7, "MIT")]
    assert all(0.8 <= r.similarity <= 1 for r in found)
    assert license_scan.license_notices(docs.limit(0)).count() == 0


def test_sibling_licences_are_told_apart(spark):
    bsd = {name: notice for name, notice in license_scan.NOTICES if name.startswith("BSD")}
    clause = "1. Redistributions of source code must retain the above copyright notice."
    gnu = "This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU General Public License\nas published by the Free Software Foundation; either version {}\nof the License, or (at your option) any later version."
    cases = [
        ("\n\n".join(["About.", "Copyright (c) 2020 A. Person", bsd["BSD-2-Clause"], clause, "More words."]), {"BSD-2-Clause"}),
        ("\n\n".join(["About.", bsd["BSD-2-Clause"] + "\n" + clause + "\n3. " + bsd["BSD-3-Clause"], "More words."]), {"BSD-3-Clause"}),
        (gnu.format(2), {"GPL-2.0"}),
        ("/*\n * " + gnu.format(3).replace("\n", "\n * ") + "\n */\nint x;", {"GPL-3.0"}),
        ("# Some tool.\n#\n# Licensed under the Apache\n# License, Version 2.0.\n#\nimport os", {"Apache-2.0"}),
        ("It was Released under the MIT\nLicense. See there.", {"MIT"}),
        ("This work is licensed under a Creative Commons Attribution-\nNonCommercial 4.0 International License.", {"CC-BY-NC-4.0"}),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"CC-BY-4.0"}),
        (license_scan.MIT_GRANT + ".", {"MIT-0"}),
        (license_scan.ISC_GRANT + ".", {"0BSD"}),
        ("\n" * 100_000 + "license " * 50_000, set()),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {i: set() for i in range(len(cases))}
    for row in license_scan.license_notices(docs).collect():
        found[row.doc_id].add(row.license)
    assert found == {i: wanted for i, (_, wanted) in enumerate(cases)}


def test_similarities_equal_plain_python(spark):
    rng = random.Random(12)
    texts = []
    for _ in range(250):
        words = rng.choice(license_scan.NOTICES)[1].split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = rng.choice(["new", "license", "", "the"])
        texts.append(re.sub(r"[.!?:]\s", " ", " ".join(words)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license): r.similarity for r in license_scan.license_notices(docs).collect()}
    wanted = {}
    for i, text in enumerate(texts):
        have = set(license_scan.word_pairs(license_scan.notice_words(text)))
        near = [(2 * len(have & set(p)) / (len(have) + len(p)), name) for name, p in (
            (name, license_scan.word_pairs(license_scan.notice_words(notice))) for name, notice in license_scan.NOTICES)]
        wanted |= {(i, name): score for score, name in near if score == max(near)[0] >= 0.8}
    assert found == wanted and len(found) > 100


def test_every_match_of_a_notice_holds_a_needed_word():
    needed = set(license_scan.needed_words(license_scan.NOTICES, 0.8))
    for _, notice in license_scan.NOTICES:
        pairs = license_scan.word_pairs(license_scan.notice_words(notice))
        left = [p for p in pairs if needed.isdisjoint(p.split())]
        assert len(left) < len(pairs) * 0.8 / 1.2


# The credentials below are made up for the tests.
SECRETS = [
    'x password = "hunter2hunter2" y', "secret: token: abcdefgh", "TOKEN=short", "é API_KEY='Zm9vYmFyMTIz' AKIA" + "A1B2" * 4,
    "0123456789abcdef" * 3 + " token=" + "0a1b" * 8, None, "", "plain\x01text password=abcdefgh1", "AKIASHORT",
]


def test_known_secrets_equal_python_patterns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(SECRETS)], "doc_id long, text string, known string")
    found = secret_scan.find_secrets(docs.select("doc_id", "text")).collect()
    for row in found:
        text = SECRETS[row.doc_id] or ""
        spans = [(m.start(), 0, m.end()) for m in re.finditer(secret_scan.ASSIGNMENT, text, re.A) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert [(s.start, s.kind, s.end) for s in row.known] == sorted(spans), text
    clean = {r.doc_id: r for r in secret_scan.redact_secrets(spark, docs, "").collect()}
    assert clean[0].text == 'x [secret]" y' and clean[0].known == "x"
    assert clean[4].text == "[secret] [secret]" and clean[5].text is None and clean[2].text == "TOKEN=short"


def test_names_are_told_by_their_parts(spark):
    names = {
        "some_long_name_of_a_thing": True, "SomeLongNameOfThings": False, "SomeLongNameForThings": True, "v1/release-2024/notes_12": True, "-" * 40: True,
        "abcdefghijklmnopqrstuvwxyz": False, "aB3dE5gH7jK9mN1pQ3sT": False, "part_" * 200_000: True, "Word" * 200_000: True, "a1b2" * 200_000: False,
    }
    rows = spark.createDataFrame(list(names.items()), "value string, wanted boolean")
    assert [r.value[:30] for r in rows.where(secret_scan.plain_name(F.col("value")) != F.col("wanted")).collect()] == []


def test_texts_with_very_many_matches(spark):
    # Made-up credentials, each a long string as well, next to a name that is none.
    text = "token=abcdefgh12abcdefgh12 and_a_name é " * 50_000
    docs = spark.createDataFrame([(1, text), (2, "ab_" * 300_000)], "doc_id long, text string")
    found = {r.doc_id: r for r in secret_scan.find_secrets(docs).collect()}
    size = len(text) // 50_000
    assert [(s.start, s.end) for s in found[1].secrets] == [(i * size, i * size + 26) for i in range(50_000)] and not found[2].secrets
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(spark, docs, "").collect()}
    assert clean == {1: "[secret] and_a_name é " * 50_000, 2: "ab_" * 300_000}


def test_random_strings_are_told_from_names(spark):
    rng = random.Random(9)
    signs = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    made_up = lambda: "".join(rng.choice(signs) for _ in range(32))
    name = lambda: "_".join(prose(rng, 8).split())
    rows = [(i, f"{name()} password={made_up()} {name()}") for i in range(200)] + [(1000, f"see {made_up()} and {name()}")]
    found = {r.doc_id: r for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.start, s.end) for s in found[1000].secrets] == [(4, 36)]
    assert all(len(found[i].secrets) == 1 for i in range(200))


def test_random_strings_in_many_copies_are_reported(spark):
    rng = random.Random(10)
    signs = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    # All tokens are made up for the test.
    made_up = lambda: "".join(rng.choice(signs) for _ in range(32))
    name = lambda: "_".join(prose(rng, 8).split())
    copied = made_up()
    rows = [(i, f"{name()} password={made_up()} {'-' * 40}") for i in range(200)]
    rows += [(i, f"see {copied} and {name()}") for i in range(200, 500)] + [(i, f"see {made_up()} and {name()}") for i in range(500, 900)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(len(r.secrets) == 1 for r in found)
    assert all((r.secrets[0].start, r.secrets[0].end) == (4, 36) for r in found if r.doc_id >= 200)


def test_vector_search_without_usable_vectors(spark, scratch):
    rows = [(1, None), (20, [0.0, 0.0]), (40, [float("nan"), 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = permutation_index.nearest_vectors(spark, scratch)
    assert found.columns == ["query_id", "rank", "vec_id", "score"] and not found.collect()


def test_vector_search_recall_ties_and_unusable_rows(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:600] = vectors[100]  # a third of all rows are equal
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(2000, None, "x"), (2001, [0.0] * 16, "x"), (2002, [float("nan")] * 16, "x"), (2003, [None] * 16, "x"), (2004, [], "x")]
    usable = permutation_index.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string"))
    pivots = permutation_index.choose_pivots(usable)
    index = permutation_index.build_index(usable, pivots, 2)
    found = permutation_index.search_index(index, usable.where("vec_id % 100 = 0"), pivots, 2, k=10).collect()
    hits = 0
    for query in range(0, 1500, 100):
        scores = (vectors.astype(float) * vectors[query].astype(float)).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10].tolist()
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, *_ in own] == list(range(1, 11)) and all(abs(s - scores[v]) < 1e-9 for _, v, s in own)
        hits += len(set(best) & {v for _, v, _ in own})
        if query == 100:
            assert [v for _, v, _ in own] == list(range(101, 111))
    assert hits >= 0.9 * 150


def test_marks_in_texts_are_no_matches_and_cost_no_lookup_per_letter(spark):
    # Made-up keys between control characters, and texts that are missing, empty or come twice.
    key = "AKIA" + "A1B2" * 4
    rows = [(1, f"\x01{key}\x01é\x02{key}\x01"), (2, "\x01\x01"), (3, None), (4, ""), (5, key), (5, key)]
    found = secret_scan.add_known_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = sorted((r.doc_id, [(s.start, s.end, s.value) for s in r.known]) for r in found.collect())
    assert spans == [(1, [(1, 21, key), (24, 44, key)]), (2, []), (3, []), (4, []), (5, [(0, 20, key)]), (5, [(0, 20, key)])]
    assert "translate(" not in found._jdf.queryExecution().optimizedPlan().toString()
