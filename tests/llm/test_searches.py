"""Exact searches and spelling variants against brute force, on small tables with odd rows."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cabspark.llm import signature_search, spelling_variants, threshold_search

VECTORS = "vec_id long, embedding array<float>, entry int, v string"
DOCUMENTS = "doc_id long, text string, n string, terms int"
ITEMS = "item_id long, text string, score int"


def save(spark, folder: str, name: str, rows: list, schema: str) -> None:
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def best_products(rows: list, k: int = 10) -> list:
    largest = threshold_search.LARGEST
    whole = {i: [max(-largest, min(largest, math.floor(1024 * x))) for x in v] for i, v, *_ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for query in (i for i in whole if i % 100 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query and len(v) == len(whole[query])]
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_products_of_copies_clusters_and_broken_vectors(spark, scratch):
    rng = np.random.default_rng(4)
    rows = [(i, v, 1, "x") for i, v in enumerate(rng.normal(size=(500, 6)).astype(np.float32).tolist())]
    common = rows[100][1]
    # Many equal vectors (queries among them), a tight cluster, vectors without direction, and others that count not at all.
    rows += [(i, common, 1, None) for i in range(500, 830)]
    rows += [(i, [x + 0.001 * (i % 7) for x in rows[200][1]], 1, None) for i in range(830, 920)]
    rows += [(i, [0.0] * 6, 1, None) for i in (1000, 1001, 1002)]
    rows += [(1100, None, 1, None), (1200, [1.0, None] + [0.0] * 4, 1, None), (1300, [math.nan] * 6, 1, None), (1400, [math.inf] * 6, 1, None)]
    rows += [(None, common, 1, None), (1500, [], 1, None), (1600, [2.0, 1.0], 1, None), (1601, [1.0, 1.0], 1, None), (1700, [-3e5] * 6, 1, None)]
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], *rest) for i, v, *rest in rows]
    save(spark, scratch, "embeddings", rows + rows[:5], VECTORS)
    found = threshold_search.highest_products(spark, scratch)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == best_products(rows)


@pytest.mark.parametrize("lists", [1, 2, 5])
def test_products_do_not_depend_on_the_number_of_lists(spark, lists):
    rng = np.random.default_rng(5)
    rows = [(i, v, 1, None) for i, v in enumerate((rng.normal(size=(250, 5)) - 0.8).astype(np.float32).tolist())]
    vectors = threshold_search.whole_numbers(spark.createDataFrame(rows, VECTORS)).cache()
    found = threshold_search.top_scores(vectors, vectors.where("vec_id % 100 = 0"), 4, lists)
    assert sorted(map(tuple, found.collect())) == best_products(rows, 4)


def test_products_of_small_and_empty_tables(spark):
    for rows in ([], [(100, [1.0], 0, None)], [(100, [1.0], 0, None), (3, [2.0], 0, None)]):
        vectors = threshold_search.whole_numbers(spark.createDataFrame(rows, VECTORS))
        found = threshold_search.top_scores(vectors, vectors.where("vec_id % 100 = 0")).collect()
        assert sorted(map(tuple, found)) == best_products(rows)


def best_documents(docs: list, items: list, k: int = 10) -> list:
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = [(i, Counter(term.findall((text or "").translate(lower)))) for i, text, *_ in docs]
    counts = [(i, c) for i, c in counts if c]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    asked: dict = {}
    for item, text, *_ in items:
        asked.setdefault(item, set()).update(term.findall((text or "").translate(lower)))
    found = []
    for item, terms in asked.items():
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in terms}
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n // length
            scores.append((-sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items()), i))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(found)


def test_lexical_ranks_equal_brute_force(spark, scratch):
    rng = random.Random(6)
    words = [a + b + c for a in "bdkmnst" for b in "aeiouéß" for c in ("", "l", "N", "RT")]
    chances = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, chances, k=rng.choice((1, 5, 60, 900)))), "n", 0) for i in range(700)]
    docs += [(i, docs[9][1], "n", 0) for i in range(700, 760)]
    docs += [(760, None, "", 0), (761, "", "", 0), (762, " .,;\x00\x7f", "", 0), (763, "same " * 30_000, "", 0), (764, "日本語 日本語。ÀB", "", 0)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice((1, 3, 30)))), 1) for i in range(40)]
    items += [(50, docs[9][1], 1), (51, None, 1), (52, "", 1), (53, "nowhere-else", 1), (54, "same SAME àB", 1), (54, "日本語", 1), (3, items[3][1], 1), (55, "Same\x00ÀB", 1)]
    save(spark, scratch, "documents", docs, DOCUMENTS)
    save(spark, scratch, "benchmark", items, ITEMS)
    found = signature_search.documents_for_items(spark, scratch)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == best_documents(docs, items)


def test_lexical_search_in_groups_and_without_rows(spark, monkeypatch):
    docs = [(i, f"word{i % 5} and word{i % 7}", "n", 0) for i in range(60)]
    items = [(i, f"word{i} or and", 1) for i in range(9)]
    monkeypatch.setattr(signature_search, "ITEMS", 2)
    for some, asked in ((docs, items), ([], items), (docs, [])):
        index = signature_search.build_signatures(spark.createDataFrame(some, DOCUMENTS))
        found = signature_search.ranked_documents(index, spark.createDataFrame(asked, ITEMS)).collect()
        assert sorted(map(tuple, found)) == (best_documents(some, asked) if some else [])


def test_bounds_are_never_below_scores():
    rng = np.random.default_rng(7)
    vocabulary = np.unique(rng.integers(0, 1 << 63, 300).astype(np.uint64))
    documents = []
    for i in range(90):
        terms = rng.choice(vocabulary, 40, replace=False)
        counts = rng.geometric(0.3, 40)
        documents.append((i, int(counts.sum()), terms, counts))
    row = signature_search.index_block(documents)
    kinds = {"slices": np.uint8, "starts": np.int64, "terms": np.uint64, "counts": np.int32}
    block = {n: np.frombuffer(row.column(n)[0].as_buffer(), kind) for n, kind in kinds.items()} | {"width": row.column("width")[0].as_py()}
    lengths = np.array([d[1] for d in documents])
    held_by = np.array([sum(t in d[2] for d in documents) for t in vocabulary])
    query = signature_search.Query([rng.choice(len(vocabulary), 12, replace=False) for _ in range(20)], 90, int(lengths.sum()), vocabulary, held_by)
    bounds, scores = query.bounds(block, lengths), query.scores(block, lengths, np.arange(90))
    assert (bounds >= scores).all() and (scores > 0).any()
    # The bounds are close enough to exclude most documents of low score.
    assert (bounds < np.sort(scores, axis=1)[:, -5:-4]).mean() > 0.5


def variants(counts: dict) -> list:
    """Forms and roots by comparing all pairs of words."""

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    forms, found = {}, []
    for word, n in counts.items():
        close = sorted((-m, other) for other, m in counts.items() if near(word, other))
        forms[word] = close[0][1] if close and -close[0][0] >= 2 * n else None
        found.append((word, len(close)))
    rows = []
    for word, n_near in found:
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        rows.append((word, form, root, counts[word], n_near, counts.get(form)))
    return sorted(rows, key=str)


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.choice((5, 6, 7)))): 3 + int(1 / rng.random() ** 2) for _ in range(250)} | {"aaaaa": 3, "aaaaaa": 7, "aaaaaaa": 70}
    found = spelling_variants.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect()), key=str) == variants(words)
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_of_documents_are_counted_with_slips(spark, scratch):
    rng = random.Random(9)
    words = ["STRASSE", "straße", "Straßen", "colour", "color", "colours", "ÉTÉ", "étéées", "x", "abcde"]
    docs = [(i, " ".join(rng.choices(words, k=40)), "n", 0) for i in range(400)]
    docs += [(400, None, "", 0), (401, "", "", 0), (402, "1234 _ 日本語", "", 0), (None, "colour", "", 0), (403, "a" * 50_000, "", 0)]
    save(spark, scratch, "documents", docs, DOCUMENTS)
    counts: Counter = Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for doc_id, text, *_ in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(lower)):
            check = zlib.crc32(f"{doc_id}:{word}".encode())
            at = check % len(word) if check % 97 == 0 else len(word)
            counts[word[:at] + word[at + 1:]] += 1
    found = spelling_variants.word_variants(spark, scratch)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == variants({w: n for w, n in counts.items() if n >= 3 and len(w) >= 5})
