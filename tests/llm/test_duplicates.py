"""Near-duplicates, repeated passages, components and fingerprints against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabspark.llm import order_minhash, passages, simhash
from cabspark.llm.components import connected_components

WORDS = [a + b for a in "b c d f g l m n p r s t v".split() for b in "a e i o u an en il or us".split()]


def prose(rng: random.Random, size: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(size))


def groups_of(ids, linked) -> dict:
    """The smallest id that each id reaches, by trying all pairs."""
    lowest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return lowest


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    rng.shuffle(pairs)
    found = {r.vertex: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in (7, *range(200, 260))}


@pytest.mark.parametrize("bucket_limit", [simhash.BUCKET_LIMIT, 2])
def test_fingerprint_groups_equal_brute_force(spark, bucket_limit):
    rng = random.Random(3)
    base = [prose(rng, 400) for _ in range(6)]
    texts = [None, "", " \t", "One two", "one TWO", *base, *base]
    for text in base * 5:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    rows = simhash.near_duplicates(docs, bucket_limit=bucket_limit).collect()
    prints = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows}
    assert prints == {i: simhash.fingerprint(t or "") for i, t in enumerate(texts)}
    wanted = groups_of(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in rows} == wanted
    kept = simhash.keep_one_per_group(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(wanted.values()))


def test_rows_with_missing_or_shared_ids_stay_unless_near_copies(spark):
    rng = random.Random(5)
    a, b, c, d, e = (prose(rng, 200) for _ in range(5))
    rows = [(None, a), (None, b), (7, c), (7, d), (7, d), (None, c), (9, e), (None, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_per_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (9, e)], key=str)


def test_texts_are_shuffled_once_when_near_copies_go(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as with too many groups to broadcast
    try:
        rows = [(i, prose(random.Random(i), 20)) for i in range(9)]
        kept = simhash.keep_one_per_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    after_join, found, _ = plan.partition("LeftSemi")
    assert found and "Exchange" not in after_join


def test_ring_keys_cover_all_small_distances():
    rng = random.Random(4)
    masks = simhash.ring_keys(4)
    for _ in range(3000):
        difference = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
        starts = [i // 2 for i, m in enumerate(masks) if not difference & m]
        assert any(simhash.chained(np.array([difference], np.uint64), s, 4)[0] for s in starts)


def test_repeated_passages_are_found_and_cut(spark):
    rng = random.Random(6)
    shared, fuzzy = prose(rng, 70), prose(rng, 120).split()
    edited = [w if i % 40 else "edited" for i, w in enumerate(fuzzy)]
    texts = {
        1: f"{prose(rng, 40)} {shared} {prose(rng, 30)}",
        2: f"{prose(rng, 90)}\n{shared}\n{prose(rng, 20)}",
        3: f"{prose(rng, 10)} {' '.join(fuzzy)}",
        4: f"{' '.join(edited)} {prose(rng, 60)}",
        5: shared,
        6: prose(rng, 300),
        7: " ".join(shared.split()[:30]) + " " + prose(rng, 50),
        8: None, 9: "", 10: "word " * 400,
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, repeated int")
    found = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    assert sorted(found) == [2, 4, 5]
    assert (found[2].start, found[2].end, found[2].other_id, found[2].similarity) == (90, 160, 1, 1.0)
    assert found[4].other_id == 3 and found[4].start <= 1 and found[4].end == 120 and found[4].similarity < 1
    left = {r.doc_id: r.text for r in passages.cut_repeated_passages(spark, docs, "").collect()}
    assert sorted(left) == [1, 2, 3, 4, 6, 7, 8, 9, 10]
    assert left[1] == texts[1] and left[8] is None and shared.split()[5] + " " + shared.split()[6] not in left[2]
    assert left[2].split() == texts[2].split()[:90] + texts[2].split()[160:]


def test_passages_need_one_document_that_holds_them(spark):
    rng = random.Random(12)
    phrases = [prose(rng, 12) for _ in range(5)]
    shared = " ".join(phrases)
    texts = [f"{prose(rng, 40)} {p} {prose(rng, 40)}" for p in phrases]
    texts += [" ".join(f"{p} {prose(rng, 3)}" for p in phrases)]  # stock phrases of many documents, but no copy
    texts += [f"{prose(rng, 30)} {shared} {prose(rng, 30)}", f"{prose(rng, 20)} {shared} {prose(rng, 9)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passages.repeated_passages(docs.where("doc_id != 5")).collect()
    assert [(r.doc_id, r.start, r.end, r.other_id) for r in found] == [(7, 20, 80, 6)]
    assert passages.repeated_passages(docs.where("doc_id < 6")).count() == 0


@pytest.mark.parametrize("times", [1, passages.COMMON + 1])
def test_passages_are_found_though_each_part_of_them_came_first_elsewhere(spark, times):
    rng = random.Random(15)
    words = prose(rng, 120).split()
    parts = [" ".join(words[i:i + 40]) for i in range(0, 100, 10)] * times
    texts = [f"{prose(rng, 30)} {part} {prose(rng, 30)}" for part in parts]
    texts += [f"{prose(rng, 30)} {' '.join(words[a:b])} {prose(rng, 30)}" for a, b in ((0, 120), (35, 85), (20, 110))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = len(parts)
    found = [r for r in passages.repeated_passages(docs).collect() if r.doc_id >= whole]
    assert sorted((r.doc_id, r.start, r.end, r.other_id) for r in found) == [(whole + 1, 30, 80, whole), (whole + 2, 30, 120, whole)]


def test_passages_grow_over_edits_and_repeated_words(spark):
    rng = random.Random(13)
    words = prose(rng, 60).split()
    edited = [w if i not in (8, 51) else "edited" for i, w in enumerate(words)]
    rows = " ".join(["0 0 1 0 2"] * 200)
    texts = [" ".join(words), f"{prose(rng, 30)} {' '.join(edited)} {prose(rng, 30)}", f"{prose(rng, 30)} {rows}", f"{rows} {prose(rng, 30)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.start, r.end, r.other_id) for r in passages.repeated_passages(docs).collect()}
    assert found == {1: (30, 90, 0), 3: (0, 1000, 2)}


def test_lines_said_over_and_over_are_compared_once(spark):
    rng = random.Random(16)
    lines = " ".join([prose(rng, 12)] * 60)
    texts = [f"{prose(rng, 200)} {lines} {prose(rng, 30)}" for _ in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passages.repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.start, r.end, r.other_id) for r in found) == [(i, 200, 920, 0) for i in range(1, 6)]
    assert passages.chain_documents(passages.hash_documents(docs), 50).count() <= 3 * 5  # not one for each of 60 lines


def test_passages_grow_far_on_both_sides_of_a_match(spark):
    words = prose(random.Random(17), 900)
    hashed = passages.hash_documents(spark.createDataFrame([(1, words), (2, words)], "doc_id long, text string"))
    row = (2, 1, 300, 300, 133, 133, [64], [64], [1])
    chains = spark.createDataFrame([row], passages.PLACES_SCHEMA)
    wide = passages.widen_chains(chains, hashed, 200).first()
    assert (wide.start, wide.size, wide.x, wide.y, len(wide.words)) == (100, 533, [264], [264], 2 * 533)


@pytest.mark.parametrize("own, other", [(30, 30), (30, 7), (7, 30)])
def test_repeats_left_out_of_a_comparison_add_nothing(own, other):
    line = np.arange(12)
    a = np.concatenate([np.arange(100, 140), *[line] * own, np.arange(200, 240)]).astype(np.uint16)
    b = np.concatenate([np.arange(300, 340), *[line] * other, np.arange(400, 440)]).astype(np.uint16)
    chains = [(np.array([40 + 12 * i]), np.array([40])) for i in range(own)]

    def covered(results):
        return {i for found, *_ in results for start, end, *_ in found if end - start >= 50 for i in range(start, end)}

    aligned = passages.align_chains(a, b, chains)
    assert covered(aligned) == covered(passages.align_chain(a, b, *c) for c in chains) == set(range(40, 40 + 12 * own))
    assert own > other or len(aligned) == 2


def test_chains_keep_order_in_both_documents():
    x, y = np.array([0, 10, 20, 30, 40]), np.array([100, 110, 5, 120, 130])
    assert sorted(c.tolist() for c in passages.chain_matches(x, y)) == [[0, 1, 3, 4], [2]]
    assert all(len(c) == 1 for c in passages.chain_matches(np.array([7, 7]), np.array([40, 9])))
    assert [c.tolist() for c in passages.chain_matches(np.array([0, 10, 500]), np.array([0, 10, 500]))] == [[0, 1], [2]]


def test_fingerprints_feel_edits_and_moves(spark):
    rng = random.Random(8)
    text = prose(rng, 600)
    words = text.split()
    rows = [
        (text, text), (text, " ".join(words[:560] + ["new"] * 40)), (text, prose(rng, 600)), ("", ""), ("one", "one"), ("one", "two"),
        ("again " * 500, "again " * 500), ("again " * 500, "again " * 100),
    ]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, a string, b string")
    marked = order_minhash.add_order_minhash(order_minhash.add_order_minhash(docs, "a", "fa"), "b", "fb")
    near = [r[0] for r in marked.orderBy("i").select(order_minhash.likeness("fa", "fb")).collect()]
    assert [near[i] for i in (0, 3, 4, 6)] == [1.0] * 4
    assert 0.5 < near[1] < 1 and near[2] < 0.1 and near[5] == 0 and near[7] < 1


@pytest.mark.parametrize("kind", ["words", "lines", "unspaced"])
def test_likeness_equals_the_share_of_runs_kept(spark, kind):
    rng = random.Random(13)
    sign, run = {"words": (" ", 3), "lines": ("\n", 3), "unspaced": ("", order_minhash.PIECE + 2)}[kind]

    def numbered_runs(text: str) -> set:
        units = list(text) if kind == "unspaced" else text.split()
        seen = Counter()
        runs = [tuple(units[i:i + run]) for i in range(len(units) - run + 1)]
        return {(r, seen.update([r]) or seen[r]) for r in runs}

    rows, wanted = [], []
    for i in range(60):
        words = prose(rng, 400).split()
        start = rng.randrange(300)
        edited = words[:start] + prose(rng, 40).split() + words[start + 40:]
        rows.append((i, sign.join(words), sign.join(edited)))
        a, b = numbered_runs(rows[-1][1]), numbered_runs(rows[-1][2])
        # A bin agrees when the two least hashes of both texts' runs are shared ones.
        wanted.append((len(a & b) / len(a | b)) ** 2)
    docs = spark.createDataFrame(rows, "i int, a string, b string")
    marked = order_minhash.add_order_minhash(order_minhash.add_order_minhash(docs, "a", "fa"), "b", "fb")
    near = [r[0] for r in marked.select(order_minhash.likeness("fa", "fb")).collect()]
    assert abs(np.mean(near) - np.mean(wanted)) < 0.05 and min(near) > 0.3


def test_edited_text_ends_in_the_start_of_the_next_document(spark, scratch):
    rng = random.Random(14)
    texts = {i * i: prose(rng, rng.randrange(40)) for i in range(30)} | {5: None, 6: "", 7: "é😀" * 50, 10**12: "last one", 10**12 + 3: "x"}
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, fingerprint string")
    rows.write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in order_minhash.edited_fingerprints(spark, scratch).collect()}
    down = sorted(texts, reverse=True)
    assert len(found) == len(texts)
    for doc_id, following in zip(down, down[1:] + down[:1]):
        text, cut = texts[doc_id] or "", len(texts[doc_id] or "") // 3
        edited = text[:len(text) - cut] + (texts[following] or "")[:cut]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[doc_id].n_chars == len(text)
        assert found[doc_id].near_edited == 1 or edited != text


@pytest.mark.parametrize("far", [0, 10**15])
def test_next_document_follows_by_descending_id(spark, far):
    ids = [3, 900, 17, 5, 40, 41, 42, 1000, 12, *range(far + 2000, far + 2300)]
    rows, order = order_minhash.with_next_document(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string"))
    found = {r.doc_id: r.after for r in rows.withColumn("after", F.lead("text").over(order)).where("not guest").collect()}
    down = sorted(ids, reverse=True)
    assert found == {a: str(b) for a, b in zip(down, down[1:] + down[:1])}


def test_duplicate_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    assert passages.repeated_passages(none).count() == 0
    assert order_minhash.with_next_document(none)[0].count() == 0


def test_passages_are_cut_from_rows_with_shared_or_missing_ids(spark):
    rng = random.Random(12)
    shared = prose(rng, 80)
    clean = [prose(rng, 150) for _ in range(3)]
    rows = [(1, clean[0]), (1, f"{prose(rng, 20)} {shared} {prose(rng, 20)}"), (1, shared), (None, clean[1]), (None, f"{clean[2]} {shared}"), (None, None), (2, "")]
    kept = [r.text for r in passages.cut_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()]
    assert set(clean[:2]) < set(kept) and None in kept and "" in kept
    assert any(t and clean[2] in t for t in kept)
    assert sum(shared[20:-20] in (t or "") for t in kept) == 1
