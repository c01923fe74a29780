"""Token operators against the tokenizer libraries, on odd texts."""

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabspark.llm import byte_bpe, packing, token_counts
from cabspark.llm.words import tokenizer_file

ODD = [
    None, "", "  ", "a  b", "a \n b", "don't we'll  'real", "x" * 300, "   " * 50 + "a", "é é ñ 中文字 ok", "foo<|endoftext|>bar",
    " <|endoftext|><|endoftext|>  b", "a  <|endoftext|>", "a\x1cb.\x1c.c", "　 x y", "-" * 200, "'s's 's", "1234 56'7", "  'sx",
    "İ. a", "abc.́x", "we're they've 'l 'll're", "x''re'v", "\n\n\t'll", "x_y_z._", "a²b½.c", "..a..b", "same text", "same text",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "extra") for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_prefix_counts_equal_the_tokenizer_at_every_prefix():
    path = tokenizer_file("byte_bpe_50k.json")
    counter, tokenizer = token_counts.PrefixCounter(path), Tokenizer.from_file(path)
    for text in filter(None, ODD):
        counts = np.cumsum(np.frombuffer(counter.steps(text), np.int8), dtype=int).tolist()
        assert counts == [len(tokenizer.encode(text[:end], add_special_tokens=False).ids) for end in range(1, len(text) + 1)], text


def test_very_long_unbroken_texts_are_counted_in_one_pass():
    path = tokenizer_file("byte_bpe_50k.json")
    counter, tokenizer = token_counts.PrefixCounter(path), Tokenizer.from_file(path)
    for text in (" " * 300_000 + "a", "\n" * 200_000, "if(a[i]!='x'){b+='it''s';we'll()}" * 10_000):
        assert np.frombuffer(counter.steps(text), np.int8).sum(dtype=int) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_prefix_steps_answer_truncation_and_budget(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    steps = token_counts.add_prefix_steps(docs, path)
    found = steps.select(
        "doc_id", "n_tokens", "n_bytes",
        token_counts.tokens_within(F.col("prefix_steps"), F.lit(5)).alias("within"),
        token_counts.chars_within(F.col("prefix_steps"), F.lit(2)).alias("fits"),
    ).collect()
    assert len(found) == len(ODD)
    for row in found:
        text = ODD[row.doc_id] or ""
        count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.within) == (count(text), len(text.encode()), count(text[:5]))
        assert row.fits == max(end for end in range(len(text) + 1) if count(text[:end]) <= 2)


def test_byte_encoding_equals_the_library_and_decodes_to_the_text(docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.byte_encoder(path).ranks, special_tokens={})
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect():
        text = ODD[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_very_long_words_encode_exactly():
    encoder = byte_bpe.ByteEncoder(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(5)
    for letters in ("ab", "thinerans"):
        text = "".join(rng.choice(letters) for _ in range(20_000))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_packing_places_every_token_once(docs):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs.coalesce(1), path, window=16, shard_documents=7).collect()
    for doc_id, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert np.frombuffer(b"".join(bytes(p.input_ids) for p in own), "<u4").tolist() == ids
        assert all(p.doc_tokens == len(ids) and p.length == len(p.input_ids) // 4 for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    # Only the last window of a task may be short.
    assert sorted(sequences.values())[1:] == [16] * (len(sequences) - 1)


def test_packing_puts_like_documents_together():
    rng = np.random.default_rng(1)
    topics = [np.arange(100 * t, 100 * t + 30) for t in range(4)]
    documents = [rng.choice(topics[i % 4], 50).astype("<u4") for i in range(40)]
    order = list(dict.fromkeys(d for d, *_ in packing.pack_shard(documents, 200, 0)))
    assert sorted(order) == list(range(40))
    assert sum(a % 4 == b % 4 for a, b in zip(order, order[1:])) >= 30


def test_token_operators_take_empty_tables(docs):
    none = docs.limit(0)
    assert token_counts.add_prefix_steps(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert byte_bpe.encode_texts(none, tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0
