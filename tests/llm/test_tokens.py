import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from showmetrics.llm.bpe import encoding, token_ids
from showmetrics.llm.encoding import decode, encode
from showmetrics.llm.packing import pack
from showmetrics.llm.token_counts import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
JSON = os.path.join(FOLDER, "byte_bpe_50k.json")


def _texts():
    """Texts made up for the test; the later ones span many chunks of 2,000 characters."""
    rng = random.Random(11)
    bits = ["the", " ", "  ", "\n", "\n\n ", "'s", "'", "don't", "éß", "12", "3", "!?", "日本", "\t", "<|endoftext|>", "a" * 40, " x"]
    long = ["".join(rng.choices(bits, k=rng.randint(900, 9000))) for _ in range(12)]
    runs = ["a b " * 900 + "w" * 5000 + " c d" * 900, "x" + " " * 7000 + "y", "\n" * 4001]
    return ["", None, " ", "one two", "it's <|endoftext|> here", *long, *runs, long[0]]


@pytest.fixture
def docs(spark):
    rows = [(i, text, [i]) for i, text in enumerate(_texts())] + [(None, "it's", None), (3, "again", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids array<int>")


def test_encoding_equals_the_library_and_decodes(docs):
    found = decode(encode(docs, RANKS, chunk=2000), RANKS).collect()
    tokens = encoding(RANKS)
    expected = sorted(((i if i is not None else -1), tokens.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in docs.collect())
    assert sorted((r["id"] if r["id"] is not None else -1, r["ids"], bytes(r["bytes"])) for r in found) == expected


def test_counts_equal_the_library(docs):
    tokens = Tokenizer.from_file(JSON)
    found = count_tokens(docs, JSON, chunk=2000).collect()
    expected = sorted(
        (i if i is not None else -1, len((t or "").encode()), len(tokens.encode(t or "", add_special_tokens=False)))
        for i, t, _ in docs.collect()
    )
    assert sorted((r["id"] if r["id"] is not None else -1, r["n_bytes"], r["n_tokens"]) for r in found) == expected


def test_texts_that_end_shortly_after_a_chunk(spark):
    tokens = encoding(RANKS)
    text = "Every listener who follows the show hears about new episodes, guests and dates. " * 60
    texts = [text[: chunks * 2000 + more] for chunks in (1, 2) for more in range(1, 61)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {i: tokens.encode_ordinary(t) for i, t in enumerate(texts)}
    assert {r["id"]: r["ids"] for r in encode(docs, RANKS, chunk=2000).collect()} == expected


def test_empty_table(docs):
    assert encode(docs.limit(0), RANKS).count() == 0
    assert count_tokens(docs.limit(0), JSON).count() == 0


def test_very_long_runs_of_blanks(spark):
    tokens = Tokenizer.from_file(JSON)
    texts = [" " * 2_000_000 + "end", "start" + "\n" * 1_500_000, "a " + "\t " * 700_000 + "b <|endoftext|> c" + " " * 70_000 + "'s"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = [tokens.encode(text, add_special_tokens=False).ids for text in texts]
    assert [token_ids(JSON, text, special=True).tolist() for text in texts] == expected
    assert {r["id"]: r["n_tokens"] for r in count_tokens(docs, JSON).collect()} == dict(enumerate(map(len, expected)))
    found = decode(encode(docs, RANKS), RANKS).select("id", "ids", "bytes").collect()
    assert {r["id"]: bytes(r["bytes"]).decode() for r in found} == dict(enumerate(texts))
    packed = pack(docs, JSON).groupBy("id").agg(F.sum("length").alias("tokens")).collect()
    assert {r["id"]: r["tokens"] - 1 for r in packed} == dict(enumerate(map(len, expected)))
