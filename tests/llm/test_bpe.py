"""Byte-level BPE against a public tokenizer library, and exact round trips."""

import base64
import random

import tiktoken

from reelscope.llm import bpe


def test_ids_equal_reference_tokenizer_and_decode_back(spark, rank_file):
    rng = random.Random(2)
    texts = [None, "", " ", "a ", "a  b \n c\t d", " \n\na b  ", "it's  DON'T x1y2 3.14!!", "<|endoftext|>",
             "日本語 😀😀 ü   x \x1c y", "ab" * 3_000, "a" * 5_000, "".join(rng.choice("etaoin '.\n") for _ in range(4_000))]
    df = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id int, text string, token_ids int")
    rows = bpe.decode_tokens(bpe.encode_texts(df, rank_file), rank_file).collect()
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert memoryview(bytes(row["token_ids"])).cast("I").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text
