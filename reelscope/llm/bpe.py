"""Byte-level BPE encoding and decoding with a public rank file.

A text is split by the tokenizer's pattern, and each piece is merged on its
own: always the pair with the lowest rank, leftmost first, until no pair has a
rank.  A segment tree over the byte positions of a piece keeps that minimum at
its root, so each merge costs three point updates of logarithmic depth on the
merged part's live neighbours, and a piece without any break (a very long
word) stays affordable.

Words repeat, so a worker remembers the ids of words met before, up to a fixed
number of them.

Defined results for odd input: null text is empty and has no tokens; repeated
rows are encoded each; text is never cut.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelscope.llm.columns import named

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS = 1_000_000
BATCH_TEXTS = 256
NO_PAIR = 1 << 62
LEAF_BYTES = 16
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_SPACE_IN_RUN = re.compile(r"\s | \s")


def merge_pairs(ids: list[int], ranks: dict[tuple[int, int], int]) -> list[int]:
    """Apply all merges to the byte ids of one piece; a merged pair's id is its rank.

    ``pairs[i]`` holds the rank of the pair that starts at byte ``i`` with
    ``i`` below it, so the least value is the leftmost pair of lowest rank.
    Each leaf of the tree covers ``LEAF_BYTES`` positions; most words are one leaf.
    """
    n = len(ids)
    rank_of = ranks.get
    pairs = [NO_PAIR if rank is None else rank << _POSITION_BITS | i
             for i, rank in enumerate(map(rank_of, zip(ids, ids[1:])))]
    pairs.append(NO_PAIR)
    leaves = 1 << ((n - 1) // LEAF_BYTES).bit_length()
    tree = [NO_PAIR] * leaves + [min(pairs[i : i + LEAF_BYTES], default=NO_PAIR)
                                 for i in range(0, leaves * LEAF_BYTES, LEAF_BYTES)]
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    after = list(range(1, n + 1))
    before = list(range(-1, n))
    while (lowest := tree[1]) != NO_PAIR:
        merged, at = lowest >> _POSITION_BITS, lowest & _POSITION_MASK
        gone, previous = after[at], before[at]
        following = after[at] = after[gone]
        before[following] = at
        ids[at], ids[gone], pairs[gone], pairs[at] = merged, -1, NO_PAIR, NO_PAIR
        leaf, others = at // LEAF_BYTES, ()
        if gone // LEAF_BYTES != leaf:
            others = (gone // LEAF_BYTES,)
        if following < n and (rank := rank_of((merged, ids[following]))) is not None:
            pairs[at] = rank << _POSITION_BITS | at
        if previous >= 0:
            rank = rank_of((ids[previous], merged))
            pairs[previous] = NO_PAIR if rank is None else rank << _POSITION_BITS | previous
            if previous // LEAF_BYTES != leaf:
                others += (previous // LEAF_BYTES,)
        for leaf in (leaf, *others):
            node = leaves + leaf
            tree[node] = min(pairs[leaf * LEAF_BYTES : (leaf + 1) * LEAF_BYTES])
            while node > 1:
                node //= 2
                tree[node] = min(tree[2 * node], tree[2 * node + 1])
    return [i for i in ids if i >= 0]


class _Words(dict):
    """Packed ids by word, each worked out when first asked for; ``lead`` stands before every word."""

    def __init__(self, lead: str, encode):
        super().__init__()
        self.lead, self.encode = lead, encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(self.lead + word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids


class BytePairEncoder:
    """Encodes and decodes with the ranks of one vocabulary; the id of a token is its rank."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        by_token = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.pieces = regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in by_token.items()}
        self.byte_ids = [by_token[bytes([b])] for b in range(256)]
        self.ranks = {(by_token[t[:i]], by_token[t[i:]]): rank for t, rank in by_token.items()
                      for i in range(1, len(t)) if t[:i] in by_token and t[i:] in by_token}
        self.after_space = _Words(" ", self._encode_pieces)

    def _encode_pieces(self, text: str) -> bytes:
        first, *rest = self.pieces(text)
        if rest and first[0] == " " != first:
            # Marks and line breaks follow many words; the word before them is remembered on its own.
            return self.after_space[first[1:]] + b"".join(map(self._encode_piece, rest))
        return b"".join(map(self._encode_piece, (first, *rest)))

    def _encode_piece(self, piece: str) -> bytes:
        return array("I", merge_pairs([*map(self.byte_ids.__getitem__, piece.encode("utf-8"))], self.ranks)).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers.

        The pattern always starts a new piece at a single space between two
        other characters, so such texts are encoded word by word.
        """
        if not text:
            return b""
        if _SPACE_IN_RUN.search(text):
            return b"".join(self._encode_run(part) for part in _split_at_single_spaces(text))
        first, *rest = text.split(" ")
        return (self._encode_pieces(first) if first else b"") + b"".join(map(self.after_space.__getitem__, rest))

    def _encode_run(self, part: str) -> bytes:
        return self.after_space[part[1:]] if part[:1] == " " else self._encode_pieces(part)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


_split_at_single_spaces = re.compile(r"(?<=\S)(?= \S)").split


@lru_cache(maxsize=2)
def shared_encoder(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> BytePairEncoder:
    """One encoder per worker process, kept between tasks."""
    return BytePairEncoder(rank_file, pattern)


def _map_texts(df: DataFrame, source: str, target: str, keep: list[str], rank_file: bytes, pattern: str,
               work) -> DataFrame:
    """``df`` with binary column ``target`` made from column ``source`` and the columns ``keep``, in small batches."""
    shared = df.sparkSession.sparkContext.broadcast(rank_file)
    schema = T.StructType([*[df.schema[c] for c in keep], T.StructField(target, T.BinaryType())])
    # Columns travel by number, as their names may hold dots.
    number = {c: i for i, c in enumerate(dict.fromkeys([*keep, source]))}

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(start, BATCH_TEXTS)
                made = [work(encoder, value) for value in part.column(number[source]).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(number[c]) for c in keep], pa.array(made, pa.binary())], names=schema.names)

    return df.select(*[named(c).alias(f"c{i}") for c, i in number.items()]).mapInArrow(convert, schema)


def encode_texts(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``token_ids`` (packed ids) in place of ``text``."""
    keep = [c for c in docs.columns if c not in ("text", "token_ids")]
    return _map_texts(docs, "text", "token_ids", keep, rank_file, pattern, BytePairEncoder.encode)


def decode_tokens(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` with ``decoded`` (the UTF-8 bytes of the text) added."""
    keep = [c for c in encoded.columns if c != "decoded"]
    return _map_texts(encoded, "token_ids", "decoded", keep, rank_file, SPLIT_PATTERN, BytePairEncoder.decode)
