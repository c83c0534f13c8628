"""Pack token sequences for training by power-of-two decomposition.

Each document is tokenised, closed with an end token, and cut into pieces whose lengths are the powers
of two that add up to its own, the longest first. Every piece is a sequence of its own. Pieces are
written in buckets of equal length, from which batches are made, so no sequence is padded or crosses documents.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.session import new_location
from strata.sources.tables import read_table

MAX_TOKENS = 2048
END_TOKEN = 1
COUNTER_BITS, TASK_BITS = 35, 24


SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_encoder(path: str) -> tiktoken.Encoding:
    """An encoder that gives the ids of a byte-level BPE tokenizer file several times faster than its own library.

    The file's ids must follow the order of its merges, and its texts be split by ``SPLIT``.
    """
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    # the printable characters that stand for the 256 bytes: most for themselves, the others from U+0100 on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    ranks = {bytes(byte[c] for c in word): i for word, i in told["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function that gives the token ids of any text; a process makes it once for each file.

    The fast encoder can't split white space of about a million characters in a row. Texts that hold
    such a run are encoded by the tokenizer's own library, which gives the same ids.
    """
    fast, own = token_encoder(path), cache(lambda: Tokenizer.from_file(path))

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(own().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def piece_lengths(tokens: int, most: int = MAX_TOKENS) -> list[int]:
    """Powers of two up to ``most`` that add up to ``tokens``, the longest first."""
    whole, rest = divmod(tokens, most)
    return [most] * whole + [1 << b for b in reversed(range(most.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """One row for each piece: ``doc_id``, ``start`` (tokens of its document before it), ``length``, ``ids``,
    ``doc_tokens`` (of the whole document, end token included), ``sequence_id`` and ``offset`` in that sequence.

    ``ids`` are little-endian unsigned 32-bit numbers. Sequence ids are in order of length, so sorting or partitioning by ``length`` gives batches without
    padding. A null text is packed like an empty one, as its end token alone. ``max_tokens`` must be a
    power of two. ``tokenizer`` is a file that every executor can read.
    """
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task = text_encoder(tokenizer), TaskContext.get().partitionId()
        made = 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encode(text), end_token).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), max_tokens):
                    sequence = ((length.bit_length() - 1) << TASK_BITS | task) << COUNTER_BITS | made
                    rows.append((doc_id, start, length, ids[start : start + length].tobytes(), len(ids), sequence, 0))
                    start += length
                    made += 1
                if len(rows) > 20_000:
                    yield _frame(rows)
                    rows = []
            yield _frame(rows)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, schema)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    made = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return made.assign(doc_id=made["doc_id"].astype("Int64"))


def in_buckets(pieces: DataFrame, location: str) -> DataFrame:
    """Write pieces to ``location`` with a folder for each length, and return the written table.

    A training job reads the folder of the length that its next batches have, and none of the others.
    """
    pieces.write.partitionBy("length").parquet(location)
    return pieces.sparkSession.read.schema(pieces.schema).parquet(location).select(pieces.columns)


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as pieces in buckets of equal length; return each piece's place and a checksum of its tokens."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return with_checksums(in_buckets(pieces, new_location(spark, "packed")))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
