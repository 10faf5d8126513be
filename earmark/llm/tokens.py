"""Tokenise text and count tokens with a public byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from earmark.llm.documents import text_or_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenisation pattern expected by the default vocabulary. Whitespace is matched at most
# 10,000 characters at a time, because a lookahead after longer runs can exhaust the regex engine.
_SPLIT_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s{1,10000}(?!\S)|\s"


def token_count(text: Column | str, vocabulary_path: str | None = None) -> Column:
    """Count the tokens in the full text (0 for null), treating special tokens as plain text.

    ``vocabulary_path`` is a file of ranked tokens, by default ``DEFAULT_VOCABULARY`` under
    ``TOKENIZER_DIR``. Its contents ship in the UDF closure, so executors do not need the file.
    """
    vocabulary_bytes = _read_vocabulary(vocabulary_path)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _build_encoding(vocabulary_bytes)
        for texts in batches:
            yield pd.Series(
                [len(bpe.encode_ordinary(text)) for text in texts], dtype="int64"
            )

    return count(F.make_valid_utf8(text_or_empty(text)))


def token_ids(text: Column | str, vocabulary_path: str | None = None) -> Column:
    """Encode text as an array of token ids (BPE ranks), tokenised as in :func:`token_count`."""
    vocabulary_bytes = _read_vocabulary(vocabulary_path)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _build_encoding(vocabulary_bytes)
        for texts in batches:
            yield texts.map(
                lambda text: np.array(bpe.encode_ordinary(text), dtype=np.int32)
            )

    return encode(F.make_valid_utf8(text_or_empty(text)))


def _read_vocabulary(vocabulary_path: str | None) -> bytes:
    return Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()


def _build_encoding(vocabulary_bytes: bytes) -> tiktoken.Encoding:
    entries = map(bytes.split, vocabulary_bytes.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "bpe", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
