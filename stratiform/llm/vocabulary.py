"""Public byte-pair vocabularies as rank files: one base64 piece and its id a line."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

# How the vocabularies split a text into words before pieces are formed.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file at ``path``, by default the file ``name`` in the folder that TOKENIZER_DIR names.

    Spark's driver reads it and sends its few hundred kilobytes along with the tasks, so
    executors need no copy of their own.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def piece_ids(vocabulary: bytes) -> dict[bytes, int]:
    """Piece to id."""
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=2)
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file; no text of a document is ever read as a special token."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=piece_ids(vocabulary), special_tokens={})
