"""Token ids of texts under a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np

# How texts are cut into words before merges, as the vocabulary was made.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
VOCABULARY = "byte_bpe_50k"


def vocabulary_folder(folder: str | None = None) -> str:
    """The folder of vocabulary files: the argument, or else TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def load_encoding(folder: str):
    """The vocabulary as ranks.

    The rank file gives the same ids as the vocabulary's ``.json`` file read by the
    ``tokenizers`` library, the special token included, about six times as fast.
    """
    import tiktoken

    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


@lru_cache(maxsize=1)
def _load_slow_encoding(folder: str):
    """The same vocabulary as the ``tokenizers`` library reads it."""
    import tokenizers

    return tokenizers.Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))


def encode(folder: str, text: str | None) -> np.ndarray:
    """Token ids of one text; none for a null text.

    Ranks cannot be applied to a text with about a million blanks in a row, where cutting it into
    words exceeds the stack of the regular expression.  Such a text takes the slow way to the same ids.
    """
    try:
        return load_encoding(folder).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:
        return np.array(_load_slow_encoding(folder).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
