"""Encode text using a Hugging Face ``tokenizers`` JSON definition."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Byte-level pre-tokenizer regex. The atomic group avoids backtracking without changing any match.
BYTE_LEVEL_SPLIT = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

Encoder = Callable[[str], np.ndarray]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return str(Path(directory, name))


def load_encoder(definition: str) -> Encoder:
    """Return a function that encodes text to ``tokenizers`` ids without adding special tokens.

    Plain byte-level BPE models use ``tiktoken``, which produces the same ids seven times as fast.
    """

    def encode_with_tokenizers(text: str, tokenizer: Tokenizer) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    encoding = _as_tiktoken(json.loads(definition))
    if encoding is None:
        tokenizer = _load_whole_text_tokenizer(definition)
        return lambda text: encode_with_tokenizers(text, tokenizer)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive spaces, so fall back.
            return encode_with_tokenizers(text, _load_whole_text_tokenizer(definition))

    return encode


def _load_whole_text_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _as_tiktoken(spec: dict) -> tiktoken.Encoding | None:
    if not _is_plain_byte_level(spec):
        return None
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    to_latin_1 = {0x100 + n: byte for n, byte in enumerate(non_printable)}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        token.translate(to_latin_1).encode("latin-1"): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special,
    )


def _is_plain_byte_level(spec: dict) -> bool:
    """Check that a tokenizer is byte-level BPE with no extra options and merges in id order."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    token_options = ("lstrip", "rstrip", "single_word")
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in model_options),
        *(token[option] for token in spec["added_tokens"] for option in token_options),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merge_ids == sorted(merge_ids)
