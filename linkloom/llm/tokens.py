"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from linkloom.llm import arrays

# The byte-level BPE pre-tokenization regex, and the bytes that tokenizer files store unescaped.
_SPLIT_PATTERN = (
    r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Positions where _SPLIT_PATTERN always splits, regardless of the surrounding text.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \n]|(?<=[A-Za-z])[0-9]|(?<=[0-9]),")

_MAX_FAST_PATH_RUN_LENGTH = 4096
_SEGMENT_CHARS = 4096


class TextEncoder:
    """Encodes texts without adding special tokens. Serialized to executors with its vocabulary.

    Plain byte-level BPE uses ``tiktoken``, which gives the same ids about five times faster. All
    other models fall back to ``tokenizers``. That library needs nearly 200 bytes per character, so
    for plain BPE it only handles segments that contain an added token, or a run so long that
    ``tiktoken`` would take quadratic time or fail.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranks = _byte_ranks(config)
        self._may_cut = bool(self._ranks) and not any(
            token["rstrip"]
            or token["single_word"]
            or _SAFE_SPLIT_PATTERN.search(token["content"])
            for token in config["added_tokens"]
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return the token ids of each non-null text as unsigned 32-bit integers."""
        data, offsets = arrays.flatten_bytes(texts)
        run_offsets = np.append(
            np.flatnonzero(arrays.run_start_mask(data > ord(" "))), len(data)
        )
        long_runs = np.flatnonzero(np.diff(run_offsets) > _MAX_FAST_PATH_RUN_LENGTH)
        num_started = np.searchsorted(run_offsets[long_runs], offsets[1:])
        num_ended = np.searchsorted(run_offsets[long_runs + 1], offsets[:-1], "right")
        return map(self._ids, texts.to_pylist(), num_started == num_ended)

    def _ids(self, text: str, has_only_short_runs: bool) -> np.ndarray:
        if (
            self._ranks
            and has_only_short_runs
            and not any(token in text for token in self._added)
        ):
            try:
                return self._quick.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                pass
        if self._may_cut:
            segments = arrays.split_into_segments(
                pa.array([text]), _SAFE_SPLIT_PATTERN, _SEGMENT_CHARS
            ).flatten()
            if len(segments) > 1:
                return np.concatenate(list(self.encode(segments)))
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _quick(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with merges in id order; else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
    ):
        return None
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        return None
    escaped_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    unescape_table = dict(enumerate(escaped_bytes, start=256))
    added_ids = {token["id"] for token in config["added_tokens"]}
    return {
        token.translate(unescape_table).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token_id not in added_ids
    }
