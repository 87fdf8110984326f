"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_DEFINITION_BYTES = 2**26

# Pre-tokenization regex that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Long runs of one character class, for which tiktoken would need quadratic time or a deep stack.
_LONG_RUNS = (r"[^ ]{1000}", r"[\s\v\x85\p{Z}]{200}")


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer serialized to executors as its JSON definition, so only the driver needs the vocabulary file.

    Standard byte-level BPE uses ``tiktoken``, which produces the same ids about five times as fast. Other vocabulary
    types, and texts with special tokens or very long character runs, fall back to ``tokenizers``.
    """

    definition: str

    @classmethod
    def from_file(cls, path: str | None = None) -> "TextEncoder":
        """Load a vocabulary file; by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
        vocab_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        if vocab_path.stat().st_size > MAX_DEFINITION_BYTES:
            raise ValueError(
                f"{vocab_path} is larger than {MAX_DEFINITION_BYTES} bytes"
            )
        return cls(vocab_path.read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        special_patterns = [
            re.escape(token.content)
            for token in self._general.get_added_tokens_decoder().values()
        ]
        fallback_mask = np.any(
            [
                pc.match_substring_regex(texts, pattern)
                for pattern in (*_LONG_RUNS, *special_patterns)
            ],
            axis=0,
        )
        return [
            (
                np.array(
                    self._general.encode(text, add_special_tokens=False).ids, np.uint32
                )
                if needs_fallback or self._fast is None
                else self._fast.encode_to_numpy(text, disallowed_special=())
            )
            for text, needs_fallback in zip(texts.to_pylist(), fallback_mask)
        ]

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> Encoding | None:
        config = json.loads(self._general.to_str())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if (
            model["type"] != "BPE"
            or config["normalizer"]
            or any(pre_tokenizer.get(key) != required[key] for key in required)
        ):
            return None
        merged_tokens = ["".join(pair) for pair in model["merges"]]
        if (np.diff([model["vocab"][token] for token in merged_tokens]) <= 0).any():
            return None
        # The vocabulary maps printable bytes to themselves, and space and all other bytes to code points from 256 up.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, start=256))
        base_tokens = [token for token in model["vocab"] if len(token) == 1]
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
            for token in base_tokens + merged_tokens
        }
        return Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )
