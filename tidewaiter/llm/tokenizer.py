"""Token ids from a `tokenizers` file, for use inside tasks."""

import json
import os
from collections.abc import Callable
from functools import cached_property, partial
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# How a byte-level BPE tokenizer splits a text before it merges bytes.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The bytes that stand for themselves in a byte-level vocabulary. The others follow from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Encoder:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)`.

    The file is read where the job is submitted, by default from the folder `TOKENIZER_DIR`, and
    its contents travel with this object. A plain byte-level BPE vocabulary is run by tiktoken where
    that is installed, which merges in the same order and is about ten times as fast.
    """

    def __init__(self, path: str | None = None):
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self.definition = file.read_text(encoding="utf-8")

    def encode(self, text: str) -> np.ndarray:
        if self._fast is None:
            return self._encode_plainly(text)
        try:
            return self._fast(text)
        except ValueError:
            # tiktoken's pattern matcher gives up on about a million like characters in a row.
            return self._encode_plainly(text)

    def _encode_plainly(self, text: str) -> np.ndarray:
        return np.array(
            self._plain.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _plain(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> Callable[[str], np.ndarray] | None:
        definition = json.loads(self.definition)
        if not (find_spec("tiktoken") and _is_plain_byte_bpe(definition)):
            return None
        others = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        to_bytes = dict(enumerate(others, 0x100))
        special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        ranks = {
            token.translate(to_bytes).encode("latin-1"): token_id
            for token, token_id in definition["model"]["vocab"].items()
            if token not in special
        }
        encoding = import_module("tiktoken").Encoding(
            "byte-level",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        return partial(encoding.encode_to_numpy, allowed_special="all")


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Whether the tokenizer only splits and merges bytes, and numbers tokens in merge order."""
    model = definition["model"]
    split = definition["pre_tokenizer"] or {}
    if (model.get("type"), split.get("type")) != ("BPE", "ByteLevel"):
        return False
    extras = [
        definition["normalizer"],
        split["add_prefix_space"],
        not split.get("use_regex", True),
    ]
    extras += map(
        model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]
    )
    for token in definition["added_tokens"]:
        extras += map(token.get, ["single_word", "lstrip", "rstrip"])
    if any(extras):
        return False
    merged = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged == sorted(set(merged))
