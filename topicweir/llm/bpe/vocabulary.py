"""Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

DEFAULT_FILE = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, merges as ``(left, right, merged)`` ids by rank, and special tokens."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load the vocabulary from ``path``, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

        Truncation, padding and BOS/EOS token settings are ignored. Raises ``ValueError`` if the
        file has any other setting that would change the token ids.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        specials = {
            entry["content"].encode(): entry["id"] for entry in config["added_tokens"]
        }
        id_to_token = {token_id: token for token, token_id in specials.items()}
        for token, token_id in vocab.items():
            if token_id not in id_to_token:
                id_to_token[token_id] = token.translate(byte_decoder).encode("latin-1")
        pairs = (
            x.split(" ") if isinstance(x, str) else x for x in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)],
            merges,
            specials,
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(option) for option in options)
        and not any(entry[flag] for entry in config["added_tokens"] for flag in flags)
    )


def _build_byte_decoder() -> dict[int, int]:
    """Map code points from 256 up back to unprintable bytes. Other bytes are stored as Latin-1."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {256 + i: byte for i, byte in enumerate(unprintable)}
