"""Load public tokenizer vocabularies from the local disk or any Spark-supported file system."""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from clausemill.sources.filesystem import SparkPath

# Tokenizer files map these bytes to the same code point, and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class BpeVocabulary:
    """Token bytes indexed by ID, merges as (left, right, merged) IDs in rank order, and special token IDs."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    specials: tuple[int, ...] = ()


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. `folder` defaults to the `TOKENIZER_DIR` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return f"{folder}/{name}"


def read_pieces(spark: SparkSession, path: str) -> list[bytes]:
    """Read the tokens from a rank file, where each line holds a base64-encoded token and its rank."""
    lines = _read_text(spark, path).splitlines()
    return [
        piece for line in lines if (piece := base64.b64decode(line.partition(" ")[0]))
    ]


def read_bpe(spark: SparkSession, path: str) -> BpeVocabulary:
    """Read a plain byte-level BPE vocabulary from a `tokenizers` JSON file. Other tokenizer types raise ValueError."""
    tokenizer = json.loads(_read_text(spark, path))
    model = tokenizer["model"]
    added_tokens = tokenizer["added_tokens"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = {
        0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
    }
    vocab = model["vocab"]
    tokens = {
        token_id: text.translate(byte_decoder).encode("latin-1")
        for text, token_id in vocab.items()
    }
    tokens |= {token["id"]: token["content"].encode() for token in added_tokens}
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return BpeVocabulary(
        [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
        [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in merge_pairs
        ],
        tuple(token["id"] for token in added_tokens),
    )


def _read_text(spark: SparkSession, path: str) -> str:
    """Read a text file, trying the local disk first: Spark resolves bare paths on the cluster's default file system."""
    return (
        Path(path).read_text("utf-8")
        if os.path.isfile(path)
        else SparkPath(spark, path).read_text()
    )
