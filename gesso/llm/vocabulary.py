"""A byte-level BPE vocabulary, with the boundaries where text can be split without changing its tokens."""

import json
import os
import string
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gesso.llm.arrays import unflatten_bytes, flatten_bytes

DEFAULT_FILE = "byte_bpe_50k.json"

_WORDS_PER_BATCH = 8192


class Vocabulary:
    """A `tokenizers` file, broadcast to the executors. `path` defaults to `DEFAULT_FILE` in `TOKENIZER_DIR`.

    Only byte-level BPE with no normalisation and the standard pre-tokenizer regex is supported.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        if not _is_supported_tokenizer(config):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._cuts = _build_safe_split_table(list(added_tokens.values())).ravel()
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._pieces = spark.sparkContext.broadcast(
            _pieces_by_id(config["model"]["vocab"], added_tokens)
        )

    @property
    def pieces(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        return self._pieces.value

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return whether each byte after the first starts a word, based on that byte and the previous one."""
        return self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split non-null texts into a flat array of words, and return it with each text's offset into it.

        A word is one or more pre-tokens, such as a space and the letters that follow it. Encoding the words
        separately gives the same token ids as encoding the whole text.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return unflatten_bytes(data, boundaries), np.searchsorted(boundaries, offsets)

    def encode(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count of each word."""
        ids = [np.zeros(0, np.int32)]
        counts = [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = [word.decode() for word in words[start : start + _WORDS_PER_BATCH]]
            encoding = self._tokenizer.value.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            counts.append(np.bincount(encoding.word_ids, minlength=len(batch)))
        return np.concatenate(ids), np.concatenate(counts)


def _is_supported_tokenizer(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not (
            config["normalizer"] or model["dropout"] or model["end_of_word_suffix"]
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _build_safe_split_table(added_tokens: Sequence[bytes]) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs where the text on either side is tokenised independently.

    A split is safe where whitespace begins, and where a letter or digit is followed by punctuation, unless
    the two bytes could be inside an added token.
    """
    spaces = list(string.whitespace.encode())
    is_safe = np.zeros((256, 256), bool)
    is_safe[:, spaces] = True
    is_safe[spaces + _whitespace_last_bytes()] = False
    is_safe[
        np.ix_(
            list((string.ascii_letters + string.digits).encode()),
            list(string.punctuation.encode()),
        )
    ] = True
    for token in added_tokens:
        for pair in pairwise(token):
            is_safe[pair] = False
    return is_safe


def _whitespace_last_bytes() -> list[int]:
    """Return the last UTF-8 byte of every whitespace character and of U+180E, formerly classed as whitespace."""
    return [
        char.encode()[-1]
        for char in map(chr, range(0x3001))
        if char.isspace() or char == "\u180e"
    ]


def _pieces_by_id(vocabulary: dict[str, int], added: dict[int, bytes]) -> pa.Array:
    # The file maps printable bytes to their own code points, and the rest to consecutive ones from U+0100.
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    to_bytes = dict(enumerate(unprintable, start=256))
    pieces = {
        token_id: piece.translate(to_bytes)
        for piece, token_id in vocabulary.items()
        if token_id not in added
    }
    pieces = {
        token_id: piece.encode("latin-1") for token_id, piece in pieces.items()
    } | added
    return pa.array(
        [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)],
        pa.large_binary(),
    )
