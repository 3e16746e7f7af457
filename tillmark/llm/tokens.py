"""Tokenization with a ``tokenizers`` file, encoding each distinct word in a batch only once."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillmark.llm.batches import lengths_to_offsets, to_binary_array, flatten_to_bytes

ID_BYTES = 4
_WORDS_PER_CALL = 512
# The ideographic space (U+3000) is the highest whitespace code point.
_MAX_WHITE_SPACE_CODE_POINT = 0x3000


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Return the contents of a tokenizer file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the tokenizer's folder, or set TOKENIZER_DIR")
    return Path(folder, name).read_text(encoding="utf-8")


def _encodes_word_by_word(config: dict) -> bool:
    """Return whether this is plain byte-level BPE, whose tokens never cross a word boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        not config.get("normalizer")
        and config["model"].get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(config["model"].get(option) for option in unsupported_options)
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )


def _token_sizes(config: dict) -> np.ndarray:
    """Return token byte lengths by id. A byte-level vocabulary uses one character per byte."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _white_space_endings() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a whitespace character."""
    table = np.zeros((256, 256), bool)
    for character in filter(
        str.isspace, map(chr, range(_MAX_WHITE_SPACE_CODE_POINT + 1))
    ):
        *leading_bytes, last_byte = character.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


class Encoder:
    """Faster encoder with the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(tokenizer_json)
        self._token_sizes = (
            _token_sizes(config) if _encodes_word_by_word(config) else None
        )
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._ends_white_space = _white_space_endings()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = flatten_to_bytes(texts)
        if self._token_sizes is None:
            return self._encode_between(data, offsets)
        word_offsets = self._word_bounds(data, offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, encoded_offsets = flatten_to_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            ids.view("<u4"),
            encoded_offsets[np.searchsorted(word_offsets, offsets)] // ID_BYTES,
        )

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return ``offsets`` plus the word boundaries that no token can span.

        These are the start of a whitespace run, and a full stop or comma after an ASCII letter.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        follows_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
        is_boundary[1:-1] = (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        ) & follows_letter
        space_offsets = (
            np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
        )
        is_boundary[space_offsets] = ~self._ends_white_space[
            data[space_offsets - 2], data[space_offsets - 1]
        ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words together where no token can span them, then split the ids by token size."""
        data, offsets = flatten_to_bytes(words)
        can_concatenate = np.isin(
            offsets, self._word_bounds(data, offsets[:1]), kind="table"
        )
        can_concatenate[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_between(data, offsets[~can_concatenate])
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_sizes[ids]), offsets
        )
        return to_binary_array(ids, ID_BYTES * id_offsets)

    def _encode_between(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        encoded = []
        for text in to_binary_array(data, offsets).cast(pa.string()).to_pylist():
            [encoding] = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            encoded.append(np.array(encoding.ids, "<u4"))
        return np.concatenate([np.zeros(0, "<u4"), *encoded]), lengths_to_offsets(
            list(map(len, encoded))
        )
