"""Fast text tokenization that produces exactly the same token IDs as a `tokenizers` file.

A byte-level tokenizer never merges across word boundaries, so texts are split into segments at
those boundaries and each worker encodes only the segments it has not cached. Short segments go
through `tiktoken`, which applies the same merges with much lower per-call overhead. This is several
times faster than calling `tokenizers` on whole texts.
"""

from __future__ import annotations

import json
import os
import string
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from wattshed.errors import SettingsError
from wattshed.llm import text

# Maximum number of short segments whose token IDs are cached per worker (about 70 MB when full).
MAX_CACHE_ENTRIES = 500_000
MAX_SHORT_BYTES = 32

# Pre-tokenization regex that byte-level tokenizers use to split text into words.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_IS_LETTER = text.make_byte_mask(string.ascii_letters.encode())
_IS_PUNCTUATION = text.make_byte_mask(b".,;:!?)")
# UTF-8 lead bytes that cannot start whitespace; Unicode spaces start with C2 or E1 to E3.
_IS_VISIBLE_LEAD_BYTE = text.make_byte_mask(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


class Encoder:
    """Encodes texts without adding special tokens.

    Texts are split into segments only for plain byte-level BPE; other tokenizers get whole texts.
    Broadcast the encoder before first use so that each worker builds its lookup tables once per job.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text("utf-8")
        config = json.loads(self._definition)
        self._ranks = (
            _extract_merge_ranks(config) if _splits_at_word_boundaries(config) else None
        )
        self._added = [
            token["content"].encode() for token in config.get("added_tokens", [])
        ]
        self._known: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> Encoding:
        return Encoding(
            "parts",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets delimiting each text."""
        data, offsets = text.to_byte_buffer(texts)
        segments = text.split_at_boundaries(
            data,
            offsets,
            _find_word_boundaries(data, offsets, self._added) & bool(self._ranks),
        )
        distinct_segments = segments.distinct.to_numpy(zero_copy_only=False).tolist()
        get_cached = self._known.get
        ids = pa.array(
            [
                get_cached(segment) or self._ids_of(segment)
                for segment in distinct_segments
            ],
            pa.large_binary(),
        )
        id_bytes, id_offsets = text.to_byte_buffer(ids.take(segments.index))
        return id_bytes.view("<u4"), id_offsets[segments.bounds] // 4

    def _ids_of(self, segment: bytes) -> bytes:
        is_short = len(segment) <= MAX_SHORT_BYTES
        if self._ranks and is_short and not any(map(segment.__contains__, self._added)):
            ids = self._merger.encode_ordinary(segment.decode())
        else:
            ids = self._tokenizer.encode(segment.decode(), add_special_tokens=False).ids
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        if is_short and len(self._known) < MAX_CACHE_ENTRIES:
            self._known[segment] = packed_ids
        return packed_ids


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, added_tokens: list[bytes]
) -> np.ndarray:
    """Return a mask of the positions between bytes where the split pattern always ends a word.

    These are before the last space or newline preceding a visible character, after such a newline,
    and between a letter and a punctuation mark. An added token does not count as visible, because
    the pattern treats it as the end of the text.
    """
    is_visible = _IS_VISIBLE_LEAD_BYTE & ~text.make_byte_mask(
        b"".join(token[:1] for token in added_tokens)
    )
    before_visible = np.append(is_visible.take(data), False)
    before_visible[offsets] = False
    is_last_newline = (data == ord("\n")) & before_visible[1:]
    is_last_whitespace = is_last_newline | ((data == ord(" ")) & before_visible[1:])
    is_word_end = _IS_LETTER.take(data[:-1]) & _IS_PUNCTUATION.take(data[1:])
    return is_last_whitespace[1:] | is_last_newline[:-1] | is_word_end


def _splits_at_word_boundaries(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer whose added tokens cannot be split."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(set(token["content"]) & set(" \n.,;:!?)") for token in added_tokens)
    )


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs, or return None unless this is plain BPE with IDs in merge order."""
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if model.get("type") != "BPE" or any(map(model.get, unsupported_options)):
        return None
    # Visible Latin-1 bytes map to themselves; the rest map to consecutive code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = {byte: byte for byte in range(256) if byte not in remapped_bytes}
    byte_decoder.update(enumerate(remapped_bytes, 256))
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    if (
        not set(tokens) <= set(vocab)
        or (np.diff([vocab[token] for token in merged_tokens]) <= 0).any()
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }
