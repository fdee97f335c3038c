"""Byte-pair encoding and decoding of text columns, for byte-level ``tokenizer.json`` files.

Words are encoded by ``BacktrackingEncoder``, and ids are decoded through a table of offsets into
the vocabulary's bytes. Neither step shuffles, and each worker builds its lookup tables once.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.backtracking import BacktrackingEncoder
from wardhouse.llm.frames import expand_struct
from wardhouse.llm.pretokenising import (
    BYTE_SYMBOLS,
    WordSplitter,
    from_symbols,
    to_symbols,
)
from wardhouse.workers import prepare_workers

MAX_REMEMBERED_WORDS = 170_000
MAX_CACHED_WORD_LENGTH = 32


def encode_texts(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    text: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids for each text, without adding special tokens or truncating.

    Special tokens that appear literally in a text map to their ids. Encoding is deterministic, and
    null or empty texts produce no ids. Runtime is linear in text length, even for one long word.
    """
    definition = _broadcast_tokenizer_definition(documents, tokenizer_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _get_encoder(definition.value).encode_all(texts)

    return documents.withColumn(output_col, encode(F.col(text).cast("binary")))


def decode_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    ids: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each list of token ids, including special tokens.

    If the tokenizer file declares no decoder, the raw token strings are joined with spaces. A null
    list decodes to the empty string, and null or unknown ids are skipped.
    """
    definition = _broadcast_tokenizer_definition(documents, tokenizer_file)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _get_decoder(definition.value).decode_all(id_lists)

    return documents.withColumn(output_col, decode(ids))


def encode_and_decode(
    documents: DataFrame, tokenizer_file: str, *, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, using one Python worker per task instead of two."""
    definition = _broadcast_tokenizer_definition(documents, tokenizer_file)

    @F.arrow_udf("token_ids array<int>, decoded string")
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(definition.value).encode_all(texts)
        decoded = _get_decoder(definition.value).decode_all(ids)
        return pa.StructArray.from_arrays(
            [ids, decoded], names=["token_ids", "decoded"]
        )

    return expand_struct(documents, round_trip(F.col(text).cast("binary")))


class TextEncoder:
    """Encodes full texts, with a bounded cache of token ids for short words."""

    def __init__(self, definition: dict):
        model = definition["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        encoder = BacktrackingEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix")
        )
        self._splitter = WordSplitter(definition)
        self._special = {
            token["content"]: _pack_ids([token["id"]])
            for token in definition["added_tokens"]
        }
        patterns = [
            re.escape(token) for token in sorted(self._special, key=len, reverse=True)
        ]
        self._around_special = re.compile(f"({'|'.join(patterns) or '(?!)'})").split
        self._word_ids = _GenerationalCache(
            lambda word: _pack_ids(encoder.encode(to_symbols(word)))
        )

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text into a list of token ids."""
        strings = ((text or b"").decode(errors="replace") for text in texts.to_pylist())
        encoded = [b"".join(self._packed_ids(text)) for text in strings]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        offsets = np.cumsum([0, *map(len, encoded)]) // ids.itemsize
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _packed_ids(self, text: str) -> Iterator[bytes]:
        for index, segment in enumerate(self._around_special(text)):
            if index % 2:
                yield self._special[segment]
            else:
                for words in self._splitter.words(segment):
                    yield b"".join(map(self._word_ids.__getitem__, words))


class TokenDecoder:
    """Decodes token ids by copying their byte ranges from a single vocabulary buffer."""

    def __init__(self, definition: dict):
        name_by_id = {
            token: name for name, token in definition["model"]["vocab"].items()
        }
        name_by_id |= {
            token["id"]: token["content"] for token in definition["added_tokens"]
        }
        to_bytes = _token_to_bytes if definition["decoder"] else str.encode
        token_bytes = [
            to_bytes(name_by_id.get(token, "")) for token in range(max(name_by_id) + 1)
        ]
        self._offsets = np.cumsum([0, *map(len, token_bytes)], dtype=np.int32)
        buffers = [
            None,
            pa.py_buffer(self._offsets),
            pa.py_buffer(b"".join(token_bytes)),
        ]
        self._table = pa.Array.from_buffers(pa.binary(), len(token_bytes), buffers)
        self._separator = b"" if definition["decoder"] else b" "

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids into a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._table))
        in_vocab[in_vocab] = np.diff(self._offsets)[ids[in_vocab]] > 0
        offsets = np.cumsum(
            np.append(0, id_lists.value_lengths().fill_null(0).to_numpy())
        )
        offsets -= np.searchsorted(np.flatnonzero(~in_vocab), offsets)
        token_bytes = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self._table.take(ids[in_vocab])
        )
        texts = pc.binary_join(token_bytes, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class _GenerationalCache(dict):
    """Computes values on a cache miss. When full, its entries replace the older generation."""

    def __init__(self, compute: Callable[[str], bytes]):
        self._compute = compute
        self._older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self._older.get(key) or self._compute(key)
        if len(key) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= MAX_REMEMBERED_WORDS:
                self._older = dict(self)
                self.clear()
            self[key] = value
        return value


def _broadcast_tokenizer_definition(
    documents: DataFrame, tokenizer_file: str
) -> Broadcast[str]:
    """Validate and broadcast the tokenizer file's content. Its size scales with the vocabulary."""
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_tokenizer_definition(json.loads(content))
    prepare_workers(documents.sparkSession)
    return documents.sparkSession.sparkContext.broadcast(content)


def _validate_tokenizer_definition(definition: dict) -> None:
    model = definition["model"]
    decoder = definition["decoder"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(definition["pre_tokenizer"])
        or (decoder and decoder["type"] != "ByteLevel")
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


@lru_cache(maxsize=1)
def _get_encoder(content: str) -> TextEncoder:
    return TextEncoder(json.loads(content))


@lru_cache(maxsize=1)
def _get_decoder(content: str) -> TokenDecoder:
    return TokenDecoder(json.loads(content))


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _token_to_bytes(name: str) -> bytes:
    return (
        from_symbols(name)
        if all(symbol in BYTE_SYMBOLS for symbol in name)
        else name.encode()
    )
