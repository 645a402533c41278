"""Tokenize documents with a pretrained ``tokenizers`` file and split the token ids into chunks."""

import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from claimwright.llm.batches import flat_map, per_row

TOKEN_ID_BYTES = 4

_WORD_CACHE_SIZE = 750_000
_MAX_CACHED_WORD_LENGTH = 64
_LATIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PLAIN_WORD_PATTERN = re.compile(f"([{_LATIN_LETTERS}]+)([!#$%&*,.:;?]*)")
# Word-level encoding is only enabled if it matches the tokenizer's output on this synthetic text.
_PROBE_TEXT = f" The  camelCase's\tcafé, 1234 times!?\n\nΟΔΟΣ. é ́a {_LATIN_LETTERS}!#$%&*,.:;? end "


def get_tokenizer_path(filename: str) -> str:
    """Return the path to a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_full_text(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


class _CachingWordEncoder(dict):
    """Caches token ids per word, for tokenizers that drop whitespace and split letters from punctuation."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(normalize(letter))[0][0]
            for letter in _LATIN_LETTERS
        }

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        match = _PLAIN_WORD_PATTERN.fullmatch(text)
        if not match:
            ids = _encode_full_text(self._tokenizer, text)
        elif match[2]:
            ids = self[match[1].encode()] + self[match[2].encode()]
        else:
            ids = _pack_ids(
                [token.id for token in self._merge(text.translate(self._spelling))]
            )
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


def make_text_encoder(tokenizer: Tokenizer) -> Callable[[str], bytes]:
    """Return a function that encodes a full text to token ids, packed as little-endian uint32."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    full_text_encoder = partial(_encode_full_text, tokenizer)
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return full_text_encoder
    word_encoder = _CachingWordEncoder(tokenizer)
    probe_text = " ".join(
        [
            _PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
        ]
    )
    return (
        word_encoder
        if word_encoder(probe_text) == full_text_encoder(probe_text)
        else full_text_encoder
    )


class _TokenChunker:
    """Splits text into chunks of token ids, loading the tokenizer once per task."""

    def __init__(self, tokenizer_json: Broadcast, max_tokens: int, eos_token_id: int):
        self._definition = tokenizer_json
        self._max_tokens = max_tokens
        self._end = _pack_ids([eos_token_id])

    @cached_property
    def _encode(self) -> Callable[[str], bytes]:
        return make_text_encoder(Tokenizer.from_str(self._definition.value))

    def __call__(self, text: str | None) -> Iterator[tuple[int, int, int, bytes]]:
        ids = self._encode(text or "") + self._end
        for chunk_index, start in enumerate(
            range(0, len(ids) // TOKEN_ID_BYTES, self._max_tokens)
        ):
            chunk = ids[
                start * TOKEN_ID_BYTES : (start + self._max_tokens) * TOKEN_ID_BYTES
            ]
            yield chunk_index, start, len(chunk) // TOKEN_ID_BYTES, chunk


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split the ids into chunks of ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and ``ids``
    (little-endian uint32). Only a document's last chunk may be shorter. Null text is treated as empty and
    yields just the EOS token. Null and duplicate document ids pass through, and other columns are ignored.
    The tokenizer file is only needed on the driver.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    chunker = per_row(_TokenChunker(tokenizer_json, max_tokens, eos_token_id))
    return flat_map(
        documents,
        ["text"],
        chunker,
        "piece int, start long, length long, ids binary",
        ["doc_id"],
    )
