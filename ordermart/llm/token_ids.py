"""Encode texts to token ids using a `tokenizers` file, without adding special tokens."""

import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from ordermart.llm.batches import (
    WORD_CACHE_BYTES,
    WordCache,
    to_binary_array,
    get_bytes_and_offsets,
    offsets,
    split_words,
)

TOKEN_ID_DTYPE = np.dtype("<u4")


class TokenEncoder:
    """Encodes whole texts with any tokenizer. The tokenizer file is only needed on the driver."""

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        texts = texts.fill_null("").to_pylist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        return np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *ids]), offsets(
            np.fromiter(map(len, ids), int)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)


class WordEncoder(TokenEncoder):
    """A caching encoder for lowercasing BPE tokenizers with an end-of-word suffix.

    Produces the same ids as `TokenEncoder` several times faster. These tokenizers drop whitespace
    and encode a word's letters separately from its trailing punctuation, so each part only needs
    to be encoded once. Each worker keeps two caches of `memo_bytes` each.
    """

    PROBE = " One  WORD,\tthen it's 42\nÉtés... (more)!? x-ray"

    def __init__(self, path: str, memo_bytes: int = WORD_CACHE_BYTES):
        super().__init__(path)
        self.memo_bytes = memo_bytes
        probe = pa.array([self.PROBE])
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not word_suffix or not np.array_equal(
            self.encode(probe)[0], super().encode(probe)[0]
        ):
            raise ValueError(f"{path} does not encode each word by itself")

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "memo_bytes": self.memo_bytes}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        letters = pc.ascii_rtrim(words.vocabulary, string.punctuation)
        is_alpha = pc.ascii_is_alpha(letters)
        punctuation = pc.ascii_ltrim(words.vocabulary, string.ascii_letters)
        parts = (
            pc.if_else(is_alpha, pc.ascii_lower(letters), "").dictionary_encode(),
            pc.if_else(is_alpha, punctuation, words.vocabulary).dictionary_encode(),
        )
        prefix_ids, remainder_ids = (
            cache(part.dictionary).take(part.indices)
            for cache, part in zip(self._memos, parts)
        )
        word_ids = pc.binary_join_element_wise(prefix_ids, remainder_ids, b"").cast(
            pa.large_binary()
        )
        data, byte_offsets = get_bytes_and_offsets(word_ids.take(words.codes))
        return (
            data.view(TOKEN_ID_DTYPE),
            byte_offsets[words.bounds] // TOKEN_ID_DTYPE.itemsize,
        )

    @cached_property
    def _memos(self) -> tuple[WordCache, WordCache]:
        size = self.memo_bytes
        return WordCache(self._encode_plain, size), WordCache(self._encode_others, size)

    @cached_property
    def _bare_model(self) -> tuple[Tokenizer, np.ndarray]:
        """A merges-only tokenizer, sufficient for a-z words, and a mask of end-of-word ids."""
        model = self._tokenizer.model
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = CharDelimiterSplit(" ")
        tokens = map(model.id_to_token, range(tokenizer.get_vocab_size()))
        return tokenizer, np.array(
            [token.endswith(model.end_of_word_suffix) for token in tokens]
        )

    def _encode_plain(self, words: list[str], batch_size: int = 2_048) -> pa.Array:
        tokenizer, is_word_end = self._bare_model
        parts = [np.zeros(0, TOKEN_ID_DTYPE)]
        for start in range(0, len(words), batch_size):
            line = " ".join(words[start : start + batch_size])
            [encoding] = tokenizer.encode_batch_fast([line], add_special_tokens=False)
            parts.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        ids = np.concatenate(parts)
        word_offsets = np.append(0, np.flatnonzero(is_word_end[ids]) + 1)
        return to_binary_array(
            ids, word_offsets[offsets(np.fromiter(map(bool, words), bool))]
        )

    def _encode_others(self, words: list[str], batch_size: int = 512) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for start in range(0, len(words), batch_size):
            batch = words[start : start + batch_size]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            word_offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            encoded.append(
                to_binary_array(np.array(encoding.ids, TOKEN_ID_DTYPE), word_offsets)
            )
        return pa.concat_arrays(encoded)
