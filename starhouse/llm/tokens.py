"""Batch tokenization with a per-worker cache of token ids by word."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starhouse.llm.arrays import RaggedArray, lengths_to_offsets

# Cache size limit. A full cache evicts its newer half, since frequent words tend to be cached first.
MEMORY_BYTES = 64 << 20

_TEXTS_PER_CALL = 1024
_PUNCTUATION = ".,;:!?#$%&*)"


class Encoder:
    """Encodes texts to token ids using a ``tokenizers`` definition, without adding special tokens.

    If the tokenizer is case-insensitive, discards whitespace and splits punctuation from words, only
    uncached words need to be tokenized, which is many times faster on natural language. Any other
    tokenizer falls back to encoding the full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._memory = pa.schema(
            {"word": pa.string(), "ids": pa.binary()}
        ).empty_table()

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = "|".join(
            re.escape(token.content.lower()) for token in added_tokens
        )
        probe = " It's  42\tOr\n\n(so)\r\nI\x0b\x0c" + " Say".join(_PUNCTUATION)
        words = (
            _split_off_punctuation(pc.ascii_lower(pa.array([probe])))
            .flatten()
            .to_pylist()
        )
        self.by_word = self._units(probe) == [
            pretoken for word in words for pretoken in self._units(word)
        ]

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Texts must not be null."""
        if not self.by_word:
            return self._whole(texts)
        lowercased = pc.ascii_lower(texts)
        # Added tokens are matched before lowercasing and may contain punctuation, so they bypass the cache.
        has_added_token = pc.match_substring_regex(
            lowercased, self._added_tokens or "$."
        )
        words = pc.ascii_split_whitespace(pc.if_else(has_added_token, "", lowercased))
        ids = _encode_parts(
            words,
            lambda distinct_words: _encode_parts(
                _split_off_punctuation(distinct_words), self._recall
            ),
        )
        fallback_ids = self._whole(texts.filter(has_added_token)).to_binary()
        return RaggedArray.from_binary(
            pc.replace_with_mask(ids.to_binary(), has_added_token, fallback_ids),
            self.dtype,
        )

    def _units(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the strings that the model encodes independently."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [pretoken for pretoken, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _recall(self, words: pa.Array) -> RaggedArray:
        """Return the token ids of distinct ``words``, encoding and caching any cache misses.

        The cache is the larger side, so the lookup is built on ``words`` and probed with the cache.
        """
        while self._memory.nbytes > MEMORY_BYTES:
            self._memory = self._memory.slice(0, len(self._memory) // 2)
        word_indices = pc.index_in(self._memory["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )
        uncached_words = words.take(miss_indices)
        new_entries = pa.table(
            {"word": uncached_words, "ids": self._whole(uncached_words).to_binary()}
        )
        binary_ids = pa.concat_tables(
            [self._memory.filter(word_indices.is_valid()), new_entries]
        )["ids"]
        self._memory = pa.concat_tables([self._memory, new_entries]).combine_chunks()
        ids = RaggedArray.from_binary(binary_ids.combine_chunks(), self.dtype)
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _whole(self, texts: pa.Array) -> RaggedArray:
        values, lengths = [np.zeros(0, self.dtype)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts.slice(start, _TEXTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            values.append(np.fromiter(chain.from_iterable(ids), self.dtype))
            lengths += map(len, ids)
        return RaggedArray(
            np.concatenate(values), lengths_to_offsets(np.array(lengths, np.int64))
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, so its word cache is reused across tasks."""
    return Encoder(definition)


def _split_off_punctuation(words: pa.Array) -> pa.ListArray:
    spaced = pc.replace_substring_regex(words, f"([a-z])([{_PUNCTUATION}])", r"\1 \2")
    return pc.ascii_split_whitespace(spaced)


def _encode_parts(
    parts: pa.ListArray, encode: Callable[[pa.Array], RaggedArray]
) -> RaggedArray:
    """Return the token ids of each list of strings, passing each distinct string to ``encode`` once."""
    dict_array = parts.flatten().dictionary_encode()
    ids = encode(dict_array.dictionary).take(dict_array.indices.to_numpy())
    return RaggedArray(ids.values, ids.offsets[parts.offsets.to_numpy()])
