"""Byte-level BPE that encodes shared word prefixes only once.

Dropping the last token of a BPE encoding gives the encoding of a shorter prefix. The only state a
prefix needs is therefore its last token: the unique vocabulary token that is a suffix of it and
that BPE would not merge with the preceding token. Distinct words are inserted into a trie, and a
depth-first traversal computes that state once per node.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.ragged import flatten_bytes, concat_binary_rows
from tillbook.llm.tasks import ArrayFunction, map_slices, map_texts, to_struct_array
from tillbook.llm.token_cache import ID_TYPE, CachedEncoder, pretokenize, pack_ids

# Per-worker memory budget for caching each word's token ids.
CACHE_BYTES = 64 * 1024 * 1024
# Maximum entries per worker in each of the suffix and token-pair LRU caches.
MAX_CACHED_STEPS = 100_000

_NO_TOKEN = -1
_WORD_END = ""


def encode(text: Column, tokenizer_json: str) -> Column:
    """Encode the full text as packed token ids, matching the tokenizers library.

    Special tokens in the text are recognised, but none are added. Null or empty text produces no
    ids. Runtime is linear in word length, even for very long words.
    """
    return map_texts(
        text, partial(text_encoder, _validate_tokenizer(tokenizer_json)), "binary"
    )


def decode(ids: Column, tokenizer_json: str) -> Column:
    """Decode packed token ids to text, including special tokens.

    Null is treated as empty. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    factory = partial(_Decoder, _validate_tokenizer(tokenizer_json))
    return map_slices(coalesce(ids, lit(b"")), factory, "string")


def round_trip(text: Column, tokenizer_json: str) -> Column:
    """Encode and decode the text in a single pass, returning a struct of `ids` and `decoded`."""
    factory = partial(_make_round_trip_function, _validate_tokenizer(tokenizer_json))
    return map_texts(text, factory, "ids binary, decoded string")


class PrefixTrieBpe:
    """Applies BPE merges to a batch of words. Words must use the vocabulary's alphabet."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]):
        self._merge_ranks: dict[tuple[int, int], int] = {}
        # Maps each token that BPE can produce to (merge rank, left token, right token).
        self._origins = {
            token: (-1, token, token)
            for char, token in vocabulary.items()
            if len(char) == 1
        }
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            if all(token in self._origins for token in pair) and self._stay_apart(
                *pair
            ):
                self._origins[vocabulary[left + right]] = (rank, *pair)
            self._merge_ranks.setdefault(pair, rank)

        self._tokens = {
            text: token for text, token in vocabulary.items() if token in self._origins
        }
        self._beginnings = {
            text[:end] for text in self._tokens for end in range(len(text) + 1)
        }
        memoize = lru_cache(MAX_CACHED_STEPS)
        self._remembered = memoize(self._extend), memoize(self._stay_apart)

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        root: dict = {}
        for word in words:
            node = root
            for char in word:
                node = node.setdefault(char, {})
            node[_WORD_END] = word

        extend, is_valid_pair = self._remembered
        encodings = {}
        # (last token, token length) for each prefix of the current trie path.
        states = [(_NO_TOKEN, 0)]
        stack = [(0, "", iter(root.items()))]
        while stack:
            depth, suffix, children = stack[-1]
            for char, node in children:
                del states[depth + 1 :]
                if char == _WORD_END:
                    encodings[node] = self._unwind(states)
                    continue
                next_suffix, candidates = extend(suffix + char)
                for state in candidates:
                    prev_token = states[-state[1]][0]
                    if prev_token == _NO_TOKEN or is_valid_pair(prev_token, state[0]):
                        break
                states.append(state)
                stack.append((depth + 1, next_suffix, iter(node.items())))
                break
            else:
                stack.pop()
        return encodings

    def _extend(self, text: str) -> tuple[str, list[tuple[int, int]]]:
        """Return the longest suffix that is a token prefix, and all tokens that match a suffix."""
        suffixes = [text[start:] for start in range(len(text))]
        if suffixes[-1] not in self._tokens:
            raise ValueError(f"the vocabulary has no token for {suffixes[-1]!r}")
        longest_match = next(
            suffix for suffix in suffixes if suffix in self._beginnings
        )
        return longest_match, [
            (self._tokens[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._tokens
        ]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE encodes the two tokens' concatenated text as exactly this pair.

        Undoes their merges in reverse order. At each step, the two tokens at the boundary must not
        have a merge that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        merge_ranks = self._merge_ranks
        origins = self._origins
        rank_limit = no_merge = float("inf")
        while merge_ranks.get((left, right), no_merge) >= rank_limit:
            left_rank, _, left_tail = origins[left]
            right_rank, right_head, _ = origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    @staticmethod
    def _unwind(states: list[tuple[int, int]]) -> list[int]:
        tokens, depth = [], len(states) - 1
        while depth:
            token, length = states[depth]
            tokens.append(token)
            depth -= length
        return tokens[::-1]


def _validate_tokenizer(tokenizer_json: str) -> str:
    """Reject tokenizers that this module would encode incorrectly, before any task starts."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(any(map(token.get, token_options)) for token in config["added_tokens"])
        or any(
            _splits_into_multiple_words(token["content"])
            for token in config["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
    return tokenizer_json


def _splits_into_multiple_words(text: str) -> bool:
    return len(pretokenize(pa.array([text]))[0]) > 1


class _WordEncoder:
    """Splits words on special tokens and character-class boundaries, then encodes the parts."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._bpe = PrefixTrieBpe(model["vocab"], merges)
        self._splitter = ByteLevel(add_prefix_space=False)
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, words: list[bytes]) -> list[bytes]:
        word_parts = [self._parts(word.decode()) for word in words]
        text_parts = {
            part for parts in word_parts for part in parts if isinstance(part, str)
        }
        ids = self._bpe.encode(text_parts) | {
            token: [token] for token in self._special_ids.values()
        }
        return [
            pack_ids([token for part in parts for token in ids[part]])
            for parts in word_parts
        ]

    def _parts(self, word: str) -> list[str | int]:
        parts: list[str | int] = []
        for segment in self._special.split(word):
            if segment in self._special_ids:
                parts.append(self._special_ids[segment])
            else:
                parts += [part for part, _ in self._splitter.pre_tokenize_str(segment)]
        return parts


class _Decoder:
    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        # In the byte-level alphabet, visible Latin-1 bytes map to themselves and the rest
        # map to code points starting at 256.
        remapped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        to_latin = dict(enumerate(remapped_bytes, 256))
        bytes_by_id = {
            token: text.translate(to_latin).encode("latin-1")
            for text, token in config["model"]["vocab"].items()
        } | {token["id"]: token["content"].encode() for token in config["added_tokens"]}
        self._unknown = max(bytes_by_id) + 1
        token_bytes = [
            bytes_by_id.get(token, b"") for token in range(self._unknown + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def __call__(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        ids = np.minimum(data.view(ID_TYPE), self._unknown)
        text_bytes = concat_binary_rows(
            self._spellings.take(ids), offsets // ID_TYPE.itemsize
        )
        texts = [text.decode(errors="replace") for text in text_bytes.to_pylist()]
        return pa.array(texts, pa.string())


def text_encoder(tokenizer_json: str) -> ArrayFunction:
    return CachedEncoder(_WordEncoder(tokenizer_json), CACHE_BYTES)


def _make_round_trip_function(tokenizer_json: str) -> ArrayFunction:
    encoder = text_encoder(tokenizer_json)
    decoder = _Decoder(tokenizer_json)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return to_struct_array(ids=ids, decoded=decoder(ids))

    return encode_and_decode
