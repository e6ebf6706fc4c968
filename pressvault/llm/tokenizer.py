"""Two-stage tokenization that runs the expensive second stage only once per distinct pre-token.

The first stage splits texts into pre-tokens, whose boundaries no subword piece can cross. The second stage encodes
each pre-token as token IDs.
"""

import json
import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from pressvault.parsing.arrays import to_python_list
from pressvault.sources.filesystem import open_file

# Bytes of text per batch. Each batch has its own pre-token dictionary.
TEXT_BATCH_BYTES = 12 << 20

_MAX_FILE_BYTES = 64 << 20
_STRING_BATCH_SIZE = 4096

# Printable Latin and Cyrillic letters and punctuation, which all regex engines assign to the same character classes.
_PLAIN_WORD_PATTERN = "^[!-~¡-ɏЀ-џ‐-‧]+$"
_PROBE_TEXT = " It's  two\tWords,\n\n42 é ́Σ! "


def _byte_characters() -> list[str]:
    """Return the byte-level vocabulary character for each byte: itself if printable, otherwise one from U+0100 up."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def _expand_ids(index_lists: pa.ListArray, lookup: pa.ListArray) -> pa.ListArray:
    """Replace each index in `index_lists` with the elements of the corresponding row of `lookup`."""
    expanded = lookup.take(index_lists.values)
    return pa.ListArray.from_arrays(
        expanded.offsets.take(index_lists.offsets), expanded.values
    )


def _dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.ListArray, pa.Array]:
    """Dictionary-encode lists of strings, returning the lists of indices and the dictionary."""
    encoded = lists.values.dictionary_encode()
    return pa.ListArray.from_arrays(lists.offsets, encoded.indices), encoded.dictionary


def _convert_in_batches(
    strings: pa.Array, convert: Callable[[list[str]], pa.Array], data_type: pa.DataType
) -> pa.Array:
    batches = (
        to_python_list(strings.slice(offset, _STRING_BATCH_SIZE))
        for offset in range(0, len(strings), _STRING_BATCH_SIZE)
    )
    return pa.chunked_array(
        [convert(batch) for batch in batches], data_type
    ).combine_chunks()


class Tokenizer:
    """Base class that reproduces a library's default encoding, without adding special tokens, truncating or padding."""

    def pre_tokens(self, text: str) -> list[str]:
        raise NotImplementedError

    def ids(self, pre_token: str) -> list[int]:
        raise NotImplementedError

    def split(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
        """Pre-tokenize `texts`, returning a list of indices per text and the dictionary of distinct pre-tokens."""
        return _dictionary_encode_lists(self._each(texts, self.pre_tokens, pa.string()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        indices, pre_tokens = self.split(texts)
        return _expand_ids(indices, self._each(pre_tokens, self.ids, pa.uint32()))

    @staticmethod
    def _each(
        strings: pa.Array, convert: Callable[[str], list], value_type: pa.DataType
    ) -> pa.ListArray:
        return _convert_in_batches(
            strings,
            lambda batch: pa.array(list(map(convert, batch)), pa.list_(value_type)),
            pa.list_(value_type),
        )


class JsonTokenizer(Tokenizer):
    """A tokenizer in the JSON format of the Hugging Face `tokenizers` library."""

    def __init__(self, source: bytes):
        hf_tokenizer = tokenizers.Tokenizer.from_buffer(source)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self._model = hf_tokenizer.model
        added_tokens = hf_tokenizer.get_added_tokens_decoder()
        if any(
            t.lstrip or t.rstrip or t.single_word or t.normalized and self._normalizer
            for t in added_tokens.values()
        ):
            raise ValueError(
                "Added tokens that depend on the text around them are not supported."
            )
        self._added = re.compile(
            "({})".format(
                self._any_of([token.content for token in added_tokens.values()])
            )
        )
        # The NUL prefix distinguishes an added token from ordinary text that normalizes to the same string.
        self._added_ids = {
            f"\0{token.content}": [token_id] for token_id, token in added_tokens.items()
        }
        self._byte_characters = _byte_characters()
        self._word_pattern = self._find_word_pattern()

    @staticmethod
    def _any_of(strings: list[str]) -> str:
        return (
            "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or "(?!)"
        )

    def _find_word_pattern(self) -> str | None:
        """Return the pre-tokenizer regex if the tokenizer keeps only its matches and drops whitespace, else None."""
        match (
            json.loads(self._splitter.__getstate__())
            if self._splitter is not None
            else None
        ):
            case {
                "pretokenizers": [
                    {
                        "type": "Split",
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            } if self.pre_tokens(_PROBE_TEXT) == list(
                chain.from_iterable(map(self.pre_tokens, _PROBE_TEXT.split()))
            ):
                return pattern
        return None

    def _normalized(self, text: str) -> str:
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )

    def pre_tokens(self, text: str) -> list[str]:
        pre_tokens = []
        for index, part in enumerate(self._added.split(text)):
            if index % 2:
                pre_tokens.append(f"\0{part}")
            elif self._splitter is None:
                pre_tokens.append(self._normalized(part))
            else:
                pre_tokens += [
                    pre_token
                    for pre_token, _ in self._splitter.pre_tokenize_str(
                        self._normalized(part)
                    )
                ]
        return pre_tokens

    def ids(self, pre_token: str) -> list[int]:
        return self._added_ids.get(pre_token) or [
            piece.id for piece in self._model.tokenize(pre_token)
        ]

    def split(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
        """Pre-tokenize `texts`, using a fast path if the tokenizer drops whitespace.

        The fast path splits each distinct word only once and processes plain words in batches.
        """
        if self._word_pattern is None:
            return super().split(texts)
        word_indices, words = _dictionary_encode_lists(pc.ascii_split_whitespace(texts))
        has_added_token = (
            pc.match_substring_regex(words, self._added.pattern)
            if self._added_ids
            else False
        )
        is_plain = pc.and_not(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), has_added_token
        ).to_numpy(zero_copy_only=False)
        plain_splits = _convert_in_batches(
            words.filter(is_plain), self._split_plain_words, pa.list_(pa.string())
        )
        fallback_splits = self._each(
            words.filter(~is_plain), self.pre_tokens, pa.string()
        )
        indices_by_word, pre_tokens = _dictionary_encode_lists(
            pa.concat_arrays([plain_splits, fallback_splits])
        )
        word_positions = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_splits) + np.cumsum(~is_plain)
            )
            - 1
        )
        return (
            _expand_ids(word_indices, indices_by_word.take(word_positions)),
            pre_tokens,
        )

    def _split_plain_words(self, words: list[str]) -> pa.ListArray:
        matches = "\n".join(
            regex.findall(f"{self._word_pattern}| ", self._normalized(" ".join(words)))
        )
        byte_level_text = (
            matches.encode().decode("latin-1").translate(self._byte_characters)
        )
        newline = self._byte_characters[ord("\n")]
        space = self._byte_characters[ord(" ")]
        return pc.split_pattern(
            pa.array(byte_level_text.split(newline + space + newline)), newline
        )


class SentencePieceTokenizer(Tokenizer):
    """A SentencePiece model that does not normalize text and whose pieces contain only leading spaces."""

    def __init__(self, source: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=source)
        if self._library.encode(_PROBE_TEXT) != list(
            chain.from_iterable(map(self.ids, self.pre_tokens(_PROBE_TEXT)))
        ):
            raise ValueError("This model's pieces depend on the words around them.")

    def pre_tokens(self, text: str) -> list[str]:
        return re.findall(" +[^ ]*", " " + text.replace("▁", " ")) if text else []

    def ids(self, pre_token: str) -> list[int]:
        # SentencePiece re-adds the leading space as a dummy prefix, unless the input is empty.
        return self._library.encode(pre_token[1:]) or [self._library.piece_to_id("▁")]


def distribute_tokenizer(spark: SparkSession, path: str) -> Callable[[], Tokenizer]:
    """Broadcast a `.json` or `.model` tokenizer file and return a function that loads it on an executor.

    A bare file name is resolved against the directory in the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_cls = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}.get(
        os.path.splitext(path)[1]
    )
    if tokenizer_cls is None:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer.")
    with open_file(
        path if "/" in path else f"{os.environ['TOKENIZER_DIR']}/{path}"
    ) as stream:
        source = stream.read(_MAX_FILE_BYTES + 1)
    if len(source) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer.")
    broadcast_source = spark.sparkContext.broadcast(source)
    return lambda: tokenizer_cls(broadcast_source.value)
