"""Encodes texts using a vocabulary file in the `tokenizers` library format."""

import json
import os
import string
from array import array
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pricelake.llm.corpus import broadcast_object
from pricelake.llm.word_memo import EncodedTexts, WordCache
from pricelake.llm.words import Words, lengths_to_offsets, chunk_spans, split_words

# The normalizers and first pre-tokenizer that identify lower-case, word-level BPE.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Latin-1 letters, which are unchanged by NFC, and punctuation that never merges with preceding letters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,;:!?)"#$%&*'

_BYTES_PER_CALL = 2**16
_WORDS_PER_LINE = 200


class TextEncoder:
    """Encodes Arrow arrays to the same ids as `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, tokenizer_json: str, end_id: int | None = None):
        self._definition = tokenizer_json
        self._end_id = end_id

    def encode(self, texts: pa.StringArray) -> EncodedTexts:
        """Encode texts, appending the end id to each if one is set. The input must not contain nulls."""
        ids, counts = self._encode_texts(texts)
        if self._end_id is None:
            return EncodedTexts(ids, counts)
        return EncodedTexts(np.insert(ids, np.cumsum(counts), self._end_id), counts + 1)

    def _encode_texts(self, texts: pa.StringArray) -> EncodedTexts:
        return self._call_tokenizer(texts.cast(pa.binary()).to_pylist())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Default to a single thread because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _call_tokenizer(self, texts: list[bytes]) -> EncodedTexts:
        ids, counts = array("I"), array("q")
        for start, end in chunk_spans(
            np.fromiter(map(len, texts), np.int64), _BYTES_PER_CALL
        ):
            decoded = [text.decode(errors="replace") for text in texts[start:end]]
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    decoded, add_special_tokens=False
                )
            ]
            ids.extend(chain.from_iterable(batch_ids))
            counts.extend(map(len, batch_ids))
        return EncodedTexts(np.array(ids, "<u4"), np.array(counts, np.int64))


class WordEncoder(TextEncoder):
    """Caching encoder for word-level BPE, where a word's ids are independent of its context.

    Produces the same ids as `TextEncoder` several times faster by tokenizing distinct words only on a cache miss.
    """

    def _encode_texts(self, texts: pa.StringArray) -> EncodedTexts:
        words = split_words(texts)
        parts = split_words(_normalise_case_and_punctuation(words.spellings))
        return _expand_word_ids(
            words,
            _expand_word_ids(
                parts, self._memo.recall(parts.spellings, self._encode_words)
            ),
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache()

    def _encode_words(self, words: pa.BinaryArray) -> EncodedTexts:
        is_alpha = pc.match_substring_regex(
            words.view(pa.string()), f"^[{_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        alpha_words, other_words = (
            words.filter(mask).to_numpy(zero_copy_only=False).tolist()
            for mask in (is_alpha, ~is_alpha)
        )
        return EncodedTexts.interleaved(
            is_alpha, self._encode_plain(alpha_words), self._call_tokenizer(other_words)
        )

    def _encode_plain(self, words: list[bytes]) -> EncodedTexts:
        """Encode alphabetic words batched into lines, which halves the cost, then split the ids at word boundaries."""
        lines = [
            b" ".join(words[start : start + _WORDS_PER_LINE])
            for start in range(0, len(words), _WORDS_PER_LINE)
        ]
        ids = self._call_tokenizer(lines).ids
        word_ends = np.flatnonzero(self._ends_word[ids])
        # Out-of-vocabulary letters are dropped, which can lose an end-of-word marker. If so, encode word by word.
        return (
            EncodedTexts(ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(words)
            else self._call_tokenizer(words)
        )

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        suffix = self._tokenizer.model.end_of_word_suffix
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return ends_word


def _normalise_case_and_punctuation(distinct_words: pa.BinaryArray) -> pa.StringArray:
    """Rewrite `Word,` as `word ,`, which has the same ids, so that such variants share a cache entry."""
    words = distinct_words.view(pa.string())
    is_simple = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
    simple_words = words.filter(is_simple)
    letters = pc.utf8_lower(pc.ascii_rtrim(simple_words, _PUNCTUATION))
    punctuation = pc.utf8_ltrim(simple_words, _LETTERS)
    return pc.replace_with_mask(
        words, is_simple, pc.binary_join_element_wise(letters, punctuation, " ")
    )


def _expand_word_ids(words: Words, encoded_words: EncodedTexts) -> EncodedTexts:
    """Assemble each text's token ids from the encodings of the distinct words."""
    ids, lengths = encoded_words.take(words.codes)
    return EncodedTexts(
        ids, np.diff(lengths_to_offsets(lengths)[lengths_to_offsets(words.per_text)])
    )


def _is_word_level(config: dict) -> bool:
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers", [])[:1]
        == [_WORD_SPLITTER]
        and all(
            token.split() == [token] and set(token) - set(_LETTERS + _PUNCTUATION)
            for token in added_tokens
        )
        and bool(config["model"].get("end_of_word_suffix"))
        and not config["model"].get("dropout")
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def load_encoder(tokenizer_path: str, end_id: int | None = None) -> TextEncoder:
    """Load a tokenizer JSON file and return the fastest encoder that reproduces its ids exactly."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    return (WordEncoder if _is_word_level(json.loads(tokenizer_json)) else TextEncoder)(
        tokenizer_json, end_id
    )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int | None = None
) -> Broadcast:
    """Broadcast an encoder, so executors need no copy of the file and each worker reuses its cache across tasks."""
    return broadcast_object(spark, load_encoder(tokenizer_path, end_id))
