"""Batch tokenization with ``tokenizers``, cached per word when that does not change the result."""

import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickweave.llm.arrays import Lists
from clickweave.llm.words import WordCache

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD_PATTERN = f"([{_LATIN_LETTERS}]+)([.,;:!?]*)"
_PROBE_TEXT = f" One two,  three\n\nit's\t4 5\r\n(é) \x0b\x0c. {_LATIN_LETTERS}.,;:!? {_LATIN_LETTERS[::-1]}... "


def make_batch_tokenizer(tokenizer_json: str) -> Callable[[pa.Array], Lists]:
    """Build a function that encodes texts as token ids using ``tokenizer_json``, without adding special tokens.

    Texts are encoded word by word if that matches the tokenizer's output on a probe of whitespace, letters and
    punctuation, as it does for tokenizers that discard whitespace. Otherwise, whole texts are encoded.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> bytes:
        return array(
            "I", tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def tokenize_by_text(texts: pa.Array) -> Lists:
        return Lists.of_binary(
            pa.array(map(encode_text, texts.to_pylist()), pa.binary()), np.uint32
        )

    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return tokenize_by_text
    # Normalization and pre-tokenization cost more than subword merging, so plain words use a per-character lookup.
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    normalize = tokenizer.normalizer.normalize_str
    char_table = [
        "".join(part for part, _ in pre_tokenize(normalize(chr(code))))
        for code in range(0x100)
    ]
    match_plain = re.compile(_PLAIN_WORD_PATTERN).fullmatch
    tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> bytes:
        if not (plain_match := match_plain(word)):
            return encode_text(word)
        letters, punctuation = plain_match.groups()
        tokens = tokenize(letters.translate(char_table)) + (
            tokenize(punctuation) if punctuation else []
        )
        return array("I", [token.id for token in tokens]).tobytes()

    cache = WordCache(lambda words: map(encode_word, words), np.uint32)

    def tokenize_by_word(texts: pa.Array) -> Lists:
        return cache.expand(pc.ascii_split_whitespace(texts))

    return (
        tokenize_by_word
        if tokenize_by_word(pa.array([_PROBE_TEXT])).values.tobytes()
        == encode_text(_PROBE_TEXT)
        else tokenize_by_text
    )
