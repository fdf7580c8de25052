"""Fast encoders for BPE vocabularies in the tokenizers library's JSON format.

They give the ids of the tokenizers library, but the merges run in tiktoken,
which needs a fraction of the time and keeps no words in memory.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

# Bytes that a vocabulary writes as the character of the same number. The others
# are written as the characters from 256 on.
VISIBLE = (*range(33, 127), *range(161, 173), *range(174, 256))
# How byte-level vocabularies split a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# How word-level ones do, which drop white space and mark tokens that end a word.
WORD_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
# Other characters than those of Latin, Greek, Cyrillic, Chinese, Japanese and Korean
# texts. Libraries with other versions of Unicode can disagree on what they are.
RARE = re.compile("[^\x01-\u052f\u2000-\u2064\u20a0-\u20bd\u3001-\u3029\u3041-\u3096\u30a1-\u30fe\u4e00-\u9fa5\uac00-\ud7a3]")

Encoder = Callable[[str], list[int]]


def _load(path: str):
    """The library's own tokenizer, its special tokens, and the rest by name."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    return tokenizer, special, {t: i for t, i in tokenizer.get_vocab().items() if t not in special}


def _bytes_by_character() -> dict[str, int]:
    others = (b for b in range(256) if b not in VISIBLE)
    return {chr(b): b for b in VISIBLE} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def byte_level_encoder(path: str) -> Encoder:
    """Ids of a text by a byte-level vocabulary; special tokens in it count as such."""
    import tiktoken

    _, special, tokens = _load(path)
    byte_of = _bytes_by_character()
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in tokens.items()}
    encoding = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode(text, allowed_special="all")


@lru_cache(maxsize=1)
def word_level_encoder(path: str) -> Encoder:
    """Ids of a text by a vocabulary of lower-case words.

    A zero byte behind each word stands for the mark of its last token. Merging it
    with the letter before comes first, as the tokens of single last letters have the
    lowest ids of all that can be merged. Texts with rare characters, a zero byte or
    a special token go to the library itself.
    """
    import regex
    import tiktoken

    tokenizer, special, tokens = _load(path)
    byte_of = _bytes_by_character()
    ranks = {
        bytes(map(byte_of.__getitem__, t.removesuffix(WORD_END))) + b"\0" * t.endswith(WORD_END): i for t, i in tokens.items()}
    encoding = tiktoken.Encoding(path, pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    words = regex.compile(WORD_LEVEL_SPLIT)

    def encode(text: str) -> list[int]:
        if RARE.search(text) or any(s in text for s in special):
            return tokenizer.encode(text, add_special_tokens=False).ids
        # In lower case a capital sigma is the same letter wherever it stands.
        found = words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        return encoding.encode_ordinary("\0".join([*found, ""])) if found else []

    return encode
