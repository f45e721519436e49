"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from tokenizers import Tokenizer

NO_MERGE = np.iinfo(np.int32).max

# Default split pattern of the byte-level pre-tokenizer, used unless the file specifies its own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Characters whose classification, composition and lower-casing are the same in all Unicode
# versions. The set is closed under normalisation.
_STABLE_RANGES = (
    (0x0009, 0x000D),  # whitespace
    (0x0020, 0x012F),  # Latin, before the dotted capital I
    (0x0131, 0x017F),  # Latin, after the dotted capital I
    (0x0400, 0x045F),  # Cyrillic
    (0x2010, 0x2027),  # dashes and quotation marks
    (0x20AC, 0x20AC),  # the euro sign
)
_STABLE = "".join(
    chr(code) for first, last in _STABLE_RANGES for code in range(first, last + 1)
)
_VERSION_DEPENDENT = re.compile(f"[^{re.escape(_STABLE)}]")


def _compile_for_stable_text(pattern: str) -> re.Pattern:
    """Compile a pattern with its classes expanded to stable characters, doubling match speed."""

    def expand_class(character_class: re.Match) -> str:
        return f"[{re.escape(''.join(regex.findall(character_class[0], _STABLE)))}]"

    return re.compile(re.sub(r"\[(?:\\.|[^\]\\])+\]|\\p\{\w+\}", expand_class, pattern))


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(256))
    ]


def _get_steps(section: dict | None, steps_key: str) -> list[dict]:
    return [] if section is None else section.get(steps_key, [section])


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(re.compile(r"\s(?:\s+|(?<! ))").sub, " ")
    raise ValueError(f"Unsupported normalizer: {step}")


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")


class Vocabulary:
    """A tokenizer's pre-tokenization rules and BPE merge lookup arrays.

    ``inner_symbols`` and ``final_symbols`` map each byte to its symbol ID within and at the end of
    a pre-token. ``merged`` maps each merge rank to the resulting symbol ID.
    """

    def __init__(self, config: dict) -> None:
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = ("dropout", "ignore_merges", "continuing_subword_prefix")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("Only plain byte-level BPE models are supported")
        unsupported_flags = ("normalized", "single_word", "lstrip", "rstrip")
        if any(token[flag] for token in added_tokens for flag in unsupported_flags):
            raise ValueError("Only added tokens that match literally are supported")
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.inner_symbols = np.array([ids[c] for c in _bytes_to_unicode()], np.int32)
        self.final_symbols = np.array(
            [ids[c + suffix] for c in _bytes_to_unicode()], np.int32
        )
        self.merged = np.array([ids[left + right] for left, right in pairs], np.int32)
        self._pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in pairs], np.int64
        )

        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._normalisers = list(
            map(_build_normaliser, _get_steps(config["normalizer"], "normalizers"))
        )
        pre_tokenizers = _get_steps(config["pre_tokenizer"], "pretokenizers")
        self._pre_token = _compile_for_stable_text(_get_split_pattern(pre_tokenizers))
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._front_end = json.dumps(
            {**config, "added_tokens": [], "model": empty_model}
        )

    @classmethod
    def load(cls, filename: str, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
        return cls(json.loads(path.read_text(encoding="utf-8")))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or ``NO_MERGE`` if it has none."""
        indices = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(indices < 0, NO_MERGE, indices)

    @cached_property
    def _splitter(self) -> Tokenizer:
        return Tokenizer.from_str(self._front_end)

    def _pre_tokens(self, text: str) -> list[str]:
        if _VERSION_DEPENDENT.search(text):
            # Fall back to the library to match its output; its Unicode tables differ from Python's.
            if self._normalisers:
                text = self._splitter.normalizer.normalize_str(text)
            pieces = self._splitter.pre_tokenizer.pre_tokenize_str(text)
            return [text[start:end] for _, (start, end) in pieces]
        for normalise in self._normalisers:
            text = normalise(text)
        return self._pre_token.findall(text)

    def split(self, text: str) -> Iterator[list[str]]:
        """Split the text on special tokens and yield the pre-tokens of each segment."""
        return map(self._pre_tokens, self._special.split(text))
