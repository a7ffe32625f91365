"""Pre-tokenize text into the pieces that BPE merges operate on, following a tokenizer's config."""

import json
import re

import regex
from tokenizers import Tokenizer

# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
CODE_POINT_TO_BYTE = dict(enumerate(_UNPRINTABLE_BYTES, start=256))
_BYTE_TO_CODE_POINT = {
    byte: code_point for code_point, byte in CODE_POINT_TO_BYTE.items()
}

# Latin letters and punctuation: unchanged by NFC and classified the same in all Unicode versions.
_PLAIN_WORD_PATTERN = re.compile("[!-~¡-į]+")
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class TextSplitter:
    """Applies a tokenizer's special tokens, normalizer and pre-tokenizer.

    The last two are delegated to the tokenizers library so that its Unicode tables apply. Plain
    Latin words skip it via a fast path if the tokenizer only lowercases and matches a pattern.
    """

    def __init__(self, config: dict):
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model_config))
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._pattern = _get_lowercase_split_pattern(config)
        self.drops_space = not self._split(self._normalise(" \t\n\v\f\r"))

    def cut(self, text: str) -> list[str]:
        """Split text into pieces in the vocabulary's alphabet, keeping special tokens intact."""
        if (
            self._pattern
            and _PLAIN_WORD_PATTERN.fullmatch(text)
            and not self._around_special.search(text)
        ):
            pieces = self._pattern.findall(text.lower())
            if text.isascii():
                return pieces
            return [
                piece.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                for piece in pieces
            ]
        pieces = []
        for part in self._around_special.split(text):
            if part in self.special:
                pieces.append(part)
            else:
                pieces += [piece for piece, _ in self._split(self._normalise(part))]
        return pieces


def _get_lowercase_split_pattern(config: dict) -> regex.Pattern | None:
    match config["normalizer"], config["pre_tokenizer"].get("pretokenizers"):
        case {"normalizers": normalizers}, [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            normalizers == _LOWERCASE_NORMALIZERS
        ):
            return regex.compile(pattern)
    return None
