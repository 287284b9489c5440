"""Token ids of a byte-level BPE tokenizer file.

The file's vocabulary is loaded into ``tiktoken``, which gives the ids that
the ``tokenizers`` library gives for the same file, several times faster.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import tiktoken

#: How byte-level BPE cuts text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as ``SPLIT`` sees it, in runs so long that they are encoded apart:
#: the pattern gives up on runs of about a million characters.
_LONG_RUN_CHARS = 100_000
_LONG_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % _LONG_RUN_CHARS)


def tokenizer_file(name: str) -> str:
    """``name`` in the folder that ``TOKENIZER_DIR`` holds."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves and the
    other bytes as the characters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer in ``path``, kept for later calls in the same process."""
    with open(path, encoding="utf-8") as f:
        found = json.load(f)
    split = found.get("pre_tokenizer") or {}
    if found["model"].get("type") != "BPE" or split.get("type") != "ByteLevel" or found.get("normalizer"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    special = {t["content"]: t["id"] for t in found.get("added_tokens", []) if t.get("special")}
    symbols = _byte_of_symbol()
    ranks = {
        bytes(symbols[c] for c in piece): rank
        for piece, rank in found["model"]["vocab"].items()
        if piece not in special
    }
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of ``text``, however long its runs of white space are; special
    strings inside it count as one token."""
    if len(text) < _LONG_RUN_CHARS:
        return encoding.encode_to_numpy(text, allowed_special="all")
    found, start = [], 0
    specials = tuple(encoding.special_tokens_set)
    for run in _LONG_RUN.finditer(text):
        end = run.end()
        # The last white space before other text belongs to what follows.
        if end < len(text) and not text.startswith(specials, end):
            end -= 1
        found.append(encoding.encode_to_numpy(text[start : run.start()], allowed_special="all"))
        found.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
        start = end
    return np.concatenate([*found, encoding.encode_to_numpy(text[start:], allowed_special="all")])
