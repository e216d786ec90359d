"""Tokenizer files as functions from text to ids, and the bytes that each id stands for."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

#: Split pattern of byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_tokens(spec: dict) -> dict[bytes, int]:
    """Bytes of every ordinary token of a byte-level vocabulary, with its id."""
    # The alphabet shows printable Latin-1 bytes as themselves and the others from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in spec.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}


@lru_cache(maxsize=4)
def encoder(vocabulary: str, special: bool = False) -> Callable[[str], list[int]]:
    """Text to ids for a ``tokenizers`` file's content, without the ids that open or close a text.

    ``special``: strings of special tokens inside a text become those tokens'
    ids; otherwise they are ordinary text.

    Byte-level BPE without a normaliser runs on ``tiktoken``, which gives the
    same ids several times faster; any other kind runs on ``tokenizers``.
    """
    spec = json.loads(vocabulary)
    plain = (spec.get("pre_tokenizer") or {}) | {"trim_offsets": None}
    added = spec.get("added_tokens", [])
    exact = not any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") for t in added)
    if exact and spec["model"]["type"] == "BPE" and not spec.get("normalizer") and plain == {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True, "trim_offsets": None}:
        import tiktoken

        names = {t["content"]: t["id"] for t in added}
        coding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=byte_level_tokens(spec), special_tokens=names)
        return (lambda text: coding.encode(text, allowed_special="all")) if special and names else coding.encode_ordinary
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = not special
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
