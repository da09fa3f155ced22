"""Token ids of whole texts under a byte-level BPE tokenizer.

Such a tokenizer never merges across the start of a white-space run, so a very
long text is encoded in blocks that begin there, with the ids of the whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import tiktoken

#: The characters with Unicode's White_Space property, as a regular expression's class has them.
WHITE_SPACE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BLOCK_START = re.compile(f"(?<=[^{WHITE_SPACE}])[{WHITE_SPACE}]")
#: How byte-level BPE splits text before merging: contractions, letters, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes follow from code point 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer file, ready to encode texts.

    The ids must rank the merges, as they do where each merge added the next id.
    """
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    merges = [m if isinstance(m, str) else " ".join(m) for m in told["model"]["merges"]]
    vocabulary, letters = told["model"]["vocab"], byte_letters()
    ids = [vocabulary[m.replace(" ", "")] for m in merges]
    if (told["pre_tokenizer"] or {}).get("type") != "ByteLevel" or told["normalizer"] or ids != sorted(ids):
        raise ValueError(f"{path} is not a byte-level BPE tokenizer whose ids rank its merges")
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    ranks = {bytes(letters[c] for c in word): i for word, i in vocabulary.items() if word not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Encodes texts into buffers of little-endian unsigned 32-bit ids.

    Texts longer than about ``block`` characters are encoded in blocks of that size.
    """

    def __init__(self, path: str, block: int = 1 << 20):
        self.encoding, self.block = load(path), block

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for NULL or an empty text."""
        return b"".join(
            self.encoding.encode_to_numpy(part, allowed_special="all").astype("<u4", copy=False).tobytes()
            for part in self._blocks(text or "")
        )

    def _blocks(self, text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            cut = BLOCK_START.search(text, start + self.block)
            end = cut.start() if cut else len(text)
            yield text[start:end]
            start = end


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
