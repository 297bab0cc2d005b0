"""Fast encoding with byte-level vocabularies, with the ids that the ``tokenizers`` library gives.

Where merges are numbered in the order in which they apply, token ids double as
merge ranks, and ``tiktoken`` encodes the same text to the same ids in a quarter
of the time. Its pattern matcher runs out of stack in very long white space, so
texts with such a stretch go to ``tokenizers``.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

from trackport.llm.token_counts import load_tokenizer

# How byte-level vocabularies without a pattern of their own split texts into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{1000}")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class ByteLevelEncoder:
    """Encodes texts with the byte-level vocabulary of a ``tokenizers`` JSON file, without added tokens.

    With ``special`` the strings of special tokens inside a text become these
    tokens, as the library has it by default; otherwise they are plain text.
    """

    def __init__(self, path: str, special: bool) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        splitter, model = settings["pre_tokenizer"], settings["model"]
        vocabulary = dict(model["vocab"])
        joined = ["".join(merge.split(" ") if isinstance(merge, str) else merge) for merge in model["merges"]]
        ids = [vocabulary[token] for token in joined]
        if (splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or settings["normalizer"]
                or ids != sorted(ids)):
            raise ValueError(f"{path} is no plain byte-level vocabulary with merges in the order of ids")
        added = {token["content"]: token["id"] for token in settings["added_tokens"]}
        byte = byte_characters()
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in added}
        self.token_bytes = {i: token for token, i in ranks.items()}
        self.size = 1 + max([*ranks.values(), *added.values()])
        self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self._whole = load_tokenizer(path)
        self._whole.encode_special_tokens = not special
        self._allowed = set(added) if special else set()

    def __call__(self, text: str) -> np.ndarray:
        """The text's token ids as unsigned 32-bit numbers."""
        if _LONG_SPACE.search(text):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._fast.encode_to_numpy(text, allowed_special=self._allowed, disallowed_special=())
