"""Token ids of whole texts under a stored byte-level BPE vocabulary.

Reads the ``tokenizer.json`` format.  Texts repeat their words, so each distinct
word of a block of texts is encoded once, and texts are put together from the ids
of their words.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from connscope.llm.words import hash_ranges, text_bytes

# How byte-level BPE cuts a text before merging: contractions, letters, digits, signs, white space.
PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in the file: themselves if printable, else from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenEncoder:
    """Encodes texts; the string of a special token is that token."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        byte_of = _byte_of_character()
        ranks = {bytes(byte_of[c] for c in token): rank
                 for token, rank in stored["model"]["vocab"].items() if token not in self.special}
        self.coder = tiktoken.Encoding("stored", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.widths = np.zeros(max([*ranks.values(), *self.special.values()]) + 1, np.int64)
        for token, rank in ranks.items():
            self.widths[rank] = len(token)

        names = sorted(self.special, key=len, reverse=True)
        self.pattern = re.compile(f"({'|'.join(map(re.escape, names))})" if names else r"(?!)")

    def _encode_plain(self, text: str) -> np.ndarray:
        return np.array(self.coder.encode_to_numpy(text), np.uint32)

    def encode_text(self, text: str) -> np.ndarray:
        return np.concatenate([
            np.array([self.special[part]], np.uint32) if part in self.special else self._encode_plain(part)
            for part in self.pattern.split(text)])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none.

        A text is cut before every space and line break.  No token crosses such a
        cut unless white space meets white space there; texts with that are
        encoded as they are, and so are those with special tokens.
        """
        raw, bounds = text_bytes(texts)
        if not len(raw):
            return [np.empty(0, np.uint32)] * len(texts)
        gaps = (raw == 0x20) | (raw == 0x0A)
        doubled = gaps.copy()
        doubled[:-1] &= gaps[1:]
        filled = bounds[1:] > bounds[:-1]
        last = bounds[1:][filled] - 1
        doubled[last] = gaps[last]
        before = np.searchsorted(np.flatnonzero(doubled), bounds)
        whole = before[1:] > before[:-1]
        for name in self.special:
            whole |= pc.match_substring(texts, name).fill_null(False).to_numpy(zero_copy_only=False)
        gaps[bounds[:-1][filled]] = True
        starts = np.flatnonzero(gaps)
        ends = np.append(starts[1:], len(raw))
        _, first, word = np.unique(hash_ranges(raw, starts, ends), return_index=True, return_inverse=True)
        ids, begins, sizes = self._encode_words(raw, starts[first], ends[first])
        size = sizes[word]
        upto = np.concatenate([[0], np.cumsum(size)])
        flat = ids[np.repeat(begins[word] - upto[:-1], size) + np.arange(upto[-1])]
        cuts = upto[np.searchsorted(starts, bounds)]
        return [self.encode_text(texts[i].as_py()) if whole[i] else flat[cuts[i]:cuts[i + 1]]
                for i in range(len(texts))]

    def _encode_words(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids of distinct words in one array, with each word's begin and size there."""
        bare = ~np.isin(raw[start], (0x20, 0x0A))  # a text's first word, with nothing to part it from another
        width = np.where(bare, 0, end - start)
        upto = np.cumsum(width)
        spelled = raw[np.repeat(start - upto + width, width) + np.arange(upto[-1])]
        ids = self._encode_plain(spelled.tobytes().decode())
        stops = np.searchsorted(np.cumsum(self.widths[ids]), upto, "right")
        begins = np.concatenate([[0], stops[:-1]])
        parts, total = [ids], len(ids)
        for i in np.flatnonzero(bare):
            own = self._encode_plain(raw[start[i]:end[i]].tobytes().decode())
            parts.append(own)
            begins[i], stops[i], total = total, total + len(own), total + len(own)
        return np.concatenate(parts), begins, stops - begins
