"""Token ids of whole columns of text with a tokenizer file of the ``tokenizers`` library.

Words repeat, so each process remembers the ids of the pieces it has met.  A
text is cut only where the tokenizer's own split pattern always cuts: before a
single white space between two other characters, and before a comma or full
stop after an ASCII letter.  Texts with other white space than ASCII, and all
texts of tokenizers with another way of splitting, are encoded as they are.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickloom.llm.words import AS_WRITTEN, IS_SPACE, hash_runs

ODD_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
MOST_PIECES = 500_000
IS_LETTER = np.zeros(256, bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = True
IS_STOP = np.zeros(256, bool)
IS_STOP[[44, 46]] = True


class Encoder:
    """Encodes Arrow string columns; remembers at most ``MOST_PIECES`` pieces."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_pieces = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                          and split.get("use_regex", True) and not parts.get("normalizer") and not parts.get("truncation")
                          and not parts.get("padding"))
        self._forget()

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.begins, self.ids = array("q", [0]), array("I")

    def _learn(self, hashes: list[int], texts: list[str]) -> None:
        for number, found in zip(hashes, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            self.places[number] = len(self.begins) - 1
            self.ids.extend(found.ids)
            self.begins.append(len(self.ids))

    def encode(self, column: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts one after another, and where each text's ids begin; null texts have none."""
        whole = pc.fill_null(pc.match_substring_regex(column, ODD_SPACE), False).to_numpy(zero_copy_only=False)
        if not self.by_pieces or whole.any():
            if len(column) == 1 or not self.by_pieces:
                found = self.tokenizer.encode_batch_fast([x or "" for x in column.to_pylist()], add_special_tokens=False)
                ids = [np.array(x.ids, np.uint32) for x in found]
                return np.concatenate(ids), np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
            parts = [self.encode(column.slice(i, 1), data, offsets[i:i + 2]) for i in range(len(column))]
            return np.concatenate([p[0] for p in parts]), np.concatenate([[0], np.cumsum([len(p[0]) for p in parts])]).astype(np.int64)
        base, end = int(offsets[0]), int(offsets[-1])
        if base == end:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        body = data[base:end]
        space = IS_SPACE.take(body, mode="clip")
        cut = np.zeros(len(body), bool)
        cut[1:-1] = space[1:-1] & ~space[:-2] & ~space[2:]
        cut[1:] |= IS_STOP.take(body[1:], mode="clip") & IS_LETTER.take(body[:-1], mode="clip")
        inner = offsets[:-1][offsets[:-1] < end] - base
        cut[inner] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(body))
        unique, first, place = np.unique(hash_runs(body, starts, ends, AS_WRITTEN), return_index=True, return_inverse=True)
        if len(self.places) + len(unique) > MOST_PIECES:
            self._forget()
        numbers = unique.tolist()
        new = [i for i, x in enumerate(numbers) if x not in self.places]
        if new:
            raw, at, to = body.tobytes(), starts[first[new]].tolist(), ends[first[new]].tolist()
            self._learn([numbers[i] for i in new], [raw[a:b].decode() for a, b in zip(at, to, strict=True)])
        rows = np.array([self.places[x] for x in numbers], np.int64)[place]
        begins, known = np.frombuffer(self.begins, np.int64), np.frombuffer(self.ids, np.uint32)
        lengths = begins[rows + 1] - begins[rows]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = known[np.repeat(begins[rows] - before[:-1], lengths) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, offsets - base)]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each tokenizer and process."""
    return Encoder(definition)
