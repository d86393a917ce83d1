"""Token ids of whole text columns, encoding each distinct word once."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

from spikewatch.llm.wordhash import SpanHasher, text_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
KNOWN_WORDS = 400_000


class WordwiseEncoder:
    """The ids that a byte-level BPE vocabulary gives whole texts.

    The vocabulary's split pattern always starts a new piece at a space that
    follows a visible character, and no merge crosses a piece. So a text is cut
    there, and each distinct part is encoded once and looked up afterwards.
    ``folder`` holds ``byte_bpe_50k.tiktoken``, the ranks of the vocabulary.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.coding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks,
                                        special_tokens={END_OF_TEXT: len(ranks)})
        self.width = np.zeros(len(ranks) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.width[rank] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.pool = [np.zeros(0, dtype=np.uint32)]
        self.begins = np.zeros(0, dtype=np.int64)
        self.counts = np.zeros(0, dtype=np.int64)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode parts in one go; each starts with a space and ends with a visible character."""
        whole = data.tobytes()
        ids = np.array(self.coding.encode_ordinary(
            b"".join([whole[s:e] for s, e in zip(starts.tolist(), ends.tolist())]).decode()), dtype=np.uint32)
        upto = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum(ends - starts)) + 1
        counts = np.diff(upto, prepend=0)
        held = sum(map(len, self.pool))
        self.places.update(zip(hashes.tolist(), range(len(self.begins), len(self.begins) + len(hashes))))
        self.begins = np.concatenate([self.begins, held + upto - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.pool = [np.concatenate([*self.pool, ids])]

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, offsets) for runs of rows: row i's ids are ``offsets[i]:offsets[i + 1]``."""
        for row, data, offsets in text_slices(texts):
            yield row, *self._encode_slice(data, offsets)

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(self.begins) > KNOWN_WORDS:
            self._forget()
        # Visible: ASCII, or the second byte of a two-byte letter (those from \xC3 on hold no white space).
        visible = (data > 0x20) & (data < 0x7F)
        visible[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        cut = np.flatnonzero((data[1:] == 0x20) & visible[:-1]) + 1
        texts = np.unique(offsets[:-1][offsets[:-1] < len(data)])
        starts = np.union1d(cut, texts)
        ends = np.append(starts[1:], len(data))
        regular = (data[starts] == 0x20) & visible[ends - 1] if len(starts) else np.zeros(0, dtype=bool)
        places = np.zeros(len(starts), dtype=np.int64)
        hashes, first, which = np.unique(SpanHasher(data)(starts[regular], ends[regular]),
                                         return_index=True, return_inverse=True)
        known = np.fromiter((self.places.get(h, -1) for h in hashes.tolist()), dtype=np.int64, count=len(hashes))
        if (new := np.flatnonzero(known < 0)).size:
            known[new] = np.arange(len(self.begins), len(self.begins) + len(new))
            at = np.flatnonzero(regular)[first[new]]
            self._learn(data, hashes[new], starts[at], ends[at])
        places[regular] = known[which]
        odd = np.flatnonzero(~regular)
        own = [self.coding.encode_ordinary(data[s:e].tobytes().decode())
               for s, e in zip(starts[odd].tolist(), ends[odd].tolist())]
        own_counts = np.fromiter(map(len, own), dtype=np.int64, count=len(own))
        pool = np.concatenate([self.pool[0], *[np.array(x, dtype=np.uint32) for x in own]])
        begins, counts = self.begins[places] if len(self.begins) else places, np.zeros(len(starts), dtype=np.int64)
        counts[regular] = self.counts[places[regular]]
        begins[odd] = len(self.pool[0]) + np.cumsum(own_counts) - own_counts
        counts[odd] = own_counts
        upto = np.cumsum(counts)
        total = int(upto[-1]) if len(upto) else 0
        ids = pool[np.repeat(begins - (upto - counts), counts) + np.arange(total)]
        token_offsets = np.concatenate([[0], upto])[np.searchsorted(starts, offsets)]
        return self._with_markers(data, offsets, ids, token_offsets)

    def _with_markers(self, data, offsets, ids, token_offsets):
        """A text that spells out the end-of-text token gets that token's own id."""
        whole, at, rows = data.tobytes(), -1, set()
        while (at := whole.find(END_OF_TEXT.encode(), at + 1)) >= 0:
            rows.add(int(np.searchsorted(offsets, at, "right")) - 1)
        if not rows:
            return ids, token_offsets
        parts = [ids[a:b] for a, b in zip(token_offsets[:-1], token_offsets[1:])]
        for r in rows:
            text = whole[offsets[r]:offsets[r + 1]].decode()
            parts[r] = np.array(self.coding.encode(text, allowed_special="all"), dtype=np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
