"""Token ids of whole texts, from a public tokenizer file, inside Arrow tasks.

Training texts repeat their words, so texts are cut into pieces, each distinct piece is encoded
once per worker, and a text's ids are put together from those of its pieces. Cuts lie before a
run of white space, and between a letter and a comma or full stop. The result equals encoding
the text at once for every tokenizer whose pre-tokenizer ends a token at these places, as
byte-level and word-level BPE do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from grouprisk.llm.words import SPACE, Words, hash_words, text_buffer, text_runs
from grouprisk.llm.workers import kept_in_worker

#: Pieces that one worker remembers (about 120 bytes each); further ones are encoded each time.
REMEMBERED = 600_000
_RUN_BYTES = 2_000_000

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP = np.zeros(256, bool)
_STOP[[44, 46]] = True


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The pieces of every text; together they hold all of its bytes."""
    starts = SPACE[data]
    starts[1:] &= ~SPACE[data[:-1]]
    starts[1:] |= _STOP[data[1:]] & _LETTER[data[:-1]]
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(starts)
    return Words(data, start, np.append(start[1:], len(data)), np.searchsorted(start, offsets))


class PieceEncoder:
    """Encodes texts to unsigned 32-bit ids, adding no special tokens. Where a text spells one out,
    that is the special token, as in the tokenizer itself, or with ``as_text`` ordinary text."""

    def __init__(self, path: str, as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = as_text
        # Hash of a piece -> its entry; entry i has the ids from _edge[i] to _edge[i + 1].
        self._known: dict[int, int] = {}
        self._ids, self._edge = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self._unsafe: set[int] = set()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each text of a UTF-8 buffer."""
        pieces = cut_pieces(data, offsets)
        keys, first, at = np.unique(hash_words(pieces), return_index=True, return_inverse=True)
        names = keys.tolist()
        entries = list(map(self._known.get, names))
        new = [i for i, entry in enumerate(entries) if entry is None]
        spans = zip(pieces.start[first[new]].tolist(), pieces.end[first[new]].tolist())
        texts = [data[a:b].tobytes().decode() for a, b in spans]
        found, held = self._encode(texts), len(self._edge) - 1
        ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        edge = np.concatenate([self._edge, self._edge[-1] + np.cumsum([len(f) for f in found], dtype=np.int64)])
        for n, i in enumerate(new, held):
            entries[i] = n
        # White space beyond ASCII in front of a cut would belong to the next piece.
        unsafe = {held + n for n, t in enumerate(texts) if t[-1] > "\x7f" and t[-1].isspace()}
        if len(self._known) + len(new) <= REMEMBERED:
            self._known.update((names[i], entries[i]) for i in new)
            self._ids, self._edge = ids, edge
            self._unsafe |= unsafe
        entry = np.array(entries, np.int64)[at]
        size = edge[entry + 1] - edge[entry]
        ends = np.concatenate([[0], np.cumsum(size)])
        out = ids[np.repeat(edge[entry] - ends[:-1], size) + np.arange(ends[-1])]
        whole = np.isin(entry, list(unsafe | self._unsafe)) if unsafe or self._unsafe else None
        for text, (a, b) in enumerate(zip(pieces.first, pieces.first[1:])):
            if whole is not None and whole[a:b].any():
                own = data[offsets[text]:offsets[text + 1]].tobytes().decode()
                yield np.array(self._encode([own])[0], np.uint32)
            else:
                yield out[ends[a]:ends[b]]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded(batch: pa.RecordBatch, path: str, end_id: int) -> Iterator[tuple[int, bytes]]:
    """(row, little-endian ids with the end id) of each text in column 1, in order."""
    data, offsets = text_buffer(batch.column(1))
    end, encoder = np.array([end_id], "<u4").tobytes(), kept_in_worker(path, lambda: PieceEncoder(path))
    for lo, hi in text_runs(offsets, _RUN_BYTES):
        own = offsets[lo:hi + 1]
        for row, ids in enumerate(encoder.encode(data[own[0]:own[-1]], own - own[0]), lo):
            yield row, ids.astype("<u4").tobytes() + end
