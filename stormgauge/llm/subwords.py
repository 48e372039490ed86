"""Encoding whole text columns by encoding each distinct stretch of text once.

A tokenizer that never looks across a stretch's border gives a text the tokens of its stretches, one
after the other. Words recur, so most stretches come from a memo, and numpy lays the tokens out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from stormgauge.llm.words import Text, is_blank, slices, span_hashes, words

#: Distinct stretches that a worker remembers; when they are more, it starts afresh. Longer ones than
#: ``LONGEST`` bytes seldom recur, as in a script without spaces, where a stretch is a whole sentence.
MEMO, LONGEST = 300_000, 48


def take(pool: np.ndarray, start: np.ndarray, length: np.ndarray, pick: np.ndarray) -> np.ndarray:
    """The stretches ``pool[start[i]:start[i] + length[i]]`` for each i of ``pick``, end to end."""
    size = length[pick]
    ends = np.cumsum(size)
    return pool[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start[pick] - ends + size, size)]


def by_runs(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Borders for tokenizers that drop white space and part letters from other characters: the words, cut
    between an ASCII letter and another ASCII character. An apostrophe can join letters, and a bar belongs to
    the names of special tokens, so there is no cut beside them."""
    w = words(text)
    letter = ((text.data | 32) >= 97) & ((text.data | 32) <= 122)
    other = (text.data > 32) & (text.data < 128) & ~letter & (text.data != ord("'")) & (text.data != ord("|"))
    cut = np.zeros(len(letter) + 1, bool)
    cut[1:-1] = (letter[:-1] & other[1:]) | (other[:-1] & letter[1:])
    cut[text.offsets] = False
    cut = np.flatnonzero(cut)
    return np.sort(np.concatenate([w.start, cut])), np.sort(np.concatenate([w.end, cut]))


def by_spaces(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Borders for tokenizers that join one space to the word after it: before each such space. Bytes
    that can begin other white space (U+0085 and up) don't count as a word, as it joins spaces."""
    data, offsets = text
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    word = ~is_blank(data) & ~np.isin(data, np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8))
    cut[:-2] |= (data[:-1] == 32) & word[1:] if len(data) > 1 else False
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:]


def encoder(borders: Callable[[Text], tuple], encode: Callable[[list[bytes]], list[bytes]]) -> Callable[[pa.Array], Iterator]:
    """A function of a text column that yields, slice by slice, all tokens and each text's border
    among them. ``encode`` gives the ids, as unsigned 32-bit numbers, of each of many stretches."""
    memo: dict[bytes, bytes] = {}

    def column(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for text in slices(texts, 1 << 19):
            start, end = borders(text)
            kinds, first, pick = np.unique(span_hashes(text.data, start, end), return_index=True, return_inverse=True)
            raw = text.data.tobytes()
            keys = [raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())]
            if len(memo) > MEMO:
                memo.clear()
            new = [k for k in keys if k not in memo]
            own = dict(zip(new, encode(new)))
            found = [own[k] if k in own else memo[k] for k in keys]
            memo.update((k, x) for k, x in own.items() if len(k) <= LONGEST)
            size = np.array([len(x) // 4 for x in found], np.int64)
            pool = np.frombuffer(b"".join(found), np.uint32)
            edge = np.concatenate([[0], np.cumsum(size[pick])])
            yield take(pool, np.cumsum(size) - size, size, pick), edge[np.searchsorted(start, text.offsets)]

    return column
