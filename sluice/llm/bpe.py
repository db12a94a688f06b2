"""Byte-level BPE ids of whole text batches; each distinct word is encoded once per worker."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

from sluice.llm.words import hash_spans

#: Distinct words whose ids a worker remembers; then it starts afresh.
REMEMBER = 1_000_000
#: Bytes that may follow the space at which a text is divided: no character of Unicode's white space
#: begins with one of them.
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[0x21:0x7F] = True
_WORD_BYTE[0xC3:0xF5] = True
_WORD_BYTE[0xE1:0xE4] = False


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0]+1, ... for counts[0] values, then the same for the next start."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


#: The split pattern of byte-level BPE files that name no pattern of their own.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself where it is printable, else
    the next character from 256 on."""
    letters, spare = {}, 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174:
            letters[chr(byte)] = byte
        else:
            letters[chr(spare)] = byte
            spare += 1
    return letters


class WordEncoder:
    """Ids of texts from the ids of their parts. A subclass says where texts may be divided (``cuts``) and
    encodes parts that are new (``learn``); each distinct part is encoded once per worker."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.int32)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """True where a part may begin."""
        raise NotImplementedError

    def learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given parts, one after another, and how many each part has."""
        raise NotImplementedError

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (and the last one's end)."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        cut = self.cuts(data)
        cut[offsets[1:][offsets[1:] > 0] - 1] = False  # what follows the last byte belongs to the next text
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        distinct, first, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBER:
            self._forget()
        places = np.array([self.known.get(h, -1) for h in distinct.tolist()])
        new = np.flatnonzero(places < 0)
        if len(new):
            ids, counts = self.learn(data, starts[first[new]], ends[first[new]])
            places[new] = np.arange(len(self.starts), len(self.starts) + len(new))
            self.known.update(zip(distinct[new].tolist(), places[new].tolist(), strict=True))
            self.starts = np.concatenate([self.starts, np.cumsum(counts) - counts + len(self.pool)])
            self.counts = np.concatenate([self.counts, counts])
            self.pool = np.concatenate([self.pool, ids])
        places = places[which]
        counts = self.counts[places]
        ids = self.pool[ranges(self.starts[places], counts)]
        return ids, np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(starts, offsets)]


class BytePairEncoder(WordEncoder):
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)`` of the ``tokenizers`` library
    with the same byte-level BPE file (its JSON content), several times as fast.

    The split pattern always begins a new piece at a space before a word, so a text's ids are those
    of its parts between such spaces. Distinct parts are encoded together, and the bytes that each id
    stands for show where a part ends.
    """

    def __init__(self, definition: str):
        content, letters = json.loads(definition), _byte_letters()
        special = {x["content"]: x["id"] for x in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): at for token, at in content["model"]["vocab"].items()
                 if token not in special}
        self.tokenizer = tiktoken.Encoding("file", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for token, at in [*ranks.items(), *((name.encode(), at) for name, at in special.items())]:
            self.sizes[at] = len(token)
        super().__init__()

    def cuts(self, data: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data), dtype=bool)
        cut[:-1] = (data[:-1] == 32) & _WORD_BYTE[data[1:]]
        return cut

    def learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parts without a leading space are encoded on their own, the others together; the bytes that each
        id stands for show where a part ends."""
        spaced = data[starts] == 32
        order = np.concatenate([np.flatnonzero(~spaced), np.flatnonzero(spaced)])
        starts, ends, alone = starts[order], ends[order], int((~spaced).sum())
        sizes = ends - starts
        text = data[ranges(starts, sizes)].tobytes()
        stops = np.cumsum(sizes)
        cuts = np.concatenate([np.arange(alone), np.arange(alone, len(sizes), 1000), [len(sizes)]])
        at = np.concatenate(([0], stops))[cuts].tolist()
        parts = [text[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)]
        ids = np.concatenate([np.array(self.tokenizer.encode(x, allowed_special="all"), np.int32) for x in parts])
        last = np.searchsorted(np.cumsum(self.sizes[ids]), stops) + 1
        counts = np.diff(last, prepend=0)
        back = np.argsort(order)
        return ids[ranges((last - counts)[back], counts[back])], counts[back]


@lru_cache(maxsize=2)
def encoder(definition: str) -> BytePairEncoder:
    """The worker's encoder for a tokenizer file's content."""
    return BytePairEncoder(definition)
