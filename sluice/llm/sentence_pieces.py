"""SentencePiece BPE encoding and decoding by matching all pieces against a suffix array of the batch."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sluice.llm.bpe import WordEncoder, ranges
from sluice.llm.words import slices

#: Ends every part in the indexed text; the byte occurs in no UTF-8 text, so no piece crosses it.
_STOP = 0xFF
#: Standing for "no piece": at the start of a part, and for characters without a piece.
_OPEN = -1
#: Verdicts on pairs of pieces that a worker remembers.
JUDGED = 500_000


def _dense(values: np.ndarray) -> np.ndarray:
    """The rank of each value among the distinct values."""
    order = np.argsort(values)
    ordered = values[order]
    ranks = np.empty(len(values), dtype=np.uint64)
    ranks[order] = np.cumsum(np.concatenate(([False], ordered[1:] != ordered[:-1]))).astype(np.uint64)
    return ranks


def _sorted_rows(words: np.ndarray) -> np.ndarray:
    """The order of rows of 64-bit words: ranks of neighbouring columns are joined until one is left."""
    columns = [words[:, i] for i in range(words.shape[1])]
    while len(columns) > 1:
        ranks = [_dense(np.ascontiguousarray(column)) for column in columns]
        columns = [(a << np.uint64(32)) | b for a, b in zip(ranks[::2], ranks[1::2], strict=False)] + (
            [ranks[-1]] if len(ranks) % 2 else [])
    return np.argsort(columns[0])


class PieceEncoder(WordEncoder):
    """Encodes like ``SentencePieceProcessor.encode`` of a BPE model with byte fallback whose texts are
    taken as they are, behind one added space.

    BPE merges the best pair again and again. Its result is the only path of pieces in which no two
    neighbours would have merged across their border, so one pass over the edges in order of their
    positions finds it: at each position exactly one piece follows its predecessor properly.
    """

    def __init__(self, model: bytes):
        super().__init__()
        source = SentencePieceProcessor(model_proto=model)
        names = [source.id_to_piece(i) for i in range(source.vocab_size())]
        plain = [not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i)) for i in range(len(names))]
        self.bytes = np.array([source.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        self.texts = [name.replace("▁", " ") if ok else "" for name, ok in zip(names, plain, strict=True)]
        #: Merges happen in this order, best scores first.
        self.rank = np.argsort(np.argsort([-source.get_score(i) if ok else np.inf for i, ok in enumerate(plain)],
                                          kind="stable")).astype(np.int64)
        ids = {text: i for i, text in enumerate(self.texts) if text}
        self.left, self.right = np.full(len(names), _OPEN), np.full(len(names), _OPEN)
        pairs, usable = [], []
        for text, at in ids.items():
            splits = [(ids.get(text[:i], _OPEN), ids.get(text[i:], _OPEN)) for i in range(1, len(text))]
            pairs += [(a * len(names) + b, at) for a, b in splits if a >= 0 and b >= 0]
            last = self._last_merge(text, ids)
            if last:
                self.left[at], self.right[at] = last
            if last or len(text) == 1:
                usable.append(at)
        pairs = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2)
        self.pair_keys, self.pair_ranks = pairs[:, 0], self.rank[pairs[:, 1]]
        self.judged: dict[int, bool] = {}
        written = [text.encode() for text in self.texts]
        for byte, at in enumerate(self.bytes.tolist()):
            written[at] = bytes([byte])
        #: The bytes of all pieces in a row, and where each piece's begin and end.
        self.written, self.places = np.frombuffer(b"".join(written), np.uint8), np.cumsum([0, *map(len, written)])
        order = sorted(usable, key=lambda i: self.texts[i].encode())
        self.pieces = np.array(order)
        coded = [self.texts[i].encode() for i in order]
        self.lengths = np.array([len(x) for x in coded])
        self.width = -(-max(self.lengths.tolist(), default=1) // 8) * 8
        self.lowest = np.array(coded, dtype=f"S{self.width}")
        self.highest = np.array([x.ljust(self.width, b"\xff") for x in coded], dtype=f"S{self.width}")

    def _last_merge(self, text: str, ids: dict[str, int]) -> tuple[int, int] | None:
        """The two pieces that form ``text`` in the last merge, or None if merging does not form it."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(self.rank[ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ids]
            if not ranked:
                return None
            at = min(ranked)[1]
            if len(parts) == 2:
                return ids.get(parts[0], _OPEN), ids.get(parts[1], _OPEN)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return None

    def _stays_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether BPE leaves the border between two pieces. Their merges are undone from the last one back;
        the border would be crossed if the two parts that meet there merge before either grows."""
        apart, live = np.ones(len(left), dtype=bool), np.arange(len(left))
        x, y = left.copy(), right.copy()
        # the merge that ends the present parts: (rank, is it the one on the right)
        limit, ended_right = np.full(len(left), 1 << 40), np.zeros(len(left), dtype=bool)
        while len(live):
            key = x * len(self.rank) + y
            at = np.searchsorted(self.pair_keys, key).clip(0, len(self.pair_keys) - 1)
            merged = np.where(self.pair_keys[at] == key, self.pair_ranks[at], 1 << 41)
            # equal ranks merge from the left, so the border's pair comes before one on the right only
            crossed = (merged < limit) | ((merged == limit) & ended_right)
            apart[live[crossed]] = False
            rank_x = np.where(self.left[x] >= 0, self.rank[x], -1)
            rank_y = np.where(self.left[y] >= 0, self.rank[y], -1)
            on = ~crossed & ((rank_x >= 0) | (rank_y >= 0))
            undo_right = rank_y >= rank_x
            limit = np.where(undo_right, rank_y, rank_x)[on]
            x, y = np.where(undo_right, x, self.right[x])[on], np.where(undo_right, self.left[y], y)[on]
            live, ended_right = live[on], undo_right[on]
        return apart

    def _follows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each ``right`` may follow ``left``; anything may follow no piece. The latest verdicts are kept."""
        if len(self.judged) > JUDGED:
            self.judged.clear()
        key, which = np.unique(np.where(left < 0, -1, left * len(self.rank) + right), return_inverse=True)
        known = [True if k < 0 else self.judged.get(k) for k in key.tolist()]
        new = np.array([i for i, value in enumerate(known) if value is None], dtype=np.int64)
        if len(new):
            for i, value in zip(new.tolist(), self._stays_apart(key[new] // len(self.rank), key[new] % len(self.rank)).tolist(), strict=True):
                known[i] = self.judged[int(key[i])] = value
        return np.array(known, dtype=bool)[which]

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """No piece has a space behind another character, so a run of spaces always begins a new piece."""
        cut = data == 32
        cut[1:] &= data[:-1] != 32
        return cut

    def edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All occurrences of all pieces: start, end (exclusive) and piece."""
        padded = np.concatenate([text, np.full(self.width, _STOP, np.uint8)])
        keys = np.lib.stride_tricks.sliding_window_view(padded, self.width)[:len(text)]
        words = np.ascontiguousarray(keys).view(">u8").astype(np.uint64)
        order = _sorted_rows(words)
        suffixes = np.ascontiguousarray(keys[order]).view(f"S{self.width}").ravel()
        low, high = np.searchsorted(suffixes, self.lowest), np.searchsorted(suffixes, self.highest, "right")
        found = order[ranges(low, high - low)]
        which = np.repeat(np.arange(len(low)), high - low)
        return found, found + self.lengths[which], self.pieces[which]

    def learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = ends - starts + 1
        firsts = np.cumsum(sizes) - sizes
        text = np.full(int(sizes.sum()), _STOP, dtype=np.uint8)
        inside = np.ones(len(text), dtype=bool)
        inside[firsts + sizes - 1] = False
        text[inside] = data[ranges(starts, ends - starts)]
        origin = np.repeat(firsts, sizes)
        start, end, piece = self.edges(text)
        # characters without a piece of their own pass as they are, to be written as bytes
        heads = np.flatnonzero(((text & 0xC0) != 0x80) & (text != _STOP))
        single = np.zeros(len(text), dtype=bool)
        lead = text[start]
        single[start[(end - start) == 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)]] = True
        bare = heads[~single[heads]]
        lead = text[bare]
        start = np.concatenate([start, bare])
        end = np.concatenate([end, bare + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)])
        piece = np.concatenate([piece, np.full(len(bare), _OPEN)])
        # relax by position within the part, all parts at once
        step = end - origin[start]
        order = np.argsort(step, kind="stable")
        start, end, piece, step = start[order], end[order], piece[order], step[order]
        best, back = np.full(len(text) + 1, _OPEN), np.full(len(text) + 1, -1)
        bounds = np.flatnonzero(np.concatenate(([True], step[1:] != step[:-1], [True])))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            s, e, p = start[a:b], end[a:b], piece[a:b]
            reached = (s == origin[s]) | (back[s] >= 0)
            good = reached & ((p < 0) | self._follows(np.where(s == origin[s], _OPEN, best[s]), p))
            best[e[good]], back[e[good]] = p[good], s[good]
        # walk back from every part's end; the pieces come out last first
        at, part, out = firsts + sizes - 1, np.arange(len(firsts)), []
        while len(at):
            out.append((part, back[at], best[at], at))
            at = back[at]
            on = at > firsts[part]
            at, part = at[on], part[on]
        part, start, piece, end = (np.concatenate(x) for x in zip(*out, strict=True))
        order = np.lexsort((start, part))
        part, start, piece, end = part[order], start[order], piece[order], end[order]
        width = np.where(piece < 0, end - start, 1)
        ids = np.repeat(piece, width)
        ids[ids < 0] = self.bytes[text[ranges(start[piece < 0], width[piece < 0])]]
        return ids.astype(np.int32), np.bincount(part, width, len(firsts)).astype(np.int64)

    def encode_texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts; every text that is not empty is encoded behind one added space."""
        filled = np.diff(offsets) > 0
        more = np.concatenate(([0], np.cumsum(filled)))
        return self.encode(np.insert(data, offsets[:-1][filled], 32), offsets + more)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of one document's ids, without the added space."""
        return self.written[ranges(self.places[ids], self.places[ids + 1] - self.places[ids])][1:].tobytes()


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The worker's encoder for a model file's content."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``ids``, the pieces of its whole text, and ``whole``: whether decoding them gives
    the text again. That fails only for texts with the model's own sign for a space. Null and empty texts have no
    pieces and are whole; rows that repeat an id are encoded each; further columns are ignored."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_encoder(model)
        for batch in batches:
            for start, end, data, offsets in slices(batch.column(1)):
                ids, at = pieces.encode_texts(data, offsets)
                whole = [pieces.decode(ids[a:b]) == data[c:d].tobytes() for a, b, c, d in zip(
                    *(x.tolist() for x in (at[:-1], at[1:], offsets[:-1], offsets[1:])), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.ListArray.from_arrays(at.astype(np.int32), pa.array(ids)),
                     pa.array(whole)], names=["doc_id", "ids", "whole"])

    given, sign = F.col(text_col).cast("string"), F.lit("▁")  # the model's sign for a space
    texts = docs.select(F.struct(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.contains(given, sign), F.lit(False))
                                 .alias("signed")).alias("row"), F.replace(given, sign, F.lit(" ")).alias("text"))
    encoded = texts.mapInArrow(encode, "doc_id struct<doc_id: bigint, signed: boolean>, ids array<int>, whole boolean")
    return encoded.select("doc_id.doc_id", "ids", (F.col("whole") & ~F.col("doc_id.signed")).alias("whole"))


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``text`` of encoded documents; null ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_encoder(model)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [pieces.decode(np.asarray(row.values)).decode("utf-8", "replace") if row.is_valid else "" for row in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text string")


def read_model(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file's content; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents of ``data_dir``, and whether each text came back whole from them."""
    return encode_pieces(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), read_model())
