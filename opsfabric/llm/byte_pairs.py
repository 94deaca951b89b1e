"""Byte-level byte-pair encoding and decoding of whole texts.

A text is cut into pieces (words with their leading space, numbers, symbols,
white space), and every distinct piece is encoded once: pieces of similar
length share a padded numpy matrix in which each round merges every row's
leftmost pair of minimum rank, found through a hash table of pairs.  The
consumed column of each row and the rows that are done are removed, so the
matrix shrinks as it goes.

Token ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from opsfabric.llm.batches import map_text
from opsfabric.sources.tables import read_table

NO_PAIR = np.int32(2**31 - 1)
OTHER, LETTER, NUMBER, SPACE = range(4)
# The characters with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Longer pieces are encoded one by one, merging equal pairs together.
LONG_PIECE = 256
# Distinct pieces remembered by one worker before it starts afresh.
REMEMBERED = 1_000_000
# A text is handled in parts of about this many characters, cut between pieces.
PART_CHARS = 1_000_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with one ``base64 rank`` pair per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class PairTable:
    """Hash table from a pair of token ids to the rank of the two joined; linear probing."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, np.int32)
        keys, values = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        slots = self._slots(keys)
        while len(keys):
            _, first = np.unique(slots, return_index=True)
            first = first[self.keys[slots[first]] == -1]
            self.keys[slots[first]], self.ranks[slots[first]] = keys[first], values[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the joined pairs, ``NO_PAIR`` where the two don't join or one is missing (-1)."""
        keys = left.astype(np.int64) << 32 | right
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys)
        found, out = self.keys[slots], self.ranks[slots]
        open_ = np.flatnonzero((found != keys) & (found != -1))
        out[found != keys] = NO_PAIR
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


def piece_starts(codes: np.ndarray, begins: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Marks the characters that start a piece.

    ``codes``: code points of all texts in a row; ``begins``: marks each
    text's first; ``kinds``: the kind of every code point.  A piece is a run
    of letters, of digits or of symbols with one leading blank; a run of
    white space without the last one that leads on; or an English contraction.
    """
    kind = kinds[codes]
    starts = begins.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~begins[1:])
    starts[last] = True
    starts[last + 1] = codes[last] != 0x20
    quotes = np.flatnonzero((codes == 0x27) & starts)
    padded = np.concatenate([codes, [0, 0, 0]])
    inside = np.concatenate([~begins, [False] * 3])
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = inside[quotes + 1] & np.isin(one, [ord(c) for c in "stmd"])
    pair = (one << 8) | np.where(two < 128, two, 0)
    long_ = inside[quotes + 1] & inside[quotes + 2] & np.isin(pair, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
    for which, size in ((short, 1), (long_, 2)):
        at = quotes[which]
        starts[at + 1] = False
        after = at + 1 + size
        starts[after[after < len(codes)]] = True
    return starts


def cut_text(text: str, size: int = PART_CHARS) -> list[str]:
    """Parts of about ``size`` characters, cut at a lone blank between two words, where a piece starts."""
    parts, start = [], 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while 0 < cut < len(text) - 1 and not (text[cut - 1].isalnum() and text[cut + 1].isalnum()):
            cut = text.find(" ", cut + 1)
        if not 0 < cut < len(text) - 1:
            break
        parts.append(text[start:cut])
        start = cut
    return [*parts, text[start:]]


class BytePairCodec:
    """Encodes texts to token ids by merge ranks, and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pairs = PairTable(ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = np.empty(max(ranks.values()) + 1, object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "ids", "bounds", "kinds")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.forget()

    def character_kinds(self) -> np.ndarray:
        if not hasattr(self, "kinds"):
            major = {"L": LETTER, "N": NUMBER}
            self.kinds = np.array([major.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
            self.kinds[WHITE_SPACE] = SPACE
        return self.kinds

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        out = []
        for text in texts:
            parts = [self._encode_part(p) for p in cut_text(text)] if text else [np.zeros(0, np.int32)]
            out.append(parts[0] if len(parts) == 1 else np.concatenate(parts))
        return out

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """As ``encode``, many short texts at a time."""
        long_ = {i for i, t in enumerate(texts) if t and len(t) > PART_CHARS}
        short = [t or "" if i not in long_ else "" for i, t in enumerate(texts)]
        ids, sizes = self._encode_joined(short)
        out = np.split(ids, np.cumsum(sizes)[:-1]) if texts else []
        for i in long_:
            out[i] = self.encode([texts[i]])[0]
        return out

    def _encode_part(self, text: str) -> np.ndarray:
        return self._encode_joined([text])[0]

    def _encode_joined(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        joined = "".join(texts)
        if not joined:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        ends = np.cumsum([len(t) for t in texts])
        begins = np.zeros(len(codes) + 1, bool)
        begins[0] = True
        begins[ends] = True
        starts = np.flatnonzero(piece_starts(codes, begins[:-1], self.character_kinds()))
        width = 1 + (codes >= 0x80).astype(np.int8) + (codes >= 0x800) + (codes >= 0x10000)
        at = np.concatenate([[0], np.cumsum(width, dtype=np.int64)])
        raw, cuts = joined.encode(), at[np.append(starts, len(codes))].tolist()
        which = self._pieces([raw[a:b] for a, b in zip(cuts, cuts[1:])])
        sizes = self.bounds[which + 1] - self.bounds[which]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.bounds[which] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(starts, ends)], prepend=0)

    def _pieces(self, pieces: list[bytes]) -> np.ndarray:
        """The number under which each piece's ids are kept, encoding those not met before."""
        if len(self.known) > REMEMBERED:
            self.forget()
        known, before = self.known, len(self.known)
        which = np.fromiter([known.setdefault(p, len(known)) for p in pieces], np.int64, len(pieces))
        if new := list(known)[before:] if before == 0 else [p for p in dict.fromkeys(pieces) if known[p] >= before]:
            encoded = self._merge(new)
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([len(x) for x in encoded])])
            self.ids = np.concatenate([self.ids, *encoded])
        return which

    def _merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        out: list = [None] * len(pieces)
        sizes = np.array([len(p) for p in pieces])
        for i in np.flatnonzero(sizes > LONG_PIECE):
            out[i] = self._merge_long(self.bytes[np.frombuffer(pieces[i], np.uint8)])
        width = 1
        while width < LONG_PIECE:
            low, width = width if width > 1 else 0, width * 2
            rows = np.flatnonzero((sizes > low) & (sizes <= width))
            for a in range(0, len(rows), 65_536):
                self._merge_rows(pieces, sizes, rows[a:a + 65_536], width, out)
        return out

    def _merge_rows(self, pieces: list[bytes], sizes: np.ndarray, rows: np.ndarray, width: int, out: list) -> None:
        """Encode the pieces ``rows``, none longer than ``width``, in one padded matrix."""
        raw = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in rows), np.uint8).reshape(len(rows), width)
        ids = np.where(np.arange(width) < sizes[rows, None], self.bytes[raw], -1)
        ranks = self.pairs(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(rows), width - 1)
        left = sizes[rows].copy()
        while len(rows):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            rank = ranks[np.arange(len(rows)), best] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
            done = rank == NO_PAIR
            for i, row, n in zip(rows[done], ids[done], left[done]):
                out[i] = row[:n].copy()
            going = ~done
            rows, left, best, rank = rows[going], left[going] - 1, best[going], rank[going]
            if not len(rows):
                break
            ids, ranks = ids[going], ranks[going]
            line, column = np.arange(len(rows)), np.arange(ids.shape[1] - 1)
            ids[line, best] = rank
            ids = np.take_along_axis(ids, column + (column > best[:, None]), axis=1)
            column = column[:-1]
            ranks = np.take_along_axis(ranks, column + (column >= best[:, None]), axis=1)
            for at in (best - 1, best):
                ok = (at >= 0) & (at < ranks.shape[1])
                ranks[line[ok], at[ok]] = self.pairs(ids[line[ok], at[ok]], ids[line[ok], at[ok] + 1])

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """One long piece: equal pairs merge in the same round unless a merge opens a pair of lower rank."""
        while len(ids) > 1:
            ranks = self.pairs(ids[:-1], ids[1:])
            rank = ranks.min()
            if rank == NO_PAIR:
                break
            at = np.flatnonzero(ranks == rank)
            # Of overlapping pairs (as in aaa), every second one counts, from the left.
            run = np.cumsum(np.concatenate([[True], np.diff(at) > 1]))
            at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
            merged, used = ids.copy(), np.ones(len(ids), bool)
            merged[at], used[at + 1] = rank, False
            merged = merged[used]
            follow = at[at + 2 < len(ids)]
            opened = self.pairs(np.full(len(follow), rank, np.int32), ids[follow + 2])
            if min(self.pairs(merged[:-1], merged[1:]).min(initial=NO_PAIR), opened.min(initial=NO_PAIR)) < rank:
                merged = np.delete(ids, at[0] + 1)
                merged[at[0]] = rank
            ids = merged
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids])


def encode_column(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids",
                  drop_text: bool = False) -> DataFrame:
    """``df`` with each text's token ids in the binary column ``ids`` (null text: empty)."""
    codec = df.sparkSession.sparkContext.broadcast(BytePairCodec(load_ranks(ranks_path)))

    def work(texts):
        return {ids: [x.astype("<u4").tobytes() for x in codec.value.encode_all(texts)]}

    return map_text(df, text, T.StructType([T.StructField(ids, T.BinaryType())]), work, drop_text)


def decode_column(df: DataFrame, ranks_path: str, ids: str = "token_ids", out: str = "decoded",
                  drop_ids: bool = False) -> DataFrame:
    """``df`` with the bytes that the token ids of column ``ids`` stand for (null: null)."""
    codec = df.sparkSession.sparkContext.broadcast(BytePairCodec(load_ranks(ranks_path)))

    def work(rows):
        return {out: [None if x is None else codec.value.decode(np.frombuffer(x, "<u4")) for x in rows]}

    return map_text(df, ids, T.StructType([T.StructField(out, T.BinaryType())]), work, drop_ids)


def token_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and report digests of both.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` over the
    ids as little-endian unsigned 32-bit integers, ``decoded_sha256`` over the
    decoded bytes.  A null text counts as empty.  ``tokenizer_dir`` defaults
    to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_column(read_table(spark, folder, "documents", ["doc_id", "text"]), path, drop_text=True)
    digests = encoded.select("doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                             F.sha2("token_ids", 256).alias("ids_sha256"))
    return (decode_column(digests, path, drop_ids=True)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")))
