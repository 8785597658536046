"""SentencePiece encoding and decoding by a batched Viterbi search.

A text is cut before each space; the distinct words of a batch are grouped by
length, and all words of one length advance together.  At each position the
hashes of the substrings that end there are looked up among the sorted hashes
of the vocabulary's pieces, and the best way to arrive is kept as a back
pointer.  Bytes of characters that no piece covers become byte pieces, so
decoding gives back every text exactly.

Vocabularies made by merging carry merge ranks instead of log-probabilities.
For those a piece of rank r scores -log(r + 2), as word frequencies fall with
rank; the search then finds the best segmentation under these scores, which
need not be the one that merging would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from lyceum.llm.texts import mix, text_blocks, text_bytes

SPACE = "▁".encode()
BYTE_PENALTY = 20.0
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Longer words, in bytes, are cut where no piece can cross; words are searched singly if few share their length.
LONG_WORD, FEW_WORDS = 48, 40
#: Bytes of words and tokens, roughly, that a task keeps to look up words it has segmented before.
KEPT_BYTES = 64 << 20


def characters(line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each UTF-8 character starts, and its bytes as one number."""
    head = np.flatnonzero(line & 0xC0 != 0x80)
    ends, code = np.append(head[1:], len(line)), np.zeros(len(head), np.uint64)
    for i in range(4):
        inside = head + i < ends
        code[inside] = code[inside] << np.uint64(8) | line[head[inside] + i]
    return head, code


@dataclass(frozen=True)
class Vocabulary:
    """Piece bytes (a space is written as a space), scores by id, and the ids of the 256 byte pieces."""

    pieces: tuple[bytes, ...]
    scores: np.ndarray
    byte_ids: np.ndarray

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.pieces))

    @cached_property
    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of the searchable pieces, and their ids."""
        ids = np.array([i for i, p in enumerate(self.pieces) if p and np.isfinite(self.scores[i])])
        hashes = np.array([piece_hash(self.pieces[i]) for i in ids], np.uint64)
        order = np.argsort(hashes)
        return hashes[order], ids[order]

    @cached_property
    def lookup(self) -> dict[bytes, int]:
        """The searchable pieces by their bytes."""
        return {self.pieces[i]: i for i in self.keys[1].tolist()}

    @cached_property
    def plain(self) -> tuple[list[float], list[int], float]:
        """Scores by id, the ids of the byte pieces, and the score of a single byte."""
        return self.scores.tolist(), self.byte_ids.tolist(), float(self.scores[self.keys[1]].min() - BYTE_PENALTY)

    @cached_property
    def pairs(self) -> np.ndarray:
        """Sorted codes of all two characters that follow each other in some piece."""
        pieces = list(self.lookup)
        head, code = characters(np.frombuffer(b"".join(pieces), np.uint8))
        first = np.isin(head, np.cumsum([0, *map(len, pieces)]))
        return np.unique((code[:-1] << np.uint64(32) | code[1:])[~first[1:]])


def piece_hash(piece: bytes) -> np.uint64:
    """The hash that the search extends byte by byte, from a piece's last byte to its first."""
    value = 0
    for byte in reversed(piece):
        value = (value * int(_STEP) + byte + 1) % (1 << 64)
    return mix(np.array([value], np.uint64))[0]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file that has byte pieces."""
    model = SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    special = {*byte_ids.tolist(), *(i for i in range(n) if model.is_control(i) or model.is_unknown(i))}
    raw = np.array([model.get_score(i) for i in range(n)])
    plain = [i for i in range(n) if i not in special]
    ranks = -raw[plain]
    merged = np.array_equal(ranks, np.round(ranks)) and ranks.max(initial=0) > 1000
    scores = np.full(n, -np.inf)
    scores[plain] = -np.log(ranks + 2) if merged else raw[plain]
    pieces = tuple(b"" if i in special else model.id_to_piece(i).encode().replace(SPACE, b" ") for i in range(n))
    return Vocabulary(pieces, scores, byte_ids)


def best_pieces(words: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Best segmentation of equally long words, given as a (words, length) byte array.

    Returns ids at the place where each piece ends (-1 elsewhere), and whether any did.
    """
    count, length = words.shape
    keys, ids = vocabulary.keys
    score = np.full((length + 1, count), -np.inf)
    score[0] = 0.0
    back = np.zeros((length + 1, count), np.int32)
    piece = np.zeros((length + 1, count), np.int32)
    columns = np.ascontiguousarray(words.T)
    floor = vocabulary.plain[2]
    for end in range(1, length + 1):
        # A single byte can always be written as a byte piece.
        score[end] = score[end - 1] + floor
        back[end], piece[end] = end - 1, vocabulary.byte_ids[columns[end - 1]]
        value = np.zeros(count, np.uint64)
        for start in range(end - 1, max(-1, end - 1 - vocabulary.longest), -1):
            value = value * _STEP + columns[start] + np.uint64(1)
            key = mix(value)
            at = np.searchsorted(keys, key).clip(max=len(keys) - 1)
            through = np.where(keys[at] == key, score[start] + vocabulary.scores[ids[at]], -np.inf)
            better = through > score[end]
            score[end][better] = through[better]
            back[end][better], piece[end][better] = start, ids[at[better]]
    out = np.full((count, length), -1, np.int32)
    place, rows = np.full(count, length), np.arange(count)
    while len(rows):
        out[rows, place[rows] - 1] = piece[place[rows], rows]
        place[rows] = back[place[rows], rows]
        rows = rows[place[rows] > 0]
    return out, out >= 0


def best_pieces_of_one(word: bytes, vocabulary: Vocabulary) -> np.ndarray:
    """Ids of the best segmentation of one word, where steps over a single row would cost more than they do."""
    ids, longest = vocabulary.lookup, vocabulary.longest
    values, single, floor = vocabulary.plain
    score, back, piece = [0.0], [0], [0]
    for end in range(1, len(word) + 1):
        top, start, chosen = score[end - 1] + floor, end - 1, single[word[end - 1]]
        for at in range(end - 1, max(-1, end - 1 - longest), -1):
            i = ids.get(word[at:end])
            if i is not None and score[at] + values[i] > top:
                top, start, chosen = score[at] + values[i], at, i
        score.append(top)
        back.append(start)
        piece.append(chosen)
    out, at = [], len(word)
    while at:
        out.append(piece[at])
        at = back[at]
    return np.array(out[::-1], np.int32)


def cut_places(line: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Whether no piece can reach from the byte before each place to the byte there.

    That is so between characters that follow each other in no piece.
    """
    head, code = characters(line)
    pairs, known = code[:-1] << np.uint64(32) | code[1:], vocabulary.pairs
    cut = np.zeros(len(line), bool)
    cut[head[1:]] = known[np.searchsorted(known, pairs).clip(max=len(known) - 1)] != pairs
    return cut


class KnownWords(dict):
    """Words segmented before, with their ids; it starts anew when it holds more than KEPT_BYTES."""

    size = 0

    def keep(self, word: bytes, ids: np.ndarray) -> None:
        self.size += 250 + len(word) + ids.nbytes
        if self.size > KEPT_BYTES:
            self.clear()
            self.size = 0
        self[word] = ids


def encode_column(texts: pa.Array, vocabulary: Vocabulary, known: KnownWords | None = None) -> pa.Array:
    """Token ids of every text; a space is put before each non-empty text, as the format asks for.

    Words in ``known`` are not searched again, and new ones are added to it.
    """
    known = KnownWords() if known is None else known
    data, offsets = text_bytes(texts)
    n, sizes = len(offsets) - 1, np.diff(offsets)
    full = sizes > 0
    bounds = offsets + np.concatenate([[0], np.cumsum(full)])
    given = np.ones(len(data) + int(full.sum()), bool)
    given[bounds[:-1][full]] = False
    line = np.full(len(given), 0x20, np.uint8)
    line[given] = data
    # Words begin at a space that follows something else, and at each text's start.
    blank = line == 0x20
    begin = blank.copy()
    begin[1:] &= ~blank[:-1]
    begin[bounds[:-1][full]] = True
    starts = np.flatnonzero(begin)
    ends = np.append(starts[1:], len(line))
    long = ends - starts > LONG_WORD
    if long.any():
        # Words in scripts without spaces fall into parts that are segmented on their own.
        inside = np.zeros(len(line) + 1, np.int8)
        inside[starts[long]] += 1
        inside[ends[long]] -= 1
        begin |= cut_places(line, vocabulary) & (np.cumsum(inside[:-1], dtype=np.int8) > 0)
        starts = np.flatnonzero(begin)
        ends = np.append(starts[1:], len(line))
    raw = line.tobytes()
    index: dict[bytes, int] = {}
    which = np.array([index.setdefault(raw[s:e], len(index)) for s, e in zip(starts.tolist(), ends.tolist())], np.int64)
    words = list(index)
    found: list[np.ndarray] = [known.get(word) for word in words]
    new = np.array([i for i, ids in enumerate(found) if ids is None], np.int64)
    lengths = np.fromiter((len(words[i]) for i in new.tolist()), np.int64, len(new))
    order = np.argsort(lengths, kind="stable")
    for group in np.split(new[order], np.flatnonzero(np.diff(lengths[order])) + 1) if len(new) else []:
        length = len(words[group[0]])
        if len(group) < FEW_WORDS:
            for i in group.tolist():
                found[i] = best_pieces_of_one(words[i], vocabulary)
            continue
        step = max(1, 2_000_000 // length)
        for at in range(0, len(group), step):
            part = group[at:at + step]
            block = np.frombuffer(b"".join(words[i] for i in part), np.uint8).reshape(-1, length)
            ids, used = best_pieces(block, vocabulary)
            flat, ends = ids[used], np.cumsum(used.sum(axis=1)).tolist()
            for i, a, b in zip(part.tolist(), [0, *ends], ends):
                found[i] = flat[a:b]
    for i in new.tolist():
        known.keep(words[i], found[i])
    tokens = np.concatenate([found[i] for i in which.tolist()] or [np.zeros(0, np.int32)])
    counts = np.fromiter(map(len, found), np.int64, len(found))[which] if len(words) else np.zeros(0, np.int64)
    total = np.concatenate([[0], np.cumsum(counts)])
    return pa.ListArray.from_arrays(pa.array(total[np.searchsorted(starts, bounds)].astype(np.int32)), pa.array(tokens))


def decode_column(tokens: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The texts that token ids stand for."""
    pieces = list(vocabulary.pieces)
    for byte, i in enumerate(vocabulary.byte_ids.tolist()):
        pieces[i] = bytes([byte])
    values = tokens.values.to_numpy().tolist()
    bounds = tokens.offsets.to_pylist()
    return pa.array([b"".join([pieces[i] for i in values[a:b]])[1:].decode() for a, b in zip(bounds, bounds[1:])], pa.string())


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", check: bool = True) -> DataFrame:
    """``docs`` with its columns packed in ``row``, then ``tokens`` and ``n_tokens``.

    Null and empty texts have no tokens.  With ``check``, every text is decoded
    again and the task fails if the result differs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != text_col]).alias("row"), F.col(text_col).alias("text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords()
        for batch in text_blocks(batches, "text"):
            tokens = encode_column(batch.column("text"), shared.value, known)
            if check and decode_column(tokens, shared.value).to_pylist() != [t or "" for t in batch.column("text").to_pylist()]:
                raise ValueError("a text does not survive encoding and decoding")
            yield pa.RecordBatch.from_arrays([batch.column("row"), tokens, tokens.value_lengths()], ["row", "tokens", "n_tokens"])

    schema = StructType([packed.schema["row"], StructField("tokens", ArrayType(IntegerType())), StructField("n_tokens", IntegerType())])
    return packed.mapInArrow(apply, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary, tokens_col: str = "tokens") -> DataFrame:
    """``encoded`` with one more column, ``decoded``: the text of its tokens."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf(StringType())
    def text(tokens: pa.Array) -> pa.Array:
        return decode_column(tokens, shared.value)

    return encoded.withColumn("decoded", text(tokens_col))
