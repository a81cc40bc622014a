"""Byte-level BPE encoding and decoding of whole texts.

Merges are compiled into a finite-state transducer that reads a piece byte by
byte. Before it is determinised, a state guesses where the current token
began; a guess survives while its bytes start some token, and a token may
follow another only if the merges would leave the border between them alone.
Determinisation is lazy: a set of guesses becomes a state when a text first
reaches it. Tokens that all guesses agree on are emitted at once, so a token
leaves after a bounded lookahead (the longest token).

Decoding looks ids up block by block and passes their bytes through an
incremental UTF-8 decoder, which keeps an unfinished character for the next
block.

Ids travel as one binary value per document: little-endian unsigned 32-bit
integers, the layout of flat token files.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How a text is cut into pieces, each encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Transducer states a worker holds before it starts anew, and words or pieces in one table of remembered ones.
MAX_STATES = 250_000
MAX_PIECES = 300_000

#: Rows returned at a time, which bounds a worker's memory.
ROWS = 500

#: Ids decoded at a time.
DECODE_BLOCK = 65_536

#: Above every rank.
NEVER = 1 << 40


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 token and rank per line)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


#: Parts at the end of a token and the ranks below which they may still be joined to what follows.
Border = tuple[tuple[bytes, int], ...]


class BytePairTransducer:
    """Encodes pieces of text with a transducer grown on demand from ``ranks``."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: Ranks of the tokens that start with some bytes, in order.
        self.starts: dict[bytes, list[int]] = {}
        for rank, token in sorted(self.tokens.items()):
            for size in range(1, len(token) + 1):
                self.starts.setdefault(token[:size], []).append(rank)
        self.borders: dict[int, Border] = {}
        self.max_states = max_states
        self.edges: dict[int, dict] = {0: {}, -1: {}}
        self._reset()

    def _reset(self) -> None:
        start = (((), (), b""),)
        self.states = [start]
        self.numbers = {start: 0}
        self.moves: list[dict[int, tuple[int, tuple[int, ...]]]] = [{}]
        self.endings: list[tuple[int, ...]] = [()]

    def merged(self, piece: bytes, down_to: int = 1) -> list[bytes]:
        """The merges applied directly, the lowest rank first and leftmost on ties."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > down_to:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: int, side: int) -> list[tuple[bytes, int]] | None:
        """Parts that stand at one end (0 left, -1 right) of a token while it is merged.

        Each comes with the rank at which it is merged away; None if the merges never make
        this token.
        """
        known = self.edges[side].get(token, self)
        if known is self:
            part, until = self.tokens[token], NEVER
            known = [(part, until)] if self.merged(part) == [part] else None
            while known is not None and len(part) > 1:
                part, until = self.merged(part, down_to=2)[side], self.ranks[part]
                known.append((part, until))
            self.edges[side][token] = known
        return known

    def border(self, token: int) -> Border:
        """What a token's right end says about the next one: parts that may still be joined, below which rank.

        Parts that start no token of such a rank are left out and ranks are rounded up to the
        next that matters, so that tokens with the same effect have equal borders.
        """
        known = self.borders.get(token)
        if known is None:
            parts = []
            for part, until in self.edge(token, -1):
                ranks = self.starts[part]
                at = bisect_left(ranks, until)
                if at > 1:  # more than the part itself
                    parts.append((part, ranks[at] if at < len(ranks) else NEVER))
            known = self.borders[token] = tuple(parts)
        return known

    def may_follow(self, border: Border, token: int) -> bool:
        """Whether the merges keep ``token`` whole and apart from what stands before it.

        They join the two if a pair of parts at the border ranks before the merges that would
        take either away.
        """
        edge = self.edge(token, 0)
        if edge is None:
            return False
        for a, until_a in border:
            for b, until_b in edge:
                rank = self.ranks.get(a + b)
                if rank is not None and rank < until_a and rank <= until_b:
                    return False
        return True

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Determinise one move. A guess is (border before, tokens held back, bytes of the open token)."""
        guesses = []
        for before, held, part in self.states[state]:
            part += bytes((byte,))
            if part not in self.starts:
                continue
            guesses.append((before, held, part))
            token = self.ranks.get(part)
            if token is not None and self.may_follow(before, token):
                guesses.append((self.border(token), (*held, token), b""))
        emitted = os.path.commonprefix([held for _, held, _ in guesses])
        reached = tuple((before, held[len(emitted) :], part) for before, held, part in guesses)
        number = self.numbers.get(reached)
        if number is None:
            number = self.numbers[reached] = len(self.states)
            self.states.append(reached)
            self.moves.append({})
            self.endings.append(next((held for _, held, part in reached if not part), ()))
        self.moves[state][byte] = move = (number, tuple(emitted))
        return move

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.states) > self.max_states:
            self._reset()
        state, ids, moves = 0, [], self.moves
        for byte in piece:
            state, emitted = moves[state].get(byte) or self._step(state, byte)
            if emitted:
                ids += emitted
        ids += self.endings[state]
        return ids


class Remembered(dict):
    """Results of ``make`` for strings met lately: a full table becomes the old one, and what is used moves back."""

    def __init__(self, make: Callable[[str], bytes | None], most: int = MAX_PIECES):
        self.make, self.most = make, most
        self.old: dict[str, bytes | None] = {}

    def __missing__(self, text: str) -> bytes | None:
        ids = self.old[text] if text in self.old else self.make(text)
        if len(self) >= self.most:
            self.old = dict(self)
            self.clear()
        if len(text) <= 64:
            self[text] = ids
        return ids


class Encoder:
    """Whole texts to ids; words and pieces met lately are remembered."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer = BytePairTransducer(ranks)
        self.split = regex.compile(pattern).findall
        self.pieces = Remembered(lambda piece: array("I", self.transducer.encode_piece(piece.encode("utf-8"))).tobytes())
        # With this pattern a single space always joins the word after it, so words can be looked up whole.
        self.words = Remembered(self._word) if pattern == SPLIT_PATTERN else None

    def _word(self, word: str) -> bytes | None:
        """Ids of a word that follows one space; None if they depend on the white space around it."""
        alone = bool(word) and not word[0].isspace() and not word[-1].isspace()
        return self.encode_pieces(" " + word) if alone else None

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        if self.words is not None:
            first, *rest = text.split(" ")
            if first and not first[-1].isspace():
                try:
                    return self.encode_pieces(first) + b"".join(map(self.words.__getitem__, rest))
                except TypeError:  # a None: white space meets white space somewhere
                    pass
        return self.encode_pieces(text)


class StreamingDecoder:
    """Ids to text in blocks; bytes of an unfinished character wait for the next block.

    Bytes that are not UTF-8 become U+FFFD; an unknown id raises ``KeyError``.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.state = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        return self.state.decode(b"".join(map(self.tokens.__getitem__, ids)), last)


_LOADED: dict[object, object] = {}


def once(key: object, make) -> object:
    """One instance per worker process, shared by its tasks."""
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = make()
    return _LOADED[key]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def text_of(tokens: dict[int, bytes], packed: bytes | None) -> str | None:
    """The text that packed ids stand for, decoded block by block."""
    if packed is None:
        return None
    ids, decoder = array("I", packed), StreamingDecoder(tokens)
    blocks = [decoder.feed(ids[at : at + DECODE_BLOCK]) for at in range(0, len(ids), DECODE_BLOCK)]
    return "".join([*blocks, decoder.feed((), last=True)])


def encode_documents(df: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN, decode: bool = False) -> DataFrame:
    """Encode every whole text: columns ``id_col`` and ``ids`` (binary, see the module's text).

    With ``decode`` a third column, ``text``, has what the ids decode to, at the price of no other
    pass. ``vocabulary`` is the path of a rank file readable by the calling program; its content,
    under a megabyte, is sent to the workers once. A NULL or empty text has empty ids. Rows
    are encoded one by one, so repeated ids and rows give repeated results; other columns are
    ignored.
    """
    with open(vocabulary or default_vocabulary(), "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())
    names = [id_col, "ids"] + ["text"] * decode

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once(("encode", hash(ranks.value), pattern), lambda: Encoder(read_ranks(ranks.value), pattern))
        tokens = {rank: token for token, rank in read_ranks(ranks.value).items()} if decode else {}
        for batch in slices(batches):
            ids = [encoder.encode(text.as_py() or "") for text in batch.column(1)]
            columns = [batch.column(0), pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array([text_of(tokens, packed) for packed in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    fields = [df.schema[id_col], T.StructField("ids", T.BinaryType())] + [T.StructField("text", T.StringType())] * decode
    return df.select(id_col, text_col).mapInArrow(encode, T.StructType(fields))


def decode_documents(df: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Decode ids written by :func:`encode_documents`: columns ``id_col``, ``ids`` and ``text``.

    NULL ids give a NULL text, empty ids an empty one.
    """
    with open(vocabulary or default_vocabulary(), "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = once(("decode", hash(ranks.value)), lambda: {rank: token for token, rank in read_ranks(ranks.value).items()})
        for batch in slices(batches):
            texts = [text_of(tokens, packed.as_py()) for packed in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=[id_col, "ids", "text"])

    schema = T.StructType([df.schema[id_col], T.StructField("ids", T.BinaryType()), T.StructField("text", T.StringType())])
    return df.select(id_col, ids_col).mapInArrow(decode, schema)
