"""Packing documents into training sequences of one length.

Documents are turned into ids, ended by a separator, and laid out over
sequences of ``capacity`` ids. Whole sequences are cut off the front of long
documents. The rest is gathered until it fills ``GROUP`` windows and dealt to
them by Karmarkar-Karp multiway differencing: the two partial partitions with
the largest imbalance are merged so that the heavy windows of one meet the
light windows of the other, until one partition with near-equal windows is
left. What then stands over the capacity of a window is cut off and fills the
windows that lack a few ids; what still exceeds the capacity of all opens
another window. So the sequences of a task have less room to spare than one of
them holds.

Each task packs the documents of its own partition, with no shuffle and with
memory for one group of windows and its longest document.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

#: Ids in a sequence.
CAPACITY = 4096

#: Windows filled at a time.
GROUP = 32

#: Words whose ids a worker remembers before it forgets them all.
MAX_WORDS = 400_000

#: Texts encoded together.
BLOCK = 250

#: Words encoded together; the tokenizer needs far more memory for them than their ids take.
WORDS = 1000

#: Stands between words that are encoded together; a control character, so a token of its own.
MARK = "\x01"

#: Steps of a tokenizer that reads lower case and takes letters and digits apart from other signs.
LETTERS_APART = {
    "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}

#: Characters outside Latin-1 and common punctuation: some combine, or change case by their neighbours.
UNCOMMON = re.compile("[^\x00-\xff\u2010-\u2027\u20ac]")

#: A full stop or comma alone between a letter or digit and white space or the end.
STOP, COMMA = (re.compile(rf"{sign}(?<=[0-9a-zß-öø-ÿ]{sign})(?![^ \n])") for sign in (r"\.", ","))

#: Words of lower-case Latin-1 letters between single spaces: those steps only spell their letters as bytes.
PLAIN = re.compile("[a-zß-öø-ÿ]+(?: [a-zß-öø-ÿ]+)*")
SPELLING = {ord(letter): ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(letter)[0][0] for letter in "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"}

#: Sequences that one task may number.
TASK_SEQUENCES = 1 << 36


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def takes_letters_apart(definition: dict) -> bool:
    """Whether a tokenizer has the steps of ``LETTERS_APART`` and marks the last token of every plain word."""
    model = definition["model"]
    suffix = model.get("end_of_word_suffix")
    return bool(
        all(definition.get(name) == step for name, step in LETTERS_APART.items())
        and all(token["special"] for token in definition.get("added_tokens", []))
        and suffix
        and all(spelling[-1] + suffix in model["vocab"] for spelling in SPELLING.values())
    )


class WordEncoder(dict):
    """Ids of texts under a tokenizer that drops white space.

    Such a tokenizer treats each word alone, so words are encoded once and then looked up.
    If it also reads lower case and takes letters apart from other signs, so does the table of
    words, which then needs one entry for "Word", "word," and "word.".
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        parts = json.loads(definition)
        self.letters_apart = takes_letters_apart(parts)
        if self.letters_apart:
            self.plain = Tokenizer(self.tokenizer.model)
            self.plain.pre_tokenizer = WhitespaceSplit()
            vocabulary, suffix = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"]
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def ids(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word; all are encoded as one text."""
        text = " ".join(words)
        if self.letters_apart and PLAIN.fullmatch(text):
            found = self.plain.encode_batch_fast([text.translate(SPELLING)], add_special_tokens=False)
            ids = np.array(found[0].ids, np.uint32)
            ends = starts = np.flatnonzero(self.ends_word[ids]) + 1
        else:
            found = self.tokenizer.encode_batch_fast([f" {MARK} ".join(words)], add_special_tokens=False)
            ids = np.array(found[0].ids, np.uint32)
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids))
            starts = ends + 1
        packed = ids.tobytes()
        return (packed[start:end] for start, end in zip([0, *(4 * starts).tolist()], (4 * ends).tolist()))

    def learn(self, words: set[str]) -> None:
        """Encode unknown words, some in each call."""
        new = [word for word in words if word not in self]
        if len(self) + len(new) > MAX_WORDS:
            self.clear()
            new = list(words)
        marked = [word for word in new if MARK in word]
        if marked:
            new = [word for word in new if MARK not in word]
        new.sort(key=lambda word: PLAIN.fullmatch(word) is None)  # plain words together
        for at in range(0, len(new), WORDS):
            some = new[at : at + WORDS]
            self.update(zip(some, self.ids(some)))
        for word in marked:
            self[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()

    def words(self, text: str) -> list[str]:
        """Parts of a text that have the same ids, one after the other, as the whole."""
        if self.letters_apart:
            if not UNCOMMON.search(text):
                text = text.lower()
            text = COMMA.sub(" ,", STOP.sub(" .", text))
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        for at in range(0, len(texts), BLOCK):
            block = [self.words(text) for text in texts[at : at + BLOCK]]
            self.learn(set().union(*block))
            for words in block:
                yield b"".join(map(self.__getitem__, words))


def balanced_windows(lengths: list[int], windows: int) -> list[list[int]]:
    """Deal items to ``windows`` near-equal windows by multiway differencing: item numbers by window."""
    order = count()
    heap = []
    for item, length in enumerate(lengths):
        slots = [(length, [item])] + [(0, [])] * (windows - 1)
        heap.append((-length, next(order), slots))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        merged = sorted(((a + b, x + y) for (a, x), (b, y) in zip(one, reversed(other))), key=lambda slot: -slot[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], next(order), merged))
    return [items for _, items in heap[0][2]] if heap else []


#: A piece: number of its document, first id in it, length.
Piece = tuple[int, int, int]


def fill_windows(pieces: list[Piece], windows: int, capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Balanced windows cut to ``capacity``, and the pieces for which there was no room."""
    dealt = [[pieces[i] for i in items] for items in balanced_windows([p[2] for p in pieces], windows)]
    spare: list[Piece] = []
    for window in dealt:
        over = sum(p[2] for p in window) - capacity
        while over > 0:
            doc, start, length = window.pop()
            keep = max(0, length - over)
            if keep:
                window.append((doc, start, keep))
            spare.append((doc, start + keep, length - keep))
            over -= length - keep
    for window in dealt:
        room = capacity - sum(p[2] for p in window)
        while room > 0 and spare:
            doc, start, length = spare.pop()
            taken = min(room, length)
            window.append((doc, start, taken))
            if taken < length:
                spare.append((doc, start + taken, length - taken))
            room -= taken
    return [window for window in dealt if window], spare


def packed_windows(documents: Iterator[tuple[object, bytes]], capacity: int = CAPACITY, group: int = GROUP) -> Iterator[list[tuple[object, bytes, int, int]]]:
    """Windows of (document id, all its ids, first id of the piece, length)."""
    held: dict[int, tuple[object, bytes]] = {}
    pieces: list[Piece] = []
    waiting = 0

    def drawn(windows: list[list[Piece]]) -> Iterator[list[tuple[object, bytes, int, int]]]:
        for window in windows:
            yield [(*held[doc], start, length) for doc, start, length in window]

    for number, (doc_id, ids) in enumerate(documents):
        total = len(ids) // 4
        whole = total - total % capacity
        for start in range(0, whole, capacity):
            yield [(doc_id, ids, start, capacity)]
        if whole == total:
            continue
        held[number] = (doc_id, ids)
        pieces.append((number, whole, total - whole))
        waiting += total - whole
        if waiting >= group * capacity:
            full, pieces = fill_windows(pieces, group, capacity)
            yield from drawn(full)
            held = {doc: held[doc] for doc, _, _ in pieces}
            waiting = sum(length for _, _, length in pieces)
    while pieces:
        full, pieces = fill_windows(pieces, max(1, -(-sum(p[2] for p in pieces) // capacity)), capacity)
        yield from drawn(full)


def pack_documents(
    df: DataFrame,
    tokenizer: str | None = None,
    separator: int = 2,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every whole text into sequences of at most ``capacity`` ids, one row per piece of a document.

    Columns: ``id_col``, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens`` (ids of the whole document, its separator included), ``sequence_id``,
    ``offset`` (place in the sequence, without gaps from 0) and ``ids`` (binary,
    little-endian unsigned 32-bit integers).

    ``tokenizer`` is the path of a tokenizer definition that drops white space; its content, of
    a few megabytes, is sent to the workers once. A NULL or empty text is the separator alone. Repeated
    rows are packed once each; other columns are ignored. Which documents share a sequence
    depends on the partitions of ``df``, so pack a stored table, not a fresh shuffle.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())
    schema = T.StructType(
        [df.schema[id_col]]
        + [T.StructField(name, T.LongType(), False) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("ids", T.BinaryType(), False)]
    )
    id_type = df.select(id_col).schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        end = array("I", [separator]).tobytes()

        def documents() -> Iterator[tuple[object, bytes]]:
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK):  # so that few texts are held as strings
                    block = batch.slice(at, BLOCK)
                    texts = [text or "" for text in block.column(1).to_pylist()]
                    for doc_id, ids in zip(block.column(0), encoder.encode(texts)):
                        yield doc_id.as_py(), ids + end

        sequence = TaskContext.get().partitionId() * TASK_SEQUENCES
        rows: list[tuple] = []
        arrow_id = pa_type(id_type)
        for window in packed_windows(documents(), capacity):
            offset = 0
            for doc_id, ids, start, length in window:
                rows.append((doc_id, start, length, len(ids) // 4, sequence, offset, ids[4 * start : 4 * (start + length)]))
                offset += length
            sequence += 1
            if len(rows) >= 2000:
                yield _batch(rows, arrow_id, schema.names)
                rows = []
        if rows:
            yield _batch(rows, arrow_id, schema.names)

    return df.select(id_col, text_col).mapInArrow(pack, schema)


def pa_type(schema: T.StructType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(schema[0].dataType)


def _batch(rows: list[tuple], id_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    types = [id_type, *[pa.int64()] * 5, pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), types)], names=names)


_ENCODERS: dict[int, WordEncoder] = {}


def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, shared by its tasks."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]
