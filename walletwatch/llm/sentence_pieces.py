"""Encoding and decoding texts with a SentencePiece vocabulary of the merge kind.

Such a vocabulary joins neighbouring parts of a text, best score first and leftmost among
equals, whenever the joined part is a piece. The ids of a text follow from a table with one
entry per prefix: the last token of that prefix's own encoding. There is exactly one. An
automaton over all pieces finds those that end at a place, and a piece is the last token if
the token before it is one that may stand to its left: the merges of both, run side by side,
must never join the parts that meet at their border. The ids are then read off the table from
the end of the text.

No piece runs from a letter into a space, so a text is encoded word by word and words met
lately are remembered. Characters outside the vocabulary become the tokens of their bytes.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from walletwatch.llm.bpe import Remembered, once, slices

#: Stands for a space within pieces.
SPACE = "▁"

#: Words in one table of remembered ones.
MAX_WORDS = 400_000

#: Pairs of tokens whose verdict a worker remembers before it forgets them all.
MAX_PAIRS = 600_000

#: Worse than every rank.
NEVER = 1 << 40


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabulary:
    """Pieces of a model file by id: ``ranks`` orders the joinable ones, equal scores alike; ``surfaces`` has every id's bytes."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        if library.encode_as_pieces(" ａ ") != [SPACE * 2, *library.encode_as_pieces("ａ")[1:], SPACE]:
            raise ValueError("the model must keep texts as they are, with one space put before them")
        self.end, self.unknown = library.eos_id(), library.unk_id()
        size = library.get_piece_size()
        texts = library.id_to_piece(list(range(size)))
        plain = [i for i in range(size) if not (library.is_control(i) or library.is_byte(i) or library.is_unknown(i) or library.is_unused(i))]
        scores = library.get_score(plain)
        places = {score: place for place, score in enumerate(sorted(set(scores), reverse=True))}
        self.ids = {texts[i]: i for i in plain}
        self.ranks = {texts[i]: places[score] for i, score in zip(plain, scores)}
        self.surfaces = [b""] * size
        self.byte_ids = {}
        for i in range(size):
            if library.is_byte(i):
                byte = int(texts[i][3:5], 16)
                self.byte_ids[byte], self.surfaces[i] = i, bytes([byte])
            elif library.is_unknown(i):
                self.surfaces[i] = library.decode([i]).encode()
        for text, i in self.ids.items():
            self.surfaces[i] = text.replace(SPACE, " ").encode()
        self.surface_array = pa.array(self.surfaces, pa.binary())
        self.silent = np.array([not surface for surface in self.surfaces])
        #: Ids whose text starts with a space.
        self.spaced = {i for text, i in self.ids.items() if text.startswith(SPACE)}
        if any(re.search(f"[^{SPACE}]{SPACE}", text) for text in self.ids):
            raise ValueError("a piece of the model holds a space after a letter")


#: The merges that build a token: rank of each, and the part it leaves at the token's edge.
Merges = list[tuple[int, str]]


class PrefixEncoder:
    """Whole texts to ids by the table of last tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ranks = vocabulary.ranks
        self.matches = ahocorasick.Automaton()
        #: For each token the merges seen from its left and from its right edge.
        self.left: dict[int, Merges] = {}
        self.right: dict[int, Merges] = {}
        for text, i in vocabulary.ids.items():
            merges = self.merges_of(text)
            if merges is not None:  # else its own parts are joined otherwise, and it stands in no encoding
                self.left[i] = [(NEVER, text[0]), *((rank, first) for rank, first, _ in merges)]
                self.right[i] = [(NEVER, text[-1]), *((rank, last) for rank, _, last in merges)]
                self.matches.add_word(text, (i, len(text)))
        self.matches.make_automaton()
        self.lengths = {i: len(text) for text, i in vocabulary.ids.items()}
        self.verdicts: dict[int, bool] = {}
        self.words = Remembered(lambda word: array("i", self.encode_word(SPACE + word)).tobytes(), MAX_WORDS)

    def merges_of(self, text: str) -> list[tuple[int, str, str]] | None:
        """Rank, first part and last part after each merge of ``text``; None if it doesn't become one part."""
        parts, merges = list(text), []
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), place) for place, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            merges.append((rank, parts[0], parts[-1]))
        return merges

    def compatible(self, one: int, other: int) -> bool:
        """Whether the merges of two neighbouring tokens leave the border between them alone."""
        verdict = self.border_holds(self.right[one], self.left[other])
        if len(self.verdicts) >= MAX_PAIRS:
            self.verdicts.clear()
        self.verdicts[one << 32 | other] = verdict
        return verdict

    def border_holds(self, before: Merges, after: Merges) -> bool:
        at, to = 0, 0
        while True:
            next_before = before[at + 1][0] if at + 1 < len(before) else NEVER
            next_after = after[to + 1][0] if to + 1 < len(after) else NEVER
            joined = self.ranks.get(before[at][1] + after[to][1], NEVER)
            # Among equal ranks the leftmost goes first: merges of the left token, the border, the right token.
            if joined < next_before and joined <= next_after and joined < NEVER:
                return False
            if next_before == next_after == NEVER:
                return True
            if next_before <= next_after:
                at += 1
            else:
                to += 1

    def encode_word(self, text: str) -> list[int]:
        """Ids of a text in which spaces are written as in the pieces."""
        # By the place of a prefix's last character; 0 where no known character ends, and at -1 for the empty prefix.
        last, lengths, verdicts = [0] * (len(text) + 1), self.lengths, self.verdicts
        for end, (token, length) in self.matches.iter(text):
            if not last[end]:
                before = last[end - length]
                if before:
                    holds = verdicts.get(before << 32 | token)
                    if holds is None:
                        holds = self.compatible(before, token)
                    if not holds:
                        continue
                last[end] = token
        ids, at = [], len(text) - 1
        while at >= 0:
            token = last[at]
            if token:
                ids.append(token)
                at -= lengths[token]
            else:
                ids += [self.vocabulary.byte_ids[byte] for byte in reversed(text[at].encode())]
                at -= 1
        ids.reverse()
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, its end id included, as 32-bit integers."""
        end = array("i", [self.vocabulary.end]).tobytes()
        if not text:
            return end
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":  # a run of spaces belongs to the word after it
            words = [run[1:].replace(" ", SPACE) for run in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ")
        return b"".join(map(self.words.__getitem__, words)) + end


def _replace_each(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _replace_each)


def texts_of(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The text that each list of ids stands for."""
    starts = ids.offsets.to_numpy()
    flat = ids.values[starts[0] : starts[-1]]
    starts = starts - starts[0]
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts), vocabulary.surface_array.take(flat)), b"").to_pylist()
    shown = (surface.decode("utf-8", "replace-each-byte") if surface is not None else None for surface in joined)
    numbers, texts = flat.to_numpy(), []
    for row, text in enumerate(shown):
        own = numbers[starts[row] : starts[row + 1]]
        silent = np.flatnonzero(vocabulary.silent[own])
        if len(silent) and silent[0] < len(own) - 1:  # bytes on both sides of a control id are no character
            runs = (b"".join(map(vocabulary.surfaces.__getitem__, run)) for run in np.split(own, silent))
            text = "".join(run.decode("utf-8", "replace-each-byte") for run in runs)
            own = np.delete(own, silent)
        texts.append(text[1:] if len(own) and own[0] in vocabulary.spaced else text)
    return pa.array([text if valid else None for text, valid in zip(texts, ids.is_valid().to_pylist())], pa.string())


def encode_pieces(df: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """Encode every whole text: columns ``id_col`` and ``ids`` (array of ints, closed by the end id).

    With ``decode`` a third column, ``text``, has what the ids decode to, at the price of no other
    pass. ``model`` is the path of a merge-type model file that leaves texts as they are; its content,
    under a megabyte, is sent to the workers once. A NULL or empty text is the end id alone.
    Rows are encoded one by one, so repeated ids and rows give repeated results; other columns
    are ignored.
    """
    with open(model or default_model(), "rb") as file:
        content = df.sparkSession.sparkContext.broadcast(file.read())
    fields = [df.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType()))] + [T.StructField("text", T.StringType())] * decode
    names = [id_col, "ids"] + ["text"] * decode

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once(("pieces", hash(content.value)), lambda: PrefixEncoder(Vocabulary(content.value)))
        for batch in slices(batches):
            packed = [encoder.encode(text.as_py() or "") for text in batch.column(1)]
            ends = pa.array(accumulate((len(ids) // 4 for ids in packed), initial=0), pa.int32())
            ids = pa.ListArray.from_arrays(ends, pa.Array.from_buffers(pa.int32(), ends[-1].as_py(), [None, pa.py_buffer(b"".join(packed))]))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids] + [texts_of(ids, encoder.vocabulary)] * decode, names=names)

    return df.select(id_col, text_col).mapInArrow(encode, T.StructType(fields))


def decode_pieces(df: DataFrame, model: str | None = None, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Decode ids into texts: columns ``id_col``, ``ids`` and ``text``.

    The space put before a text when it was encoded is taken away again, control ids vanish, and
    each byte that is part of no character becomes U+FFFD. NULL ids give a NULL text, empty
    ids an empty one; an id outside the vocabulary fails.
    """
    with open(model or default_model(), "rb") as file:
        content = df.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = once(("surfaces", hash(content.value)), lambda: Vocabulary(content.value))
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, texts_of(batch.column(1), vocabulary)], names=[id_col, "ids", "text"])

    fields = [df.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("text", T.StringType())]
    return df.select(id_col, F.col(ids_col).cast("array<int>").alias("ids")).mapInArrow(decode, T.StructType(fields))
