"""Alignment of two tokenizers' tokens over the same texts.

A byte-level tokenizer (A) and one of the SentencePiece kind (B) cut a text at different places.
Where both end a token at the same byte, the text falls into groups that can be compared: the
running byte ends of each side are marked, and the marks common to both are the borders of the
groups. Within a group, tokens that share bytes are linked. How often an A id and a B id are
linked in the whole corpus tells which A token stands for a B token best.

Both tokenizers start anew at a space after a letter, so texts are aligned word by word. New
words are aligned many at once, and words met lately are remembered. Documents are gathered
into blocks that number the pairs of ids they hold; only the pairs of a block, not those of each
document, are counted and looked up over the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, compress, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from walletwatch.llm.bpe import once, slices
from walletwatch.llm.packing import pa_type
from walletwatch.llm.stored import stored

#: Words whose alignment a worker remembers before it forgets them all, and the longest remembered.
MAX_WORDS = 400_000
LONGEST = 64

#: New words aligned at once, which bounds the memory for them.
PORTION = 10_000

#: Pairs of ids, each counted once per document, after which a block is closed.
BLOCK_PAIRS = 3_000_000

#: Numbered pairs of ids after which a new block numbers them anew.
MAX_NUMBERS = 1_000_000

#: Starts at each space after a character that no tokenizer takes for white space.
WORDS = re.compile(r" (?:[^ ]|(?<=\s) )*")


def default_tokenizers() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones for themselves, the rest from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(byte): byte for byte in shown} | {chr(0x100 + place): byte for place, byte in enumerate(hidden)}


#: Groups as text, each closed by a semicolon, numbered links, tokens of A and of B, groups; None where the tokens do not spell the word.
Aligned = tuple[str, bytes, int, int, int] | None


def joined(strings: pa.Array, ends: np.ndarray) -> pa.Array:
    """Neighbouring strings as one, up to each of the places in ``ends``."""
    _, offsets, content = strings.buffers()
    borders = np.frombuffer(offsets, np.int64)[np.concatenate([[0], ends])]
    return pa.Array.from_buffers(strings.type, len(ends), [None, pa.py_buffer(borders), content])


class Aligner:
    """Aligns words; links are numbered by their pair of ids."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        alphabet = byte_alphabet()
        tokens = {i: bytes(map(alphabet.get, token)) for token, i in self.a.get_vocab().items() if all(c in alphabet for c in token)}
        self.a_bytes = pa.array([tokens.get(i, b"") for i in range(max(self.a.get_vocab().values()) + 1)], pa.large_binary())
        self.b = SentencePieceProcessor(model_proto=pieces)
        names = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        surfaces = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.b_bytes = pa.array(surfaces, pa.large_binary())
        #: Each id as it stands in a group: before another id of its side, last of A and last of B.
        self.shown = pa.array([f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"], pa.large_string())
        self.words: dict[str, Aligned] = {}
        self.numbers: dict[int, int] = {}

    def learn(self, words: set[str]) -> None:
        """Align unknown words, each of which follows a space."""
        new = list(words - self.words.keys())
        if len(self.words) + len(new) > MAX_WORDS:
            self.words.clear()
            new = list(words)
        for at in range(0, len(new), PORTION):
            some = new[at : at + PORTION]
            ours = self.a.encode_batch_fast([" " + word for word in some], add_special_tokens=False)
            theirs = self.b.encode(some, num_threads=1)
            self.align(some, [found.ids for found in ours], [ids or [self.b.piece_to_id("▁")] for ids in theirs])

    def renumber(self) -> None:
        """Between blocks, forget the numbers of pairs, and the words that hold them, if they are many."""
        if len(self.numbers) > MAX_NUMBERS:
            self.numbers.clear()
            self.words.clear()

    def align(self, words: list[str], ids_a: list[list[int]], ids_b: list[list[int]]) -> None:
        """Remember how the tokens of each word line up. All words are laid end to end and aligned at once."""
        last_a, last_b = (np.cumsum(list(map(len, ids))) for ids in (ids_a, ids_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        bytes_a, bytes_b = self.a_bytes.take(pa.array(a)), self.b_bytes.take(pa.array(b))
        whole = pa.array([f" {word}".encode() for word in words], pa.large_binary())
        spelt = pc.and_(pc.equal(joined(bytes_a, last_a), whole), pc.equal(joined(bytes_b, last_b), whole)).to_pylist()
        if not all(spelt):
            self.words.update((word, None) for word, fits in zip(words, spelt) if not fits)
            if any(spelt):
                self.align(*(list(compress(values, spelt)) for values in (words, ids_a, ids_b)))
            return

        # By byte: 1 where a token of A ends, 2 where one of B does, 3 where both do and a group ends.
        ends_a, ends_b = (np.cumsum(pc.binary_length(spellings).to_numpy()) for spellings in (bytes_a, bytes_b))
        marks = np.zeros(ends_a[-1] + 1, np.int8)
        marks[ends_a] = 1
        marks[ends_b] += 2
        # Two tokens that share bytes do so up to the end of one of them, so each end closes one link.
        ends = np.flatnonzero(marks)
        closed_a, closed_b, closed = marks[ends] & 1, marks[ends] >> 1, marks[ends] == 3
        pairs, links = np.unique(a[np.cumsum(closed_a) - closed_a] << 32 | b[np.cumsum(closed_b) - closed_b], return_inverse=True)
        numbers = np.array([self.numbers.setdefault(pair, len(self.numbers)) for pair in pairs.tolist()], np.int32)
        last_link = np.searchsorted(ends, ends_a[last_a - 1]) + 1
        groups = np.diff(np.cumsum(closed)[last_link - 1], prepend=0)

        # Ids as text, group by group, those of A first.
        final_a, final_b = marks[ends_a] == 3, marks[ends_b] == 3
        order = np.argsort(np.concatenate([2 * (np.cumsum(final_a) - final_a), 2 * (np.cumsum(final_b) - final_b) + 1]), kind="stable")
        texts = joined(self.shown.take(pa.array(np.concatenate([3 * a + final_a, 3 * b + 2 * final_b])[order])), last_a + last_b)

        packed, borders = numbers[links].tobytes(), [0, *(4 * last_link).tolist()]
        own_links = (packed[start:end] for start, end in pairwise(borders))
        self.words.update(zip(words, zip(texts.to_pylist(), own_links, map(len, ids_a), map(len, ids_b), groups.tolist())))


def words_of(text: str) -> list[str]:
    """The words of a text without the space before each; white space next to a space stays in its word."""
    words = text.split(" ")
    if all(word and not word[0].isspace() and not word[-1].isspace() for word in words):
        return words
    return [word[1:] for word in WORDS.findall(" " + text)]


def align_documents(
    df: DataFrame,
    tokenizers: tuple[str, str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    show: Callable[[str], str] = str,
) -> DataFrame:
    """Align both tokenizers over every whole text, one row each.

    Columns: ``id_col``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the links whose
    pair of ids is linked as often in the corpus as any pair with the same B id; ``count_sum``, those
    numbers summed over the links; and ``groups``, for example ``5,6|9;7|3,4``: ids of A, a bar and
    ids of B for each group. ``show`` may shorten that text before it is stored.

    ``tokenizers`` are the paths of a byte-level definition and of a model that puts a space before
    a text; both get that space. A text that is NULL, empty or not spelt by its tokens (one that
    holds U+2581) has no tokens: zeros and an empty ``groups``. Rows are aligned one by one, so repeated
    rows count each time; other columns are ignored.
    """
    byte_level, pieces = tokenizers or default_tokenizers()
    with open(byte_level, encoding="utf-8") as one, open(pieces, "rb") as other:
        content = df.sparkSession.sparkContext.broadcast((one.read(), other.read()))
    counts = ["n_a", "n_b", "n_groups"]
    schema = T.StructType(
        [T.StructField("block", T.LongType()), T.StructField("key", df.schema[id_col].dataType)]
        + [T.StructField(name, T.LongType()) for name in counts]
        + [T.StructField("groups", T.StringType())]
        + [T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("links", "times", "a", "b")]
    )
    key_type = pa_type(T.StructType([df.schema[id_col]]))
    types = [pa.int64(), key_type, *[pa.int64()] * 3, pa.string(), *[pa.list_(pa.int32())] * 4]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = once(("align", hash(content.value)), lambda: Aligner(*content.value))
        block = TaskContext.get().partitionId() << 32
        totals, held = np.zeros(0, np.int64), 0

        def rows(columns: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, types)], names=schema.names)

        def summary() -> pa.RecordBatch:
            """The pairs of the block as one row: numbers, how often each is linked, and both ids."""
            found = np.flatnonzero(totals)
            pairs = np.fromiter(aligner.numbers, np.int64, len(aligner.numbers))[found]
            return rows([[block], [None], [None], [None], [None], [None], [found], [totals[found]], [pairs >> 32], [pairs & 0xFFFFFFFF]])

        for batch in slices(batches):
            texts = [words_of(text) if text else [] for text in batch.column(1).to_pylist()]
            words = set().union(*texts)
            aligner.learn(words)
            if len(totals) < len(aligner.numbers):
                totals = np.concatenate([totals, np.zeros(len(aligner.numbers) + 100_000 - len(totals), np.int64)])
            out = []
            for key, text in zip(batch.column(0).to_pylist(), texts):
                found = [aligner.words[word] for word in text]
                if not found or None in found:
                    out.append((block, key, 0, 0, 0, "", [], [], None, None))
                    continue
                links, times = np.unique(np.frombuffer(b"".join(map(itemgetter(1), found)), np.int32), return_counts=True)
                totals[links] += times
                held += len(links)
                sums = (sum(map(itemgetter(place), found)) for place in (2, 3, 4))
                out.append((block, key, *sums, show("".join(map(itemgetter(0), found))[:-1]), links, times, None, None))
            for word in words:
                if len(word) > LONGEST:
                    del aligner.words[word]
            yield rows(list(zip(*out)))
            if held >= BLOCK_PAIRS:
                yield summary()
                block, held = block + 1, 0
                totals[:] = 0
                aligner.renumber()
        if held:
            yield summary()
        aligner.renumber()

    found = stored(df.select(id_col, text_col).mapInArrow(align, schema), "alignments")
    return weigh_links(found.where("a is null"), found.where("a is not null")).withColumnRenamed("key", id_col)


def weigh_links(documents: DataFrame, blocks: DataFrame) -> DataFrame:
    """Give the links of each document the corpus-wide counts of their pairs, block by block."""
    pairs = blocks.select("block", F.explode(F.arrays_zip("links", "times", "a", "b")).alias("pair")).select("block", "pair.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("times").alias("count"))
    totals = totals.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))
    weights = pairs.join(totals, ["a", "b"]).select(F.col("block").alias("of_block"), "links", "count", "best")
    names = ["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    kinds = {field.name: field for field in documents.schema}
    schema = T.StructType([kinds.get(name, T.StructField(name, T.LongType())) for name in names])

    def weigh(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        numbers = pairs["links"].to_numpy()
        count, best = (np.zeros(numbers.max(initial=-1) + 1, np.int64) for _ in range(2))
        count[numbers], best[numbers] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
        links, times = (pc.list_flatten(texts[name]).to_numpy() for name in ("links", "times"))
        ends = np.cumsum(pc.list_value_length(texts["links"]).to_numpy())

        def per_text(values: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends], prepend=0))

        sums = {"n_links": per_text(times), "n_best": per_text(times * best[links]), "count_sum": per_text(times * count[links])}
        return pa.table([sums[name] if name in sums else texts[name] for name in names], names=names)

    kept = documents.select("block", "links", "times", *(name for name in names if name in documents.columns))
    return kept.groupBy("block").cogroup(weights.groupBy("of_block")).applyInArrow(weigh, schema)
