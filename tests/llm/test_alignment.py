"""SentencePiece tokens and token alignment against the libraries and a plain version."""

import hashlib
import random
from array import array
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from walletwatch.llm import alignment, queries, sentence_pieces
from walletwatch.llm.sentence_pieces import PrefixEncoder, Vocabulary, decode_pieces, encode_pieces

# Texts made up for the test: white space of all kinds, marks the vocabularies use themselves, and long ones.
TEXTS = ["The cat's  hat,\n\n  won't fit. ", None, "", " ", "é　ß 漢字 😀 ́x" * 40, "a▁b c", "<s> </s> <|endoftext|> <0x0A>\x00", "word " * 30_000, "x" * 3000, "the cat. The cat", "the cat. The cat", "\x1c a\x1c \xa0 b\t c"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=sentence_pieces.default_model())


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, block int")


def test_prefix_table_encodes_like_the_library(library):
    encoder = PrefixEncoder(Vocabulary(open(sentence_pieces.default_model(), "rb").read()))
    letters = [*map(chr, range(127)), *"\x85\xa0 éß漢😀́​٠▁"]
    pieces = list(encoder.vocabulary.ids)
    draw = random.Random(1)
    for n in range(6000):
        text = "".join(draw.choices((letters, "ab  \n='s.the", pieces)[n % 3], k=draw.randint(0, 30)))
        assert array("i", encoder.encode(text)).tolist() == library.encode(text, add_eos=True), repr(text)


def test_pieces_of_whole_texts(texts, library):
    expected = {i: library.encode(t or "", add_eos=True) for i, t in enumerate(TEXTS)}
    encoded = encode_pieces(texts, decode=True)
    assert {r.doc_id: (r.ids, r.text) for r in encoded.collect()} == {i: (ids, library.decode(ids)) for i, ids in expected.items()}
    assert {r.doc_id: r.text for r in decode_pieces(encoded.drop("text")).collect()} == {i: library.decode(ids) for i, ids in expected.items()}
    assert encode_pieces(texts.limit(0)).count() == 0


def test_decoding_any_ids(spark, library):
    draw = random.Random(2)
    lists = [[draw.choice((draw.randrange(3, 259), draw.randrange(32_000), 0, 2, 259)) for _ in range(draw.randint(0, 9))] for _ in range(400)]
    rows = spark.createDataFrame([*enumerate(lists), (-1, None)], "doc_id long, ids array<long>")
    assert {r.doc_id: r.text for r in decode_pieces(rows).collect()} == {-1: None} | {i: library.decode(ids) for i, ids in enumerate(lists)}


def plain_alignment(texts):
    """All of the operator's columns from whole texts, with a link for each pair of tokens that overlap."""
    first, second = alignment.default_tokenizers()
    a, b = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    a.encode_special_tokens = True
    alphabet = alignment.byte_alphabet()
    rows = []
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        spelt_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
        spelt_b = [bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(spelt_a) == b"".join(spelt_b) == b" " + text.encode():
            rows.append(([], [], [], ""))
            continue
        spans = []
        for spelt in (spelt_a, spelt_b):
            ends = [0]
            for token in spelt:
                ends.append(ends[-1] + len(token))
            spans.append(list(zip(ends, ends[1:])))
        links = [(x, y) for x, (p, q) in zip(ids_a, spans[0]) for y, (r, s) in zip(ids_b, spans[1]) if p < s and r < q] if len(text) < 5000 else None
        groups = []
        borders = [0, *sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})]
        if links is not None:
            for low, high in zip(borders, borders[1:]):
                sides = [",".join(str(i) for i, (p, q) in zip(ids, span) if low <= p and q <= high) for ids, span in zip((ids_a, ids_b), spans)]
                groups.append("|".join(sides))
        rows.append((ids_a, ids_b, links, ";".join(groups)))
    counts = Counter(link for _, _, links, _ in rows for link in links)
    best = {y: max(n for (_, z), n in counts.items() if z == y) for _, y in counts}
    return [
        (len(x), len(y), groups.count("|"), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links), groups)
        for x, y, links, groups in rows
    ]


def test_alignment_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", 50)  # many blocks
    draw = random.Random(4)
    kept = [t for t in TEXTS if len(t or "") < 3500]
    kept += ["".join(draw.choices([" the", "ing", "  ", "\n", "é", "’s", " don't", "123", ",", "▁"[: draw.random() < 0.01], "\xa0 "], k=draw.randint(1, 30))) for _ in range(150)]
    rows = spark.createDataFrame(list(enumerate(kept)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(rows).collect()}
    assert got == dict(enumerate(plain_alignment(kept)))


def test_new_words_are_aligned_many_at_once(monkeypatch):
    byte_level, pieces = alignment.default_tokenizers()
    with open(byte_level, encoding="utf-8") as one, open(pieces, "rb") as other:
        content = one.read(), other.read()
    together, alone = alignment.Aligner(*content), alignment.Aligner(*content)
    calls, align = [], together.align
    monkeypatch.setattr(together, "align", lambda *args: calls.append(args) or align(*args))
    draw = random.Random(6)
    # Made up for the test; the mark in some words is one that their tokens do not spell.
    words = {"".join(draw.choices(["the", "ing", "é", "漢", "'s", "123", "&&", ".\n", "▁"[: draw.random() < 0.01]], k=draw.randint(0, 9))) for _ in range(25_000)}
    together.learn(words)
    assert together.words.keys() == words and len(calls) <= 6

    def shown(aligner, word):
        groups, links, *counts = aligner.words[word] or ("", b"")
        pairs = list(aligner.numbers)
        return groups, [pairs[number] for number in array("i", links)], counts

    for word in [*sorted(words)[:300], *sorted(word for word in words if "▁" in word)[:20]]:
        alone.learn({word})
        assert shown(together, word) == shown(alone, word), repr(word)


def test_alignment_of_nothing(spark, texts):
    assert alignment.align_documents(texts.limit(0)).count() == 0
    only = alignment.align_documents(texts.where("doc_id = 1")).first()
    assert tuple(only) == (1, 0, 0, 0, 0, 0, 0, "")


def test_digests_of_a_data_folder(spark, texts, scratch, library):
    texts.write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in queries.piece_round_trip(spark, scratch).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_eos=True)
        expected = (len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids))))
        assert tuple(rows[i])[1:] == expected
    shown = {r.doc_id: r.groups_sha256 for r in queries.aligned_tokens(spark, scratch).collect()}
    whole = {r.doc_id: r.groups for r in alignment.align_documents(texts).collect()}
    assert shown == {i: hashlib.sha256(g.encode()).hexdigest() if g else "" for i, g in whole.items()}
