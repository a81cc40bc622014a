"""Encoding, packing and token counts against plain versions and exact round trips."""

import json
import random
from array import array
from collections import defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from walletwatch.llm import bpe, packing, queries
from walletwatch.llm.token_counts import count_tokens

TEXTS = [(1, "The cat's  hat,\n\n  won't fit."), (2, None), (3, ""), (4, "é　ß 漢字 😀 ́x" * 40), (5, "word " * 30_000), (5, "word " * 30_000), (None, " lead and trail ")]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in TEXTS], "doc_id long, text string, ids string, length int")


@pytest.fixture(scope="module")
def reference():
    with open(bpe.default_vocabulary(), "rb") as file:
        ranks = bpe.read_ranks(file.read())
    return tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), ranks


def test_transducer_encodes_like_plain_merges(reference):
    plain, ranks = reference
    encoder = bpe.Encoder(ranks)
    encoder.transducer.max_states = 500  # starts anew many times
    letters = [*map(chr, range(32, 127)), *"\t\n\r\x1c\x85\xa0 éß漢😀́​٠"]
    draw = random.Random(1)
    for n in range(4000):
        text = "".join(draw.choices(letters if n % 2 else "ab  \n='s.the", k=draw.randint(0, 50)))
        assert array("I", encoder.encode(text)).tolist() == plain.encode_ordinary(text), repr(text)


def test_encoding_and_decoding_whole_texts(spark, texts, reference):
    rows = bpe.decode_documents(bpe.encode_documents(texts)).collect()
    expected = sorted((t or "", reference[0].encode_ordinary(t or "")) for _, t in TEXTS)
    assert sorted((r.text, array("I", r.ids).tolist()) for r in rows) == expected


def test_decoder_keeps_unfinished_characters(reference):
    plain, ranks = reference
    decoder = bpe.StreamingDecoder({rank: token for token, rank in ranks.items()})
    assert "".join(decoder.feed([i]) for i in plain.encode_ordinary("漢字 😀é")) + decoder.feed([], last=True) == "漢字 😀é"


def test_packing_covers_every_id_once(texts):
    plain = Tokenizer.from_file(packing.default_tokenizer())
    plain.encode_special_tokens = True
    rows = packing.pack_documents(texts.where("doc_id is not null").dropDuplicates(["doc_id"]), capacity=64).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        documents[r.doc_id].append((r.start, r.doc_tokens, array("I", r.ids).tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in TEXTS[:5]:
        pieces = sorted(documents[doc_id])
        ids = [i for _, _, part in pieces for i in part]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(total == len(ids) for _, total, _ in pieces)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_new_words_are_encoded_in_portions(monkeypatch):
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    sizes, ids = [], encoder.ids
    monkeypatch.setattr(encoder, "ids", lambda words: sizes.append(len(words)) or ids(words))
    text = " ".join(f"w{n:x}ord" for n in range(3500)) + " \x01 a\x01b"  # made up for this test
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert [array("I", found).tolist() for found in encoder.encode([text, text])] == [expected] * 2
    assert max(sizes) <= packing.WORDS and 3500 <= sum(sizes) <= 3502


def test_a_word_is_encoded_once_in_any_case_and_before_stops(monkeypatch):
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    new, ids = [], encoder.ids
    monkeypatch.setattr(encoder, "ids", lambda words: new.extend(words) or ids(words))
    text = "Größe, größe größe. GRÖßE\nGröße."
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert [array("I", found).tolist() for found in encoder.encode([text])] == [expected]
    assert sorted(new) == [",", ".", "größe"]


@pytest.mark.parametrize("lower", [True, False])
def test_words_encode_like_whole_texts(lower):
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        definition = json.load(file)
    if not lower:  # a tokenizer that tells capitals from small letters
        definition["normalizer"]["normalizers"].pop()
    encoder = packing.WordEncoder(json.dumps(definition))
    assert encoder.letters_apart == lower
    draw = random.Random(5)
    letters = ["abstHTJ.,' \n", "aeÀßÿ÷×µªº²½.,' \n\xa0\x85\xad\t", "HTWYJhtwyj\u0331\u0308\u030a\u030c., ", "ΣΑσςİıſKÅяЯ漢😀’—…€., \n\x1c\x01s'"]
    texts = ["".join(draw.choices(letters[n % 4], k=draw.randint(0, 40))) for n in range(8000)]  # made up for this test
    expected = [found.ids for found in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [array("I", found).tolist() for found in encoder.encode(texts)] == expected


def test_differencing_balances_windows():
    draw = random.Random(2)
    lengths = [draw.randint(1, 900) for _ in range(300)]
    windows = packing.balanced_windows(lengths, 16)
    sums = [sum(lengths[i] for i in window) for window in windows]
    assert sorted(i for window in windows for i in window) == list(range(300))
    assert max(sums) - min(sums) <= 10


def test_windows_leave_less_room_than_one_holds():
    draw = random.Random(3)
    documents = [(n, b"\0\0\0\0" * draw.randint(1, 700)) for n in range(900)]
    lengths = [sum(part[3] for part in window) for window in packing.packed_windows(iter(documents), 256, 8)]
    assert sum(256 - length for length in lengths) < 256 and max(lengths) == 256


def test_token_counts_stitch_blocks(spark):
    stop, draw = 9, random.Random(4)
    files = {"a": [draw.choice([1, 2, 3, stop]) for _ in range(4000)] + [1] * 3000 + [stop], "b": [stop, stop, 5, 5], "c": []}
    blocks, expected = [], []
    for name, ids in files.items():
        blocks += [(name, at // 2, bytes(array("I", ids[at : at + 2])), "x") for at in range(0, max(1, len(ids)), 2)]
        start = 0
        for number, end in enumerate([i for i, x in enumerate([*ids, stop]) if x == stop]):
            if end < len(ids) or start < len(ids):
                expected.append((name, number, start, end - start))
            start = end + 1
    draw.shuffle(blocks)
    frame = spark.createDataFrame(blocks, "file string, block long, ids binary, size string")
    assert sorted(map(tuple, count_tokens(frame, stop).collect())) == sorted(expected)
    assert count_tokens(frame.limit(0), stop).count() == 0


def test_queries_on_odd_and_empty_tables(spark, odd, texts):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    assert queries.token_round_trip(spark, odd).where(F.col("decoded_sha256").isNull()).count() == 0
    assert queries.packed_sequences(spark, odd).agg(F.countDistinct("doc_id")).first()[0] == documents.agg(F.countDistinct("doc_id")).first()[0]
    assert bpe.decode_documents(bpe.encode_documents(texts.limit(0))).count() == packing.pack_documents(texts.limit(0)).count() == 0
