"""Packing on small made-up texts, compared with the tokenizers library piece by piece."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dropzone.llm import packing

SCHEMA = "doc_id bigint, text string, rank string, length string, offset int"


def expected_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for text in texts]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["the", "été", "x1", "\n\n", "  ", "naïve", "<|endoftext|>", "漢字", "don't", "é́", " ", "12345", "🙂"]
    made = [" ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 5, 300, 2000]))) for _ in range(60)]
    return [*made, made[5], made[5], None, "", " ", "a" * 50_000, " " * 50_000]


def test_every_token_lies_in_one_place(spark, texts):
    docs = spark.createDataFrame([(i, t, "r", "l", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    packed = packing.pack(packing.token_pieces(docs, max_tokens=256), ["doc_id", "start"], max_tokens=256).cache()
    ids = expected_ids(texts)
    found, sequences = defaultdict(dict), defaultdict(list)
    for r in packed.collect():
        assert r.doc_tokens == len(ids[r.doc_id]) and r.length == len(r.ids) // 4
        found[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length, bytes(r.ids)))
    assert {i: [t for _, piece in sorted(pieces.items()) for t in piece] for i, pieces in found.items()} == dict(enumerate(ids))
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _, _ in parts] == [sum(n for _, n, _ in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n, _ in parts) <= 256
    used = sum(map(len, ids))
    assert len(sequences) <= used / 256 * 1.05 + 1
    for r in packing.sequences(packed, max_tokens=256).collect():
        content = b"".join(part for _, _, part in sequences[r.sequence_id])
        assert r.length == len(content) // 4
        assert bytes(r.ids) == content if r.length.bit_count() == 1 else bytes(r.ids) == content.ljust(1024, b"\0")


def test_plan_places_every_length_once():
    rng = random.Random(8)
    for _ in range(200):
        size = rng.choice([1, 7, 64])
        counts = {n: rng.randint(1, 50) for n in range(1, size + 1) if rng.random() < 0.5}
        plan = packing.packing_plan(counts, size)
        placed = Counter()
        for packs, pattern in plan:
            assert packs > 0 and 0 < sum(pattern) <= size
            for length in pattern:
                placed[length] += packs
        assert placed == counts


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, "r", "l", 1), (None, "one", "r", "l", 1), (7, "one", "r", "l", 1), (7, "one", "r", "l", 1)], SCHEMA)
    assert packing.pack(packing.token_pieces(docs), ["doc_id", "start"]).count() == 4
    assert packing.pack(packing.token_pieces(docs.limit(0)), ["doc_id", "start"]).count() == 0


def test_packed_documents_report(spark, tmp_path, texts):
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        str(tmp_path / "documents.parquet"))
    ids = expected_ids(texts)
    result = packing.packed_documents(spark, str(tmp_path))
    assert result.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    for r in result.collect():
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(piece.tobytes()), len(ids[r.doc_id]))
    assert result.agg(F.sum("length")).first()[0] == sum(map(len, ids))
