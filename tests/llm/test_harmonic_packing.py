"""Harmonic packing on small made-up documents: nothing lost, nothing padded."""

import os
import zlib
from collections import defaultdict

import numpy as np

from scorestream.llm.harmonic import cut_points, harmonic_packing
from scorestream.llm.tokens import text_encoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_documents_are_cut_into_powers_of_two():
    assert cut_points(1, 64) == [0, 1]
    assert cut_points(64, 64) == [0, 64]
    assert cut_points(150, 64) == [0, 64, 128, 144, 148, 150]
    for tokens in range(1, 300):
        points = cut_points(tokens, 64)
        assert points[0] == 0 and points[-1] == tokens
        assert all((b - a) & (b - a - 1) == 0 for a, b in zip(points, points[1:]))


def test_every_token_is_packed_once_and_no_sequence_needs_padding(spark):
    rng = np.random.default_rng(5)
    texts = ["word " * int(n) for n in rng.geometric(0.02, 150)] + [None, "", "same", "same", "long " * 3000]
    docs = spark.createDataFrame([(i, t, "s", -1) for i, t in enumerate(texts)], "doc_id long, text string, start string, length int").repartition(7)
    pieces = harmonic_packing(docs, VOCABULARY, 64).collect()
    encode = text_encoder(VOCABULARY).tokenizer.encode
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    for i, text in enumerate(texts):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for piece in sorted(by_doc[i], key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : at].tobytes())
        assert at == len(ids)
    short = 0
    for sequence in by_sequence.values():
        room = 0
        for piece in sorted(sequence, key=lambda p: p.offset):
            assert piece.offset == room
            room += piece.length
        assert room <= 64 and room & (room - 1) == 0
        short += room < 64
    assert short <= 6 * 7 / 2  # at most one for each binary digit of each class


def test_empty_table(spark):
    assert harmonic_packing(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
