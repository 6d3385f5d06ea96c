"""The text operators on small made-up rows, odd ones included, against plain versions."""

import os
import re
import zlib
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from scorestream.llm import boilerplate, decontamination, embeddings, near_duplicates, packing, sharding, tokens, warc, wavelet
from scorestream.llm.tokens import text_encoder
from tests.conftest import rows

DOCUMENT = "doc_id long, text string, lang string, source string, row string, id long"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = [f"w{a}{b}" for a in "abcdefghijklmnopqrstuvwxyz" for b in "aeiou"]


def plain_ids(text):
    return text_encoder(VOCABULARY).tokenizer.encode(text or "", add_special_tokens=False).ids


def prose(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def documents(spark, texts, sources=None):
    """Documents with further columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "en", sources[i] if sources else None, "x", -i) for i, t in enumerate(texts)], DOCUMENT)


# --- line dedup ---


def test_widespread_lines_stay_in_one_document(spark):
    texts = [f"own {i}\nshared notice\n" for i in range(12)] + [None, "", "shared notice", "seldom"] + ["seldom"] * 3
    got = boilerplate.without_boilerplate(documents(spark, texts, [f"s{i % 12}" for i in range(19)])).orderBy("doc_id").collect()
    assert got[0].text == texts[0] and got[0].row == "x"
    assert [r.text for r in got[1:12]] == [f"own {i}\n" for i in range(1, 12)]
    assert [r.text for r in got[12:]] == [None, "", "", *["seldom"] * 4]
    assert [r.lines_removed for r in got] == [0] + [1] * 11 + [0, 0, 1, 0, 0, 0, 0]


def test_sites_near_the_threshold_are_counted_exactly(spark):
    texts = [f"line of {n}" for n in (9, 10, 11) for _ in range(n)]
    found = boilerplate.widespread_lines(documents(spark, texts, [f"s{i}" for i in range(len(texts))]))
    assert sorted(r.keeper for r in found.collect()) == [9, 19]


def test_long_passages_need_fewer_sites(spark):
    passage, notice, short = prose(1, 60), "Released under the terms of a free license.", "see below"
    texts = [f"{notice}\n{short}\n{passage if i < 2 else i}" for i in range(5)]
    got = boilerplate.without_boilerplate(documents(spark, texts, [f"s{i}" for i in range(5)])).orderBy("doc_id")
    assert [r.text for r in got.collect()] == [texts[0], short, *[f"{short}\n{i}" for i in (2, 3, 4)]]


def test_everyday_sentences_stay_however_many_documents_there_are(spark):
    texts = [f"own {i}\nAnd.\nAll rights reserved." if i < 12 else f"own {i}" for i in range(1200)]
    found = boilerplate.without_boilerplate(documents(spark, texts, [f"s{i % 20}" for i in range(1200)])).orderBy("doc_id").limit(12)
    assert [r.text for r in found.collect()] == [texts[0], *[f"own {i}\nAnd." for i in range(1, 12)]]


# --- near-duplicates ---


def shingles(text):
    words = re.sub(r"[\W_]+", " ", (text or "").lower()).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = np.random.default_rng(5), [None, "", "...", "one", "One!"]
    for seed in range(6):
        base = prose(seed, 100).split()
        for edits in (0, 0, 1, 1, 2, 3, 4, 5):
            copy = list(base)
            for at in rng.choice(100, edits, replace=False):
                copy[at] = f"new{rng.integers(10**6)}"
            texts.append(" ".join(copy))
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and len(a & b) / len(a | b) >= 0.8:
                    group[i] = min(group[i], group[j])
    docs = documents(spark, texts)
    for block_rows in (2000, 3):
        assert [g for _, g in rows(near_duplicates.near_duplicate_groups(docs, block_rows=block_rows))] == group
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_probability_jaccard_of_repeated_shingles():
    a = (np.array([1, 2], dtype=np.uint64), np.array([3, 1]))
    b = (np.array([1, 2, 3], dtype=np.uint64), np.array([1, 2, 1]))
    x, y = {1: 3, 2: 1}, {1: 1, 2: 2, 3: 1}
    want = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in (1, 2, 3)) for i in (1, 2))
    assert near_duplicates.probability_jaccard(a, b) == pytest.approx(want)
    registers = near_duplicates.signatures([a, b], 20_000)
    assert (registers[0] == registers[1]).mean() == pytest.approx(want, abs=0.02)


# --- benchmark decontamination ---


def test_questions_with_changed_values_are_found(spark):
    item = "Maria buys 12 apples for 30 cents each and sells them again. How much money does Maria make when she sells 12 apples?"
    changed = item.replace("Maria", "Omar").replace("12", "75")
    mixed = item.replace("Maria buys 12", "Omar buys 75")  # the same slot filled in two ways
    texts = [f"Before. {item} After.", changed, mixed, prose(1), None, "", item[:40]]
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts), bench, min_share=0.9)
    assert [(r.doc_id, r.item_id, r.same_values) for r in found.orderBy("doc_id").collect()] == [(0, 1, True), (1, 1, False)]
    assert sorted(r.doc_id for r in decontamination.without_benchmark(documents(spark, texts), bench, min_share=0.9).collect()) == [2, 3, 4, 5, 6]


def test_questions_in_other_case_are_found(spark):
    item = "Maria buys 12 apples for 30 cents each and sells them again. How much money does Maria make when she sells 12 apples?"
    texts = [item.upper(), item.title(), item.upper().replace("12", "75"), prose(1).upper()]
    found = decontamination.contaminated(documents(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [(r.doc_id, r.share, r.same_values) for r in found.orderBy("doc_id").collect()] == [(0, 1, True), (1, 1, True), (2, 1, False)]


def test_questions_with_words_added_or_left_out_are_found(spark):
    item = "On the way to market Maria loads 1,200 boxes of ripe fruit on 3.5 carts and then asks how many boxes each of these carts must hold"
    texts = [item.replace("ripe ", ""), item.replace("ripe", "very ripe"), item.replace("1,200", "900").replace("3.5", "4").replace("Maria", "Anna Maria")]
    found = decontamination.contaminated(documents(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"), min_share=0.9)
    assert sorted(r.doc_id for r in found.collect()) == [0, 1, 2]


def test_questions_with_values_made_equal_or_unequal_are_found(spark):
    equal = "a farmer picks 5 apples in the morning and 5 pears at night, how much fruit is that"
    unequal = "a train with 12 coaches and room for 30 people in each leaves, how many can ride"
    named = "Maria paints a long fence with her brother and then rests while he goes on, so how much of the fence did Maria paint"
    texts = [equal.replace("5 a", "7 a").replace("5 p", "3 p"), unequal.replace("12", "20").replace("30", "20"), named.replace("did Maria", "did Omar")]
    bench = spark.createDataFrame(list(enumerate([equal, unequal, named])), "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts), bench)
    assert sorted((r.doc_id, r.item_id, r.same_values) for r in found.collect()) == [(0, 0, False), (1, 1, False), (2, 2, False)]


def test_texts_that_share_only_a_frame_are_left_alone(spark):
    item = "from 5 boxes take 5 of the nuts, from 5 bags take 5 of the nuts, how many are left"
    text = "from 1 boxes take 2 of the nuts, from 3 bags take 4 of the nuts, how many are left"
    assert decontamination.contaminated(documents(spark, [text]), spark.createDataFrame([(1, item)], "item_id long, text string")).collect() == []


def test_short_questions_are_found_by_all_their_words(spark):
    items = [(1, "What is 12 + 30 - 7?"), (2, "7 x 8"), (3, "Paris?"), (4, "!?"), (5, None)]
    texts = ["Q: WHAT is 12 + 30 - 7? A: 35", "what is 12 + 30 - 8", "paris", "I saw Paris in 7 days", "so 7 x 8 7 x 8", None, ""]
    found = decontamination.contaminated(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert rows(found) == [(0, 1, 1.0, True), (2, 3, 1.0, True), (4, 2, 1.0, True)]


# --- packing ---


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(1, 64), min_size=1, max_size=80))
def test_a_plan_uses_every_piece_once_within_capacity(lengths):
    histogram = np.bincount(lengths, minlength=65)
    used = np.zeros(65, dtype=int)
    for taken, times in packing.packing_plan(histogram, 64, units=16):
        assert sum(taken) <= 64 and times > 0
        np.add.at(used, taken, times)
    assert (used == histogram).all()


def test_packed_pieces_cover_every_document(spark):
    texts = [None, "", prose(1), prose(2, 900), *[prose(s, 40) for s in range(30)]]
    got = packing.pack_documents(documents(spark, texts), VOCABULARY, 256).toPandas()
    for doc_id, pieces in got.sort_values("piece").groupby("doc_id"):
        ids = np.array([*plain_ids(texts[doc_id]), 0], dtype="<u4")
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()
        assert pieces.length.sum() == len(ids) and len(pieces) == -(-len(ids) // 256)
    ordered = got.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ordered.offset == ends - ordered.length).all() and ends.max() <= 256
    assert got.sequence_id.nunique() <= got.length.sum() / 256 + 2


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.text(alphabet=st.sampled_from("ab1  \n\t\r.,'é漢\x1c\x85\xa0 　"), max_size=40), max_size=4))
def test_encoding_by_word_equals_encoding_whole(texts):
    with patch.object(tokens, "BLOCK", 8), patch.object(tokens, "WORDS_KEPT", 20):
        assert [ids.tolist() for ids in text_encoder(VOCABULARY).encode(texts)] == [plain_ids(t) for t in texts]


def test_only_first_words_need_splitting():
    encoder, texts = text_encoder(VOCABULARY), [prose(seed, 40) for seed in range(1000)]
    (part,) = tokens.slices(iter([pa.RecordBatch.from_pydict({"text": texts})]))
    with patch.object(encoder, "_encoded", wraps=encoder._encoded) as encoded:
        encoder.encode(part["text"].to_pylist())
    split = [text for call in encoded.call_args_list if call.args[1] is encoder.tokenizer for text in call.args[0]]
    assert split == [text.split()[0] for text in texts]


def test_words_are_split_where_a_token_reaches_over_the_place(tmp_path):
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    made_up = Tokenizer(models.BPE({token: n for n, token in enumerate([*alphabet, "a."])}, [("a", ".")]))
    made_up.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    made_up.save(str(tmp_path / "vocabulary.json"))
    (ids,) = tokens.TextEncoder(str(tmp_path / "vocabulary.json")).encode(["b a. a."])
    assert ids.tolist() == made_up.encode("b a. a.").ids


# --- sharding ---


def test_shards_match_the_mixture(spark):
    sources = ["big"] * 70 + ["small"] * 24 + [None] * 8
    docs = documents(spark, ["t"] * len(sources), sources)
    got = sharding.interleaved_shards(docs.union(docs.where("doc_id = 0")), 4, bucket_rows=10).toPandas()
    assert len(got) == 103 and sorted(got.groupby("shard").size()) == [25, 26, 26, 26]
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    mixture = got.fillna({"source": "none"}).groupby(["source", "shard"]).size().unstack()
    assert (mixture.max(axis=1) - mixture.min(axis=1)).max() <= 2


# --- vectors ---


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 8))
    made = np.concatenate([base, base + 0.06 * rng.standard_normal((40, 8)), base[:5]]).astype(np.float32)
    data = [(i, v.tolist(), i % 2) for i, v in enumerate(made)]
    data += [(90, None, 0), (91, [0.0] * 8, 0), (92, [None] * 8, 0), (93, [float("nan")] * 8, 0), (94, made[0].tolist(), None)]
    unit = made.astype(float) / np.linalg.norm(made.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(85)[:, None] % 2 == np.arange(85) % 2) & ~np.eye(85, dtype=bool)
    least = np.arange(85)
    for _ in range(85):
        least = np.minimum(least, np.where(linked, least, 99).min(axis=1))
    want = [(i, int(linked[i].sum()), int(least[i]), bool(least[i] == i)) for i in range(85)] + [(i, 0, i, True) for i in range(90, 95)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")
    assert rows(embeddings.near_duplicate_vectors(table)) == want
    assert rows(embeddings.near_duplicate_vectors(table, cell_rows=10, block_rows=7)) == want


def test_double_vectors_are_compared_in_double_precision(spark):
    cosines = 0.98 + 1e-11 * np.array([-3.0, -2.0, -1.0, 1.0, 2.0, 3.0])
    data = [(i, [float(c), float(np.sqrt(1 - c * c))], i) for i, c in enumerate(cosines)] + [(10 + i, [1.0, 0.0], i) for i in range(6)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    assert [r.n_links for r in embeddings.near_duplicate_vectors(table).orderBy("vec_id").collect()] == 2 * [0, 0, 0, 1, 1, 1]


# --- archives and token files ---


def test_archives_give_back_every_page(spark):
    long = "long page ä " * 50_000
    pages = [(1, "http://a", long), (2, None, long), (3, "http://b\r\nX: y", None), (4, "http://c", ""), (5, "http://d", "same"), (6, "http://d", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = warc.read_archives(warc.write_archives(table, chunk_bytes=1000)).orderBy("record_id").collect()
    assert [(r.record_id, r.record_type, r.refers_to) for r in got] == [(1, "response", None), (2, "revisit", 1)] + [(i, "response", None) for i in (3, 4, 5, 6)]
    assert [r.payload_bytes for r in got] == [len((t or "").encode()) for *_, t in pages]


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(0, 50_000), max_size=60))
def test_wavelet_matrix_answers_like_a_list(ids):
    matrix = wavelet.WaveletMatrix.of(np.array(ids, dtype="<u4"))
    assert matrix.tokens().tolist() == ids == [matrix.access(i) for i in range(len(ids))]
    for token in {*ids, 7}:
        places = [i for i, x in enumerate(ids) if x == token]
        assert matrix.rank(token) == len(places) and [matrix.select(token, n) for n in range(len(places))] == places


def test_lookups_in_a_shard_file_read_few_of_its_blocks(tmp_path):
    ids = np.random.default_rng(5).integers(0, 900, 300_000).astype("<u4") ** 2 // 900
    ids[200_000:] = 7
    path = str(tmp_path / "shard")
    wavelet.write_shard(path, [4, None], [299_999, 1], ids)
    names, lengths, matrix = wavelet.read_shard(path)
    assert (names, lengths) == ([4, None], [299_999, 1])
    assert [matrix.access(i) for i in (0, 65_535, 65_536, 299_999)] == ids[[0, 65_535, 65_536, 299_999]].tolist()
    for token in (7, int(ids[0])):
        places = np.flatnonzero(ids == token)
        assert matrix.rank(token, 150_000) == (places < 150_000).sum() and matrix.rank(token) == len(places)
        assert [matrix.select(token, n) for n in (0, len(places) - 1)] == places[[0, -1]].tolist()
    assert (wavelet.read_shard(path, whole=True)[2].tokens() == ids).all()


def test_token_shards_hold_all_documents_in_order(spark):
    texts = [prose(1), None, "", prose(2, 500), "a  b "]
    shards = wavelet.write_token_shards(documents(spark, texts), VOCABULARY, shard_tokens=300)
    start = 0
    for row in wavelet.read_token_shards(shards).orderBy("doc_id").collect():
        ids = np.array([*plain_ids(texts[row.doc_id]), 2], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


# --- all of them ---


@pytest.mark.parametrize(
    "operator",
    [
        boilerplate.without_boilerplate,
        near_duplicates.without_near_duplicates,
        lambda d: packing.pack_documents(d, VOCABULARY),
        lambda d: sharding.interleaved_shards(d, 4),
        lambda d: decontamination.contaminated(d, d.selectExpr("doc_id as item_id", "text")),
        lambda d: wavelet.read_token_shards(wavelet.write_token_shards(d, VOCABULARY)),
        lambda d: warc.read_archives(warc.write_archives(d.selectExpr("doc_id as page_id", "source as url", "text as html"))),
        lambda d: embeddings.near_duplicate_vectors(d.selectExpr("doc_id as vec_id", "array(1f) as embedding", "id as label")),
    ],
)
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, [])).collect() == []
