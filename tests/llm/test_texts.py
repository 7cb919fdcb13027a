"""Tokens, language, toxicity and benchmark leaks on small made-up texts and the sample tables."""

import os
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rupeelens.llm import bpe_automaton, bpe_transducer, decontamination, language_id, queries, token_counts, toxicity
from rupeelens.llm.pretokens import split

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts: odd white space, scripts, combining marks, special-token strings, long runs.
PARTS = ["<|endoftext|>", "  ", "\n", "\t", "'s", "'re", "A", "é", "½", "²", "漢字", "😀", "\x1c", "\x85", "\xa0", "ab12", ".,!", "ǅ", "ͅ", " the", "tion", "x" * 300]


def odd_texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["", " "] + ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 14))) for _ in range(n)]


def test_transducer_encodes_like_the_library():
    ranks = bpe_transducer.parse_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    transducer = bpe_transducer.Transducer(ranks)
    for text in odd_texts(1500):
        ids = b"".join(transducer.encode(piece.encode()) for piece in split(text))
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), repr(text)


def test_automaton_encodes_and_decodes_like_the_library():
    source = queries.tokenizer_file("byte_bpe_50k.json")
    library, encoder = Tokenizer.from_buffer(source), bpe_automaton.Encoder(source)
    texts = [*odd_texts(1500), "aaaaaaa aaaaaaaa", "abcdefgh" * 20_000]
    for text, packed in zip(texts, encoder.encode(texts)):
        ids = np.frombuffer(packed, "<u4").tolist()
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids == expected, repr(text[:99])
        assert encoder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_automaton_on_nulls_empty_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, 7), (2, "", 7), (None, "a  b\n", 7), (None, "a  b\n", 7)], "doc_id long, text string, decoded int")
    source = queries.tokenizer_file("byte_bpe_50k.json")
    rows = bpe_automaton.encode_documents(docs, source).collect()
    assert [r["decoded"] for r in rows] == ["", "", "a  b\n", "a  b\n"]
    assert [len(r["token_ids"]) for r in rows] == [0, 0, 4, 4]
    assert bpe_automaton.encode_documents(docs.limit(0), source).count() == 0


def test_decoding_holds_back_parts_of_characters():
    vocabulary = {byte: bytes([byte]) for byte in range(256)}
    ids = np.frombuffer("aé漢😀".encode(), np.uint8).astype(np.uint32)
    parts = list(bpe_transducer.decode((ids[i : i + 1] for i in range(len(ids))), vocabulary))
    assert "".join(parts) == "aé漢😀"
    assert all("�" not in part for part in parts)


def test_token_counts_equal_the_library():
    source = queries.tokenizer_file("byte_bpe_50k.json")
    library, counter = Tokenizer.from_buffer(source), token_counts.PieceCounter(source)
    for text in odd_texts(1500):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_round_trip_of_nulls_empty_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, 7), (2, "", 7), (None, "a  b\n", 7)], "doc_id long, text string, ids int")
    ranks = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = bpe_transducer.encode_documents(docs, ranks).collect()
    assert [r["decoded"] for r in rows] == ["", "", "a  b\n"]
    many = bpe_transducer.encode_documents(spark.range(1000).selectExpr("cast(id AS string) AS text"), ranks, keep_decoded=False, remember=50)
    assert many.where("round_trip AND n_tokens > 0").count() == 1000
    assert [r["n_tokens"] for r in rows][:2] == [0, 0]


def test_held_out_languages_are_recognised(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held_out = queries.languages(spark, folder).where("held_out").join(truth, "doc_id")
    right, all_ = held_out.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.97 * all_


def test_language_code_lengths_do_not_depend_on_neighbours():
    grams = {k: np.unique(np.array([ord(c) for c in text], np.int64), return_counts=True) for k, text in (("a", "aab"), ("b", "bba"))}
    trees = language_id.build_trees(grams, min_count=1)
    data = np.frombuffer(b"aababbbab", np.uint8)
    together = trees.code_lengths(data, np.array([0, 4, 4, 9]))
    assert np.allclose(together[0], trees.code_lengths(data[:4], np.array([0, 4]))[0])
    assert np.allclose(together[2], trees.code_lengths(data[4:], np.array([0, 5]))[0])
    assert not together[1].any()


def test_usual_code_length_counts_all_labelled_texts(spark):
    # Made-up texts of one language; the 150 long ones among 10,000 set the limit.
    docs = spark.range(10_000).selectExpr("if(id % 66 = 0, repeat(cast(id as string), 9), 'a b c') || ' d' as text", "'xx' as lang")
    trees = language_id.train(docs)
    found = docs.select(F.round(language_id.language("text", trees)["bits"] / F.octet_length("text"), 3)).toPandas()
    assert language_id.most_bits_per_byte(docs, trees) == pytest.approx(language_id._CLEAR * np.percentile(found, 99))


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(None,), ("",), ("12 !? ½",)], "text string")
    assert {(r["lang_pred"], r["score"]) for r in language_id.identify(docs, None).collect()} == {("und", 0.0)}


def test_held_out_toxicity(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    languages = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.toxicity(spark, folder).where("held_out").join(labels, "doc_id").join(languages, "doc_id").cache()
    share = {r["toxic"]: r["p"] for r in found.groupBy("toxic").agg(F.avg("predicted").alias("p")).collect()}
    recall = {r["lang"]: r["p"] for r in found.where("toxic = 1").groupBy("lang").agg(F.avg("predicted").alias("p")).collect()}
    assert len(recall) == 4 and min(recall.values()) > 0.6
    assert share[1] > 0.83 and share[0] < 0.01


def test_share_of_toxic_labels_does_not_depend_on_the_sample(spark):
    queries.checkpoint_root(spark)
    docs = spark.createDataFrame([(i, "some words" + " you idiot" * (i < 40)) for i in range(400)], "doc_id long, text string")  # made up for the test
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, max_docs_per_class=40)
    assert model.prior == pytest.approx(np.log(40 / 360))


def test_toxicity_without_labels(spark):
    queries.checkpoint_root(spark)
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert model is None
    assert {r["predicted"] for r in toxicity.score_documents(docs, model).collect()} == {0}


@pytest.mark.parametrize("before", [0, 3, 200])
def test_passages_with_edits_are_found(before):
    rng = random.Random(before)
    words = "the onea thor ination erst hean ing wh able".split()
    for _ in range(40):
        item = " ".join(rng.choice(words) + rng.choice("abcde") for _ in range(rng.randint(12, 150)))
        letters = list(item)
        for _ in range(rng.randint(0, min(len(item), 400) // 12)):
            at = rng.randrange(len(letters))
            letters[at : at + 1] = rng.choice(["", "x", letters[at] + "y"])
        index = decontamination._index([(9, item)], 0.1)
        text = " ".join(rng.choice(words) for _ in range(before)) + " " + "".join(letters) + " end"
        assert 9 in index.search(text.upper().replace(" ", "\n "))


@pytest.mark.parametrize("length", [390, 1000])
def test_quotes_of_parts_of_items_are_found(length):
    rng = random.Random(length)
    letters = lambda n: "".join(rng.choice("abcdefgh ijklmnop") for _ in range(n))
    item = " ".join(letters(length + 99).split())[:length].strip()
    index = decontamination._index([(9, item)], 0.1)
    for start in range(0, len(item) - 199 + 1):
        assert 9 in index.search(f"{letters(50)} {item[start : start + 199]} {letters(50)}")
    assert not index.search(letters(3000))


def test_short_items_are_found_as_whole_words():
    # Made-up items of all sizes under the least one for q-grams.
    items = [(1, "Is it?"), (2, "is"), (3, "a somewhat longer question of ten words, or so"), (4, "été"), (5, "漢字"), (6, "!")]
    index = decontamination._index(items, 0.1)
    found = lambda text: {item: n for item, (_, n) in index.search(text).items()}
    assert found("so IS\n it? x") == {1: 6, 2: 2}
    assert found("this island étés bété") == {}
    assert found("(A somewhat longer question of ten words, or so)") == {3: len(items[2][1])}
    assert found("a somewhat longer question of two words, or so") == {}
    assert found("l'été 大漢字大!") == {4: 5, 5: 6, 6: 1}
    assert found("") == found("i") == {}


def test_searching_in_windows_finds_the_same(monkeypatch):
    rng = random.Random(5)
    words = ["stone", "river", "========", "- - - -", "a", "letters"]
    items = [(i, " ".join(rng.choice(words) + rng.choice("abc") for _ in range(rng.randint(12, 90)))) for i in range(4)] + [(20, "=" * 300)]
    index = decontamination._index(items, 0.1)
    texts = ["=" * 700, "= " * 400]
    for _, item in items:
        at = rng.randrange(len(item))
        texts.append("=" * rng.randint(0, 900) + " ".join(rng.choice(words) for _ in range(90)) + item[:at] + "xy" + item[at + 1 :] + "z " * 300)
    monkeypatch.setattr(decontamination, "_MOST_PAIRS", 1 << 40)
    found = [index.search(text) for text in texts]
    monkeypatch.setattr(decontamination, "_MOST_PAIRS", -1)
    assert [index.search(text) for text in texts] == found
    assert found[0] == {20: (0, 300)} and all(found[2:])


def test_long_rows_of_one_character_take_little_memory():
    index = decontamination._index([(1, "=" * 300), (2, "a passage of the benchmark, made up for the test, with some words")], 0.1)
    text = "=" * 1_000_000 + " a passage of the benchmark, made up for the test, with some words"
    tracemalloc.start()
    try:
        assert index.search(text) == {1: (0, 300), 2: (0, 65)}
        assert tracemalloc.get_traced_memory()[1] < 200e6
    finally:
        tracemalloc.stop()


def test_words_that_are_items_reject_no_text(spark):
    docs = spark.createDataFrame([(1, "some river and more"), (2, "so what is it then")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "River"), (2, "what is it")], "item_id long, text string")
    assert [r["doc_id"] for r in decontamination.without_leaks(docs, benchmark).collect()] == [1]


def test_leaks_in_empty_and_odd_tables(spark):
    item = "a passage that is long enough to count as a leak of the benchmark"  # made up for the test
    docs = spark.createDataFrame([(1, None), (2, f"before {item} after"), (3, "clean text"), (None, item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item), (5, item), (6, None), (7, "short")], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == {(2, 5, 0), (None, 5, 0)}
    assert {r["doc_id"] for r in decontamination.without_leaks(docs, benchmark).collect()} == {1, 3}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
