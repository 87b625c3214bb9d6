"""Tokens against their libraries, packing as a round trip, and models by held-out accuracy."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedweave.llm import benchmark_leaks, language, packing, quality_model, quality_rules, tokens

#: Made up for these tests: special strings, rare white space and texts without words.
ODD = [None, "", " ", "\n\n a  b ", "x \n y  z", "a<|endoftext|> b <|endoftext|>", "don't 'll İΣ", "日本 語　です", "é ́a", "7" * 3000 + " 8", "w " * 9000]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(k, t, 1) for k, t in enumerate(ODD)], "doc_id long, text string, n_tokens int")


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts(odd):
    want = {(k, len((t or "").encode()), len(x.ids)) for k, (t, x) in enumerate(zip(ODD, library("word_bpe_49k.json").encode_batch([t or "" for t in ODD], add_special_tokens=False), strict=True))}
    got = tokens.count_tokens(odd, tokens.default_tokenizer("word_bpe_49k.json")).collect()
    assert {(r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in got} == want
    assert all(r["over_limit"] == (r["n_tokens"] > 2048) for r in got)


@pytest.mark.parametrize("capacity", [7, 2048])
def test_packing_round_trip(odd, capacity):
    rows = packing.pack_documents(odd, tokens.default_tokenizer("byte_bpe_50k.json"), capacity).collect()
    encoder, pieces, sequences = library("byte_bpe_50k.json"), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for k, text in enumerate(ODD):
        ids, at = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for r in sorted(pieces[k], key=lambda r: r["piece"]):
            assert (r["start"], r["ids_crc32"]) == (at, zlib.crc32(ids[at : at + r["length"]].tobytes()))
            at += r["length"]
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity


def test_rules(odd):
    found = {r["doc_id"]: r for r in quality_rules.ledger(odd).collect()}
    for k, text in enumerate(ODD):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeat = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
        assert (found[k]["n_words"], found[k]["word_chars"], found[k]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeat))
    report = {r["rule"]: r for r in quality_rules.ablation(quality_rules.ledger(odd), "v1").collect()}
    assert report["few_words"]["n_failed"] == len(ODD) - 1
    assert report["repeated_windows"]["n_failed_alone"] <= 1


def test_models_on_held_out_documents(spark, data_dir, odd):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.predicted_languages(spark, folder).where("held_out").join(docs, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) > 0.97 * len(found)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    found = quality_model.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r["score"] for r in found if r["quality"] == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.9 * len(good) * len(bad)
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify(odd, {}).collect()} == dict.fromkeys(range(len(ODD)), "und")
    nothing = quality_model.train(odd, spark.createDataFrame([], "doc_id long, label int"))
    assert {r["score"] for r in quality_model.score(odd, nothing).collect()} == {0.5}


def test_leaks(spark):
    item = "Which of the seven rivers north of the old border town carries the most water in spring? It is the wide grey river that the ferry crosses at dawn."
    fill = " ".join(f"plain{k} filler text" for k in range(90))
    texts = {1: fill, 2: f"{fill} {item} {fill}", 3: item.upper(), 4: item.split("?")[0], 5: None, 6: "", 7: fill * 200 + " " + item}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(0, item), (1, None), (2, " "), (3, "of the in")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.leaks(docs, items).collect()}
    assert found == {(2, 0), (3, 0), (7, 0)}
    assert benchmark_leaks.leaks(docs, items.where("item_id < 0")).count() == 0


@pytest.mark.parametrize("size", [64, 65, 110, 150, 300])
def test_leaks_of_long_items_at_any_place(spark, size):
    # A made-up item whose last fifth is the answer.
    item = " ".join(f"word{k}{'?' if k == size * 4 // 5 else ''}" for k in range(size))
    texts = [(at, " ".join([f"plain{k}" for k in range(at)] + [item] + [f"more{k}" for k in range(700)])) for at in range(0, 640, 16)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(0, item), (1, "a short question of just some words? and an answer")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.leaks(docs, items).collect()} == {(at, 0) for at, _ in texts}


def test_leaks_do_not_depend_on_the_number_of_indexes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = lambda n: sorted((*r[:2], round(r["score"], 9), *r[3:]) for r in benchmark_leaks.leaks(docs, items, n).collect())
    whole = found(benchmark_leaks.INDEX_ITEMS)
    assert whole and found(-(-items.count() // 3)) == whole


def test_language_is_learnt_behind_a_common_header(spark):
    # Made-up texts: every document opens with the same long notice in one language.
    notice = "this notice opens each and every page of the site and says nothing about it " * 12
    words = {"aa": "kolo maribu tenasi vorupa", "bb": "xyqz wrthk plmvn grszt"}
    texts = [(k, notice + f"{words[lang]} " * 300, lang) for k in range(40) for lang in [("aa", "bb")[k % 2]]]
    models = language.train(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(1, "tenasi kolo vorupa maribu"), (2, "plmvn wrthk xyqz")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify(new, models).collect()} == {1: "aa", 2: "bb"}
