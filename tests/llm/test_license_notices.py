"""Licence notices compared with a plain search at every word of texts made up for these tests."""

import random
import re

from feedweave.llm.license_notices import NOTICES, PHRASES, find_notices, licensed_documents

split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text):
    words, found = split(text), set()
    for n in [*PHRASES, *NOTICES]:
        own, key = split(n.text), split(n.key)
        first = next(k for k in range(len(own)) if own[k : k + len(key)] == key)
        for begin in range(-len(own), len(words)):
            at = lambda k: words[begin + k] if 0 <= begin + k < len(words) else None
            right = sum(at(k) == w for k, w in enumerate(own))
            if right >= n.share * len(own) and all(at(first + k) == w for k, w in enumerate(key)):
                found.add((n.label, n in PHRASES, begin, right / len(own)))
    return len(words), found


def made_up_texts():
    rng = random.Random(11)
    vocabulary = [w for n in NOTICES for w in split(n.text)] + ["Kelvin", "wörk", "É", "42"] * 9
    texts = [None, "", " .;\n", "CC BY", "cc by cc by-CC.by", "x" * 500, "all rights reserved " * 300, "İ General Public License", "under the MIT License"]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 4)):
            words = re.split(" ", rng.choice([*PHRASES, *NOTICES]).text)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            parts += [rng.choice(vocabulary) for _ in range(rng.randint(0, 12))] + words[rng.choice([0, 0, 0, 1]) :]
        texts.append(rng.choice([" ", "\n", "--"]).join(parts))
    return texts


def test_against_a_search_at_every_word(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in enumerate(texts)], "doc_id long, text string, words string, found int")
    got = {r["doc_id"]: (r["n_words"], {tuple(x) for x in r["found"]}, len(r["found"])) for r in find_notices(docs.union(docs)).collect()}
    want = {d: plain(t) for d, t in enumerate(texts)}
    assert got == {d: (n, found, len(found)) for d, (n, found) in want.items()}
    assert {label for _, found in want.values() for label, *_ in found} == {n.label for n in [*PHRASES, *NOTICES]}


def test_texts_are_split_once(spark):
    """The search reads the words stored by the count of licence words, and only of texts that may hold a notice."""
    texts = [None, "", "plain words", "under the MIT License"]
    found = find_notices(spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string"))
    assert "split(" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["doc_id"], r["n_words"], len(r["found"])) for r in found.collect()) == [(7, 0, 0), (7, 0, 0), (7, 2, 0), (7, 4, 1)]


def test_landed_documents(spark, data_dir):
    from feedweave.sources.tables import read_table

    folder = f"{data_dir}/sf0.01"
    rows = {r["doc_id"]: r for r in licensed_documents(spark, folder).collect()}
    for doc in read_table(spark, folder, "documents").collect():
        row, words = rows.pop(doc["doc_id"]), split(doc["text"])
        at = sorted((k, n.label) for n in PHRASES for p in [split(n.text)] for k in range(len(words)) if words[k : k + len(p)] == p)
        want = (len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({x for _, x in at})))
        assert tuple(row)[1:6] == want
        assert set(row["base_labels"].split(",")) <= {*row["labels"].split(","), ""}
        assert (row["score"] > 0) == (row["labels"] != "") and row["score"] <= 1
    assert not rows


def test_no_documents(spark):
    assert find_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
