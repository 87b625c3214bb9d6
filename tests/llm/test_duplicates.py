"""Duplicate removal compared with brute force over small documents made up for these tests."""

import hashlib
import random
import re

import pytest

from feedweave.llm import near_duplicates as near
from feedweave.llm import repeated_text
from feedweave.llm.near_duplicates import near_duplicates
from feedweave.llm.repeated_bytes import BYTES, remove_repeats, seen_earlier
from feedweave.llm.repeated_lines import without_repeated_lines
from feedweave.llm.repeated_passages import WORDS, remove_passages, seen_in_earlier_document

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    rng = random.Random(7)
    vocabulary = [f"w{k}é" if k % 9 == 0 else f"w{k}" for k in range(400)]
    say = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared, base = say(40), say(120)
    texts = [None, "", " \n\t", "one", "One two three", "one  two\nthree", "a" * 400, "ab " * 300]
    for _ in range(12):
        copy = list(base)
        for at in rng.sample(range(120), 3):
            copy[at] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 3
    texts += [" ".join(say(30) + shared[: rng.randint(10, 40)] + say(20)) for _ in range(12)]
    texts.append(" ".join(say(30_000)))
    return list(enumerate(texts, start=3))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(d, t, "x", "y", 0, 0) for d, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, node string, spans int, hash int").repartition(5)


def covered(begins, size, width):
    out = [False] * size
    for b in begins:
        out[b : b + width] = [True] * width
    return out


@pytest.fixture(params=[repeated_text.COMMON, 3, 1])
def common(request, monkeypatch):
    monkeypatch.setattr(repeated_text, "COMMON", request.param)


def test_passages(docs, texts, common):
    first = {}
    words = {d: WORD.findall(t or "") for d, t in texts}
    for d, w in words.items():
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), d)
    want = set()
    for d, w in words.items():
        gone = covered([i for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < d], len(w), 13)
        kept = " ".join(x for x, g in zip(w, gone, strict=True) if not g)
        want.add((d, len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert set(map(tuple, remove_passages(docs).collect())) == want


def test_passages_across_other_white_space(spark, common):
    words = [f"w{k}" for k in range(13)]
    texts = [" ".join(words), "\n".join(words), "x " + " \t".join(words) + "\r\ny"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in remove_passages(docs).collect()} == {0: (13, 0), 1: (13, 13), 2: (15, 13)}


def test_bytes(docs, texts, common):
    seen, want = set(), set()
    for d, t in texts:
        raw, begins = (t or "").encode(), []
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                begins.append(i)
            seen.add(raw[i : i + 100])
        gone = covered(begins, len(raw), 100)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(x for x, g in zip(raw, gone, strict=True) if not g)
        want.add((d, len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert set(map(tuple, remove_repeats(docs).collect())) == want


@pytest.mark.parametrize(("kind", "index"), [(WORDS, seen_in_earlier_document), (BYTES, seen_earlier)])
def test_common_notice_is_dealt_out(spark, monkeypatch, kind, index):
    monkeypatch.setattr(repeated_text, "COMMON", 20)
    rng = random.Random(3)
    say = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    notice = say(40)
    docs = spark.createDataFrame([(d, f"{say(30)} {notice} {say(30)} {'la li ' * 150}") for d in range(400)], "doc_id long, text string").repartition(4)
    rows = repeated_text.segments(repeated_text.marked(docs, kind), kind, index).where("length(body) > 0")
    # What meets in one place does not grow with the number of documents that have the notice.
    assert 1 < rows.groupBy("anchor", "part").count().agg({"count": "max"}).first()[0] < 20


def test_near_duplicates(docs, texts):
    sets = {}
    for d, t in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[d] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    want = {(d, len(s), root[d]) for d, s in sets.items()}
    assert set(map(tuple, near_duplicates(docs).collect())) == want


@pytest.mark.parametrize("gathered", [near.GATHERED, 100])
def test_documents_without_relatives_are_left_out(spark, monkeypatch, gathered):
    monkeypatch.setattr(near, "MET", 50)
    monkeypatch.setattr(near, "GATHERED", gathered)
    rng = random.Random(3)
    say = lambda n: " ".join(str(rng.getrandbits(40)) for _ in range(n))
    notice = say(60)
    alone = {d: f"{notice} {say(200)}" for d in range(100, 140)}
    pairs = {}
    for d in range(0, 40, 2):
        text = f"{notice} {say(200)}"
        pairs |= {d: text, d + 1: f"{text} {say(20)}" if d % 4 else text}
    docs = spark.createDataFrame([*alone.items(), *pairs.items(), (200, None), (201, " ")], "doc_id long, text string").repartition(3)
    assert sorted(r[0] for r in near._related(docs, 80 * 256).collect()) == sorted(pairs)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert found == {d: d - d % 2 if d in pairs else d for d in [*alone, *pairs, 200, 201]}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_lines(spark, most):
    rng = random.Random(most)
    base = ["".join(rng.choice("abcdeé ") for _ in range(rng.randint(18, 45))) for _ in range(8)]
    lines = ["", "  ", "short", "short", "shorts"]
    for _ in range(60):
        line = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(line))
            line[at : at + rng.randint(0, 1)] = rng.choice(["", "z", "y"])
        lines.append("".join(line))
    rng.shuffle(lines)
    texts = [(k, "\n".join(lines[7 * k : 7 * k + 7])) for k in range(10)] + [(50, None), (51, "")]
    got = {r["doc_id"]: (r["n_removed"], r["kept"]) for r in without_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"), most).collect()}
    before, want = [], {}
    for d, text in texts:
        kept = []
        for line in (text or "").split("\n"):
            near = any(x == line or min(len(x), len(line)) >= 20 and edits(x, line) <= most for x in before)
            if line.strip():
                before.append(line)
            if not (near and line.strip()):
                kept.append(line)
        want[d] = (len((text or "").split("\n")) - len(kept), None if text is None else "\n".join(kept))
    assert got == want


def test_long_lines_may_differ_by_more_edits(spark):
    rng = random.Random(5)
    texts, want = [], []
    for size in (60, 98, 99, 100, 101, 150, 198, 199, 200, 202, 300):
        for changed in range(5):
            for cut in range(changed + 1):
                # Made-up copies: some characters replaced, and some left out.
                base = "".join(rng.choice("abcdefgh") for _ in range(size))
                copy = list(base)
                for at in rng.sample(range(size), changed):
                    copy[at] = "#"
                copy = "".join(copy).replace("#", "", cut)
                texts += [base, copy]
                most = 1 + (len(copy) >= 100) + (len(copy) >= 200)
                want += [0, int(changed <= most)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["n_removed"] for r in without_repeated_lines(docs).collect()}
    assert [got[d] for d in range(len(texts))] == want


def test_edits_anywhere_in_long_lines(spark):
    """Made-up copies with edits of any kind at any place are all found, up to the edits allowed."""
    rng = random.Random(9)
    texts, want = [], []
    for k in range(500):
        size = rng.choice([20, 22, 24, 40, 99, 100, 101, 107, 199, 200, 201, 208, 340])
        base = "".join(rng.choice("abcdefgh ") for _ in range(size - 2))
        copy = base = f"<{base}>"
        for _ in range(rng.randint(0, 4)):
            at = rng.choice([0, len(copy), rng.randint(0, len(copy))])
            copy = copy[:at] + rng.choice(["", "#", "%"]) + copy[at + rng.randint(0, 1) :]
        pair = rng.sample([base, copy], 2)
        shorter = min(map(len, pair))
        most = (shorter >= 20) + (shorter >= 100) + (shorter >= 200)
        texts += pair
        want += [0, int(edits(*pair) <= most)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["n_removed"] for r in without_repeated_lines(docs).collect()}
    assert [got[d] for d in range(len(texts))] == want


def test_repeated_rows_lose_their_lines_in_both(spark):
    line = "a line that stands in one document, which is landed twice"
    docs = spark.createDataFrame([(1, line), (1, line), (2, line), (3, f"{line}\n{line}s")], "doc_id long, text string")
    got = sorted(tuple(r) for r in without_repeated_lines(docs).collect())
    assert got == [(1, 1, 0, line), (1, 1, 0, line), (2, 1, 1, ""), (3, 2, 2, "")]


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    for job in (near_duplicates, remove_passages, remove_repeats, without_repeated_lines):
        assert job(none).count() == 0
