"""Token alignment compared with a plain version that uses the tokenizer libraries on whole texts."""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedweave.llm import arrays, token_alignment
from feedweave.llm.token_alignment import PieceIds, PlainTokenIds, align_tokens, shared_cuts
from feedweave.llm.tokens import default_tokenizer

FIRST, SECOND = (default_tokenizer(x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def made_up_texts(data_dir):
    import pyarrow.parquet as pq

    rng = random.Random(5)
    odd = ["hello", " hello", "a  b", "a\nb \n c", " ", "▁x", "<s>hi <|endoftext|> <unk></s>", "ﬁ① x　 y", "a\tb\x00c", "\r\n", "x" * 3000, "it's  they'll   ", "日本語 テスト", "é 👩‍👩‍👧"]
    odd += ["".join(rng.choice("ab é\n.'1日  ") for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts = [None, "", *odd, *odd[:3]]
    return texts + pq.read_table(os.path.join(data_dir, "sf0.001", "documents.parquet"))["text"].to_pylist()


def plain(texts):
    a_tokens, b_tokens = Tokenizer.from_file(FIRST), sentencepiece.SentencePieceProcessor(model_file=SECOND)
    a_tokens.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(x for x in range(256) if x not in plain)}
    rows, counts = [], Counter()
    for text in texts:
        a = a_tokens.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_tokens.encode(text or "")
        spelled_a = [bytes(byte[c] for c in a_tokens.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(b_tokens.id_to_piece, b)]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(spelled_a) != whole or b"".join(spelled_b) != whole:
            rows.append(None)
            continue
        ends = []
        for ids, spelled in ((a, spelled_a), (b, spelled_b)):
            at, own = 0, {}
            for k, (i, x) in enumerate(zip(ids, spelled, strict=True)):
                at += len(x)
                own[at] = (k, i)
            ends.append(own)
        groups, links, i, j = [], [], 0, 0
        for cut in sorted(ends[0].keys() & ends[1].keys()):
            (k, x), (m, y) = ends[0][cut], ends[1][cut]
            groups.append(",".join(map(str, a[i : k + 1])) + "|" + ",".join(map(str, b[j : m + 1])))
            links.append((x, y))
            i, j = k + 1, m + 1
        counts.update(links)
        rows.append((len(a), len(b), groups, links))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [
        (0, 0, 0, 0, 0, 0, "") if r is None else
        (r[0], r[1], len(r[2]), len(r[3]), sum(counts[x] == most[x[1]] for x in r[3]), sum(counts[x] for x in r[3]), ";".join(r[2]))
        for r in rows
    ]


def test_alignment_of_whole_texts(spark, data_dir):
    texts = made_up_texts(data_dir)
    rows = [(d, t, "x", 1, 2) for d, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, a int, n int").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in align_tokens(docs, FIRST, SECOND).collect()}
    assert got == dict(enumerate(plain(texts)))


def test_carriage_returns(spark):
    texts = ["a\r\nb", "if (x) {\r\n  y();\r\n}\r", "\r", " \r\r x", "1\r2 \rc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: tuple(r[1:]) for r in align_tokens(docs, FIRST, SECOND).collect()}
    assert all(r[0] for r in got.values())
    assert got == dict(enumerate(plain(texts)))


@pytest.mark.parametrize("kind, path", [(PlainTokenIds, FIRST), (PieceIds, SECOND)])
def test_remembered_pieces_take_little_room(kind, path):
    texts = pa.array(["".join(f" {k * 7919 % 99991}" for k in range(begin, begin + 10_000)) for begin in range(0, 50_000, 10_000)])
    tokenizer, (data, offsets) = kind(path), arrays.flat(texts)
    tokenizer.encode(*arrays.flat(pa.array([" a"])))
    tracemalloc.start()
    first = tokenizer.encode(data, offsets)
    second = tokenizer.encode(data, offsets)
    assert all(map(np.array_equal, first, second))
    del first, second
    assert tracemalloc.get_traced_memory()[0] < 60 * 50_000
    tracemalloc.stop()


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), FIRST, SECOND).count() == 0
    only = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {tuple(r) for r in align_tokens(only, FIRST, SECOND).collect()} == {(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")}


@pytest.mark.parametrize("seed", range(30))
def test_shared_cuts(seed):
    rng = random.Random(seed)
    ends, firsts, want, before = [[], []], [[0], [0]], [], 0
    for _ in range(rng.randint(0, 5)):
        size = rng.randint(0, 80)
        own = [sorted({*rng.sample(range(1, size + 1), rng.randint(0, size)), size} - {0}) for _ in range(2)]
        want += [(len(ends[0]) + own[0].index(x), len(ends[1]) + own[1].index(x)) for x in sorted(set(own[0]) & set(own[1]))]
        for k in range(2):
            ends[k] += [before + x for x in own[k]]
            firsts[k].append(len(ends[k]))
        before += size
    found = shared_cuts(*(np.array(x, np.int64) for x in (*ends, *firsts)))
    assert list(zip(*(x.tolist() for x in found), strict=True)) == want


def test_alignment_holds_little_text_at_once(spark):
    """Aligning needs far more room than the text, so that room must not grow with the batch."""

    class Docs:
        def select(self, *_):
            return self

        def mapInArrow(self, task, _):
            return task

    text = " ".join(f"word{k % 500}" for k in range(1000))
    batch = pa.record_batch({"doc_id": list(range(500)), "text": [text] * 500})
    task = token_alignment.encoded(Docs(), FIRST, SECOND)
    assert sum(x.num_rows for x in task([batch])) == 500
    tracemalloc.start()
    try:
        for _ in task([batch]):
            pass
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 25 << 20
