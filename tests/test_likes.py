"""Like parsing, lookups, rejects, and the stream's counts, totals and reports."""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from feedweave.operators import likes as lk
from feedweave.plans.like_jobs import batch_counts
from feedweave.streaming import like_stream as ls

T0 = dt.datetime(2026, 3, 4, 10, 0, 0, tzinfo=dt.timezone.utc)

# Made-up like lines, one list per arrival second; batch 1 holds only lines
# that must not count.
BATCHES = [
    ["al likes bea s photo", "cy likes bea s post", "bea likes al s post"],
    ["al likes bea's photo", "Al likes bea s post", "al likes zed s post", "al likes bea s post now"],
    ["al likes al s post", "al likes bea s photo"],
]


def handles(spark):
    return spark.createDataFrame([("al", "M", 30), ("bea", "F", 25), ("cy", "M", None), ("nog", None, 40)], "handle string, gender string, age int")


def land(folder, batch, seq_start):
    lines = BATCHES[batch]
    table = pa.table(
        {
            "seq_no": pa.array(range(seq_start, seq_start + len(lines)), pa.int64()),
            "arrived_at": pa.array([T0 + dt.timedelta(seconds=batch, milliseconds=10 * i) for i in range(len(lines))], pa.timestamp("us", tz="UTC")),
            "line": pa.array(lines),
        }
    )
    pq.write_table(table, os.path.join(folder, f"batch-{batch}.parquet"))
    time.sleep(1.1)  # distinct modification times keep landing order


def test_parse_drops_malformed(spark):
    df = spark.createDataFrame(
        [(i, T0, line) for i, line in enumerate(BATCHES[1] + ["", "heartbeat", " al likes bea s x", "al  likes bea s x", "al likes bea s x"])],
        "seq_no bigint, arrived_at timestamp, line string",
    )
    got = [(r["actor"], r["owner"], r["item"]) for r in lk.parse_likes(df).collect()]
    assert got == [("Al", "bea", "post"), ("al", "zed", "post"), ("al", "bea", "x")]


def test_enrich_and_rejects(spark):
    lines = ["al likes bea s x", "al likes al s x", "Al likes bea s x", "al likes zed s x", "zed likes al s x", "al likes nog s x", "bad"]
    df = spark.createDataFrame([(i, T0, l) for i, l in enumerate(lines)], "seq_no bigint, arrived_at timestamp, line string")
    pairs = {r["seq_no"]: r["pair"] for r in lk.enrich(lk.parse_likes(df), lk.gender_lookup(handles(spark))).collect()}
    assert pairs == {0: "MF", 1: "MM"}
    reasons = {r["seq_no"]: r["reason"] for r in lk.rejects(df, handles(spark)).collect()}
    assert reasons == {2: "unknown_actor", 3: "unknown_owner", 4: "unknown_actor", 5: "no_gender", 6: "malformed"}


def run(spark, landing, base):
    q = ls.start_like_counts(
        ls.like_source(spark, landing, max_files_per_trigger=1),
        handles(spark),
        f"{base}/out",
        f"{base}/checkpoint",
        trigger={"availableNow": True},
    )
    ls.run_to_end(q)
    ls.send_reports(spark, f"{base}/out", ls.FileEndpoint(f"{base}/endpoint"))


def test_stream_counts_survive_restart_and_replay(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(landing, 0, 0)
    land(landing, 1, 10)
    run(spark, landing, scratch)
    land(landing, 2, 20)
    run(spark, landing, scratch)  # restart from the checkpoint

    def counts():
        return sorted((r["batch_start"].second, r["pair"], r["n"], r["total"]) for r in ls.final_counts(spark, f"{scratch}/out").collect())

    expected = [(0, "FM", 1, 1), (0, "MF", 2, 2), (2, "MF", 1, 3), (2, "MM", 1, 1)]
    assert counts() == expected

    reports = sorted((r["batch_start"].second, r["seq"], r["text"]) for r in ls.final_reports(spark, f"{scratch}/out").collect())
    assert [t for s, _, t in reports if s == 0] == [
        "Event: FM => 1", "Summery: FM is 1 MF is 2", "",
        "Event: MF => 2", "Summery: FM is 1 MF is 2", "",
    ]
    assert [t for s, _, t in reports if s == 2] == [
        "Event: MF => 1", "Summery: FM is 1 MF is 3 MM is 1", "",
        "Event: MM => 1", "Summery: FM is 1 MF is 3 MM is 1", "",
    ]
    delivered = sorted((r["batch_start"].second, r["seq"], r["text"]) for r in ls.FileEndpoint(f"{scratch}/endpoint").read(spark).collect())
    assert delivered == reports

    # Forget that the last micro-batch committed: the restart replays it.
    commits = os.path.join(scratch, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    run(spark, landing, scratch)
    assert counts() == expected


def test_running_totals_in_state(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(landing, 0, 0)
    land(landing, 1, 10)
    for stop in (False, True):
        if stop:
            land(landing, 2, 20)
        q = ls.start_running_totals(
            ls.like_source(spark, landing, max_files_per_trigger=1), handles(spark), f"{scratch}/out", f"{scratch}/cp", {"availableNow": True}
        )
        ls.run_to_end(q)
    got = {r["pair"]: r["total"] for r in ls.latest_totals(spark, f"{scratch}/out").collect()}
    assert got == {"FM": 1, "MF": 3, "MM": 1}


def test_duplicates_count_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(landing, 0, 0)
    # The same stored event written twice lands again in the next file.
    pq.write_table(pq.read_table(os.path.join(landing, "batch-0.parquet")).slice(0, 1), os.path.join(landing, "copy.parquet"))
    run(spark, landing, scratch)
    got = sorted((r["pair"], r["n"]) for r in ls.final_counts(spark, f"{scratch}/out").collect())
    assert got == [("FM", 1), ("MF", 2)]


def test_minute_windows_count_likes_of_any_age(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up likes, one file per micro-batch: the newest first, then older ones, one of them stored twice.
    for k, (seq_no, minute) in enumerate([(0, 180), (1, 0), (2, 90), (1, 0), (3, 0)]):
        row = {"seq_no": [seq_no], "arrived_at": pa.array([T0 + dt.timedelta(minutes=minute)], pa.timestamp("us", tz="UTC")), "line": ["al likes bea s post"]}
        pq.write_table(pa.table(row), os.path.join(landing, f"{k}.parquet"))
        os.utime(os.path.join(landing, f"{k}.parquet"), (1_000_000 + k, 1_000_000 + k))
    source = ls.like_source(spark, landing, max_files_per_trigger=1)
    ls.run_to_end(ls.start_minute_counts(source, handles(spark), f"{scratch}/out", f"{scratch}/cp", {"availableNow": True}))
    got = sorted((r["minute"], r["pair"], r["n"]) for r in ls.final_minutes(spark, f"{scratch}/out").selectExpr(
        f"(unix_timestamp(window_start) - {int(T0.timestamp())}) div 60 AS minute", "pair", "n").collect())
    assert got == [(0, "MF", 2), (90, "MF", 1), (180, "MF", 1)]


def test_connection_endpoint_sends_lines_in_order(spark, scratch):
    sent = os.path.join(scratch, "sent.txt")

    class FakeConnection:
        # A made-up stand-in for a client socket: appends what it is sent to a file.
        def __init__(self):
            self.out = open(sent, "ab")

        def sendall(self, data):
            self.out.write(data)

        def close(self):
            self.out.close()

    report = spark.createDataFrame(
        [(T0, 2, "Summery: MF is 1"), (T0, 1, "Event: MF => 1"), (T0, 3, "")], "batch_start timestamp, seq int, text string"
    )
    ls.ConnectionEndpoint(FakeConnection).deliver(report, 0)
    with open(sent, encoding="utf-8") as f:
        assert f.read() == "Event: MF => 1\nSummery: MF is 1\n\n"


def test_text_line_stream(spark, scratch):
    landing = os.path.join(scratch, "lines")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.txt"), "w") as f:
        f.write("al likes bea s photo\nheartbeat\n")
    q = (
        ls.line_stream(spark, "text", path=landing)
        .writeStream.format("parquet")
        .option("path", f"{scratch}/out")
        .option("checkpointLocation", f"{scratch}/cp")
        .trigger(availableNow=True)
        .start()
    )
    ls.run_to_end(q)
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted(r["line"] for r in rows) == ["al likes bea s photo", "heartbeat"]
    assert all(r["arrived_at"] is not None for r in rows)


def test_copy_stream_resumes_without_rereading(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(landing, 0, 0)
    for more in (False, True):
        if more:
            land(landing, 1, 10)
        q = ls.start_copy(ls.like_source(spark, landing, max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/cp", {"availableNow": True})
        ls.run_to_end(q)
    seqs = sorted(r["seq_no"] for r in spark.read.parquet(f"{scratch}/out").collect())
    assert seqs == [0, 1, 2, 10, 11, 12, 13]


def test_second_split_across_micro_batches_is_reported_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    rows = [
        (0, T0, "al likes bea s a"),
        (1, T0 + dt.timedelta(seconds=1), "al likes bea s b"),
        (2, T0 + dt.timedelta(seconds=1, milliseconds=500), "bea likes al s c"),
        (3, T0 + dt.timedelta(seconds=2), "cy likes bea s d"),
    ]
    for name, part in [("p1", rows[:2]), ("p2", rows[2:])]:
        table = pa.table({
            "seq_no": pa.array([r[0] for r in part], pa.int64()),
            "arrived_at": pa.array([r[1] for r in part], pa.timestamp("us", tz="UTC")),
            "line": pa.array([r[2] for r in part]),
        })
        pq.write_table(table, os.path.join(landing, f"{name}.parquet"))
        time.sleep(1.1)
    run(spark, landing, scratch)
    counts = sorted((r["batch_start"].second, r["pair"], r["n"], r["total"]) for r in ls.final_counts(spark, f"{scratch}/out").collect())
    assert counts == [(0, "MF", 1, 1), (1, "FM", 1, 1), (1, "MF", 1, 2), (2, "MF", 1, 3)]
    reports = sorted((r["batch_start"].second, r["seq"], r["text"]) for r in ls.final_reports(spark, f"{scratch}/out").collect())
    assert [t for s, _, t in reports if s == 1] == [
        "Event: FM => 1", "Summery: FM is 1 MF is 2", "",
        "Event: MF => 1", "Summery: FM is 1 MF is 2", "",
    ]


def test_late_likes_count_over_many_micro_batches(spark, data_dir, scratch):
    """The log in arrival disorder, cut into files of one micro-batch each, counts and reports like one batch job."""
    folder = f"{data_dir}/odd"
    log = spark.read.parquet(f"{folder}/like_log.parquet")
    log.repartition(4, "line").write.parquet(f"{scratch}/log")
    handles = spark.read.parquet(f"{folder}/handle_profiles.parquet")
    files = sorted(f for f in os.listdir(f"{scratch}/log") if f.endswith(".parquet"))
    os.makedirs(f"{scratch}/landing")
    for some in (files[2:], files[:2]):  # a restart in between
        for name in some:
            os.link(f"{scratch}/log/{name}", f"{scratch}/landing/{name}")
        source = ls.like_source(spark, f"{scratch}/landing", max_files_per_trigger=1)
        ls.run_to_end(ls.start_like_counts(source, handles, f"{scratch}/out", f"{scratch}/checkpoint", None, {"availableNow": True}))
    expected = batch_counts(spark, folder).collect()
    assert sorted(map(tuple, ls.final_counts(spark, f"{scratch}/out").collect())) == sorted(map(tuple, expected))
    ls.send_reports(spark, f"{scratch}/out", ls.FileEndpoint(f"{scratch}/sent"))
    reports = sorted(map(tuple, ls.FileEndpoint(f"{scratch}/sent").read(spark).collect()))
    assert reports == expected_reports(expected)


def expected_reports(counts):
    """The report lines of ``batch_start, pair, n, total`` rows, second by second."""
    lines, so_far, seconds = [], {}, {}
    for r in counts:
        seconds.setdefault(r["batch_start"], []).append((r["pair"], r["n"], r["total"]))
    for second, rows in sorted(seconds.items()):
        so_far.update({pair: total for pair, _, total in rows})
        summary = "Summery: " + " ".join(f"{p} is {t}" for p, t in sorted(so_far.items()))
        texts = [t for pair, n, _ in sorted(rows) for t in (f"Event: {pair} => {n}", summary, "")]
        lines += [(second, k, t) for k, t in enumerate(texts, 1)]
    return lines


def test_live_seconds_are_reported_once_when_they_close(spark, scratch):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    lookup = lk.gender_lookup(handles(spark))
    endpoint = ls.FileEndpoint(f"{scratch}/sent")
    # Made-up micro-batches: second 1 goes on in the next one, nothing comes in the third, and a like of second 0 is late.
    batches = [[(0, "al", "bea"), (1, "bea", "al")], [(1, "al", "bea"), (0, "al", "al"), (3, "al", "bea")], [], [(7, "bea", "al")]]

    def process(k):
        rows = [(n, at(s), actor, owner, "x") for n, (s, actor, owner) in enumerate(batches[k])]
        likes = spark.createDataFrame(rows, "seq_no long, arrived_at timestamp, actor string, owner string, item string")
        ls.process_batch(likes, k, lookup, f"{scratch}/out", endpoint)

    sent = lambda: sorted((int((r["batch_start"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds()), r["seq"], r["text"]) for r in endpoint.read(spark).collect())
    process(0)
    assert sent() == [(0, 1, "Event: MF => 1"), (0, 2, "Summery: MF is 1"), (0, 3, "")]
    for k in (1, 2, 3):
        process(k)
    first = sent()
    assert [t for s, _, t in first if s == 1 and t] == [
        "Event: FM => 1", "Summery: FM is 1 MF is 2 MM is 1", "Event: MF => 1", "Summery: FM is 1 MF is 2 MM is 1",
        "Event: MM => 1", "Summery: FM is 1 MF is 2 MM is 1",
    ]
    assert [t for s, _, t in first if s == 3] == ["Event: MF => 1", "Summery: FM is 1 MF is 3 MM is 1", ""]
    assert {s for s, _, _ in first} == {0, 1, 3}
    for k in (2, 3):  # a replay
        process(k)
    assert sent() == first
    assert sum(r["n"] for r in ls.final_counts(spark, f"{scratch}/out").collect()) == 6


def test_any_number_of_genders(spark):
    # Made-up genders: 70 values, each liking the next one in the same second.
    people = spark.createDataFrame([(f"u{k}", f"g{k:02}") for k in range(70)], "handle string, gender string")
    likes = spark.createDataFrame([(k, T0, f"u{k}", f"u{(k + 1) % 70}") for k in range(70)], "seq_no long, arrived_at timestamp, actor string, owner string")
    counts = lk.per_second(lk.enrich(likes, lk.gender_lookup(people)))
    totals = lk.with_totals(counts)
    assert sorted(map(tuple, lk.report_lines(lk.with_totals(lk.with_silent_pairs(counts))).collect())) == expected_reports(totals.collect())
    assert totals.count() == 70


def test_likes_from_plain_text_lines(spark, scratch):
    spark.createDataFrame([("ann likes bob s photo",), ("ann likes bob s photo",), ("heartbeat",)], "value string").coalesce(1).write.text(f"{scratch}/in")
    handles = spark.createDataFrame([("ann", "F", 30), ("bob", "M", 31)], "handle string, gender string, age int")
    lines = ls.line_stream(spark, "text", path=f"{scratch}/in")
    ls.run_to_end(ls.start_like_counts(lines, handles, f"{scratch}/out", f"{scratch}/checkpoint", None, {"availableNow": True}))
    assert [(r["pair"], r["n"], r["total"]) for r in ls.final_counts(spark, f"{scratch}/out").collect()] == [("FM", 2, 2)]


def test_live_lines_count_once_over_restarts_and_replays(spark, scratch):
    import shutil

    # Made-up lines; a value can hold several, with any line end.
    values = [["al likes bea s x\r\nbea likes al s x\ral likes al s x\n", "al likes bea s x"], ["nobody likes bea s x"], ["al likes bea s x", "cy likes bea s x\n\nbad"]]

    def go(base, upto):
        os.makedirs(f"{base}/in", exist_ok=True)
        for k, lines in enumerate(values[:upto]):
            if not os.path.exists(f"{base}/in/{k}.parquet"):
                pq.write_table(pa.table({"line": lines}), f"{base}/in/{k}.parquet")
                time.sleep(1.1)
        lines = spark.readStream.schema("line string").option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
        q = ls.start_line_counts(lines, handles(spark), f"{base}/out", f"{base}/checkpoint", ls.FileEndpoint(f"{base}/sent"), {"availableNow": True})
        ls.run_to_end(q)
        return {r["pair"]: r["total"] for r in ls.newest(spark, f"{base}/out").collect()}

    assert go(scratch, 2) == {"MF": 2, "FM": 1, "MM": 1}
    assert go(scratch, 3) == {"MF": 4, "FM": 1, "MM": 1}
    sent = ls.FileEndpoint(f"{scratch}/sent")
    report = lambda: sorted((r["seq"], r["text"]) for r in sent.read(spark).collect())
    before = report()
    assert (2, "Summery: FM is 1 MF is 4 MM is 1") in before and (1, "Event: MF => 2") in before
    # The last micro-batch runs again, as after a failure before its commit.
    commits = sorted(os.listdir(f"{scratch}/checkpoint/commits"))
    last = max(int(x) for x in commits if x.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        shutil.move(f"{scratch}/checkpoint/commits/{name}", f"{scratch}/moved{name}")
    assert go(scratch, 3) == {"MF": 4, "FM": 1, "MM": 1} and report() == before


def test_sessions_and_returns_of_shuffled_files(spark, scratch):
    minute = lambda m: T0 + dt.timedelta(minutes=m)
    # Made-up likes in files out of order: the last one joins two sessions.
    files = [[(1, 0, "al", "bea"), (2, 9, "al", "bea"), (3, 25, "al", "cy")], [(4, 35, "al", "al"), (5, 60, "bea", "al"), (3, 25, "al", "cy")], [(6, 17, "al", "bea"), (7, 120, "al", "bea"), (8, 120, "bea", "al")]]
    for k, rows in enumerate(files):
        table = {"seq_no": [r[0] for r in rows], "arrived_at": pa.array([minute(r[1]) for r in rows], pa.timestamp("us", tz="UTC")), "line": [f"{r[2]} likes {r[3]} s x" for r in rows]}
        pq.write_table(pa.table(table), f"{scratch}/{k}.parquet")
        time.sleep(1.1)
        # A restart after each file.
        source = ls.like_source(spark, scratch, name_filter="*.parquet")
        ls.run_to_end(ls.start_sessions(source, f"{scratch}-out", f"{scratch}-check", trigger={"availableNow": True}))
    at = lambda x: (x.astimezone(dt.timezone.utc) - T0) // dt.timedelta(minutes=1)
    got = {(r["actor"], at(r["session_start"]), at(r["last_like"]), r["likes"]) for r in ls.newest(spark, f"{scratch}-out").collect()}
    assert got == {("al", 0, 25, 4), ("al", 35, 35, 1), ("al", 120, 120, 1), ("bea", 60, 60, 1), ("bea", 120, 120, 1)}
    likes = lk.distinct_events(lk.parse_likes(spark.read.parquet(*(f"{scratch}/{k}.parquet" for k in range(3)))))
    got = {r["seq_no"]: r["returned_at"] and at(r["returned_at"]) for r in lk.returns(likes).collect()}
    assert got == {1: 60, 2: 60, 6: 60, 3: None, 5: 120, 7: None, 8: None}
