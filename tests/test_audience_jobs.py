"""Audience reports compared with plain counts over feeds, likes and tags made up for these tests."""

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter

import pytest

from feedweave.operators import likes as lk
from feedweave.plans import audience_jobs, feed_jobs, snapshot_jobs
from feedweave.sources.tables import read_table


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_each_landing_equals_a_load_of_the_files_so_far(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    files = read_table(spark, folder, "feed_files")
    got = audience_jobs.initiators_over_time(spark, folder).collect()
    moments = sorted({r["landed_at"] for r in files.collect()})
    assert sorted((r["as_of"], r["gender"]) for r in got) == [(m, g) for m in moments for g in ("female", "male")]
    ordered = audience_jobs._ordered(spark, folder)
    for moment in {moments[0], moments[len(moments) // 2], moments[-1]}:
        users = snapshot_jobs.current_attributes(ordered.where(ordered.landed_at <= moment), ["gender", "friendships_initiated"]).collect()
        for gender in ("male", "female"):
            own = [r["friendships_initiated"] for r in users if r["gender"] == gender]
            want = (len(own), sum(x in ("1", "1.0") for x in own))
            assert [(r["users"], r["initiators"]) for r in got if (r["as_of"], r["gender"]) == (moment, gender)] == [want]


def test_breakdown_has_every_subtotal(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    whole = lambda x: int(x) if x.isascii() and x.isdigit() and int(x) < 2**31 else None
    want = Counter()
    for r in feed_jobs.snapshot_load(spark, folder).collect():
        age = whole(r["age"])
        row = (None if r["gender"] in ("", "NA") else r["gender"], None if age is None else age - age % 10, whole(r["dob_month"]))
        for out in itertools.product((False, True), repeat=3):
            want[*out, *(None if o else x for o, x in zip(out, row, strict=True))] += 1
    got = audience_jobs.profile_breakdown(spark, folder).collect()
    assert {tuple(r)[:6]: r["users"] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("percent", [1, 7])
def test_tag_sets(spark, percent):
    rng = random.Random(percent)
    # Made-up baskets; 700 users make one percent a whole number that floating point misses.
    baskets = [rng.sample(["a", "b", "c", "a,b", "É", " d"], rng.randint(1, 4)) for _ in range(680)] + [["x", "y", "z"]] * 7 + [["x", "q"]] * 6 + [["w"]] * 7
    held = Counter(s for b in baskets for n in range(1, 5) for s in itertools.combinations(sorted(b), n))
    want = {s: n for s, n in held.items() if len(s) > 1 and n >= 2 and 100 * n >= percent * len(baskets)}
    assert percent > 1 or ("x", "y", "z") in want and ("q", "x") not in want
    table = spark.createDataFrame([(b,) for b in [*baskets, [], []]], "tags array<string>")
    got = {tuple(r["tags"]): (r["users"], r["lift"]) for r in audience_jobs.sets_held_together(table, percent).collect()}
    assert {s: n for s, (n, _) in got.items()} == want
    for s, (n, lift) in got.items():
        assert lift == pytest.approx(n / len(baskets) / math.prod(held[(t,)] / len(baskets) for t in s))
    assert audience_jobs.sets_held_together(table.where("size(tags) = 0")).count() == 0


def test_owners_of_records_without_a_key(spark):
    def record(line, key, **own):
        return ("f", line, key, [(n, v) for n, v in own.items()])

    ann = {"user_name": "Ann", "dob_day": "1", "dob_month": "2", "dob_year": "1990"}
    records = [
        record(1, "7", **ann), record(2, "7", **ann, city="Oslo"), record(3, None, **ann, city="Rome"),
        record(4, "8", **ann | {"user_name": "Bo"}), record(5, "9", **ann | {"user_name": "Bo"}), record(6, None, **ann | {"user_name": "Bo"}),
        record(7, None, user_name="Ann"), record(8, None, **ann | {"user_name": "ann"}), record(9, "5", user_name="Ann"),
    ]
    table = spark.createDataFrame(records, "feed_file string, first_line int, key string, attrs array<struct<name string, value string>>")
    got = audience_jobs.owners_of_keyless(table).collect()
    assert {r["first_line"]: (r["candidates"], r["userid"]) for r in got} == {3: (1, "7"), 6: (2, None), 7: (0, None), 8: (0, None)}
    assert [len(r["attrs"]) for r in got if r["first_line"] == 3] == [5]


def test_reach_over_a_day(spark):
    rng, start = random.Random(4), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up likes: one owner has thousands of likers, the others a few.
    likes = [(start + dt.timedelta(hours=rng.randrange(60), seconds=rng.randrange(3600)), f"u{rng.randrange(9000)}", "star") for _ in range(30_000)]
    likes += [(start + dt.timedelta(minutes=rng.randrange(3600)), f"u{rng.randrange(90)}", f"o{rng.randrange(5)}") for _ in range(1500)]
    want = {}
    for time, actor, owner in likes:
        for hour in range(24):
            want.setdefault(((time - start) // dt.timedelta(hours=1) + hour, owner), set()).add(actor)
    table = spark.createDataFrame(likes, "arrived_at timestamp, actor string, owner string")
    got = {((r["hour_start"].astimezone(dt.timezone.utc) - start) // dt.timedelta(hours=1), r["owner"]): r["likers"] for r in lk.reach(lk.hourly_likers(table)).collect()}
    assert got.keys() == {((t - start) // dt.timedelta(hours=1), o) for t, _, o in likes}
    for place, likers in got.items():
        exact = len(want[place])
        assert likers == exact if exact <= 100 else abs(likers / exact - 1) < 0.05
