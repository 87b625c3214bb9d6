"""Audience reports from the profile feed: growth, breakdowns, interests, and owners of lost records."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedweave.functions.text import decimal_number
from feedweave.operators import records as rec
from feedweave.operators import snapshot as snap
from feedweave.plans.feed_jobs import KEYED_RECORD_COLUMNS, keyed_records, save_records
from feedweave.plans.snapshot_jobs import current_attributes
from feedweave.session import materialize, run_dir
from feedweave.sources.tables import read_table

IDENTITY = ("user_name", "dob_day", "dob_month", "dob_year")


def _ordered(spark: SparkSession, folder: str) -> DataFrame:
    return rec.with_write_order(keyed_records(read_table(spark, folder, "profile_feed")), read_table(spark, folder, "feed_files"))


def _named(attrs: str, names: tuple[str, ...]):
    return F.filter(attrs, lambda a: a["name"].isin(*names))


def users_over_time(ordered: DataFrame, landings: DataFrame) -> DataFrame:
    """``as_of, gender, users, initiators`` after each landing of files, from the changes it brought.

    A key has one row per landing at most. Where its gender or its number of friendships changes, the
    old state is taken off and the new one added.
    """
    names = ("gender", "friendships_initiated")
    narrow = ordered.withColumn("attrs", _named("attrs", names))
    landed = narrow.groupBy("key", "landed_at").agg(F.max_by("attrs", F.struct("feed_file", "first_line")).alias("attrs"))
    pairs = rec.with_collapsed_map(landed, ["key", "landed_at"])
    one = F.coalesce(decimal_number(F.try_element_at("_m", F.lit(names[1]))) == 1.0, F.lit(False))
    state = pairs.select("key", "landed_at", F.struct(F.try_element_at("_m", F.lit("gender")).alias("gender"), one.cast("int").alias("one")).alias("now"))
    before = F.lag("now").over(Window.partitionBy("key").orderBy("landed_at"))
    changes = state.withColumn("before", before).where("NOT now <=> before").select(
        "landed_at", F.explode(F.array(F.struct(F.lit(1).alias("sign"), "now.*"), F.struct(F.lit(-1).alias("sign"), "before.*"))).alias("change")
    )
    sums = changes.groupBy("landed_at", "change.gender").agg(F.sum("change.sign").alias("users"), F.sum(F.expr("change.sign * change.one")).alias("initiators"))
    every = landings.select("landed_at").distinct().select("landed_at", F.explode(F.array(F.lit("male"), F.lit("female"))).alias("gender"))
    so_far = Window.partitionBy("gender").orderBy("landed_at")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c)
    return every.join(sums, ["landed_at", "gender"], "left").select(F.col("landed_at").alias("as_of"), "gender", total("users"), total("initiators"))


def initiators_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Users and initiators of one friendship per gender, after every landing of feed files."""
    return users_over_time(_ordered(spark, folder), read_table(spark, folder, "feed_files"))


def profile_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Users by gender, ten years of age and month of birth, with every subtotal.

    A column left out of a subtotal is null and flagged; without the flag, null means unknown.
    """
    users = current_attributes(_ordered(spark, folder), ["gender", "age", "dob_month"])
    number = lambda c: F.when(F.col(c).rlike(r"\A[0-9]+\z"), F.col(c).try_cast("int"))
    known = users.select(
        F.when(~F.col("gender").isin("", "NA"), F.col("gender")).alias("gender"), (number("age") - number("age") % 10).alias("age_from"), number("dob_month").alias("dob_month")
    )
    left_out = [(F.grouping(c) == 1).alias(name) for c, name in (("gender", "all_genders"), ("age_from", "all_ages"), ("dob_month", "all_months"))]
    cube = known.cube("gender", "age_from", "dob_month").agg(*left_out, F.count("*").alias("users"))
    return cube.select("all_genders", "all_ages", "all_months", "gender", "age_from", "dob_month", "users")


def sets_held_together(baskets: DataFrame, percent: int = 1) -> DataFrame:
    """``tags, users, lift`` of every set of two or more tags that enough users have.

    ``baskets`` has one row per user with an array ``tags``, none twice. Enough are two users and ``percent``
    of those with tags; ``lift`` compares the set with what chance would give.
    """
    baskets = materialize(baskets.where("size(tags) > 0"), "baskets")
    n = baskets.count()
    if not n:
        return baskets.select("tags", F.lit(0).cast("long").alias("users"), F.lit(0.0).alias("lift"))
    least = max(2, -(-n * percent // 100))
    # Half a user less, so that rounding can't raise the bound.
    found = FPGrowth(itemsCol="tags", minSupport=(least - 0.5) / n).fit(baskets).freqItemsets
    found = materialize(found.select(F.array_sort("items").alias("tags"), F.col("freq").alias("users")), "tag_sets")
    single = found.where("size(tags) = 1").select(F.col("tags")[0].alias("tag"), F.log(F.col("users") / n).alias("chance"))
    sets = found.where("size(tags) > 1")
    chance = sets.select("tags", "users", F.explode("tags").alias("tag")).join(single, "tag").groupBy("tags", "users").agg(F.sum("chance").alias("chance"))
    return chance.select("tags", "users", (F.col("users") / n / F.exp("chance")).alias("lift"))


def tag_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Which interests go together: sets of tags that at least one percent of the tagged users share."""
    narrow = _ordered(spark, folder).withColumn("attrs", _named("attrs", ("tag",)))
    tags = F.array_distinct(F.transform("attrs", lambda a: a["value"]))
    return sets_held_together(snap.latest_per_key(narrow, ["attrs"]).select(tags.alias("tags")))


def owners_of_keyless(records: DataFrame) -> DataFrame:
    """Records without a key, with the number of keys of the same name and birth date, and that key if it is one.

    ``records`` has ``key`` and ``attrs``. A record that lacks part of its identity has no candidates.
    """
    values = rec.with_collapsed_map(records.select("*", _named("attrs", IDENTITY).alias("_own")).withColumnsRenamed({"attrs": "_all", "_own": "attrs"}), ["feed_file", "first_line", "key", "_all"])
    parts = [F.try_element_at("_m", F.lit(n)) for n in IDENTITY]
    whole = F.when(F.array_size(F.array_compact(F.array(*parts))) == len(IDENTITY), F.struct(*parts))
    known = values.select("feed_file", "first_line", "key", F.col("_all").alias("attrs"), whole.alias("identity"))
    owners = known.where("key IS NOT NULL AND identity IS NOT NULL").groupBy("identity").agg(F.count_distinct("key").alias("n"), F.min("key").alias("owner"))
    return known.where("key IS NULL").join(owners, "identity", "left").select(
        "feed_file", "first_line", "attrs", F.coalesce("n", F.lit(0)).alias("candidates"), F.when(F.col("n") == 1, F.col("owner")).alias("userid")
    )


def keyless_record_owners(spark: SparkSession, folder: str) -> DataFrame:
    """The user behind each record that lost its userid; records with one candidate are stored under its key."""
    records = materialize(rec.with_key(rec.feed_records(read_table(spark, folder, "profile_feed"))), "records")
    found = materialize(owners_of_keyless(records), "keyless_records")
    save_records(found.where("userid IS NOT NULL").withColumnRenamed("userid", "key").select(*KEYED_RECORD_COLUMNS), run_dir(spark, "found_records"))
    return found.select("feed_file", "first_line", "candidates", "userid")
