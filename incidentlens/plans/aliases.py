"""Names that probably mean the same group, found by record linkage.

Pairs of names that share their rarest word, or all others and one end of that word, are
compared in three ways: how alike the names are, whether the groups attacked in a common
country, and whether they were active at about the same time.  How much each agreement
says is not set by hand.  It is learned from the pairs themselves by expectation-
maximisation, as the mixture of same and different groups that explains them best.
Pairs whose names are not alike serve as examples of different groups.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.text import place_key
from incidentlens.operators.ranking import sort_by
from incidentlens.plans.patterns import named_group
from incidentlens.session import stage
from incidentlens.sources.sink import remove_own_folder

# Years between two groups' activity up to which they count as active at the same time.
NEAR_YEARS = 2
# Shorter words that differ by a letter are as a rule different words.
LEAST_LETTERS = 5
# First guesses of how often each level occurs among pairs of the same group, and of
# different ones; levels are those of _name_level, then no and yes.
SAME = ((0.02, 0.18, 0.3, 0.5), (0.1, 0.9), (0.2, 0.8))
DIFFERENT = ((0.9, 0.07, 0.02, 0.01), (0.6, 0.4), (0.5, 0.5))
ROUNDS = 200


def _groups(attacks: DataFrame) -> DataFrame:
    """Every stored name with its words, rarest first, and when and where it attacked."""
    groups = (attacks.select(named_group().alias("name"), "eventid", "iyear", "country")
              .where("name IS NOT NULL").groupBy("name")
              .agg(F.count_distinct("eventid").alias("attacks"), F.min("iyear").alias("first"),
                   F.max("iyear").alias("last"), F.collect_set("country").alias("countries")))
    groups = groups.withColumn("key", place_key("name")).where("key IS NOT NULL")
    words = groups.select("name", F.explode(F.array_distinct(F.filter(
        F.split("key", r"[^\p{L}\p{M}\p{N}']+"), lambda w: w != ""))).alias("word"))
    # Spellings of one name count once.
    held = (words.join(groups.select("name", "key"), "name").groupBy("word")
            .agg(F.count_distinct("key").alias("n")))
    ranked = words.join(held, "word").groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("n", "word")))["word"].alias("words"))
    return groups.join(ranked, "name")


def _blocks() -> Column:
    """Keys of which two names must share one to be compared."""
    rarest = F.col("words")[0]
    rest = F.array_join(F.array_sort(F.slice("words", 2, F.size("words"))), " ")
    # One wrong letter leaves the first letter or the last one as it is.
    return F.array(rarest, F.concat(F.left(rarest, F.lit(1)), F.lit("- "), rest),
                   F.concat(F.lit("-"), F.right(rarest, F.lit(1)), F.lit(" "), rest))


def _name_level() -> Column:
    """3: the same words; 2: one letter of the rarest word differs; 1: the rarest word and
    half of all words are shared; 0: less."""
    a, b = F.col("a.words"), F.col("b.words")
    shared, all_words = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    one_letter = (F.levenshtein(a[0], b[0]) == 1) & (F.char_length(a[0]) >= LEAST_LETTERS)
    return (F.when(F.array_sort(a) == F.array_sort(b), 3)
            .when(one_letter & (shared == all_words - 2), 2)
            .when((a[0] == b[0]) & (2 * shared >= all_words), 1).otherwise(0))


def match_chances(levels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each pattern of agreement, the chance that its pairs are the same group."""
    same, different = ([np.array(p) for p in guess] for guess in (SAME, DIFFERENT))
    share = 0.1
    for _ in range(ROUNDS):
        yes = share * np.prod([p[levels[:, i]] for i, p in enumerate(same)], axis=0)
        no = (1 - share) * np.prod([p[levels[:, i]] for i, p in enumerate(different)], axis=0)
        chance = np.where(levels[:, 0] > 0, yes / (yes + no), 0.0)
        for weight, parts, guesses in ((chance * counts, same, SAME),
                                       ((1 - chance) * counts, different, DIFFERENT)):
            for i, guess in enumerate(guesses):
                # The first guess counts as one more pair, so that no level gets chance 0.
                seen = np.bincount(levels[:, i], weight, len(guess)) + np.array(guess)
                parts[i] = seen / seen.sum()
        share = (chance @ counts + 0.1) / (counts.sum() + 1)
    return chance


def group_alias_candidates(attacks: DataFrame, least_chance: float = 0.5) -> DataFrame:
    """Pairs of group names that mean the same group with at least ``least_chance``.

    Returns ``group_name, alias, chance, group_attacks, alias_attacks``, the likeliest
    first.  The group is the name with more attacks.  Unattributed attacks are left out.
    """
    spark = attacks.sparkSession
    groups, groups_path = stage(_groups(attacks), "alias-groups")
    keyed = groups.select("name", F.explode(F.array_distinct(_blocks())).alias("block"))
    met = (keyed.alias("a").join(keyed.alias("b"), "block").where("a.name < b.name")
           .select(F.col("a.name").alias("left"), F.col("b.name").alias("right")).distinct())
    near = (F.greatest("a.first", "b.first") - F.least("a.last", "b.last")) <= NEAR_YEARS
    pairs = (met.join(groups.alias("a"), F.col("left") == F.col("a.name"))
             .join(groups.alias("b"), F.col("right") == F.col("b.name"))
             .select("left", "right", F.col("a.attacks").alias("n_left"),
                     F.col("b.attacks").alias("n_right"), _name_level().alias("name_level"),
                     F.arrays_overlap("a.countries", "b.countries").cast("int").alias("place"),
                     F.coalesce(near, F.lit(False)).cast("int").alias("time")))
    pairs, _ = stage(pairs, "alias-pairs")
    remove_own_folder(spark, groups_path)
    # At most 16 patterns, whatever the number of pairs.
    patterns = pairs.groupBy("name_level", "place", "time").count().collect()
    levels = np.array([r[:3] for r in patterns], int).reshape(-1, 3)
    chances = match_chances(levels, np.array([r["count"] for r in patterns], float))
    learned = spark.createDataFrame(
        [(*map(int, level), float(chance)) for level, chance in zip(levels, chances)],
        "name_level int, place int, time int, chance double")
    first = (F.col("n_left") >= F.col("n_right"))
    pick = lambda a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    found = pairs.join(F.broadcast(learned), ["name_level", "place", "time"]).where(
        F.col("chance") >= least_chance).select(
        pick("left", "right").alias("group_name"), pick("right", "left").alias("alias"), "chance",
        pick("n_left", "n_right").alias("group_attacks"), pick("n_right", "n_left").alias("alias_attacks"))
    return sort_by(found, ["chance", "group_name", "alias"], ["chance"])
