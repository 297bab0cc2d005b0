"""Matching items that a migration gave new ids, by what they contain and what they are linked to.

Items that look like no other on either side are paired at once. From then on an
item is known by its links to paired items: each round pairs items that look alike
and that share such a link with one candidate only. Whether a candidate is the only
one shows in the smallest and largest id among them, so candidates are never
listed, however many items look alike around a hub.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackport.functions.digest import row_md5
from trackport.session import release, write_table

LINK = ["look", "liaison_type_name", "outward", "anchor"]


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _links_of(items: DataFrame, links: DataFrame) -> DataFrame:
    """(id, look, liaison_type_name, outward, other): the links of ``items``, seen from the item."""
    ends = links.select("liaison_type_name", F.explode(F.array(
        F.struct(F.col("origin_id").alias("_id"), F.lit(True).alias("outward"), F.col("target_id").alias("other")),
        F.struct(F.col("target_id").alias("_id"), F.lit(False).alias("outward"), F.col("origin_id").alias("other"))))
        .alias("end")).select("liaison_type_name", "end.*")
    return (ends.join(items, F.col("_id") == F.col("id"))
            .select("id", "look", "liaison_type_name", "outward", "other").distinct())


def _only_candidates(anchored: DataFrame, groups: DataFrame, side: str, other: str) -> DataFrame:
    """(id, only): items of one side for which all groups hold the same single item of the ``other`` side."""
    ends = (anchored.where(F.col("side") == side).join(groups.select(*LINK, f"{other}_first", f"{other}_last"), LINK)
            .groupBy("id").agg(F.min(f"{other}_first").alias("only"), F.max(f"{other}_last").alias("_last")))
    return ends.where("only = _last").select("id", "only")


def match_rekeyed(pre: DataFrame, pre_links: DataFrame, post: DataFrame, post_links: DataFrame,
                  alike: tuple[str, ...] = ("title", "created_by_id")) -> DataFrame:
    """(pre_id, post_id, round) for each item found again under a new id.

    Exact copies of an item count once. Items look alike if the columns ``alike``
    are equal, NULL to NULL. Round 0 pairs those that look like no other; a later
    round those with links of the same type and direction to the members of one
    earlier pair, if neither has another candidate. The first later round without a
    new pair ends the search.

    Only links of items that can still find a partner are kept: those that lead to
    a pair, and those that lead to another such item and wait for it. Both shrink
    from round to round.
    """
    spark = pre.sparkSession
    sides = {"pre": (pre, pre_links), "post": (post, post_links)}
    items, _, path = write_table(_union(
        rows.distinct().select("id", F.unhex(row_md5(rows, list(alike))).alias("look"), F.lit(side).alias("side"))
        for side, (rows, _) in sides.items()), "items")
    tables = [path]
    looks, _, path = write_table(items.groupBy("look").agg(
        *[F.count_if(F.col("side") == side).alias(f"n_{side}") for side in sides],
        *[F.min(F.when(F.col("side") == side, F.col("id"))).alias(f"{side}_id") for side in sides])
        .where("n_pre > 0 AND n_post > 0"), "looks")
    tables.append(path)
    single = (F.col("n_pre") == 1) & (F.col("n_post") == 1)
    found = looks.where(single).select("pre_id", "post_id", F.lit(0).alias("round"))
    open_items, _, path = write_table(items.join(looks.where(~single).select("look"), "look", "left_semi"), "open")
    tables.append(path)
    waiting, _, path = write_table(_union(
        _links_of(open_items.where(F.col("side") == side).select("id", "look"), links).withColumn("side", F.lit(side))
        for side, (_, links) in sides.items()), "links")
    tables.append(path)
    pairs, number, anchored, scratch = [found], 0, None, []
    while True:
        number += 1
        # Both members of a new pair, and the name that links to either of them share.
        members = _union(found.select(F.lit(side).alias("side"), F.col(f"{side}_id").alias("member"),
                                      F.col("pre_id").alias("anchor")) for side in sides)
        gone = members.select("side", F.col("member").alias("id"))
        if number > 1:
            waiting, anchored = (rows.join(gone, ["side", "id"], "left_anti") for rows in (waiting, anchored))
        led = waiting.join(members.withColumnRenamed("member", "other"), ["side", "other"]).select("side", "id", *LINK)
        anchored = led if anchored is None else anchored.unionByName(led)
        later = open_items.select("side", F.col("id").alias("other"))
        waiting = waiting.join(later if number == 1 else gone.withColumnRenamed("id", "other"), ["side", "other"],
                               "left_semi" if number == 1 else "left_anti")
        anchored, _, anchored_path = write_table(anchored, "anchored")
        waiting, _, waiting_path = write_table(waiting, "links")
        groups, _, groups_path = write_table(anchored.groupBy(*LINK).agg(*[
            pick(F.when(F.col("side") == side, F.col("id"))).alias(f"{side}_{name}")
            for side in sides for name, pick in (("first", F.min), ("last", F.max))])
            .where("pre_first IS NOT NULL AND post_first IS NOT NULL"), "groups")
        forth = _only_candidates(anchored, groups, "pre", "post").toDF("pre_id", "post_id")
        back = _only_candidates(anchored, groups, "post", "pre").toDF("post_id", "pre_id")
        found, seen, path = write_table(forth.join(back, ["pre_id", "post_id"]).select(
            "pre_id", "post_id", F.lit(number).alias("round")), "rekeyed", {"n": F.count(F.lit(1))})
        for old in scratch:
            release(spark, old)
        scratch = [anchored_path, waiting_path, groups_path]
        tables.append(path)
        if not seen["n"]:
            break
        pairs.append(found)
    result = write_table(_union(pairs), "rekeyed")[0]
    for path in tables + scratch:
        release(spark, path)
    return result
