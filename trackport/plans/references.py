"""References that a migration broke: ids in use whose row existed before and is gone."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (table, column): the tables whose id column the value may name.
REFERENCES = {
    ("assignmentmgr_assignment", "id"): ("article",),
    ("article", "folder_id"): ("folder",),
    ("article", "created_by_id"): ("user_info",),
    ("folder", "parent_folder_id"): ("folder",),
    ("liaison", "origin_id"): ("article", "user_info"),
    ("liaison", "target_id"): ("article", "user_info"),
}


def broken_references(pre: Mapping[str, DataFrame], post: Mapping[str, DataFrame],
                      references: Mapping[tuple[str, str], tuple[str, ...]] = REFERENCES) -> DataFrame:
    """(table_name, column_name, missing_id, n_rows) for each broken value of a migrated column.

    Every id and every use of one becomes a row of the id and a number for what it
    is: a row of a table on one side, or a value in a column. One aggregation by id
    then tells all there is to know about it, so no table is joined, and an id used
    in very many rows is counted where these rows are read.
    """
    targets = sorted({table for tables in references.values() for table in tables})
    facts = [(side[table].select(F.col("id").alias("_id")), f"{name}_{table}")
             for name, side in (("pre", pre), ("post", post)) for table in targets]
    facts += [(post[table].select(F.col(column).alias("_id")), f"use_{table}_{column}") for table, column in references]
    rows = reduce(DataFrame.unionByName, [rows.withColumn("_what", F.lit(i)) for i, (rows, _) in enumerate(facts)])
    known = rows.where("_id IS NOT NULL").groupBy("_id").agg(
        *[F.count_if(F.col("_what") == i).alias(name) for i, (_, name) in enumerate(facts)])

    def exists(side: str, tables: tuple[str, ...]):
        return reduce(lambda a, b: a | b, [F.col(f"{side}_{table}") > 0 for table in tables])

    broken = F.array(*[
        F.when((F.col(f"use_{table}_{column}") > 0) & exists("pre", tables) & ~exists("post", tables),
               F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        F.col(f"use_{table}_{column}").alias("n_rows")))
        for (table, column), tables in references.items()])
    return (known.select("_id", F.explode(F.array_compact(broken)).alias("use"))
            .select("use.table_name", "use.column_name", F.col("_id").alias("missing_id"), "use.n_rows"))
