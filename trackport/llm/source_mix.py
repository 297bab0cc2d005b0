"""Mix sources to target shares by entropy balancing, then round the rates into whole copies.

A document's rate is how often the mix takes it on average. Among all rates
between 0 and ``ceiling`` that meet the token target of each source, entropy
balancing takes those nearest to the documents' prior rates. The convex dual
has one unknown per source, and its solution multiplies the odds of each prior
by an exponential of the document's length. So a source that must shrink or grow
does it with its long documents first, and the most documents keep their rate.
Documents are summed by source, prior and length, in steps of an eighth octave;
Newton's steps on the dual need these sums alone and run for all sources in
parallel.

Rounding goes by a hash of the document, so reruns agree. What it leaves between
the taken words and the target of a source is closed by adding or removing
single copies, from long documents to short ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackport.llm.texts import WORD, plain
from trackport.session import materialize

# Newton's steps double the correct digits; one that would leave the known bounds halves them instead.
NEWTON_STEPS = 60
# Bounds of the tilt per word: beyond them every rate is 0 or the ceiling.
MOST_TILT = 100.0
# Lengths are told apart by this share of an octave, which bounds the sums kept per source.
LENGTHS_PER_OCTAVE = 8
# Priors are told apart by this step, which bounds the sums kept per source.
PRIOR_STEP = 0.01

RESULTS = ("size", "source_size", "target", "rate", "copies", "taken")


def weighted_targets(sources: DataFrame, weights: Sequence[float], share: float, ceiling: int) -> DataFrame:
    """Add ``_target`` to a table of one row per source with its ``_source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all tokens. None gets above ``ceiling`` times its own size;
    what is over goes to the others by weight, until none is above.
    """
    order = Window.orderBy(F.col("_source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighted = materialize(sources.withColumn(
        "_weight", F.get(F.array(*map(F.lit, map(float, weights))), turn)), "mix")
    most = F.col("_source_size") * ceiling
    total, weight = weighted.agg(F.sum("_source_size"), F.sum("_weight")).first()
    goal = (total or 0) * share
    level, before = (goal / weight if weight else 0.0), -1.0
    while level > before:  # the level only rises, once for each set of sources that reach their limit
        full = F.col("_weight") * level >= most
        used, weight = weighted.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("_weight")))).first()
        level, before = ((goal - (used or 0)) / weight if weight else level), level
    return weighted.withColumn("_target", F.least(F.col("_weight") * level, most.cast("double"))).drop("_weight")


def _length(size: Column) -> Column:
    """The size that stands for all sizes of its step; 0 for texts without words."""
    step = F.round(F.log2(F.greatest(size, F.lit(1))) * LENGTHS_PER_OCTAVE)
    return F.when(size > 0, F.pow(F.lit(2.0), step / LENGTHS_PER_OCTAVE)).otherwise(0.0)


def _rate(prior: Column, tilt: Column, ceiling: int) -> Column:
    """The prior with its odds against the ceiling multiplied by exp(tilt)."""
    return ceiling / (1 + (ceiling - prior) / prior * F.exp(-tilt))


def balance(groups: DataFrame, ceiling: int) -> DataFrame:
    """Solve the dual: add ``_tilt`` to sources with their ``_groups`` (prior, length, tokens) and ``_target``.

    The tilt holds for one word. It is null where only the ceiling itself meets the target.
    """
    def step(state: Column, _: Column) -> Column:
        def add(sums: Column, group: Column) -> Column:
            rate = _rate(group["prior"], state["tilt"] * group["length"], ceiling)
            slope = group["tokens"] * group["length"] * rate * (1 - rate / ceiling)
            return F.struct((sums["taken"] + group["tokens"] * rate).alias("taken"),
                            (sums["slope"] + slope).alias("slope"))

        def move(sums: Column) -> Column:
            gap = F.col("_target") - sums["taken"]
            low = F.when(gap >= 0, state["tilt"]).otherwise(state["low"])
            high = F.when(gap <= 0, state["tilt"]).otherwise(state["high"])
            newton = state["tilt"] + F.try_divide(gap, sums["slope"])
            inside = (newton >= low) & (newton <= high)
            return F.struct(F.when(inside, newton).otherwise((low + high) / 2).alias("tilt"),
                            low.alias("low"), high.alias("high"))

        start = F.struct(F.lit(0.0).alias("taken"), F.lit(0.0).alias("slope"))
        return F.aggregate("_groups", start, add, move)

    start = F.struct(F.lit(0.0).alias("tilt"), F.lit(-MOST_TILT).alias("low"), F.lit(MOST_TILT).alias("high"))
    full = F.col("_target") >= F.col("_source_size") * ceiling
    steps = F.sequence(F.lit(1), F.lit(NEWTON_STEPS))
    return groups.withColumn("_tilt", F.when(~full, F.aggregate(steps, start, step, lambda state: state["tilt"])))


def _corrections(ceiling: int) -> Column:
    """Fold candidate documents, longest first, into the copies to add (1) or remove (-1)."""
    def fold(state: Column, doc: Column) -> Column:
        gap = state["gap"]
        move = F.when((gap > doc["size"] / 2) & (doc["copies"] < ceiling), 1).when(
            (-gap > doc["size"] / 2) & (doc["copies"] > 0), -1).otherwise(0)
        change = F.struct(doc["key"].alias("key"), move.alias("move"))
        return F.struct((gap - move * doc["size"]).alias("gap"),
                        F.when(move != 0, F.array_append(state["moves"], change))
                        .otherwise(state["moves"]).alias("moves"))

    start = F.struct((F.col("_target") - F.col("_taken")).alias("gap"),
                     F.array().cast("array<struct<key:bigint,move:int>>").alias("moves"))
    return F.aggregate(F.sort_array("_candidates", asc=False), start, fold, lambda state: state["moves"])


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                ceiling: int = 2, prior: Column | None = None, text: str = "text",
                doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """Add size, source_size, target, rate, copies and taken to every row of ``docs``.

    size is the number of words, source_size and target are those of the
    document's source, copies is how often the mix takes the document (0 to
    ``ceiling``) and taken is copies times size. ``prior`` is the rate to stay
    near to, between 0 and ``ceiling``; by default it is 1 for all. A null text
    has no words; documents without a source form a source. Repeated rows get
    equal copies. An empty table gives an empty result.
    """
    rows = docs.drop(*RESULTS)
    size = F.regexp_count(plain(text), F.lit(WORD)).cast("bigint")
    level = F.round((F.lit(1.0) if prior is None else prior) / PRIOR_STEP) * PRIOR_STEP
    level = F.greatest(F.lit(PRIOR_STEP), F.least(level, F.lit(ceiling - PRIOR_STEP)))
    rows = rows.withColumns({"size": size, "_prior": level}).withColumn("_length", _length(F.col("size")))

    tokens = rows.groupBy(F.col(source).alias("_source"), "_prior", "_length").agg(F.sum("size").alias("tokens"))
    sources = tokens.groupBy("_source").agg(
        F.sum("tokens").alias("_source_size"),
        F.array_sort(F.collect_list(F.struct(F.col("_prior").alias("prior"), F.col("_length").alias("length"),
                                             "tokens"))).alias("_groups"))
    balanced = materialize(balance(weighted_targets(sources, weights, share, ceiling), ceiling)
                           .drop("_groups"), "mix")

    key = F.xxhash64(F.col(doc_id), F.col("size"))
    drawn = F.pmod(key, F.lit(1 << 40)) / float(1 << 40)
    rate = F.coalesce(_rate(F.col("_prior"), F.col("_tilt") * F.col("_length"), ceiling), F.lit(float(ceiling)))
    rounded = (rows.join(balanced, F.col(source).eqNullSafe(F.col("_source")), "left")
               .withColumns({"_key": key, "rate": rate})
               .withColumn("copies", (F.floor("rate") + (drawn < F.col("rate") % 1).cast("int")).cast("int")))

    # One candidate for each quarter octave of size and number of copies bounds the list of a source.
    band = F.floor(F.log2(F.col("size")) * 4)
    candidate = F.struct(F.col("size"), F.col("_key").alias("key"), F.col("copies"))
    moves = (rounded.where("size > 0").groupBy("_source", band.alias("_band"), "copies")
             .agg(F.sum(F.col("size") * F.col("copies")).alias("_taken"), F.max(candidate).alias("_candidate"))
             .groupBy("_source").agg(F.sum("_taken").alias("_taken"),
                                     F.collect_list("_candidate").alias("_candidates"))
             .withColumnRenamed("_source", "_of")
             .join(balanced, F.col("_of").eqNullSafe(F.col("_source")))
             .select("_of", _corrections(ceiling).alias("_moves")))
    moved = F.aggregate(F.filter("_moves", lambda m: m["key"] == F.col("_key")), F.lit(0),
                        lambda total, m: total + m["move"])
    return (rounded.join(moves, F.col("_source").eqNullSafe(F.col("_of")), "left")
            .withColumn("copies", F.col("copies") + F.coalesce(moved, F.lit(0)))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .withColumnsRenamed({"_source_size": "source_size", "_target": "target"})
            .drop("_source", "_prior", "_length", "_tilt", "_key", "_of", "_moves"))


def take_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
             ceiling: int = 2, text: str = "text", doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, its columns unchanged."""
    # Numbered names keep columns apart from the results of the same name.
    names = docs.columns
    own = {name: f"_in{i}" for i, name in enumerate(names)}
    mixed = mix_sources(docs.toDF(*own.values()), weights, share, ceiling,
                        text=own[text], doc_id=own[doc_id], source=own[source])
    return (mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*(F.col(c).alias(name) for name, c in own.items())))
