"""Quality rules with robust multivariate outliers, per language and source.

Fixed rules reject texts that are too short or too repetitive. The others are
compared with their group: the minimum covariance determinant estimate takes
the centre and covariance of the most central three quarters of the group, found
by repeated concentration steps, so that junk does not shift them. Texts too far
off by Mahalanobis distance are rejected. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.words import WORD
from orderlens.session import checkpoint_dir

#: Share of a group that its estimate rests on, and concentration steps.
CENTRAL_SHARE, STEPS = 0.75, 3
#: A group is eased towards all documents as if it held so many average ones,
#: which gives small groups an estimate.
PRIOR_ROWS = 100
#: Least standard deviation of each statistic (word length, symbols, repeated
#: lines, repeated words): most texts have no symbols and no repeats at all, and
#: a few of them are no fault.
LEAST_SPREAD = (0.05, 0.05, 0.15, 0.15)
#: Squared distance beyond which a text is rejected.
CUTOFF = 35.0
_STATS = ("x0", "x1", "x2", "x3")
_MOMENTS = [(i, j) for i in range(4) for j in range(i + 1)]


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of each text: n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words and n_lines."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    base = docs.select("doc_id", "lang", "source", text.alias("_text"),
                       F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("_words"),
                       lines.alias("_lines"))
    counted = base.select(
        "doc_id", "lang", "source", F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", "#*$%&|<>", "")))
        .cast("bigint").alias("n_symbols"),
        F.size("_lines").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_h"))
    windows = F.when(F.size("_h") > 2, F.transform(F.sequence(F.lit(0), F.size("_h") - 3), lambda i: F.struct(
        F.xxhash64(F.get("_h", i), F.get("_h", i + 1), F.get("_h", i + 2)).alias("h"), i.alias("i"))))
    sorted_windows = counted.withColumn("_s", F.sort_array(windows)).drop("_h")
    same = F.filter("_s", lambda x, i: (F.get("_s", i - 1)["h"] == x["h"])
                    | (F.get("_s", i + 1)["h"] == x["h"]))
    places = F.col("_places.i")
    covered = F.array_distinct(F.concat(places, F.transform(places, lambda i: i + 1),
                                        F.transform(places, lambda i: i + 2)))
    return (sorted_windows.withColumn("_places", same).drop("_s")
            .withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("bigint"))
            .withColumn("n_repeat_words", F.greatest("n_repeat_words", F.lit(0))).drop("_places"))


def _spread(groups: DataFrame) -> DataFrame:
    """Centres m0.. and the Cholesky factor l00.. of each group's covariance,
    from its sums of statistics and of their products."""
    everything = Window.partitionBy()
    total = F.sum("n").over(everything)

    def mean(column: str) -> Column:
        prior = F.sum(column).over(everything) / total * PRIOR_ROWS
        return (F.col(column) + prior) / (F.col("n") + PRIOR_ROWS)

    out = groups.select("lang", "source", *[mean(f"s{i}").alias(f"m{i}") for i in range(4)],
                        *[mean(f"p{i}{j}").alias(f"p{i}{j}") for i, j in _MOMENTS])
    for i, j in _MOMENTS:
        rest = F.col(f"p{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        own = F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_SPREAD[i] ** 2)
        out = out.withColumn(f"l{i}{j}", own if i == j else rest / F.col(f"l{j}{j}"))
    return out.drop(*[f"p{i}{j}" for i, j in _MOMENTS])


def _with_distance(rows: DataFrame, spread: DataFrame) -> DataFrame:
    """Add ``d``, the squared Mahalanobis distance from the row's group."""
    same = (F.col("r.lang").eqNullSafe(F.col("g.lang"))
            & F.col("r.source").eqNullSafe(F.col("g.source")))
    joined = rows.alias("r").join(spread.alias("g"), same).select("r.*", *[
        f"g.{c}" for c in spread.columns if c not in ("lang", "source")])
    for i in range(4):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"y{k}")
        joined = joined.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    distance = sum((F.col(f"y{i}") * F.col(f"y{i}") for i in range(1, 4)), F.col("y0") * F.col("y0"))
    return joined.withColumn("d", distance).select(*rows.columns, "d")


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(x).alias(f"s{i}") for i, x in enumerate(_STATS)],
        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i, j in _MOMENTS])


def judge(docs: DataFrame) -> DataFrame:
    """Counts, verdict of the fixed rules and whether each text is kept.

    ``docs`` has doc_id, text, lang and source; a null language or source is a
    group of its own, a null text has no words and fails the fixed rules.
    """
    checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    rows = (text_statistics(docs).withColumn("base_failed", failed)
            .withColumn("x0", F.log(F.greatest("word_chars", F.lit(1)) / words))
            .withColumn("x1", F.sqrt(F.col("n_symbols") / words))
            .withColumn("x2", F.sqrt(F.col("n_dup_lines") / lines))
            .withColumn("x3", F.sqrt(F.col("n_repeat_words") / words)).drop("n_lines").checkpoint())
    sound = rows.filter(~F.col("base_failed")).select("lang", "source", *_STATS)

    # The first centre is the median of each statistic.
    spread = sound.groupBy("lang", "source").agg(
        *[F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(_STATS)])
    for i, j in _MOMENTS:
        spread = spread.withColumn(f"l{i}{j}", F.lit(2 * LEAST_SPREAD[i] if i == j else 0.0))
    for _ in range(STEPS):
        near = _with_distance(sound, spread)
        limits = near.groupBy("lang", "source").agg(
            F.percentile_approx("d", CENTRAL_SHARE, 1000).alias("_limit"))
        same = (F.col("r.lang").eqNullSafe(F.col("g.lang"))
                & F.col("r.source").eqNullSafe(F.col("g.source")))
        central = near.alias("r").join(limits.alias("g"), same).filter("d <= _limit").select("r.*")
        spread = _spread(_sums(central)).checkpoint()
    apart = (_with_distance(rows.filter(~F.col("base_failed")), spread)
             .unionByName(rows.filter("base_failed").withColumn("d", F.lit(None).cast("double"))))
    return apart.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("d") <= CUTOFF)).alias("kept"), F.col("d").alias("distance"))
