"""Quality rules: text statistics, and robust multivariate outliers among them.

For every language and source (or the whole language or table, where those are small), the regularised minimum covariance determinant
describes the bulk of the documents: the mean and covariance of the three
quarters whose covariance has the smallest determinant.  Documents far from it
by Mahalanobis distance are rejected.  All of it is built-in expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.shared import stored

SPACE = r"[\x20\x09-\x0D]+"
DIMENSIONS = 5
PAIRS = [(i, j) for i in range(DIMENSIONS) for j in range(i + 1)]
STARTS = ("spread", "round")
CELL = ["cell_lang", "cell_source"]
# The mean of the squared distances of the inner three quarters of a normal sample in
# five dimensions is 3.54, not 5; covariances estimated on them grow by this factor.
CONSISTENCY = 1.41


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, width: int) -> Column:
    """Words inside windows of ``width`` words that the text holds twice or more."""
    def covered(places: Column) -> Column:
        # Each window adds its words up to the start of the next one.
        return F.aggregate(
            F.transform(places, lambda at, k: F.least(F.coalesce(F.get(places, k + 1) - at, F.lit(width)), F.lit(width))),
            F.lit(0), lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        in_order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        return _let(in_order, lambda m: _let(F.sort_array(F.transform(
            F.filter(m, lambda w, k: same(w, F.get(m, k - 1)) | same(w, F.get(m, k + 1))), lambda w: w["i"])), covered))

    count = F.size(words) - width + 1
    windows = F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(words, i, width)))
    return F.when(count < 2, 0).otherwise(_let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(repeated(w))))


def text_statistics(docs: DataFrame, width: int = 8) -> DataFrame:
    """Counts over every whole text of ``docs`` (doc_id, text, lang, source, ...); a null text has no words.

    Returns doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words (words in windows of ``width``
    words that the text holds twice or more) and n_lines (lines with a word).
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = F.struct(
        _let(words, lambda w: F.struct(
            F.size(w).alias("n_words"), F.char_length(F.array_join(w, "")).alias("word_chars"),
            _repeated_words(w, width).alias("n_repeat_words"))).alias("w"),
        _let(lines, lambda x: F.struct(
            F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"))
    return (docs.select("doc_id", "lang", "source", counts.alias("c"))
            .select("doc_id", "lang", "source", *(F.col(f"c.{c}").cast("long").alias(c.split(".")[-1]) for c in (
                "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines"))))


def _vector() -> list[Column]:
    """Skewed counts as logarithms, in units where a spread of about 1 is usual.

    Repeats count half: one repeated line in a short text is no fault, and many are one by the base rule.
    """
    words = F.greatest("n_words", F.lit(1))
    share = lambda part, whole: F.log1p(100 * F.col(part) / whole)
    return [F.log(words), 4 * F.log(F.greatest("word_chars", F.lit(1)) / words), share("n_symbols", words),
            0.5 * share("n_dup_lines", F.greatest("n_lines", F.lit(1))), 0.5 * share("n_repeat_words", words)]


def _distance(start: str) -> Column:
    """Squared Mahalanobis distance of x0, x1, ... under the estimate named ``start``."""
    return F.expr(" + ".join(
        f"{1 if i == j else 2} * {start}_p{i}{j} * (x{i} - {start}_m{i}) * (x{j} - {start}_m{j})" for i, j in PAIRS))


# Sweeping a symmetric matrix m (row after row) on pivot k; done for every pivot, it leaves the negative inverse.
SWEEP = """
    transform(s.m, (v, at) -> case
        when at div {n} = k and at % {n} = k then -1 / s.m[k * {n} + k]
        when at div {n} = k or at % {n} = k then v / s.m[k * {n} + k]
        else v - s.m[at div {n} * {n} + k] * s.m[k * {n} + at % {n}] / s.m[k * {n} + k] end)""".format(n=DIMENSIONS)


def _inverted(cells: DataFrame, start: str) -> DataFrame:
    """Turn covariances c_ij into the inverse's entries p_ij and the log-determinant, the sum of the pivots' logarithms."""
    n = DIMENSIONS
    means = [f"{start}_m{i}" for i in range(n)]
    matrix = ", ".join(f"{start}_c{max(i, j)}{min(i, j)}" for i in range(n) for j in range(n))
    swept = cells.selectExpr(*CELL, *means, f"""
        aggregate(sequence(0, {n - 1}), struct(array({matrix}) as m, 0D as det),
                  (s, k) -> struct({SWEEP} as m, s.det + ln(s.m[k * {n} + k]) as det)) as swept""")
    return swept.selectExpr(*CELL, *means, *(f"-swept.m[{i * n + j}] as {start}_p{i}{j}" for i, j in PAIRS),
                            f"swept.det as {start}_det")


def _joined(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Join on language and source, where null equals null."""
    names = {c: f"_{c}" for c in CELL}
    cells = cells.withColumnsRenamed(names)
    return rows.join(cells, reduce(lambda a, b: a & b, (rows[c].eqNullSafe(cells[n]) for c, n in names.items())),
                     "left").drop(*names.values())


def covariance_estimates(vectors: DataFrame, floor: float = 0.25, share: float = 0.75, steps: int = 4) -> DataFrame:
    """Per cell, mean and inverse covariance of the ``share`` of vectors with the smallest determinant.

    Starts from the medians, once with each dimension's own spread and once with equal
    ones, and concentrates both: keep the nearest ``share`` by distance, estimate again.
    Each step lowers the determinant; the lower result of the two wins.  ``floor``
    is added to the variances, so dimensions that are mostly constant do no harm.
    """
    quartiles = vectors.groupBy(*CELL).agg(*(
        F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(DIMENSIONS)))
    cells = None
    for start in STARTS:
        spread = lambda i: F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, 2) + floor
        one = _inverted(quartiles.select(
            *CELL, *(F.col(f"q{i}")[1].alias(f"{start}_m{i}") for i in range(DIMENSIONS)),
            *((F.lit(0.0) if i != j else spread(i) if start == "spread" else F.lit(1.0)).alias(f"{start}_c{i}{j}")
              for i, j in PAIRS)), start)
        cells = one if cells is None else _joined(cells, one)
    for _ in range(steps):
        cells = stored(cells, "covariances")
        rows = _joined(vectors, cells).select(*CELL, *(f"x{i}" for i in range(DIMENSIONS)),
                                              *(_distance(s).alias(f"{s}_d") for s in STARTS))
        # Stored, so that its size is known and the rows need not be dealt by cell: one cell can hold the whole table.
        limits = stored(rows.groupBy(*CELL).agg(*(
            F.percentile_approx(f"{s}_d", share, 1000).alias(f"{s}_limit") for s in STARTS)), "limits")
        rows = _joined(rows, limits)
        sums = []
        for s in STARTS:
            near = f"filter (where {s}_d <= {s}_limit)"
            sums += [F.expr(f"avg(x{i}) {near} as {s}_m{i}") for i in range(DIMENSIONS)]
            sums += [F.expr(f"{CONSISTENCY}D * covar_pop(x{i}, x{j}) {near} + {floor if i == j else 0.0}D as {s}_c{i}{j}")
                     for i, j in PAIRS]
        moments = stored(rows.groupBy(*CELL).agg(*sums), "moments")
        cells = _joined(_inverted(moments, STARTS[0]), _inverted(moments, STARTS[1]))
    first = F.col(f"{STARTS[0]}_det") <= F.col(f"{STARTS[1]}_det")
    names = [f"m{i}" for i in range(DIMENSIONS)] + [f"p{i}{j}" for i, j in PAIRS]
    return stored(cells.select(*CELL, *(F.when(first, F.col(f"{STARTS[0]}_{n}")).otherwise(F.col(f"{STARTS[1]}_{n}"))
                                        .alias(f"best_{n}") for n in names)), "estimates")


def _pools(counted: DataFrame, least_rows: int) -> DataFrame:
    """For every language and source, the cell that judges its documents and all cells that they help to estimate.

    A cell is a language and source, a whole language (no source) or the whole table (neither).
    Structs keep a missing part apart from a null language or source.
    """
    sizes = stored(counted.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("rows"))
                   .withColumn("lang_rows", F.sum("rows").over(Window.partitionBy("lang")))
                   .withColumn("least", F.min("rows").over(Window.partitionBy("lang"))), "cell-sizes")
    small_languages = not sizes.where(F.col("lang_rows") < least_rows).isEmpty()
    lang, source = F.struct("lang"), F.struct("source")
    cell = lambda used, *parts: F.when(used, F.struct(*(
        F.when(F.lit(held), part).alias(name) for held, part, name in zip(parts, (lang, source), CELL))))
    return stored(sizes.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        F.when(F.col("lang_rows") >= least_rows, lang).alias("cell_lang"),
        F.when(F.col("rows") >= least_rows, source).alias("cell_source"),
        F.array_compact(F.array(
            cell(F.col("rows") >= least_rows, True, True),
            cell((F.col("lang_rows") >= least_rows) & (F.col("least") < least_rows), True, False),
            cell(F.lit(small_languages), False, False))).alias("pools")), "cells")


def quality_rules(docs: DataFrame, least_rows: int = 100, limit: float = 30.0) -> DataFrame:
    """Statistics and verdict for every document of ``docs`` (doc_id, text, lang, source, ...).

    ``base_failed``: fewer than 20 words, or over 30% of the words in repeated windows.
    ``kept``: false for those, else whether the squared distance from the bulk of
    the document's language and source is at most ``limit``.  Null is a language
    or source of its own.  Where a language and source have fewer than ``least_rows`` documents
    that pass the base rule, the whole language describes the bulk, and where that has fewer, the whole
    table.  A table with fewer has no bulk to speak of: its documents are kept.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counted = stored(text_statistics(docs).withColumn("base_failed", failed), "statistics")
    own = counted.join(_pools(counted, least_rows),
                       F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
    vectors = stored(own.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", *CELL, "pools",
        *(c.alias(f"x{i}") for i, c in enumerate(_vector()))), "vectors")
    sound = (vectors.where("not base_failed").withColumn("pool", F.explode("pools"))
             .select(*(f"pool.{c}" for c in CELL), *(f"x{i}" for i in range(DIMENSIONS))))
    estimates = covariance_estimates(sound)
    enough = sound.groupBy(*CELL).agg((F.count("*") >= least_rows).alias("enough"))
    judged = _joined(vectors, _joined(estimates, enough))
    distance = F.when(F.col("enough"), _distance("best"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(distance <= limit, F.lit(True))).alias("kept"), distance.alias("distance"))
