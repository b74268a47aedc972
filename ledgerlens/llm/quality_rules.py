"""Documents whose word statistics lie far outside those of their language and source.

Each document gets a vector of transformed statistics. For every language and source, a minimum
covariance determinant estimate describes the bulk of the vectors: the half of the documents nearest
to the current centre give the next centre and covariance, which lowers the determinant. A few such
steps are taken from several starts, and more from the one with the smallest determinant by then.
Documents beyond a Mahalanobis distance from the result are rejected.
All of it is DataFrame expressions; only a few numbers a document are kept between the steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Just over half, so that junk can make up almost half of a group without shaping its estimate.
BULK_SHARE = 0.51
# Each start has all its statistics at one of these quantiles.
STARTS = (0.25, 0.5, 0.75)
TRIAL_STEPS = 2
STEPS = 2
# Makes the covariance of the inner 51% of 4-dimensional normal vectors that of all of them.
CONSISTENCY = 2.077
# Square of the rejecting distance: 99.99% of 4-dimensional normal vectors lie within.
LIMIT = 23.5
# Spread that every statistic is allowed at least, in its transformed unit. Most documents have no
# symbols or repeated lines at all, so their measured spread is close to 0.
LEAST_SPREAD = {"word_length": 0.10, "symbols": 0.06, "dup_lines": 0.20, "repeats": 0.20}
NAMES = list(LEAST_SPREAD)


def with_word_statistics(docs: DataFrame, text: Column) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words`` of a text column.

    Words are separated by ASCII white space. Lines without a word don't count. A word is repeated if
    it lies in a run of three words that the text has at least twice; runs are compared by 64-bit hash.
    """
    clean = F.coalesce(text, F.lit(""))
    split = docs.withColumns(
        {
            "_words": F.regexp_extract_all(clean, F.lit(WORDS), F.lit(0)),
            "_lines": F.filter(F.split(clean, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != ""),
            "word_chars": F.length(F.translate(clean, WHITE_SPACE, "")).cast("long"),
            "n_symbols": F.regexp_count(clean, F.lit(f"[{SYMBOLS}]")).cast("long"),
        }
    )
    hashed = split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_runs": F.expr(
                """if(size(_words) < 3, array(), array_sort(transform(sequence(0, size(_words) - 3),
                     i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) as run, i as at))))"""
            ),
        }
    ).drop("_words", "_lines")
    placed = hashed.withColumn(
        "_at",
        F.expr(
            """array_sort(transform(filter(_runs, (x, i) -> coalesce(get(_runs, i - 1).run = x.run, false)
                 or coalesce(get(_runs, i + 1).run = x.run, false)), x -> x.at))"""
        ),
    ).drop("_runs")
    # Each repeated run adds the words that the one before it doesn't reach.
    repeated = "aggregate(transform(_at, (x, i) -> least(3, x - coalesce(get(_at, i - 1), -3))), 0L, (sum, x) -> sum + x)"
    return placed.withColumn("n_repeat_words", F.expr(repeated)).drop("_at")


def statistic_vector() -> dict[str, Column]:
    """Shares as angles, which evens out their variance, and the word length as a logarithm."""

    def angle(part: str, whole: str) -> Column:
        return F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / F.greatest(F.col(whole), F.lit(1)))))

    return {
        "word_length": F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)),
        "symbols": angle("n_symbols", "word_chars"),
        "dup_lines": angle("n_dup_lines", "n_lines"),
        "repeats": angle("n_repeat_words", "n_words"),
    }


def _squared_distance() -> Column:
    """Mahalanobis distance by a Cholesky factor of the covariance, written out for these few columns."""
    factor: dict[tuple[int, int], Column] = {}
    solved: list[Column] = []
    for i, name in enumerate(NAMES):
        for j in range(i + 1):
            factor[i, j] = F.col(f"factor_{i}_{j}")
        rest = F.col(name) - F.col(f"centre_{name}")
        for j in range(i):
            rest = rest - factor[i, j] * solved[j]
        solved.append(rest / factor[i, i])
    return sum((x * x for x in solved), F.lit(0.0))


def _with_factors(groups: DataFrame) -> DataFrame:
    """Add the Cholesky factor of the covariance columns ``cov_i_j`` plus the least spread."""
    for i in range(len(NAMES)):
        for j in range(i + 1):
            value = F.coalesce(F.col(f"cov_{i}_{j}"), F.lit(0.0))
            if i == j:
                value = value + F.lit(LEAST_SPREAD[NAMES[i]] ** 2)
            for k in range(j):
                value = value - F.col(f"factor_{i}_{k}") * F.col(f"factor_{j}_{k}")
            value = F.sqrt(F.greatest(value, F.lit(1e-12))) if i == j else value / F.col(f"factor_{j}_{j}")
            groups = groups.withColumn(f"factor_{i}_{j}", value)
    return groups


def outlier_distances(
    vectors: DataFrame,
    group: list[str],
    starts: tuple[float, ...] = STARTS,
    trial_steps: int = TRIAL_STEPS,
    steps: int = STEPS,
) -> DataFrame:
    """Add ``distance``, the squared robust distance of each row from the bulk of its group.

    ``vectors`` is read twice a step, so it should be a stored table. A null in a group column is a value
    of its own. The estimates are small: one row for each group and start.
    """
    centres = [f"centre_{name}" for name in NAMES]
    pairs = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]

    def beside(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
        renamed = groups.withColumnsRenamed({key: f"_{key}" for key in keys})
        return rows.join(renamed, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]).drop(*(f"_{key}" for key in keys))

    def step(estimates: DataFrame) -> DataFrame:
        keys = [*group, "start"]
        near = beside(vectors, estimates, group).withColumn("distance", _squared_distance()).select(*keys, *NAMES, "distance")
        within = near.groupBy(*keys).agg(F.percentile_approx("distance", BULK_SHARE).alias("within"))
        bulk = beside(near, within, keys).where("distance <= within").groupBy(*keys)
        means = [F.avg(name).alias(centre) for name, centre in zip(NAMES, centres)]
        covariances = [(F.covar_pop(NAMES[i], NAMES[j]) * CONSISTENCY).alias(f"cov_{i}_{j}") for i, j in pairs]
        return _with_factors(bulk.agg(*means, *covariances)).checkpoint()

    quantiles = vectors.groupBy(*group).agg(
        *(F.percentile_approx(name, list(starts)).alias(centre) for name, centre in zip(NAMES, centres))
    )
    points = quantiles.select(*group, F.posexplode(F.arrays_zip(*centres)).alias("start", "at")).select(*group, "start", "at.*")
    estimates = _with_factors(points.withColumns({f"cov_{i}_{j}": F.lit(0.0) for i, j in pairs}))
    for _ in range(trial_steps):
        estimates = step(estimates)
    # The product of the factor's diagonal is the root of the determinant.
    determinant = sum((F.log(f"factor_{i}_{i}") for i in range(len(NAMES))), F.lit(0.0))
    rest = [name for name in estimates.columns if name not in group]
    estimates = estimates.groupBy(*group).agg(F.min(F.struct(determinant.alias("determinant"), *rest)).alias("best"))
    estimates = estimates.select(*group, *(f"best.{name}" for name in rest))
    for _ in range(steps):
        estimates = step(estimates)
    return beside(vectors, estimates, group).withColumn("distance", _squared_distance()).select(*vectors.columns, "distance")


def judge_documents(
    docs: DataFrame,
    work_folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    group: tuple[str, str] = ("lang", "source"),
) -> DataFrame:
    """Return id, word statistics, ``base_failed``, ``distance`` and ``kept`` for every row.

    ``base_failed`` marks texts with fewer than 50 words or with more than half of their words in
    repeated runs; they are never kept and don't shape the estimates. Others are kept unless their
    squared distance exceeds the limit. A null text has no words; null languages and sources form
    groups of their own. ``work_folder`` is a new folder on shared storage.
    """
    spark = docs.sparkSession
    named = docs.select(
        F.col(id_column).alias("doc_id"), *(F.col(name).alias(f"group_{i}") for i, name in enumerate(group)), F.col(text_column).alias("text")
    )
    judged = with_word_statistics(named, F.col("text")).drop("text")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged.withColumn("base_failed", failed).withColumns(statistic_vector()).write.parquet(f"{work_folder}/statistics")
    judged = spark.read.parquet(f"{work_folder}/statistics")
    distances = outlier_distances(judged.where("not base_failed"), ["group_0", "group_1"])
    failing = judged.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return distances.unionByName(failing).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= LIMIT)).alias("kept"),
        "distance",
    )
