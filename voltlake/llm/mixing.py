"""Mix the sources of a corpus to target weights using only DataFrame functions.

Each source contributes as many full epochs as fit into its target. The remainder is a weighted
sample without replacement (Efraimidis and Spirakis, 2006): each document gets an exponential
sampling key divided by its quality, and documents are selected in key order up to the budget.

Sampling reduces to one cutoff key per source, so the documents themselves are never sorted or
shuffled by source, regardless of source size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.runtime import materialize_as_table
from voltlake.operators.joins import join_dimension

# Keys are binned on a log scale. Each bin is expected to hold at most 0.1% of its source.
BINS_PER_DOUBLING = 256
LEAST_QUALITY, GREATEST_QUALITY = 1e-6, 1e6
# Both patterns avoid character ranges: Java tests ranges one by one for every input character, but
# matches explicitly listed characters and its built-in ASCII whitespace class in a single lookup.
WORD_PATTERN = r"\S+"
SYMBOL_RUN_PATTERN = r"[0123456789#$%&*+/<=>@\[\\\]^_`{|}~]+"

WeightFunction = Callable[[Column], Column]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def prose_quality(text: Column | str) -> Column:
    """Score text quality by penalising runs of digits and symbols.

    Plain prose, null and empty text score 1. One run per 100 bytes scores 0.5.
    """
    rate = F.try_divide(
        F.regexp_count(text, F.lit(SYMBOL_RUN_PATTERN)), F.octet_length(text)
    )
    return 1 / (1 + 100 * F.zeroifnull(rate))


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources sorted by name, nulls last."""

    def assign_weight(source: Column) -> Column:
        index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.get(F.lit([float(weight) for weight in weights]), index % len(weights))

    return assign_weight


def mix_sources(
    documents: DataFrame,
    weight_fn: WeightFunction,
    size: Column,
    quality: Column,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    output: str = "mix",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``output``, a struct column of ``size``, ``source_size``, ``target`` and ``copies``.

    The total budget is ``budget_share`` times the corpus size, split by the weights that
    ``weight_fn`` assigns to the source names. Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed to the other sources. The sampled size of a source
    is within half a document of its target.

    Null is treated as a regular source. Sources without a positive weight or size contribute
    nothing. A null or negative size counts as 0 and a null quality as 1. Duplicate rows are counted
    separately but share a sampling key, as do rows with a null id; rows with equal keys are
    selected or skipped together. Other columns are preserved, but an existing ``output`` column is
    overwritten. Empty input produces empty output.

    If ``columns`` is given, only those columns are kept. They are materialized with the sizes and
    keys so that the documents are scanned and measured only once, which is worthwhile when the text
    column is not among them.
    """
    size = F.greatest(size.cast("long"), F.lit(0))
    source = F.col(source_column)
    key = exponential_key(F.col(id_column), quality, seed)
    temp_columns = [
        unique_column_name(documents, name) for name in ("source", "key", "size")
    ]
    keyed_docs = documents.withColumns(dict(zip(temp_columns, (source, key, size))))
    keyed_docs = materialize_as_table(
        keyed_docs.select(*(columns or ()), *temp_columns)
    )
    if columns is not None:
        documents = keyed_docs
        source, key, size = map(F.col, temp_columns)

    sampling_keys = keyed_docs.select(*temp_columns).toDF("source", "key", "size")
    sampling_keys = sampling_keys.withColumns(
        {
            "pool": _pool(F.col("source")),
            "bin": F.floor(F.log2("key") * BINS_PER_DOUBLING),
        }
    )
    bins = materialize_as_table(
        sampling_keys.groupBy("source", "pool", "bin").agg(F.sum("size").alias("size"))
    )
    budgets = materialize_as_table(
        _allocate_budgets(bins, weight_fn, budget_share, max_epochs)
    )
    plans = budgets.join(
        _find_cutoff_keys(sampling_keys, bins, budgets), "pool", "left"
    )

    join_key, plan_column = (
        unique_column_name(documents, name) for name in ("pool", "plan")
    )
    plan_struct = F.struct("source_size", "target", "epochs", "last_key")
    plans = materialize_as_table(
        plans.select(F.col("pool").alias(join_key), plan_struct.alias(plan_column))
    )
    joined = join_dimension(
        documents.withColumn(join_key, _pool(source)), plans, join_key
    )
    is_sampled = F.coalesce(key <= joined[plan_column].last_key, F.lit(False))
    result = F.struct(
        size.alias("size"),
        joined[plan_column].source_size.alias("source_size"),
        joined[plan_column].target.alias("target"),
        (joined[plan_column].epochs + is_sampled.cast("int")).alias("copies"),
    )
    return joined.withColumn(output, result).drop(join_key, plan_column, *temp_columns)


def repeat_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row ``copies`` times, dropping rows with zero copies."""
    copy_column = unique_column_name(df, "copy")
    return df.withColumn(copy_column, F.explode(F.array_repeat(F.lit(0), copies))).drop(
        copy_column
    )


def exponential_key(identifier: Column, quality: Column, seed: int) -> Column:
    """Return an exponential variate with rate ``quality``, hash-based for deterministic retries."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(identifier, F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    filled_quality = F.coalesce(F.nanvl(quality.cast("double"), F.lit(1.0)), F.lit(1.0))
    rate = F.least(
        F.greatest(filled_quality, F.lit(LEAST_QUALITY)), F.lit(GREATEST_QUALITY)
    )
    return -F.log(uniform) / rate


def _pool(source: Column) -> Column:
    """Build a non-null join key for the source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _allocate_budgets(
    bins: DataFrame, weight_fn: WeightFunction, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target, split into full ``epochs`` and a remainder (``rest``).

    Uses water-filling: sources saturate in order of capacity per unit weight. For each source, the
    budget per unit weight is computed assuming that all earlier sources are saturated; the actual
    allocation is the maximum of these values. The unpartitioned windows see one row per source.
    """
    sources = (
        bins.groupBy("source", "pool")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "weight", F.greatest(weight_fn(F.col("source")).cast("double"), F.lit(0.0))
        )
    )
    size = F.col("source_size")
    weight = F.col("weight")
    global_window = Window.partitionBy()
    capacity = F.when(weight > 0, size * float(max_epochs)).otherwise(0.0)
    running_window = Window.orderBy(F.try_divide(capacity, weight), "pool")
    allocated = F.sum(capacity).over(running_window) - capacity
    remaining_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(running_window) + weight
    )
    budget = F.sum(size).over(global_window) * float(budget_share)
    share = F.zeroifnull(F.max("per_weight").over(global_window)) * weight
    return (
        sources.withColumn(
            "per_weight", F.try_divide(budget - allocated, remaining_weight)
        )
        .select("pool", size, F.least(capacity, share).alias("target"))
        .withColumn(
            "epochs", F.zeroifnull(F.floor(F.try_divide("target", size))).cast("int")
        )
        .withColumn("rest", F.col("target") - F.col("epochs") * size)
    )


def _find_cutoff_keys(
    sampling_keys: DataFrame, bins: DataFrame, budgets: DataFrame
) -> DataFrame:
    """Find the inclusive upper bound on the keys sampled from each source.

    A prefix sum over the bins locates the bin that exhausts the budget, and a second prefix sum
    over that bin's keys locates the boundary document. It is included if at least half of it fits.
    """
    size, remainder = F.col("size"), F.col("rest")
    size_before_bin = F.sum(size).over(Window.partitionBy("pool").orderBy("bin")) - size
    cutoff_bins = materialize_as_table(
        bins.join(budgets, "pool")
        .withColumn("rest", remainder - size_before_bin)
        .where((remainder > 0) & (remainder <= size))
        .select("pool", "bin", "rest")
    )
    midpoint = F.sum(size).over(Window.partitionBy("pool").orderBy("key")) - size / 2
    below_min_key = F.min("key") * (1 - 2.0**-52)
    return (
        sampling_keys.join(cutoff_bins, ["pool", "bin"])
        .groupBy("pool", "rest", "key")
        .agg(F.sum(size).alias("size"))
        .withColumn("taken_key", F.when(midpoint <= remainder, F.col("key")))
        .groupBy("pool")
        .agg(F.coalesce(F.max("taken_key"), below_min_key).alias("last_key"))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix a lowercase ``name`` with one or more underscores to avoid column name collisions."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        continue
    return name
