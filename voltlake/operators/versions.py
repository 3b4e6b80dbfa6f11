"""Type 2 slowly changing dimensions (SCD2) and as-of joins.

A version is valid from its ``effective_date`` (inclusive) to its ``expiry_date`` (exclusive). The
latest version of a key has no expiry and is the only current one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.clock import window_start
from voltlake.functions.common import all_not_null, explode_matching_names
from voltlake.operators.joins import join_dimension
from voltlake.operators.lookups import SlicedWindowFunction, following, latest, previous
from voltlake.operators.ranking import last_per_key
from voltlake.operators.timeline import Timeline, with_sequence_number
from voltlake.operators.upserts import supersede
from voltlake.session import materialize

EFFECTIVE_DATE = "effective_date"


def keep_changes(
    timeline: Timeline, tracked: str, **window_funcs: SlicedWindowFunction
) -> Timeline:
    """Keep each key's first row and every row whose tracked value differs from the previous one.

    The comparison is null-safe. ``window_funcs`` are evaluated before any rows are filtered out.
    """
    value = F.struct(tracked)
    changes = timeline.annotate(_before=previous(value), **window_funcs)
    changes = changes.where(~F.col("_before").eqNullSafe(value))
    return changes.transform(lambda df: df.drop("_before"))


def close_versions(
    changes: Timeline, **window_funcs: SlicedWindowFunction
) -> DataFrame:
    """Add ``expiry_date`` and ``is_current``, expiring each version when the next takes effect."""
    versions = changes.annotate(
        expiry_date=following(EFFECTIVE_DATE), **window_funcs
    ).frame()
    return versions.withColumn("is_current", F.col("expiry_date").isNull())


def build_version_history(
    observations: DataFrame,
    keys: Sequence[str],
    tracked: str,
    tie_breaker: str | None = None,
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    """Build SCD2 history from observations of a tracked value, each with an ``effective_date``.

    If a key has multiple observations at one timestamp, the one with the highest ``tie_breaker``
    is used. ``window_funcs`` are evaluated over the versions, for example to number them.
    """
    timeline = Timeline.of(
        observations.where(all_not_null(EFFECTIVE_DATE)), keys, [EFFECTIVE_DATE]
    )
    if tie_breaker:
        timeline = timeline.one_per_position(F.desc(tie_breaker))
    return close_versions(keep_changes(timeline, tracked), **window_funcs)


def extend_history(
    stored: DataFrame, observations: DataFrame, key: str, tracked: str, id_column: str
) -> DataFrame:
    """Merge newer observations into a stored SCD2 dimension.

    New versions get unused surrogate keys and expire their key's latest stored version.
    Observations at or before that version's effective date are ignored, so the merge is
    idempotent. Observations must be unique on key and ``effective_date``.
    """
    valid_stored = stored.where(all_not_null(key, EFFECTIVE_DATE)).select(
        key, EFFECTIVE_DATE, tracked, id_column
    )
    latest_versions = last_per_key(valid_stored, [key], [EFFECTIVE_DATE, id_column])
    cutoffs = latest_versions.select(key, F.col(EFFECTIVE_DATE).alias("_since"))
    is_newer = F.col("_since").isNull() | (F.col(EFFECTIVE_DATE) > F.col("_since"))
    updates = join_dimension(observations, cutoffs, key).where(is_newer)
    combined = latest_versions.unionByName(
        updates.select(key, EFFECTIVE_DATE, tracked), allowMissingColumns=True
    )
    versions = materialize(build_version_history(materialize(combined), [key], tracked))
    expired_versions = versions.where(all_not_null(id_column, "expiry_date"))
    new_versions = versions.where(F.col(id_column).isNull()).drop(id_column)
    max_id = stored.agg(F.max(id_column)).first()[0] or 0
    inserts = with_sequence_number(
        new_versions, [key, EFFECTIVE_DATE], id_column, after=max_id
    )
    return supersede(stored, expired_versions, [id_column]).unionByName(inserts)


def find_version_defects(
    versions: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return one row with the version id and ``defect`` for each SCD2 integrity violation."""
    expiry = F.col("expiry_date")
    next_start = F.col("next_start")
    defects = explode_matching_names(
        unclosed=expiry.isNull() & next_start.isNotNull(),
        gap=expiry < next_start,
        overlap=expiry > next_start,
        inverted=expiry < F.col(EFFECTIVE_DATE),
        wrong_flag=~F.col("is_current").eqNullSafe(expiry.isNull()),
    )
    return _with_next_start(versions, keys, id_column).select(
        id_column, defects.alias("defect")
    )


def repair_intervals(
    versions: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Fix the defects reported by :func:`find_version_defects`, trusting only the effective dates.

    A key's latest version keeps its expiry if valid, since that marks the key as retired.
    """
    retired_at = F.when(
        F.col("expiry_date") >= F.col(EFFECTIVE_DATE), F.col("expiry_date")
    )
    expiry = F.coalesce("next_start", retired_at)
    repaired_columns = {"expiry_date": expiry, "is_current": expiry.isNull()}
    return (
        _with_next_start(versions, keys, id_column)
        .withColumns(repaired_columns)
        .drop("next_start")
    )


def _with_next_start(
    versions: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    history = Timeline.of(versions, keys, [EFFECTIVE_DATE, id_column])
    return history.annotate(next_start=following(EFFECTIVE_DATE)).frame()


def join_as_of(
    probe_df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tie_breaker: str,
    probe_id: str | None = None,
    arrange: Callable[
        [DataFrame, Sequence[str], Sequence[str]], Timeline
    ] = Timeline.of,
) -> DataFrame:
    """Add a ``version`` struct with the latest version effective at or before ``time_column``.

    Ties on effective date resolve to the highest ``tie_breaker``; expiry dates are ignored. Probe
    rows must be unique on ``keys``, ``time_column`` and ``probe_id``. Both sides are unioned into
    one timeline to avoid a range join, which would compare each row with every version of its key.
    """
    version_rows = versions.where(all_not_null(EFFECTIVE_DATE)).select(
        *keys,
        F.col(EFFECTIVE_DATE).alias(time_column),
        F.lit(False).alias("_is_probe"),
        F.col(tie_breaker).alias("_tie"),
        F.struct(*versions.columns).alias("_version"),
    )
    probe_tags = {
        "_is_probe": F.lit(True),
        "_tie": F.col(probe_id) if probe_id else F.lit(None),
    }
    combined = probe_df.withColumns(probe_tags).unionByName(
        version_rows, allowMissingColumns=True
    )
    timeline = arrange(combined, keys, [time_column, "_is_probe", "_tie"])
    forward_filled = timeline.annotate(version=latest(F.col("_version"))).frame()
    return forward_filled.where(F.col("_is_probe")).select(*probe_df.columns, "version")


def join_as_of_minute(
    probe_df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    minute_column: str,
    tie_breaker: str,
) -> DataFrame:
    """Run :func:`join_as_of` for probe rows with minute-aligned timestamps.

    Only the last version between two minute boundaries can match. Dropping the others leaves at
    most two rows per key and calendar minute, so keys don't need to be split.
    """
    shifted_time = F.col(EFFECTIVE_DATE) - F.expr("INTERVAL 1 MICROSECOND")
    bucketed = versions.withColumn("_minute", window_start("minute", shifted_time))
    candidates = last_per_key(
        bucketed, [*keys, "_minute"], [EFFECTIVE_DATE, tie_breaker]
    ).drop("_minute")
    return join_as_of(
        probe_df, candidates, keys, minute_column, tie_breaker, arrange=Timeline.uncut
    )


def null_if_expired(time_column: str) -> Column:
    """Return the ``version`` matched by an as-of join, or null if expired as of ``time_column``."""
    return F.when(F.col("version.expiry_date") <= F.col(time_column), None).otherwise(
        F.col("version")
    )
