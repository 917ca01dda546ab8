"""Sessionization of readings: the periods during which each feed delivered values for an area.

Sessions are stored as daily fragments, split at UTC midnight. A late reading then changes only the
fragments of its own day, even if it merges two sessions that each last for months.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from wattshed.cleaning.readings import with_parse_barrier
from wattshed.functions.instants import DAY, time_bucket_start
from wattshed.functions.measures import all_not_null
from wattshed.jobs.incremental import IncrementalView, VersionedTable
from wattshed.operators.sequences import (
    to_single_row_runs,
    max_gap_rule,
    merge_adjacent_runs,
)
from wattshed.sources.feeds import Feeds
from wattshed.sources.store import Store
from wattshed.streaming.electricity import read_readings_stream
from wattshed.streaming.runner import StreamJob

SESSION_GAP = timedelta(minutes=60)

_FEED_KEYS = ("kind", "area_id")
_FEED_DAY_KEYS = (*_FEED_KEYS, "day_utc")
_SESSION_FRAGMENTS = VersionedTable("session_pieces", _FEED_DAY_KEYS)


def _build_session_fragments(timestamps_df: DataFrame) -> DataFrame:
    runs_df = to_single_row_runs(timestamps_df.distinct(), "datetime_utc")
    return merge_adjacent_runs(runs_df, _FEED_DAY_KEYS, max_gap_rule(SESSION_GAP))


def session_job(feeds: Feeds) -> StreamJob:
    """Build the job that maintains the daily session fragments, which `read_sessions` merges."""
    fragments_view = IncrementalView(_SESSION_FRAGMENTS, _build_session_fragments)
    timestamps_df = (
        with_parse_barrier(read_readings_stream(feeds))
        .filter(all_not_null("datetime_utc", "measured_mw"))
        .select(
            *_FEED_KEYS,
            time_bucket_start("datetime_utc", DAY).alias("day_utc"),
            "datetime_utc"
        )
    )
    return StreamJob(
        timestamps_df,
        lambda store, batch_df: fragments_view.absorb(store, batch_df.distinct()),
    )


def read_sessions(store: Store) -> DataFrame:
    """Merge the stored fragments into one row per session.

    A feed has at most 24 fragments per day, regardless of how many rows it sends.
    """
    sessions_df = merge_adjacent_runs(
        _SESSION_FRAGMENTS.read(store), _FEED_KEYS, max_gap_rule(SESSION_GAP)
    )
    return sessions_df.withColumnRenamed("n_rows", "n_instants")
