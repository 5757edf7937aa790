"""Streaming jobs that process action log files as they arrive.

Actions can arrive days late and must still be processed, so no job drops rows behind a watermark. State that
grows with the data is kept in the jobs' own tables instead of Spark's state store: each micro-batch reads only
the affected days and users, and writes only the changed rows.

Each function processes all available input and returns the output table. To run a job continuously, call
``start`` on an instance of its class in ``STREAMS``.
"""

from millrace.streaming.action_log import ActionLogStream, ingest_action_log
from millrace.streaming.answers import QuestionAnswerStream, stream_question_answer_join
from millrace.streaming.counts import (
    FreshnessMonitor,
    HourlyStatsStream,
    SlidingActivityStream,
    bot_freshness_monitor,
    stream_hourly_stats,
    stream_sliding_activity,
)
from millrace.streaming.dedup import ActionDedupStream, stream_action_dedup
from millrace.streaming.mart import AnalyticsMartStream, stream_analytics_mart
from millrace.streaming.profiles import UserProfileStream, stream_user_profile_upsert
from millrace.streaming.sessions import UserSessionStream, stream_user_sessions

STREAMS = {
    "bot_freshness_monitor": FreshnessMonitor,
    "ingest_action_log": ActionLogStream,
    "stream_action_dedup": ActionDedupStream,
    "stream_analytics_mart": AnalyticsMartStream,
    "stream_hourly_stats": HourlyStatsStream,
    "stream_question_answer_join": QuestionAnswerStream,
    "stream_sliding_activity": SlidingActivityStream,
    "stream_user_profile_upsert": UserProfileStream,
    "stream_user_sessions": UserSessionStream,
}

__all__ = [
    "bot_freshness_monitor",
    "ingest_action_log",
    "stream_action_dedup",
    "stream_analytics_mart",
    "stream_hourly_stats",
    "stream_question_answer_join",
    "stream_sliding_activity",
    "stream_user_profile_upsert",
    "stream_user_sessions",
]
