"""Analytics over a chat bot's action log, user profiles and stored question-and-answer pairs."""

from millrace.plans.bot.behaviour import (
    action_context_prediction,
    action_history_features,
    action_transition_matrix,
)
from millrace.plans.bot.exports import bot_export_bundle, bot_stats_export
from millrace.plans.bot.mart import bot_analytics_mart_refresh
from millrace.plans.bot.store import bot_store_init
from millrace.plans.bot.views import (
    bot_actions_detailed,
    bot_actions_stored_questions,
    bot_hourly_stats,
    bot_question_latency,
)

__all__ = [
    "action_context_prediction",
    "action_history_features",
    "action_transition_matrix",
    "bot_actions_detailed",
    "bot_actions_stored_questions",
    "bot_analytics_mart_refresh",
    "bot_export_bundle",
    "bot_hourly_stats",
    "bot_question_latency",
    "bot_stats_export",
    "bot_store_init",
]
