"""Parsers for the bot's application log and its model's JSON replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    instr,
    length,
    lit,
    regexp_extract,
    substr,
    substring_index,
    translate,
    when,
)

from millrace.sources.outputs import Outputs

# Log line format: time - logger - level - message.
_FIELD_SEPARATOR = " - "
_LOG_TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\z"
)
_ACTION_MESSAGE_PATTERN = r"\ALogged action for user (-?[0-9]+): "

_REPLY_SCHEMA = (
    "result struct<alternatives: array<struct<message: struct<text: string>>>>"
)
FALLBACK_REPLY = "No reply."


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each line in ``value`` into typed fields; ``log_time`` is null for lines that are not log records."""
    timestamp, up_to_logger, up_to_level = (
        substring_index("value", _FIELD_SEPARATOR, count) for count in (1, 2, 3)
    )
    logger, level = (
        substring_index(prefix, _FIELD_SEPARATOR, -1)
        for prefix in (up_to_logger, up_to_level)
    )
    message = substr("value", length(up_to_level) + len(_FIELD_SEPARATOR) + 1)
    is_record = timestamp.rlike(_LOG_TIME_PATTERN) & (up_to_level != col("value"))
    user_id = regexp_extract(message, _ACTION_MESSAGE_PATTERN, 1).try_cast("bigint")
    return lines.select(
        "value",
        when(is_record, translate(timestamp, ",", ".").try_cast("timestamp_ntz")).alias(
            "log_time"
        ),
        logger.alias("logger"),
        level.alias("log_level"),
        message.alias("message"),
        user_id.alias("user_id"),
        when(user_id.isNotNull(), substr(message, instr(message, ": ") + 2)).alias(
            "action_text"
        ),
    )


def load_application_log(
    spark: SparkSession, log_path: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the log files under ``log_path`` and quarantine unparseable lines, such as stack traces."""
    parsed = parse_log_lines(spark.read.text(log_path))
    outputs = Outputs(spark, output_dir)
    unparsed = outputs.publish(
        "unparsed_lines", parsed.where(col("log_time").isNull()).select("value")
    )
    outputs.report("log_parsing", {"unparsed_lines": unparsed.count()})
    return parsed.where(col("log_time").isNotNull()).drop("value")


def extract_replies(replies: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Replace the JSON reply column with the first alternative's text, using a fallback if it is missing."""
    text = get(from_json(reply_col, _REPLY_SCHEMA)["result"]["alternatives"], 0)[
        "message"
    ]["text"]
    extracted = {
        "reply_text": coalesce(text, lit(FALLBACK_REPLY)),
        "used_fallback": text.isNull(),
    }
    return replies.withColumns(extracted).drop(reply_col)
