"""Mines recurring error templates from failed loads and classifies each by whether retrying helps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    trim,
    try_divide,
    when,
)

from landfall.functions.keys import LOCATION_COLUMNS
from landfall.operators.logs import (
    FAILED,
    FAILED_PREFIX,
    SAVED,
    extract_load_attempts,
    last_attempt,
    parse_log_entries,
)
from landfall.operators.skew import skew_join, running_max, with_running_aggregates
from landfall.sources.lines import line_block_id
from landfall.workspace import checkpoint

WILDCARD = "<*>"
# A token position is a parameter if similar errors have at least this many distinct words there.
MIN_VARIANTS = 5
# A word in such a position stays literal if it appears in at least this fraction of those errors.
MIN_WORD_SHARE = 0.25
# An error is transient if at least this fraction of its retried failures later succeeded.
MIN_RECOVERY_RATE = 0.5

_CAUSE_PREFIX = "Caused by: "
_STACK_FRAME_PATTERN = r'\A\s+(?:at |File ")'
# Matches paths, numbers and identifiers that contain a digit.
_PARAMETER_PATTERN = r"(?<!\S)[^\s/]*+/\S*+|(?<![\w.-])[A-Za-z_.-]*+[0-9][\w.-]*+"


def _extract_stack_traces(log: DataFrame) -> DataFrame:
    """Return each stack trace's ``frames`` count and ``root_cause``, keyed by the preceding entry's line ``end_no``."""
    line = col("line_text")
    line_no = col("line_no")
    cause = when(line.startswith(_CAUSE_PREFIX), line).alias("cause")
    lines = parse_log_entries(log).select(
        "run_id",
        line_no,
        "logged_at",
        line.rlike(_STACK_FRAME_PATTERN).alias("is_frame"),
        cause,
    )
    entry_no = running_max(when(col("logged_at").isNotNull(), line_no))
    return (
        with_running_aggregates(
            lines, ["run_id"], ["line_no"], line_block_id(line_no), end_no=entry_no
        )
        .where(col("logged_at").isNull())
        .groupBy("run_id", "end_no")
        .agg(
            count_if("is_frame").alias("frames"),
            max_by("cause", when(col("cause").isNotNull(), line_no)).alias(
                "root_cause"
            ),
        )
    )


def _extract_failures(log: DataFrame) -> DataFrame:
    """Return failed attempts with their ``masked`` error text and flags for a later retry and a later success."""
    attempts = checkpoint(extract_load_attempts(log))
    sort_key = struct("started_at", "run_id", "line_no")
    latest_attempts = attempts.groupBy(*LOCATION_COLUMNS).agg(
        last_attempt().alias("last_tried"),
        F.max(when(col("outcome") == SAVED, sort_key)).alias("last_saved"),
    )
    object_key = coalesce("object_key", lit(""))
    message = replace(
        "error_message", concat(lit(FAILED_PREFIX), object_key, lit(": "))
    )
    message = replace(
        concat_ws(" ", message, "root_cause"), concat(lit("/"), object_key), lit("/")
    )
    return (
        skew_join(
            attempts.where(col("outcome") == FAILED), latest_attempts, LOCATION_COLUMNS
        )
        .join(_extract_stack_traces(log), ["run_id", "end_no"], "left")
        .select(
            *LOCATION_COLUMNS,
            "started_at",
            "error_message",
            trim(regexp_replace(message, _PARAMETER_PATTERN, WILDCARD)).alias("masked"),
            (col("frames") > 0).alias("has_trace"),
            (col("last_tried") > sort_key).alias("is_retried"),
            (col("last_saved") > sort_key).alias("is_recovered"),
        )
    )


def _mine_templates(messages: DataFrame) -> DataFrame:
    """Derive the ``template`` of each distinct ``masked`` message, grouping messages by word count and first word."""
    position_keys = ["length", "lead", "position"]
    words = messages.withColumn("words", split("masked", r"\s+")).select(
        "masked",
        size("words").alias("length"),
        get("words", 0).alias("lead"),
        posexplode("words").alias("position", "word"),
    )
    word_counts = words.groupBy(*position_keys, "word").count()
    position_stats = word_counts.groupBy(*position_keys).agg(
        count("*").alias("variants"), F.sum("count").alias("texts")
    )
    is_parameter = (col("variants") >= MIN_VARIANTS) & (
        col("count") < col("texts") * MIN_WORD_SHARE
    )
    token_lookup = skew_join(word_counts, position_stats, position_keys).select(
        *position_keys,
        "word",
        when(is_parameter, WILDCARD).otherwise(col("word")).alias("spelling"),
    )
    ordered_tokens = sort_array(collect_list(struct("position", "spelling")))[
        "spelling"
    ]
    template_tokens = skew_join(words, token_lookup, [*position_keys, "word"])
    return template_tokens.groupBy("masked").agg(
        array_join(ordered_tokens, " ").alias("template")
    )


def learn_error_templates(log: DataFrame) -> DataFrame:
    """Return one row per error ``template``, with its failure counts and a retry ``verdict``.

    The verdict is 'transient' if most retried failures later succeeded, 'permanent' if not, and 'unknown' if
    none was ever retried.
    """
    failures = checkpoint(_extract_failures(log))
    rate = try_divide("recovered", "retried")
    verdict = (
        when(rate.isNull(), "unknown")
        .when(rate >= MIN_RECOVERY_RATE, "transient")
        .otherwise("permanent")
    )
    return (
        skew_join(
            failures, _mine_templates(failures.select("masked").distinct()), ["masked"]
        )
        .groupBy("template")
        .agg(
            count("*").alias("failures"),
            count_distinct(struct(*LOCATION_COLUMNS)).alias("objects"),
            count_if("has_trace").alias("with_trace"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
            F.min("error_message").alias("example"),
            count_if("is_retried").alias("retried"),
            count_if("is_recovered").alias("recovered"),
        )
        .withColumn("recovery_rate", rate)
        .withColumn("verdict", verdict)
    )
