"""Estimate each file's change probability so that a mirror can prioritise its fetches.

Each file has only a few days of history, so its change rate is smoothed towards the rate of all
files with the same name pattern (`kind`), which is in turn smoothed towards the global rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions import responses, urls
from serieslake.operators.joins import salted_join
from serieslake.operators.ranking import get_latest_per_group
from serieslake.operators.skew import run_per_key
from serieslake.operators.staging import checkpoint
from serieslake.plans.audits.downloads import FILE_KEY, good_digests

# Weight of the prior rate, in equivalent days of history for a file or name pattern.
_PRIOR_WEIGHT = 4


def forecast_next_run(downloads_df: DataFrame) -> DataFrame:
    """Estimate each file's `probability` of changing by the next run, using the full history."""
    predictions_df = _with_change_probability(_build_change_histories(downloads_df))
    return predictions_df.select(
        *FILE_KEY, F.col("last_day").alias("last_seen"), "probability"
    )


def backtest_last_day(downloads_df: DataFrame) -> DataFrame:
    """Backtest the model by predicting the last day's change `probability` from earlier days.

    Return one row per file downloaded both on and before that day, with the actual outcome in
    `changed`.
    """
    predictions_df = _with_change_probability(
        _with_last_day_held_out(_build_change_histories(downloads_df))
    )
    return predictions_df.filter(F.col("changed").isNotNull()).select(
        *FILE_KEY, "changed", "probability"
    )


def _build_change_histories(downloads_df: DataFrame) -> DataFrame:
    """Count `changes` and compared `days` per file, with its `last_day` and that day's `changed`."""
    previous_md5 = F.lag("md5").over(Window.partitionBy(*FILE_KEY).orderBy("day"))

    def count_changes(df: DataFrame) -> DataFrame:
        return (
            get_latest_per_group(df, [*FILE_KEY, "day"], responses.FETCH_ORDER)
            .withColumn("changed", F.col("md5") != previous_md5)
            .groupBy(*FILE_KEY)
            .agg(
                F.count_if("changed").alias("changes"),
                F.count("changed").alias("days"),
                F.max("day").alias("last_day"),
                F.max_by("changed", "day").alias("changed"),
            )
        )

    checksums_df = good_digests(downloads_df).withColumn("day", F.to_date("fetched_at"))
    histories_df = run_per_key(
        checksums_df, FILE_KEY, count_changes, counted_on=downloads_df
    )
    return checkpoint(
        histories_df.withColumn("kind", _file_name_pattern(F.col("url"))),
        "change-history",
    )


def _with_change_probability(histories_df: DataFrame) -> DataFrame:
    global_rate = _smoothed_rate(F.sum("changes"), F.sum("days"), F.lit(0.5))
    pattern_stats_df = (
        histories_df.groupBy("kind")
        .agg(F.sum("changes").alias("kind_changes"), F.sum("days").alias("kind_days"))
        .withColumn("overall", histories_df.agg(global_rate).scalar())
    )
    pattern_rate = _smoothed_rate(
        F.col("kind_changes"), F.col("kind_days"), F.col("overall")
    )
    probability = _smoothed_rate(F.col("changes"), F.col("days"), pattern_rate)
    joined_df = salted_join(
        histories_df,
        checkpoint(pattern_stats_df, "change-rates"),
        ["kind"],
        ["site_id", "url"],
    )
    return joined_df.withColumn("probability", probability)


def _with_last_day_held_out(histories_df: DataFrame) -> DataFrame:
    """Exclude the latest day across all files from the counts, keeping `changed` only for it."""
    (last_day,) = histories_df.agg(F.max("last_day")).first()
    changed = F.when(F.col("last_day") == F.lit(last_day), F.col("changed"))
    return histories_df.withColumns(
        {
            "changed": changed,
            "changes": F.col("changes") - F.zeroifnull(changed.cast("int")),
            "days": F.col("days") - changed.isNotNull().cast("int"),
        }
    )


def _file_name_pattern(url: Column) -> Column:
    """Strip the file name's leading site code and normalise its numbers, e.g. `.bulletin.0.txt`."""
    without_site_code = F.regexp_replace(
        urls.last_segment(url), r"\A[^.]*+(?=\.[^.]*+\.)", ""
    )
    return F.regexp_replace(without_site_code, "[0-9]+", "0")


def _smoothed_rate(changes: Column, days: Column, prior: Column) -> Column:
    return (changes + _PRIOR_WEIGHT * prior) / (days + _PRIOR_WEIGHT)
