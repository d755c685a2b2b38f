"""Job health metrics derived from logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.clock import HOUR_SECONDS, MICROS_PER_SECOND, floor_instant
from meterflow.operators.alarms import ALARM, OK

ERROR_TAG = "[ERROR]"
END_OF_RUN = "END"


def count_errors_per_minute(logs: DataFrame) -> DataFrame:
    """Count log entries and errors per job and minute. The state is ``ALARM`` for any minute with an error."""
    per_minute = logs.groupBy("job_name", F.window("logged_at", "1 minute")).agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("message").contains(ERROR_TAG)).alias("errors"),
    )
    return per_minute.select(
        "job_name",
        F.col("window.start").alias("window_start"),
        "entries",
        "errors",
        F.when(F.col("errors") > 0, ALARM).otherwise(OK).alias("alarm_state"),
    )


def summarise_run_health(logs: DataFrame) -> DataFrame:
    """Count total, failed and unfinished runs per job and start hour, with the mean and max duration of finished runs."""
    message = F.col("message")
    runs = (
        logs.filter("run_id is not null")
        .groupBy("job_name", "run_id")
        .agg(
            F.min("logged_at").alias("began"),
            F.max("logged_at").alias("ended"),
            (F.count_if(message.contains(ERROR_TAG)) > 0).alias("failed"),
            (F.count_if(message == END_OF_RUN) > 0).alias("finished"),
        )
    )
    duration_seconds = F.when(
        F.col("finished"),
        (F.unix_micros("ended") - F.unix_micros("began")) / MICROS_PER_SECOND,
    )
    return runs.groupBy(
        "job_name", floor_instant(F.col("began"), HOUR_SECONDS).alias("hour_start")
    ).agg(
        F.count("*").alias("runs"),
        F.count_if("failed").alias("failed_runs"),
        F.count_if(~F.col("finished")).alias("unfinished_runs"),
        F.avg(duration_seconds).alias("mean_seconds"),
        F.max(duration_seconds).alias("max_seconds"),
    )
