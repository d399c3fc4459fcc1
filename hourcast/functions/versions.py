"""Names and periods of monthly models. A version is the first day of the month it forecasts."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast.functions.clock import timestamp_literal


def version_literal(version: date) -> Column:
    return timestamp_literal(version).cast("date")


def model_name(version: Column | date) -> Column:
    """Build the model name in the format `model_<series_id>_<version as ddMMyyyy>`."""
    version_col = version if isinstance(version, Column) else version_literal(version)
    return F.concat_ws(
        "_", F.lit("model"), "series_id", F.date_format(version_col, "ddMMyyyy")
    )


def model_periods(version: Column | date, months: int = 1) -> dict[str, Column]:
    """Return columns for the training cutoff and the test and plan period bounds.

    The test and plan periods span `months` months before and after the version, respectively.
    End bounds are exclusive. The caller adds the training start, which is each process's first
    fact timestamp.
    """
    version_col = version if isinstance(version, Column) else version_literal(version)
    test_start, plan_start, plan_end = (
        F.add_months(version_col, n).cast("timestamp_ntz") for n in (-months, 0, months)
    )
    return {
        "date_end_train": test_start,
        "date_start_test": test_start,
        "date_end_test": plan_start,
        "date_start_plan": plan_start,
        "date_end_plan": plan_end,
    }
