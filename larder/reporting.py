"""Job results: the output DataFrame and a report of summary metrics."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from larder.operators.summaries import top_rows
from larder.workspace import checkpoint

PREVIEW_ROWS = 10

log = logging.getLogger("larder")


@dataclass(frozen=True)
class JobResult:
    """``rows`` is the job's full output; ``report`` holds counts and short previews."""

    rows: DataFrame
    report: dict[str, Any]


def finish(job: str, df: DataFrame, **report: Any) -> JobResult:
    """Log a job's report and return it with ``df`` as a ``JobResult``."""
    for name, value in report.items():
        log.info("%s: %s = %s", job, name, value)
    return JobResult(df, report)


def preview(df: DataFrame, n: int = PREVIEW_ROWS) -> list[dict[str, Any]]:
    """Return the first ``n`` rows as dictionaries."""
    return [row.asDict() for row in df.take(n)]


def preview_top(
    df: DataFrame, sort_column: str, n: int = PREVIEW_ROWS
) -> list[dict[str, Any]]:
    """Return the top ``n`` rows by ``sort_column``, in descending order with nulls last."""
    return preview(top_rows(df, sort_column, n), n)


def log_top_rows(job: str, df: DataFrame, sort_column: str) -> DataFrame:
    """Checkpoint ``df``, log the top ten rows by ``sort_column``, and return all rows."""
    df = checkpoint(df)
    return finish(job, df, top=preview_top(df, sort_column)).rows
