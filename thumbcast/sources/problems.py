"""Track the skipped files and malformed rows that readers encounter, for inclusion in the run report."""

import logging
from collections.abc import Mapping
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame

from thumbcast.workspace import generate_temp_path

ERROR_TABLES = "error_tables"

log = logging.getLogger(__name__)

_input_problems: ContextVar[dict[str, dict] | None] = ContextVar(
    "input_problems", default=None
)


def record_skipped_files(skip_reasons: Mapping[str, str]) -> None:
    """Log and record each skipped file with its reason."""
    for file, reason in skip_reasons.items():
        log.warning("skipping %s: it %s", file, reason)
        _get_section("skipped_files")[file] = reason


def record_malformed_rows(errors_df: DataFrame) -> None:
    """Log and record malformed row counts by ``file`` and ``reason``, and write the rows to an error table."""
    error_counts = sorted(errors_df.groupBy("file", "reason").count().collect())
    for file, reason, row_count in error_counts:
        log.warning("%s has %d damaged rows: %s", unquote(file), row_count, reason)
        _get_section("damaged_files").setdefault(unquote(file), {})[reason] = row_count
    if error_counts:
        errors_df.write.parquet(
            errors_path := generate_temp_path(errors_df.sparkSession, "input-errors")
        )
        log.warning("the damaged rows are listed in %s", errors_path)
        _get_section(ERROR_TABLES)[errors_path] = sum(
            row_count for *_, row_count in error_counts
        )


def take() -> dict[str, dict]:
    """Return and clear any ``skipped_files``, ``damaged_files`` and ``error_tables`` recorded by this thread."""
    problems = _input_problems.get()
    _input_problems.set(None)
    return problems or {}


def _get_section(name: str) -> dict:
    if _input_problems.get() is None:
        _input_problems.set({})
    return _input_problems.get().setdefault(name, {})
