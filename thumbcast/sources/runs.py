"""Versioned job output directories.

Each execution of a job writes to ``<output>/run-00001``, ``run-00002`` and so on, and the latest completed run is the
job's current output. Replacing a result therefore deletes nothing, and an interrupted run leaves the previous one
intact. Resumable work is split into parts, each of which is committed only once its marker file exists.
"""

import csv
import io
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from thumbcast import files
from thumbcast.sources import problems
from thumbcast.sources.sinks import read_output_tables, write_table
from thumbcast.workspace import generate_temp_path

log = logging.getLogger(__name__)

MARKERS_PER_DIGEST = 64


class Folder:
    """A directory of output tables. ``figures`` holds their row counts and any other reported metrics."""

    def __init__(
        self, spark: SparkSession, root: str, figures: Mapping[str, Any] | None = None
    ):
        self.spark = spark
        self.root = root
        self.figures = dict(figures or {})

    def path(self, name: str) -> str:
        """Return the path of the output ``name`` in this directory."""
        return f"{self.root}/{name}"

    def report(self, **figures: Any) -> None:
        """Add metrics to the report."""
        self.figures |= figures

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        *,
        by: Sequence[str] = (),
        measures: Sequence[Column] = (),
    ) -> DataFrame:
        """Write a table and read it back. The row count and any ``measures`` are observed during the write."""
        observation = Observation()
        observed_df = df.observe(
            observation, count("*").alias(f"{name}_rows"), *measures
        )
        write_table(observed_df, self.path(name), file_format, by=by)
        self.figures |= observation.get
        return read_output_tables(
            self.spark, [self.path(name)], df.drop(*by).schema, file_format
        )

    def write_records(
        self,
        name: str,
        records: Sequence[Mapping[str, Any]],
        header: Sequence[str] = (),
    ) -> None:
        """Write a small list of records, such as one per feature or candidate, to ``<name>.csv``."""
        buffer = io.StringIO()
        header = header or list(
            dict.fromkeys(field for record in records for field in record)
        )
        writer = csv.DictWriter(buffer, header, lineterminator="\n")
        writer.writeheader()
        writer.writerows(records)
        files.write_bytes(
            self.spark, self.path(f"{name}.csv"), buffer.getvalue().encode()
        )

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON document to ``<name>.json``."""
        files.write_json(self.spark, self.path(f"{name}.json"), content)

    @contextmanager
    def new_part(self, name: str, **figures: Any) -> Iterator["Folder"]:
        """Yield a subdirectory and commit it as part ``name`` if the block succeeds. Failed attempts are never read."""
        attempt_dir = f"{name}.{uuid.uuid4().hex[:8]}"
        part = Folder(self.spark, self.path(attempt_dir), figures)
        yield part
        staging_path = part.path("_marker")
        files.write_json(
            self.spark, staging_path, {"folder": attempt_dir, "figures": part.figures}
        )
        files.make_folder(self.spark, self.path("_finished"))
        files.rename(self.spark, staging_path, self.path(f"_finished/{name}"))

    def part(self, name: str) -> "Folder | None":
        """Return the committed part ``name``, or None if it does not exist."""
        if not files.exists(self.spark, marker_path := self.path(f"_finished/{name}")):
            return None
        return self._marked(files.read_json(self.spark, marker_path))

    def part_names(self) -> list[str]:
        """Return the sorted names of the committed parts."""
        return files.list_names(self.spark, self.path("_finished"))

    def parts(self) -> list["Folder"]:
        """Return the committed parts sorted by name. Only marker files missing from the latest digest are opened."""
        digests = files.list_names(self.spark, self.path("_digests"))
        compacted_markers = (
            files.read_json(self.spark, self.path(f"_digests/{digests[-1]}"))
            if digests
            else {}
        )
        return [
            (
                self._marked(compacted_markers[name])
                if name in compacted_markers
                else self.part(name)
            )
            for name in self.part_names()
        ]

    def digest_markers(self) -> None:
        """Copy all markers into one digest file once enough accumulate, to keep reads fast for long-running streams."""
        compacted_count = int(
            max(files.list_names(self.spark, self.path("_digests")), default=0)
        )
        if len(names := self.part_names()) - compacted_count >= MARKERS_PER_DIGEST:
            markers = [
                {"folder": part.root.rpartition("/")[2], "figures": part.figures}
                for part in self.parts()
            ]
            staging_path = self.path(f"_digest.{uuid.uuid4().hex[:8]}")
            files.write_json(self.spark, staging_path, dict(zip(names, markers)))
            files.make_folder(self.spark, self.path("_digests"))
            files.rename(
                self.spark, staging_path, self.path(f"_digests/{len(names):09d}")
            )

    def parts_path(self, name: str) -> str:
        """Return a glob matching the output ``name`` in every committed part, for use as a downstream job's input."""
        return self.path(
            "{"
            + ",".join(part.root.rpartition("/")[2] for part in self.parts())
            + "}/"
            + name
        )

    def stage(self, name: str, write_part: Callable[["Folder"], Any]) -> "Folder":
        """Return the part ``name``, calling ``write_part`` to populate it only if it is not already committed."""
        if not self.part(name):
            with self.new_part(name) as part:
                write_part(part)
        part = self.part(name)
        self.report(**part.figures)
        return part

    def table_stage(self, name: str, build_table: Callable[[], DataFrame]) -> DataFrame:
        """Run a resumable stage that writes a single table, then read that table back."""
        return self.spark.read.parquet(
            self.stage(name, lambda part: part.write(name, build_table())).path(name)
        )

    def _marked(self, marker: Mapping[str, Any]) -> "Folder":
        return Folder(self.spark, self.path(marker["folder"]), marker["figures"])


class Run(Folder):
    """Context manager for one job execution. On success, it logs the metrics and writes them to ``report-<n>.json``.

    The report also lists the skipped or malformed input files recorded since the previous run ended, and any
    malformed lines are written to the ``input_errors`` table.
    If ``output`` is omitted, the run writes to a new directory under ``spark.checkpoint.dir``. If ``resume`` is set, it
    continues the latest run in ``output``, if there is one.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        output: str | None = None,
        *,
        resume: bool = False,
    ):
        output = output or generate_temp_path(spark, job)
        latest_run = max(_list_numeric_suffixes(spark, output, "run"), default=0)
        super().__init__(
            spark,
            f"{output}/run-{latest_run if resume and latest_run else latest_run + 1:05d}",
        )
        self.job = job

    def __enter__(self) -> "Run":
        files.make_folder(self.spark, self.root)
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self.figures |= problems.take()
        if exc_value is None:
            report_number = (
                len(_list_numeric_suffixes(self.spark, self.root, "report")) + 1
            )
            if error_tables := self.figures.pop(problems.ERROR_TABLES, None):
                write_table(
                    self.spark.read.parquet(*error_tables).distinct(),
                    self.path("input_errors"),
                    mode="append",
                )
            self.write_json(f"report-{report_number}", self.figures)
            log.info("%s wrote %s: %s", self.job, self.root, self.figures)


def find_latest_run(spark: SparkSession, output: str) -> Folder:
    """Return the latest completed run in a job's output directory, with the metrics from its last report."""
    for run_number in sorted(
        _list_numeric_suffixes(spark, output, "run"), reverse=True
    ):
        root = f"{output}/run-{run_number:05d}"
        if report_numbers := _list_numeric_suffixes(spark, root, "report"):
            return Folder(
                spark,
                root,
                files.read_json(spark, f"{root}/report-{max(report_numbers)}.json"),
            )
    raise FileNotFoundError(f"no finished run in {output}")


def _list_numeric_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    matches = (
        re.fullmatch(rf"{prefix}-(\d+)(\.json)?", name)
        for name in files.list_names(spark, folder)
    )
    return [int(match[1]) for match in matches if match]
