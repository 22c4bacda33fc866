"""Daily pipeline: stage the raw data, split it into chunks, and publish them."""

import logging
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chunkyard.operators.splitting import DEFAULT_CHUNKS, DEFAULT_SEED
from chunkyard.plans import chunking, staging
from chunkyard.plans.retries import PAUSE_SECONDS, RETRIES, run_with_retries
from chunkyard.plans.run_history import FailedStep, FinishedStep, record_step
from chunkyard.plans.staging import Volume
from chunkyard.sources import files, parquet
from chunkyard.sources.csv import CsvSource

log = logging.getLogger(__name__)


@dataclass
class DailyPipeline:
    """Three-step pipeline that loads a dataset from the ``raw`` zone into the ``published`` zone.

    Each step writes a completion marker for the run id to the working directory it wrote or
    published. Deleting or overwriting that directory removes the marker, so a restart only reuses
    intact output. For the split options, see
    :func:`chunkyard.plans.chunking.csv_to_chunks` and :class:`chunkyard.sources.csv.CsvSource`.
    """

    spark: SparkSession
    raw: str
    working: str
    published: str
    chunks: int = DEFAULT_CHUNKS
    seed: int = DEFAULT_SEED
    order_by: Sequence[str] | None = None
    distinct: bool | Sequence[str] = False
    data_format: str = "csv"
    columns: Sequence[str] | None = None
    types: Mapping[str, str] | None = None
    multiline: bool = True
    csv_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.data_format != "csv" and not (
            self.data_format == "parquet" and self.order_by
        ):
            raise ValueError("a daily run takes CSV, or Parquet together with order_by")
        if self.chunks < 1:
            raise ValueError(f"the chunk count must be at least 1, not {self.chunks}")
        files.require_disjoint_paths(self.spark, self.raw, self.working, self.published)

    @property
    def staged(self) -> str:
        """Path to the staged copy of the raw data."""
        return files.join(self.working, "staged")

    @property
    def chunked(self) -> str:
        """Path to the chunks before they are published."""
        return files.join(self.working, "chunks")

    @property
    def history(self) -> str:
        """Path to the table of completed steps across all runs."""
        return files.join(self.working, "history")

    @property
    def failures(self) -> str:
        """Path to the table of failed attempts, including those that were retried successfully."""
        return files.join(self.working, "failures")

    def stage(self) -> Volume:
        """Copy the raw data to the working zone. For CSV, the reported count is a line count."""
        if self.data_format == "csv":
            return staging.copy_files(self.spark, self.raw, self.staged)
        return Volume.of(
            parquet.overwrite(self.spark.read.parquet(self.raw), self.staged)
        )

    def cut(self) -> Volume:
        """Split the staged data into chunks."""
        split_options = {
            "target": self.chunked,
            "chunks": self.chunks,
            "seed": self.seed,
            "order_by": self.order_by,
            "distinct": self.distinct,
        }
        if self.data_format == "csv":
            source = CsvSource(
                self.staged, self.columns, self.multiline, self.csv_options
            )
            result = chunking.csv_to_chunks(
                self.spark, source, types=self.types, **split_options
            )
        else:
            result = chunking.split_dataset(self.spark, self.staged, **split_options)
        return Volume(sum(result.row_counts), result.stored_bytes)

    def publish(self) -> Volume:
        """Replace the previously published data with the new chunks."""
        return Volume.of(
            staging.publish_chunks(self.spark, self.chunked, self.published)
        )

    def run(
        self,
        run_id: str | None = None,
        retries: int = RETRIES,
        pause: float = PAUSE_SECONDS,
    ) -> DataFrame:
        """Run the steps that ``run_id`` has not completed, and return the published data.

        Without an id, all steps run. A failed step blocks downstream steps. The run is resumed up to
        ``retries`` times, waiting ``pause`` seconds each time, before the error is raised.
        """
        run_with_retries(
            partial(self._resume, run_id or uuid.uuid4().hex), retries, pause
        )
        return self.spark.read.parquet(self.published)

    def _resume(self, run_id: str) -> None:
        steps = [
            ("stage", self.stage, self.staged),
            ("cut", self.cut, self.chunked),
            ("publish", self.publish, self.chunked),
        ]
        # Each marker records its upstream output id, so rerunning a step invalidates later steps.
        upstream_id = run_id
        for step_name, step_fn, marker_dir in steps:
            marker = self._mark(marker_dir, step_name)
            if marker.get("made_from") == upstream_id:
                log.info("run %s: %s is already finished", run_id, step_name)
            else:
                self._perform(run_id, step_name, step_fn)
                marker = {"made_from": upstream_id, "output_id": uuid.uuid4().hex}
                files.write_json_record(
                    self.spark, marker_dir, f"_{step_name}.json", marker
                )
            upstream_id = marker["output_id"]

    def _mark(self, marker_dir: str, step_name: str) -> dict:
        path = files.join(marker_dir, f"_{step_name}.json")
        return (
            files.read_json_record(self.spark, path)
            if files.exists(self.spark, path)
            else {}
        )

    def _perform(
        self, run_id: str, step_name: str, step_fn: Callable[[], Volume]
    ) -> None:
        start_time = time.monotonic()
        try:
            row_count, size_bytes = step_fn()
        except Exception as error:
            elapsed, reason = (
                time.monotonic() - start_time,
                f"{type(error).__name__}: {error}",
            )
            record_step(
                self.spark,
                self.failures,
                FailedStep(run_id, step_name, elapsed, reason),
            )
            raise
        elapsed = time.monotonic() - start_time
        record_step(
            self.spark,
            self.history,
            FinishedStep(run_id, step_name, elapsed, row_count, size_bytes),
        )
        log.info(
            "run %s: %s handled %d rows in %.1f s",
            run_id,
            step_name,
            row_count,
            elapsed,
        )
