"""Daily refresh job: build the seven marts from the source tables and publish the snapshot.

The target folder contains ``marts/<name>``, ``snapshot`` and, optionally, ``payload``. A *run*
writes and publishes all seven marts over one or more *attempts*. Each table version records its
run date, run ID and attempt in its metadata (``notes``), so the target holds all the state needed
to resume. The ``cells`` table stores the intermediate aggregates from which a resumed run builds
any missing marts.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.skew import HotKeys
from cohortlens.plans import publish
from cohortlens.plans.base import load_base
from cohortlens.plans.marts import (
    MARTS,
    Mart,
    mart_table,
    get_next_run_id,
    materialize_shared_cells,
    write_mart,
)
from cohortlens.portfolio import RUN_DATE
from cohortlens.sources.documents import json_table
from cohortlens.sources.readers import (
    Source,
    create_literal_df,
    read_accounts,
    read_channel_log,
)
from cohortlens.sources.store import Table, Version
from cohortlens.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "section string, mart string, built_in_attempt int, published_in_attempt int, "
    "mart_rows bigint, cl_total bigint, entries bigint"
)


def store_marts(
    spark: SparkSession,
    source: Source,
    location: str,
    marts: Sequence[Mart] = MARTS,
    hot_keys: HotKeys | None = None,
    cells: DataFrame | None = None,
    **notes: Any,
) -> None:
    """Overwrite the given marts, sharing a single read of each source table.

    Source schemas are validated before any write. The marts are small relative to their sources,
    so they are written concurrently to keep the cluster utilized. ``hot_keys`` optionally supplies
    the precomputed skewed keys of the eligible accounts. If pre-aggregated ``cells`` are provided,
    the source is not read.
    """
    if cells is None:
        base_df = load_base(spark, source, policy=True, channel=True, hot_keys=hot_keys)
        cells = materialize_shared_cells(base_df, marts)
    if "run" not in notes:
        notes["run"] = get_next_run_id(spark, location)

    @inheritable_thread_target(spark)
    def store_mart(mart: Mart) -> None:
        write_mart(mart.from_cells(cells), location, mart, **notes)
        logger.info("stored %s in %s", mart.name, location)

    with ThreadPoolExecutor(len(marts)) as pool:
        for future in [pool.submit(store_mart, mart) for mart in marts]:
            future.result()


class RefreshJob:
    """Resumable refresh of one target folder for one run date."""

    def __init__(self, spark: SparkSession, target: str, run_date: date) -> None:
        self.spark = spark
        self.run_date = run_date
        self.location = f"{target}/marts"
        self.tables = {mart: mart_table(spark, self.location, mart) for mart in MARTS}
        self.cells = Table(spark, f"{target}/cells")
        self.snapshot = json_table(spark, f"{target}/snapshot")

    def published(self) -> Version | None:
        """Return the latest snapshot version for this run date, or ``None`` if there is none."""
        return self.snapshot.latest(run_date=str(self.run_date))

    def run(self, source: Source, rebuild: bool = False) -> None:
        """Run the remaining steps for this run date, or all steps if ``rebuild`` is set.

        If a mart fails, the error propagates and the previous snapshot stays published. Raises
        ``MixedRunsError`` if the date is complete but other jobs have since overwritten some marts.
        """
        if not rebuild and self.published() and not self._unpublished():
            publish.read_marts(self.spark, self.location)
            logger.info("the refresh of %s is already finished", self.run_date)
            return
        notes = self.build(source, MARTS, rebuild)
        marts = publish.read_marts(self.spark, self.location)
        publish.publish_snapshot(marts, self.snapshot.path, self.run_date, **notes)
        logger.info("published the snapshot of %s", self.run_date)

    def build(
        self, source: Source, marts: Iterable[Mart], rebuild: bool = False
    ) -> dict[str, Any]:
        """Write any of ``marts`` still missing from this run and return the attempt's metadata."""
        completed = {} if rebuild else self._unpublished()
        prior_notes = list(completed.values())
        notes = {
            "run_date": str(self.run_date),
            "run": (
                prior_notes[0]["run"]
                if prior_notes
                else get_next_run_id(self.spark, self.location)
            ),
            "attempt": 1 + max((prior["attempt"] for prior in prior_notes), default=0),
        }
        pending = [mart for mart in marts if mart not in completed]
        if pending:
            cells = self._cells_of_run(source, notes)
            store_marts(
                self.spark, source, self.location, pending, cells=cells, **notes
            )
        return notes

    def report(self) -> DataFrame:
        """Return the output sizes and attempt numbers for each section of the completed run."""
        snapshot = self.published()
        if snapshot is None:
            raise FileNotFoundError(f"the refresh of {self.run_date} is not finished")
        snapshot_notes, rows = snapshot.notes, []
        for section, mart in publish.SECTIONS.items():
            version = self.tables[mart].latest(
                run=snapshot_notes["run"], run_date=str(self.run_date)
            )
            size = version.notes["size"]
            attempt = version.notes["attempt"]
            counts = size["rows"], size["cl"], snapshot_notes["entries"][section]
            rows.append(
                (section, mart.name, attempt, snapshot_notes["attempt"], *counts)
            )
        return create_literal_df(self.spark, _REPORT_SCHEMA, rows)

    def _cells_of_run(self, source: Source, notes: dict[str, Any]) -> DataFrame:
        """Return the aggregates shared by all marts, computed once per run and saved for retries."""
        stored_version = (
            self.cells.latest(run=notes["run"]) if notes["attempt"] > 1 else None
        )
        if stored_version:
            # Every attempt validates both source schemas before writing; no rows are read here.
            read_accounts(self.spark, source)
            read_channel_log(self.spark, source)
            return self.cells.read(version=stored_version)
        cells = materialize_shared_cells(
            load_base(self.spark, source, policy=True, channel=True), MARTS
        )
        self.cells.replace(cells, **notes)
        return cells

    def _unpublished(self) -> dict[Mart, dict[str, Any]]:
        """Return the metadata of each mart written by the latest run.

        The result is empty if that run has a different run date or is already published.
        """
        notes = {
            mart: v.notes
            for mart, table in self.tables.items()
            if (v := table.latest())
        }
        latest = max(
            notes.values(), key=lambda metadata: metadata.get("run", 0), default={}
        )
        if latest.get("run_date") != str(self.run_date) or self.snapshot.latest(
            run=latest["run"]
        ):
            return {}
        return {
            mart: metadata
            for mart, metadata in notes.items()
            if metadata.get("run") == latest["run"]
        }


def refresh_marts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = RUN_DATE,
    rebuild: bool = False,
) -> DataFrame:
    """Run or resume the daily refresh, and report the size of each published section."""
    job = RefreshJob(spark, resolve_output_folder(spark, target), run_date)
    job.run(source, rebuild)
    return job.report().select("section", "mart", "mart_rows", "cl_total", "entries")


def dashboard_payload(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the marts, publish the live dashboard payload from them, and return its entries."""
    folder = resolve_output_folder(spark, target)
    store_marts(spark, source, f"{folder}/marts")
    marts = publish.read_marts(spark, f"{folder}/marts")
    return publish.publish_payload(marts, f"{folder}/payload")


def export_snapshot(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Write the marts, export the offline snapshot from them, and read it back."""
    folder = resolve_output_folder(spark, target)
    store_marts(spark, source, f"{folder}/marts")
    marts = publish.read_marts(spark, f"{folder}/marts")
    publish.publish_snapshot(marts, f"{folder}/snapshot", as_of)
    return publish.read_snapshot(spark, f"{folder}/snapshot")


def snapshot_document(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Store the marts, write the snapshot as the one file ``snapshot.json``, and check it."""
    folder = resolve_output_folder(spark, target)
    store_marts(spark, source, f"{folder}/marts")
    marts = publish.read_marts(spark, f"{folder}/marts")
    publish.publish_snapshot_file(marts, f"{folder}/snapshot.json", as_of)
    return publish.describe_snapshot_file(spark, f"{folder}/snapshot.json")
