"""Output folder management for batch jobs, allowing an interrupted run to resume."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterflow.runtime import run_in_parallel, new_scratch_path
from meterflow.sources.folders import SharedPath
from meterflow.sources.tables import validate_schemas, get_table_path

_RUN_RECORD_FILE = "_run.json"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job: str
) -> SharedPath:
    """Return ``output_dir`` if given, otherwise a new path in shared scratch space."""
    return SharedPath(
        spark, new_scratch_path(spark, job) if output_dir is None else str(output_dir)
    )


@dataclass(frozen=True)
class JobRun:
    """A single run of a batch job. Each output table is written once and is not recomputed on restart."""

    folder: SharedPath

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        job: str,
        data_dir: str,
        inputs: Sequence[str],
        output_dir: str | None,
        **settings: object,
    ) -> JobRun:
        """Validate the input schemas and record the run metadata in the output folder.

        Raises ValueError if the folder holds a run with different inputs or settings, since resuming would mix the two.
        """
        validate_schemas(spark, data_dir, inputs)
        folder = resolve_output_folder(spark, output_dir, job)
        input_versions = {
            name: SharedPath(spark, get_table_path(data_dir, name)).version()
            for name in inputs
        }
        run_metadata = json.dumps(
            {"job": job, "inputs": input_versions, "settings": settings},
            default=str,
            indent=2,
        )
        metadata_path = folder / _RUN_RECORD_FILE
        metadata_path.write_text_once(run_metadata)
        if metadata_path.read_text() != run_metadata:
            raise ValueError(
                f"{folder.uri} holds a run with other inputs or settings; choose a new folder."
            )
        return cls(folder)

    def settings(self) -> dict[str, object]:
        """Return the settings that the run was started with."""
        return json.loads((self.folder / _RUN_RECORD_FILE).read_text())["settings"]

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the Parquet table ``name``, building and writing it first if it does not exist."""
        path = self.folder / name
        path.create_once(lambda staging: build().write.parquet(staging))
        return path.spark.read.parquet(path.uri)

    def tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Like :meth:`table`, but build several independent tables in parallel."""
        return dict(
            zip(
                builders,
                run_in_parallel(
                    self.folder.spark, lambda item: self.table(*item), builders.items()
                ),
            )
        )
