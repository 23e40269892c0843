"""Read text files as numbered lines, each with its file's header fields.

Ingestion needs line numbers and per-file headers, and Spark's CSV reader provides neither. Lines end with LF or CRLF,
a leading byte order mark is stripped, and ``line_no`` starts at 1 and counts every line, including the header.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    split,
    substr,
    substring_index,
    when,
)

from meterflow.operators.joins import join_dimension
from meterflow.operators.series import add_running_count
from meterflow.runtime import (
    get_block_rows,
    temporary_default_setting,
    materialize,
    coalesce_small_files,
    repartition_for_compute,
)

WHOLE_FILE_SETTING = "spark.meterflow.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 16 * 2**20

# By default, Spark's partition discovery runs one task per subfolder, up to 10,000 tasks.
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _split_into_lines(files: DataFrame) -> DataFrame:
    body = coalesce("body", lit(""))
    text = when(body.startswith("\N{BYTE ORDER MARK}"), substr(body, lit(2))).otherwise(
        body
    )
    split_df = files.withColumn("lines", split(text, r"\r?\n")).drop("body")
    return split_df.withColumns(
        {"header": split(col("lines")[0], ","), "line_no": lit(1)}
    )


def _explode_lines(blocks: DataFrame) -> DataFrame:
    """Explode ``lines`` into one row per line, numbered from each block's starting ``line_no``."""
    lines = blocks.select("*", posexplode_outer("lines").alias("offset", "line"))
    return lines.withColumn(
        "line_no", col("line_no").cast("bigint") + col("offset")
    ).drop("lines", "offset")


def split_lines(files: DataFrame) -> DataFrame:
    """Explode each ``body`` into rows of ``header``, ``line_no`` and ``line``. A null body yields one empty line."""
    return _explode_lines(_split_into_lines(files))


def extract_header_lines(files: DataFrame) -> DataFrame:
    """Like :func:`split_lines`, but return only each file's first line, without splitting the rest."""
    return split_lines(
        files.withColumn("body", substring_index("body", "\n", 2))
    ).filter(col("line_no") == 1)


def split_lines_in_blocks(files: DataFrame, file_key: str) -> DataFrame:
    """Like :func:`split_lines`, but repartition by blocks of lines so that a large file is parsed in parallel."""
    block_size = get_block_rows(files)
    blocks = (
        _split_into_lines(files)
        .withColumn(
            "line_no", explode_outer(sequence(lit(1), size("lines"), lit(block_size)))
        )
        .withColumn("lines", F.slice("lines", col("line_no"), block_size))
    )
    return _explode_lines(repartition_for_compute(blocks, file_key, "line_no"))


@dataclass(frozen=True)
class TextFolder:
    """A folder of text files, optionally partitioned into Hive-style ``<label>=<number>`` subfolders."""

    spark: SparkSession
    path: str
    labels: Sequence[str] = ()

    @cached_property
    def files(self) -> DataFrame:
        """One row per file: ``source_file``, partition columns, ``length`` and ``content`` (read only if used)."""
        return self._load("binaryFile").select(
            "source_file", *self.labels, "length", "content"
        )

    def lines(
        self, partition_filter: Callable[[DataFrame], DataFrame] = lambda files: files
    ) -> DataFrame:
        """Read the lines of all files, or only of those selected by ``partition_filter``.

        Small files are split without a shuffle. Files larger than ``spark.meterflow.wholeFileBytes`` are read as
        parallel input splits, and their lines are numbered afterwards.
        """
        is_large = col("length") > int(
            self.spark.conf.get(WHOLE_FILE_SETTING, str(DEFAULT_WHOLE_FILE_BYTES))
        )
        files = partition_filter(self.files)
        body = col("content").cast("string").alias("body")
        small_file_lines = split_lines(
            coalesce_small_files(
                files.filter(~is_large).select("source_file", *self.labels, body)
            )
        )
        if coalesce_small_files(files.filter(is_large)).count() == 0:
            return small_file_lines
        raw_lines = self._load("text", lineSep="\n").withColumn(
            "length", col("_metadata.file_size")
        )
        large_file_lines = raw_lines.filter(is_large).withColumns(
            {
                "part": col("_metadata.file_block_start"),
                "arrival": monotonically_increasing_id(),
            }
        )
        return small_file_lines.unionByName(
            self._number(partition_filter(large_file_lines))
        )

    def _load(self, file_format: str, **options: str) -> DataFrame:
        with temporary_default_setting(
            self.spark,
            _LISTING_TASKS_SETTING,
            self.spark.conf.get("spark.sql.shuffle.partitions"),
        ):
            files = (
                self.spark.read.format(file_format).options(**options).load(self.path)
            )
        missing_labels = [label for label in self.labels if label not in files.columns]
        if missing_labels and not files.isEmpty():
            raise ValueError(
                f"The files in {self.path} lie in no {missing_labels[0]}=<number> folders."
            )
        partition_cols = {
            label: (lit(None) if missing_labels else col(label)).cast("bigint")
            for label in self.labels
        }
        return files.withColumns(
            {"source_file": col("_metadata.file_path"), **partition_cols}
        )

    def _number(self, raw_lines: DataFrame) -> DataFrame:
        """Number lines read from input splits, handling the end of each file exactly as :func:`split_lines` does.

        The text reader does not report a trailing LF, so it is inferred from byte counts. If there is one, the line
        lengths including their LFs sum to the file size, minus 3 bytes for a byte order mark if present.
        """
        indexed_lines = materialize(
            add_running_count(raw_lines, ["source_file"], ["arrival"], col("part")),
            "lines",
        )
        remaining_bytes = F.max("length") - F.sum(octet_length("value") + 1)
        file_endings = materialize(
            indexed_lines.groupBy("source_file").agg(
                remaining_bytes.isin(0, 3).alias("ends_in_lf")
            ),
            "endings",
        )
        is_last = col("row_no") == col("n_rows")
        value = col("value")
        line = regexp_replace(value, r"\r\z", "")
        lines = when(~is_last, array(line)).when(
            col("ends_in_lf"), array(line, lit(""))
        )
        blocks = join_dimension(
            indexed_lines, file_endings, ["source_file"], "row_no"
        ).withColumn("lines", lines.otherwise(array(value)))
        numbered_lines = _explode_lines(
            blocks.select(
                "source_file", *self.labels, col("row_no").alias("line_no"), "lines"
            )
        )
        headers = numbered_lines.filter(col("line_no") == 1).select(
            "source_file", split("line", ",").alias("header")
        )
        return join_dimension(
            numbered_lines, materialize(headers, "headers"), ["source_file"], "line_no"
        )
