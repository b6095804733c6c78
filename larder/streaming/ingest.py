"""Streaming ingestion of raw TSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from larder.functions.text import split_tsv_line
from larder.operators.joins import LookupTable
from larder.plans.intake.headers import parse_file_layouts
from larder.plans.intake.lines import extract_cells, get_column_positions
from larder.schema import LINE_SCHEMA, PRODUCT_COLUMNS, PRODUCT_SCHEMA
from larder.sources import tables
from larder.sources.streams import read_line_stream
from larder.streaming.job import StreamJob
from larder.workspace import scratch_folder

OUTCOMES = ("loaded", "quarantined", "empty")

_STORED_SCHEMA = StructType(
    [
        *LINE_SCHEMA,
        *PRODUCT_SCHEMA,
        StructField("other_cells", MapType(StringType(), StringType())),
        StructField("outcome", StringType()),
    ]
)


class LineIngest(StreamJob):
    """Appends lines to a Parquet table partitioned by ``outcome``, with one commit per batch.

    A line that matches its file's header in ``files`` is loaded: its cells are mapped to the
    product columns, or stored in ``other_cells`` keyed by column name. Any other non-empty line is
    quarantined unchanged. Empty lines are recorded by ID only, so they can be counted.
    """

    def __init__(self, spark: SparkSession, folder: str, files: DataFrame):
        super().__init__(spark, folder)
        self._files = files

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_files = parse_file_layouts(self._files).filter(F.isnull("problem"))
        layouts = valid_files.select(
            "file_id", "names", get_column_positions(PRODUCT_COLUMNS)
        )
        outcome = (
            F.when(F.col("line_text") == "", "empty")
            .when(F.array_size("cells") == F.array_size("names"), "loaded")
            .otherwise("quarantined")
        )
        is_loaded = F.col("outcome") == "loaded"
        other_cells = F.map_filter(
            F.map_from_arrays("names", "cells"),
            lambda name, _: ~name.isin(*PRODUCT_COLUMNS),
        )
        classified_lines = (
            LookupTable(layouts, ["file_id"])
            .join_to(stream, "left")
            .withColumn("cells", split_tsv_line("line_text"))
            .withColumn("outcome", outcome)
            .withColumn("cells", F.when(is_loaded, F.col("cells")))
            .select(
                "line_id",
                "file_id",
                F.when(~is_loaded, F.col("line_text")).alias("line_text"),
                *extract_cells(PRODUCT_COLUMNS),
                other_cells.alias("other_cells"),
                "outcome",
            )
        )
        writer = classified_lines.writeStream.format("parquet").partitionBy("outcome")
        return writer.option("path", self.result_folder)

    def loaded(self) -> DataFrame:
        """Return the lines that match their header, parsed into columns."""
        return (
            self._stored()
            .filter(F.col("outcome") == "loaded")
            .drop("line_text", "outcome")
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined lines with their original text."""
        return (
            self._stored()
            .filter(F.col("outcome") == "quarantined")
            .select(LINE_SCHEMA.names)
        )

    def result(self) -> DataFrame:
        """Return line counts per file and outcome, computed from the written output."""
        count_exprs = [
            F.count_if(F.col("outcome") == name).alias(f"n_{name}") for name in OUTCOMES
        ]
        outcome_counts = self._stored().groupBy("file_id").agg(*count_exprs)
        return self._files.select("file_id", "file_name").join(
            outcome_counts, "file_id", "right"
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_STORED_SCHEMA).parquet(self.result_folder)


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw files and return the loaded, quarantined and empty line counts per file."""
    job = LineIngest(
        spark, scratch_folder(spark, "ingest"), tables.dump_files(spark, data_dir)
    )
    return job.catch_up(read_line_stream(spark, data_dir))
