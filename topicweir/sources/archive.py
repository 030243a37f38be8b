"""Read the log and its control tables, as batches or as streams."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from topicweir.sources import schemas
from topicweir.sources.schemas import TableSchema
from topicweir.storage import Folder

# Maximum bytes a file stream reads per micro-batch, which limits reprocessing after a failure.
BATCH_BYTES = 256 << 30


@dataclass(frozen=True)
class TableLocation:
    """The location and format of a table.

    ``format`` is any data source that Spark can load, such as a warehouse connector, configured
    by ``options``. Use ``table`` for a table in the session catalog.
    """

    name: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: TableSchema) -> DataFrame:
        """Read the table's current rows. Raises if it is missing or does not match ``schema``."""
        reader = spark.read.options(**self.options)
        if self.format == "table":
            spark.catalog.refreshTable(self.name)
            return schema.conform(reader.table(self.name))
        return schema.conform(reader.format(self.format).load(self.name))

    def stream(
        self,
        spark: SparkSession,
        schema: TableSchema,
        files_per_batch: int | None = None,
        in_order: bool = False,
    ) -> DataFrame:
        """Stream the table's existing and future rows in micro-batches of bounded size.

        File order is not guaranteed, so with ``in_order`` each batch reads all new files. Also
        setting ``files_per_batch`` overrides this and assumes that the files are ordered.
        """
        reader = spark.readStream.options(**self.options)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        elif not in_order:
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        if self.format == "table":
            return schema.conform(reader.table(self.name))
        try:
            # Validate first: with an explicit schema, a missing column would silently read as null.
            self.read(spark, schema)
        except AnalysisException as error:
            has_no_files_yet = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
            if not has_no_files_yet:
                raise
        path = self.name
        if Folder(spark, path).is_file():
            # A file stream requires a directory or a glob, so match a single file with a glob.
            parent, slash, file_name = path.rpartition("/")
            path = f"{parent}{slash}{{{file_name}}}"
        return reader.format(self.format).schema(schema.ddl).load(path)


@dataclass(frozen=True)
class Archive:
    """A directory that stores each table as ``<name>.parquet``, either a file or a directory."""

    spark: SparkSession
    folder: str

    def location(self, schema: TableSchema) -> TableLocation:
        return TableLocation(f"{str(self.folder).rstrip('/')}/{schema.name}.parquet")

    def read(self, schema: TableSchema) -> DataFrame:
        return self.location(schema).read(self.spark, schema)

    def stream(
        self,
        schema: TableSchema,
        files_per_batch: int | None = None,
        in_order: bool = False,
    ) -> DataFrame:
        return self.location(schema).stream(
            self.spark, schema, files_per_batch, in_order
        )

    def records(self) -> DataFrame:
        return self.read(schemas.RECORDS)

    def partitions(self) -> DataFrame:
        return self.read(schemas.PARTITIONS)

    def registry(self) -> DataFrame:
        return self.read(schemas.REGISTRY)

    def polls(self) -> DataFrame:
        return self.read(schemas.POLLS)
