"""Tables that take all rows of a run or none.

Each run writes its own folder of a published Parquet table. Spark marks that folder as complete in one last
step, and readers pass over folders without the mark, so a run that fails halfway leaves the table as it was. Over
JDBC the rows go to a staging table first, and one transaction moves them to the table itself.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wayfarer.session import FAN_OUT_CONF, session_conf
from wayfarer.sources.warehouse import JdbcTarget, append_jdbc

#: The file that Spark writes last, when all rows of a job are in place.
_COMPLETE = "_SUCCESS"


@dataclass(frozen=True)
class PublishedTable:
    """A Parquet table at ``path`` with the columns of ``schema``, stored by run and by ``partition_by``."""

    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ("month_id",)

    def append(self, rows: DataFrame) -> DataFrame:
        """Add ``rows`` in one step and return them as stored; if writing them fails, nothing is added."""
        path = f"{self.path}/run=r{uuid.uuid4().hex}"
        writer = rows.select(*self.schema.names).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        with session_conf(rows.sparkSession, FAN_OUT_CONF):
            writer.partitionBy(*self.partition_by).parquet(path)
        return rows.sparkSession.read.schema(self.schema).parquet(path).select(*self.schema.names)

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of all complete runs."""
        marks = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/run=*/{_COMPLETE}")
        found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
        runs = [mark.getPath().getParent().toString() for mark in found or []]
        if not runs:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).option("basePath", self.path).parquet(*runs).select(*self.schema.names)


@dataclass(frozen=True)
class WarehouseTable:
    """A warehouse table that is appended to in one transaction."""

    target: JdbcTarget

    def append(self, rows: DataFrame) -> None:
        """Write ``rows`` to a new staging table, then add them to the table in one transaction and drop the staging table."""
        staging = JdbcTarget(self.target.url, f"{self.target.table}_{uuid.uuid4().hex[:12]}", self.target.properties)
        append_jdbc(rows, staging)
        columns = ", ".join(rows.columns)
        self._execute(rows.sparkSession, f"INSERT INTO {self.target.table} ({columns}) SELECT {columns} FROM {staging.table}")
        self._execute(rows.sparkSession, f"DROP TABLE {staging.table}")

    def _execute(self, spark: SparkSession, statement: str) -> None:
        settings = spark._jvm.java.util.Properties()
        for name, value in self.target.properties.items():
            settings.setProperty(name, value)
        if "driver" in self.target.properties:
            spark._jvm.java.lang.Class.forName(self.target.properties["driver"], True, spark._jvm.java.lang.Thread.currentThread().getContextClassLoader())
        connection = spark._jvm.java.sql.DriverManager.getConnection(self.target.url, settings)
        try:
            connection.setAutoCommit(False)
            connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.close()
