"""An append-only table with a gapless identity column starting at 1."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cohortlens.operators.ranking import number_rows
from cohortlens.sources.commits import CommitLog


class IdentityTable:
    """A table of ``schema`` records, unique by ``key``, with added ``identity`` and ``batch_no`` columns."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self._spark = spark
        self._log = CommitLog(spark, path)
        self._schema = StructType(
            schema.fields + StructType.fromDDL("identity bigint, batch_no int").fields
        )
        self._key = key

    def _read(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(*self._log.folders())

    def highest_identity(self) -> int:
        """Return the maximum identity value, which is always in the latest batch, or 0 if the table is empty."""
        latest = self._log.latest()
        return (
            self._read(latest.folder).agg(F.max("identity")).first()[0] if latest else 0
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return distinct records with new keys. This scans all stored keys, so call it once rather than per batch."""
        return df.distinct().join(self.read(), self._key, "left_anti")

    def append(self, df: DataFrame) -> bool:
        """Append records from :meth:`unseen` as one batch, numbered in key order. Return whether any were written.

        The write is atomic, so :meth:`unseen` returns the same records again after an interrupted append.
        """
        numbered_df = number_rows(
            df, [self._key], name="identity", start=self.highest_identity() + 1
        )
        if numbered_df.isEmpty():
            return False
        with self._log.commit() as commit:
            numbered_df.withColumn("batch_no", lit(commit.number)).write.parquet(
                commit.folder
            )
        return True
