"""Intermediate tables in shared storage that truncate lineage and survive executor loss."""

from __future__ import annotations

import itertools
import threading

from pyspark.sql import DataFrame, SparkSession

from panelhouse.runtime import new_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of previous config values. The last context to exit restores the original.
_saved_settings: dict[SparkSession, list[str]] = {}
_lock = threading.Lock()


class ScratchDir:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as a ``with`` block.

    A saved table is never recomputed, so within the block Spark drops each step's shuffle files
    as soon as the step ends. Materialize whatever must outlive the block. Blocks on several threads
    may overlap in any order.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = new_folder(spark, label)
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchDir:
        with _lock:
            previous_values = _saved_settings.setdefault(self._spark, [])
            previous_values.append(self._spark.conf.get(_SHUFFLE_CLEANUP_CONF))
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *exc_info) -> None:
        with _lock:
            self._spark.conf.set(
                _SHUFFLE_CLEANUP_CONF, _saved_settings[self._spark].pop()
            )
            if not _saved_settings[self._spark]:
                del _saved_settings[self._spark]
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the scratch directory as Parquet and read it back."""
        path = f"{self._folder}/{next(self._numbers)}"
        # Most columns hold hashes or ids, which do not benefit from dictionary encoding.
        df.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
        return self._spark.read.schema(df.schema).parquet(path)
