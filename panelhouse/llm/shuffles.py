"""Salted joins and tree aggregation that keep hot keys and high fan-in from overloading a task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from panelhouse.functions.sql import join_column_names, quoted
from panelhouse.llm.batches import Batches, map_partitions

_MIN_ROWS_PER_SALT = 128
_SALTS_PER_PARTITION = 16
_MAX_HOT_KEYS = 1 << 16
_CHUNK_VALUES = 1 << 14
_FAN_IN = 256


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to a lookup table with one row per key, salting hot keys.

    The ``n_rows`` column of ``sizes`` (default: ``lookup``) gives the row count per join key.
    Keys with more than 1/16 of an average partition's rows are salted by the hash of
    ``salt_by``. Only the hashes of these keys, at most 65,536, are collected to the driver.
    """
    keys = list(keys)
    sizes = lookup if sizes is None else sizes
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = sizes.agg(F.sum("n_rows")).first()[0] or 0
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT,
        total / min(_SALTS_PER_PARTITION * n_partitions, _MAX_HOT_KEYS),
    )
    key_hash = f"xxhash64({join_column_names(keys)})"
    salt_bits = ceil(log2(col("n_rows") / rows_per_salt))
    hot_keys = sizes.filter(col("n_rows") > rows_per_salt).groupBy(salt_bits)
    n_salts = lit(1)
    for n_bits, hashes in hot_keys.agg(expr(f"collect_list({key_hash})")).collect():
        hash_literals = ", ".join(f"{value}L" for value in hashes)
        n_salts = when(expr(f"{key_hash} IN ({hash_literals})"), 2**n_bits).otherwise(
            n_salts
        )

    salted = rows.withColumn("_lane", pmod(xxhash64(salt_by), n_salts).cast("int"))
    replicated = lookup.withColumn("_lane", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated.hint("shuffle_hash"), [*keys, "_lane"], how).drop(
        "_lane"
    )


def pack_columns(docs: DataFrame) -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with internal columns."""
    return struct(*(docs[quoted(name)] for name in docs.columns)).alias("row")


def unpack_columns(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``outputs``, replacing columns of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in outputs
    ]
    columns = [*(col("row")[name] for name in names), *outputs.values()]
    # Apply the final names last, or an input column could shadow an internal one inside a lambda.
    aliased = rows.select(
        *(column.alias(f"_{index}") for index, column in enumerate(columns))
    )
    return aliased.toDF(*names, *outputs)


def sum_over_partitions(
    rows: DataFrame, partition_fn: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and sum the resulting arrays of ``size`` floats.

    Arrays are shuffled in chunks and summed on the executors, first in groups of 256 partitions
    and then across groups. Only the final sum is collected to the driver.
    """

    def compute_chunks(batches: Batches) -> Batches:
        values = partition_fn(batches).astype(np.float32, copy=False)
        for start in range(0, size, _CHUNK_VALUES):
            if (chunk := values[start : start + _CHUNK_VALUES]).any():
                yield _chunk_row(start, chunk)

    schema = "start long, chunk binary"
    partial_sums = map_partitions(rows, compute_chunks, schema)
    partial_sums = partial_sums.withColumn(
        "branch", floor(spark_partition_id() / _FAN_IN)
    )
    for keys in (["start", "branch"], ["start"]):
        partial_sums = map_partitions(
            partial_sums.repartition(*keys), _sum_chunks, schema
        )
    total = np.zeros(size, np.float32)
    for start, chunk in partial_sums.collect():
        total[start : start + _CHUNK_VALUES] = np.frombuffer(chunk, np.float32)
    return total


def _sum_chunks(batches: Batches) -> Batches:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, chunk in zip(batch["start"].to_pylist(), batch["chunk"]):
            values = np.frombuffer(chunk.as_buffer(), np.float32)
            sums[start] = sums.get(start, 0) + values.astype(np.float64)
    for start, values in sums.items():
        yield _chunk_row(start, values.astype(np.float32))


def _chunk_row(start: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "chunk": [values.tobytes()]})
