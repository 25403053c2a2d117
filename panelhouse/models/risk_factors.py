"""Statistical risk factors: the principal components of the stocks' return series."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_SCHEMA = "component int, base_dt date, n_symbols bigint, score double, explained_share double"


def compute_principal_components(
    series: DataFrame, days: Sequence[date], n_components: int = 3
) -> DataFrame:
    """Return the daily scores and explained variance ratio of each leading component.

    The result is empty unless there are more symbols than components. Each component's sign is
    chosen so that its largest-magnitude score is positive.
    """
    spark = series.sparkSession
    gram_matrix, n_symbols = _compute_gram_matrix(series, len(days))
    if n_symbols <= n_components:
        return spark.createDataFrame([], _SCHEMA)
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    components = []
    for rank in range(1, n_components + 1):
        scores = eigenvectors[:, -rank]
        components.append(
            pa.table(
                {
                    "component": [rank] * len(days),
                    "base_dt": list(days),
                    "n_symbols": [n_symbols] * len(days),
                    "score": scores * np.sign(scores[np.abs(scores).argmax()]),
                    "explained_share": [max(eigenvalues[-rank], 0.0) / n_symbols]
                    * len(days),
                }
            )
        )
    return spark.createDataFrame(pa.concat_tables(components), _SCHEMA)


def _compute_gram_matrix(series: DataFrame, n_days: int) -> tuple[np.ndarray, int]:
    """Return the days-by-days Gram matrix (sum of outer products) and the number of series.

    Each task computes a partial matrix and a shuffle sums them, so the amount of data collected
    to the driver is independent of the number of symbols.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((n_days, n_days)), 0
        for batch in batches:
            matrix = (
                batch["series"].flatten().to_numpy().reshape(batch.num_rows, n_days)
            )
            total += matrix.T @ matrix
            count += batch.num_rows
        if count:
            cell_indices = np.arange(total.size)
            counts = np.full(total.size, count)
            yield pa.record_batch(
                {"cell": cell_indices, "value": total.ravel(), "n": counts}
            )

    sums = (
        series.select("series")
        .mapInArrow(reduce_partition, "cell bigint, value double, n bigint")
        .groupBy("cell")
        .agg(expr("sum(value) AS value"), expr("sum(n) AS n"))
        .toArrow()
    )
    gram_matrix = np.zeros(n_days * n_days)
    gram_matrix[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return gram_matrix.reshape(n_days, n_days), (
        sums["n"][0].as_py() if sums.num_rows else 0
    )
