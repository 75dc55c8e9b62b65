"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its pieces'
squared lengths). Pieces are processed longest first. Among the sequences with room in all three
dimensions, each piece is assigned to the one that minimizes the weighted residual norm or maximizes
the weighted dot product of residual capacity and demand (Panigrahy et al., 2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.documents import unused_column_name, with_struct_fields
from cohortloom.llm.tokens import SEQUENCE_TOKENS
from cohortloom.operators.ordering import with_rank
from cohortloom.runtime import materialize_with_metrics, task_count

POOL_PIECES = 8192
SCARCITY_POWER = 8

PackingRule = Literal["residual_norm", "dot_product"]


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits. The attention limit defaults to the cost of one full-length piece."""

    tokens: int = SEQUENCE_TOKENS
    documents: int = 256
    attention: int | None = None

    def limits(self) -> np.ndarray:
        """Return the token, document and attention limits as a vector."""
        return np.array(
            [self.tokens, self.documents, self.attention or self.tokens**2], float
        )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity, rule: PackingRule
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a sequence and offset, in input order. Ties go to the earliest sequence.

    Dimensions are weighted by total demand relative to capacity, so the most constrained dominates.
    """
    limits = capacity.limits()
    demands = np.column_stack(
        [lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]
    )
    scarcity = demands.sum(axis=0) / limits
    weights = (scarcity / scarcity.max()) ** SCARCITY_POWER / limits**2
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    nb_open = 0
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    for i, demand in enumerate(demands[:, :, None]):
        feasible = (residuals[:, :nb_open] >= demand).all(axis=0).nonzero()[0]
        if not len(feasible):
            target, nb_open = nb_open, nb_open + 1
        elif rule == "residual_norm":
            target = feasible[
                (weights @ (residuals.take(feasible, axis=1) - demand) ** 2).argmin()
            ]
        else:
            target = feasible[
                (weights @ (residuals.take(feasible, axis=1) * demand)).argmax()
            ]
        sequences[i], offsets[i] = target, capacity.tokens - residuals[0, target]
        residuals[:, target] -= demand[:, 0]
    return sequences, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    rule: PackingRule = "residual_norm",
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows with ``doc_id, piece, length``.

    Pieces are ranked by length, with ties broken by id and piece, and distributed round-robin into
    pools of at most ``POOL_PIECES``. Each pool therefore reflects the overall length distribution
    and is packed independently, using only the lengths. Duplicate rows are assigned separately,
    other columns are preserved, and empty input produces empty output. Raises ``ValueError`` if a
    length is null or does not fit in a sequence.
    """
    if rule not in ("residual_norm", "dot_product"):
        raise ValueError(f"Unknown rule {rule!r}")
    id_col = unused_column_name(pieces)
    max_length = min(capacity.tokens, math.isqrt(int(capacity.limits()[2])))
    pieces, metrics = materialize_with_metrics(
        pieces.withColumn(id_col, F.monotonically_increasing_id()),
        nb_pieces=F.count("*"),
        nb_fitting=F.count_if(F.col("length").between(0, max_length)),
    )
    if metrics["nb_fitting"] < metrics["nb_pieces"]:
        raise ValueError(f"Every piece needs a length from 0 to {max_length}")
    nb_pools = max(math.ceil(metrics["nb_pieces"] / POOL_PIECES), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("rank_no")
        sequences, offsets = best_fit(pool["length"].to_numpy(), capacity, rule)
        sequence_ids = sequences * nb_pools + pool["pool"].to_numpy()
        return pa.table(
            [pool[id_col], sequence_ids, offsets], [id_col, "sequence_id", "offset"]
        )

    sort_cols = [F.desc("length"), "doc_id", "piece", id_col]
    temp_col = unused_column_name(pieces)
    assignments = (
        with_rank(pieces.select("length", "doc_id", "piece", id_col), sort_cols)
        .select(
            id_col, "length", "rank_no", (F.col("rank_no") % nb_pools).alias("pool")
        )
        .repartition(task_count(pieces.sparkSession, nb_pools), "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, f"{id_col} long, sequence_id long, offset long")
        .select(id_col, F.struct("sequence_id", "offset").alias(temp_col))
    )
    return with_struct_fields(pieces.join(assignments, id_col), F.col(temp_col)).drop(
        id_col, temp_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, with ``pieces`` as attention boundaries."""
    piece = F.struct("offset", "length", "doc_id", "piece")
    parts = F.sort_array(F.collect_list(F.struct(piece.alias("piece"), "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("parts.piece").alias("pieces")
    )
