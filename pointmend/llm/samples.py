"""Bounded samples of labelled rows for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

STEPS = 1 << 52


def sample_by_label(rows: DataFrame, per_label: int) -> list[Row]:
    """Of each ``label``, the ``per_label`` rows with the smallest ``chosen``, a 64-bit hash, in its order; all if there are fewer.

    Labels are counted first. Then only rows whose hash lies below the share
    that is wanted of their label leave their tasks, so what the driver gets
    doesn't grow with the table.
    """
    place = F.pmod("chosen", F.lit(STEPS)).cast("double") / STEPS
    counts = {r.label: r.n for r in rows.filter("label is not null").groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return []
    # A tenth more, since hashes don't fall quite evenly.
    shares = {label: min(1.0, (1.1 * per_label + 50) / n) for label, n in counts.items()}
    wanted = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("label"))
    # The first condition needs no label, so it can act before a join that brings the labels.
    near = rows.filter(place <= max(shares.values())).filter(F.col("label").isNotNull() & (place <= wanted)).collect()
    near.sort(key=lambda r: (r.chosen % STEPS, *map(str, r)))
    kept, taken = [], dict.fromkeys(counts, 0)
    for r in near:
        taken[r.label] += 1
        if taken[r.label] <= per_label:
            kept.append(r)
    return kept
