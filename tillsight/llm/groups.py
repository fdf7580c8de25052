"""Comparing the rows of a group with each other, however large the group is."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.storage import stored

MEETING = ["_first", "_second"]


def meetings(rows: DataFrame, group: list[str], member: str, block_size: int = 256) -> DataFrame:
    """Deals the rows of every group so that any two of them meet in one place.

    A group is cut into blocks of about `block_size` rows by a hash of
    `member`. Each row goes once to every pair of blocks that includes its own
    (columns `_first` and `_second`; `_own` is its block). Two rows of
    different blocks meet once. Rows of one block meet where `_first` equals
    `_second`, and again wherever their block meets another. Groups of one row
    are left out. `rows` is read twice.
    """
    sizes = stored(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_size")).filter("_size > 1"), "group_sizes")
    blocks = F.ceil(F.col("_size") / block_size)
    return (
        rows.join(sizes, group)
        .withColumn("_own", F.pmod(F.xxhash64(member, F.lit("block")), blocks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("_first", F.least("_own", "_other"))
        .withColumn("_second", F.greatest("_own", "_other"))
        .drop("_other", "_size")
    )


def map_whole_groups(rows: DataFrame, group: list[str], work: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame],
                     schema: str) -> DataFrame:
    """Calls `work(frame, bounds)` on frames of whole groups: group i is
    `frame[bounds[i]:bounds[i + 1]]`. One call serves many small groups, and at
    most one batch and one group are in memory."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in filter(len, batches):
            starts = _starts(batch, group)
            joins = held and (held[-1][group].iloc[-1] == batch[group].iloc[0]).all()
            if joins and len(starts) == 1:
                held.append(batch)
                continue
            cut = starts[-1]
            if cut or held:
                yield _call(work, pd.concat([*held, batch.iloc[:cut]], ignore_index=True), group)
            held = [batch.iloc[cut:]]
        if held:
            yield _call(work, pd.concat(held, ignore_index=True), group)

    return rows.repartition(*group).sortWithinPartitions(*group).mapInPandas(run, schema)


def _starts(frame: pd.DataFrame, group: list[str]) -> np.ndarray:
    keys = frame[group].to_numpy()
    return np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))


def _call(work: Callable, frame: pd.DataFrame, group: list[str]) -> pd.DataFrame:
    return work(frame, np.append(_starts(frame, group), len(frame)))


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of `n` positions over the links (a[i], b[i])."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    return root
