"""Set operations over many DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_all(frames: Sequence[DataFrame], by_name: bool = True) -> DataFrame:
    """UNION ALL of many frames, combined as a balanced tree.

    Chaining ``unionByName`` one frame at a time re-checks the growing plan
    at every step; pairing frames keeps the plan shallow and the plan
    building time near linear in the number of frames.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("union_all needs at least one frame")
    while len(frames) > 1:
        nxt = []
        for i in range(0, len(frames) - 1, 2):
            a, b = frames[i], frames[i + 1]
            nxt.append(a.unionByName(b) if by_name else a.union(b))
        if len(frames) % 2:
            nxt.append(frames[-1])
        frames = nxt
    return frames[0]
