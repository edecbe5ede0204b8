"""Zones of neighbouring map cells."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame


def connected_zones(cells: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add the zone of every cell, named by its first cell: ``first_row`` and ``first_column``.

    ``cells`` holds each (``row``, ``column``) of a grid at most once per group.  Cells
    that touch at a side or corner share a zone, directly or through others; the first
    cell has the lowest row, then the lowest column.  One task floods a group's grid,
    so a group must be a map with a bounded number of cells, not a table of points.
    """

    def flood(grid: pd.DataFrame) -> pd.DataFrame:
        places = sorted(zip(grid["row"], grid["column"]))
        first = dict.fromkeys(places)
        for start in places:
            waiting = [start] if first[start] is None else []
            while waiting:
                row, column = place = waiting.pop()
                if place in first and first[place] is None:
                    first[place] = start
                    waiting += [(row + i, column + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        found = [first[place] for place in zip(grid["row"], grid["column"])]
        return grid.assign(first_row=[row for row, _ in found], first_column=[column for _, column in found])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cells.schema)
    return cells.groupBy(*group_cols).applyInPandas(flood, f"{fields}, first_row int, first_column int")
