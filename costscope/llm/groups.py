"""Groups of rows in Arrow batches that arrive sorted by a key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold only whole groups, with the first row of each group and the number of rows at the end.

    The batches must be sorted by the integer columns ``keys``, so that each
    group's rows are next to each other, across batches too.
    """

    def edges(table: pa.Table) -> np.ndarray:
        change = np.zeros(max(0, table.num_rows - 1), bool)
        for key in keys:
            values = table[key].to_numpy()
            change |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(change) + 1, [table.num_rows]])

    rest: list[pa.RecordBatch | pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest and all(rest[0][key][0].as_py() == table[key][-1].as_py() for key in keys):
            rest.append(table)
            continue
        table = pa.concat_tables([*rest, table]).combine_chunks()
        at = edges(table)
        if len(at) > 2:
            yield table.slice(0, at[-2]), at[:-1]
        rest = [table.slice(at[-2])]
    if rest:
        table = pa.concat_tables(rest).combine_chunks()
        yield table, edges(table)
