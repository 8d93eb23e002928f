"""Exact-repeat handling without shuffling whole rows.

Removing rows that repeat another row in every column normally shuffles every
column. Here each row gets a 128-bit fingerprint computed over all of its
columns (two independently seeded 64-bit xxHash values), and duplicates are
removed on the grouping keys plus the fingerprint, carrying only the columns the
job needs through the shuffle. Two different rows collide only if they share the
grouping keys and both 64-bit hashes.

Values are normalised first so that equal values hash equally: NaN is
canonical in the hash, ``-0.0`` is turned into ``0.0``, and every column
contributes a null marker so that a null in one column cannot be confused with
a shifted value in the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

FP_HI = "_fp_hi"
FP_LO = "_fp_lo"


def _hash_inputs(df: DataFrame) -> str:
    """SQL list of hash inputs: a null marker and the value of every column (doubles normalised)."""
    inputs = []
    for field in df.schema.fields:
        c = "`" + field.name.replace("`", "``") + "`"
        value = f"({c} + 0.0D)" if isinstance(field.dataType, (DoubleType, FloatType)) else c
        inputs.append(f"{c} IS NULL")
        inputs.append(value)
    return ", ".join(inputs)


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add ``_fp_hi`` and ``_fp_lo``: a 128-bit fingerprint of all current columns."""
    inputs = _hash_inputs(df)
    return df.withColumns(
        {
            FP_HI: F.expr(f"xxhash64({inputs})"),
            FP_LO: F.expr(f"xxhash64('stationlake-row-fingerprint', {inputs})"),
        }
    )


def distinct_rows(df: DataFrame, keep: Sequence[str | Column], keys: Sequence[str] = (),
                  exact: bool = False) -> DataFrame:
    """Rows of ``df`` with exact repeats counted once, projected to ``keep``.

    ``keep`` may hold derived columns; they are computed before the shuffle, so
    only they and the fingerprint travel. ``keys`` are columns of ``keep`` that
    spread the shuffle (for example a station code); the fingerprint already
    separates different rows. A table that already stores the fingerprint
    (``_fp_hi``, ``_fp_lo``, as the warehouse table does) is used as it is, so
    the scan reads only the columns in ``keep``.

    With ``exact=True`` whole rows are compared instead (every column travels
    through the shuffle); use it where even a 128-bit collision must be ruled out.
    """
    if exact:
        own = [c for c in df.columns if c not in (FP_HI, FP_LO)]
        return df.dropDuplicates(own).select(*keep)
    fp = df if FP_HI in df.columns and FP_LO in df.columns else with_fingerprint(df)
    projected = fp.select(*keep, FP_HI, FP_LO)
    return projected.dropDuplicates([*keys, FP_HI, FP_LO]).drop(FP_HI, FP_LO)


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, tested after ``df``'s own projection has run.

    Catalyst moves a filter below a projection by substituting the projected
    expressions into the condition. When the projection is expensive (strict
    parsing of many text fields) the work is then done twice, and the fused
    code grows past what the JIT compiles. A one-element ``explode`` is a
    generator, which filters are not moved across: each row is emitted once when
    ``condition`` is true and dropped otherwise (null counts as false).
    """
    marker = "_keep_row"
    return df.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias(marker)).drop(marker)
