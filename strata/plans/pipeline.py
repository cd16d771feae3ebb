"""Transform stage and user steps: sparse-column drop, lineage columns, row ids, banding.

The stage order is a promise to users: sparse columns are dropped first,
then lineage columns are added (so user steps can read them), then user steps run. A user
filter therefore leaves gaps in ``row_id``, and a column a user step creates is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.bands import add_salary_category
from ..operators import cleaning, row_ids

Step = Callable[[DataFrame], DataFrame]


class StepFailed(RuntimeError):
    """A user step raised; the message names the step."""


def apply_steps(df: DataFrame, steps: Sequence[Step | tuple[str, Step]]) -> DataFrame:
    """Apply table-to-table steps left to right; the first failure stops the chain, naming the step."""
    out = df
    for i, step in enumerate(steps, start=1):
        name, fn = step if isinstance(step, tuple) else (getattr(step, "__name__", f"step {i}"), step)
        try:
            out = fn(out)
        except Exception as exc:
            raise StepFailed(f"step {i} ({name}) failed: {exc}") from exc
        if not isinstance(out, DataFrame):
            raise StepFailed(f"step {i} ({name}) returned {type(out).__name__}, not a DataFrame")
    return out


def as_instant(run_ts: datetime | str | None) -> datetime:
    """A timezone-aware UTC instant; naive values and ISO text are read as UTC."""
    if run_ts is None:
        return datetime.now(timezone.utc)
    if isinstance(run_ts, str):
        run_ts = datetime.fromisoformat(run_ts.replace("Z", "+00:00"))
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    return run_ts.astimezone(timezone.utc)


def add_lineage(
    df: DataFrame,
    run_ts: datetime | str | None = None,
    source_name: str | Column | None = None,
    time_column: str = "processing_time",
    materialize: bool = True,
) -> DataFrame:
    """Append the run instant, the source name (when given) and a gap-free ``row_id``.

    A column already named like a lineage column is replaced in its place. One instant is
    used for every row of the run.
    """
    ts = F.lit(as_instant(run_ts)).cast("timestamp")
    cols = {time_column: ts}
    if isinstance(source_name, Column):
        cols["source_name"] = source_name.cast("string")
    elif source_name:
        cols["source_name"] = F.lit(source_name)
    out = df.withColumns(cols)
    for helper in ("__src",):
        if helper in out.columns:
            out = out.drop(helper)
    return row_ids.dense_row_ids(out, "row_id", materialize=materialize)


def transform(
    df: DataFrame,
    run_ts: datetime | str | None = None,
    source_name: str | None = None,
    steps: Sequence[Step | tuple[str, Step]] = (add_salary_category,),
    null_threshold: float = 0.8,
    drop: Sequence[str] = (),
    keep: Sequence[str] = (),
    required: Sequence[str] = (),
    materialize: bool = True,
) -> tuple[DataFrame, list[str]]:
    """The processed form of a raw snapshot and the sparse columns dropped from it.

    Named columns are dropped first, then sparse ones (NULL share strictly above the
    threshold; ``required`` columns raise instead), then lineage is added and user steps run.
    """
    base = cleaning.drop_columns(df, drop) if drop else df
    dense, dropped = cleaning.drop_sparse_columns(base, null_threshold, keep=keep, required=required)
    lined = add_lineage(dense, run_ts=run_ts, source_name=source_name, materialize=materialize)
    return apply_steps(lined, steps), dropped
