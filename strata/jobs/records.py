"""Jobs over the Parquet record table ``employee_rows``: bands, numbering, cleaning, profiles.

Each job takes ``(spark, folder)`` where ``folder`` holds the feed's Parquet tables, and
returns a DataFrame. SQL beside a job states the same result for DuckDB over the
same tables and is used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import add_salary_category, band
from ..operators import cleaning, quality, row_ids
from ..operators.cleaning import q
from ..schema import RECORD_COLUMNS
from .tables import table

BAND_SQL = "CASE WHEN salary < 70000 THEN 'Low' WHEN salary < 85000 THEN 'Medium' ELSE 'High' END"


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "employee_rows")


def salary_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its salary band (Low < 70000 <= Medium < 85000 <= High; NULL/NaN High)."""
    return add_salary_category(_rows(spark, folder))


SALARY_BANDS_SQL = f"SELECT *, {BAND_SQL} AS salary_category FROM employee_rows"


def band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per salary band, repeats counted: the project's one computed check."""
    return (
        _rows(spark, folder)
        .select(band(F.col("salary")).alias("salary_category"))
        .groupBy("salary_category")
        .agg(F.count(F.lit(1)).alias("records"))
    )


BAND_COUNTS_SQL = f"SELECT {BAND_SQL} AS salary_category, count(*)::BIGINT AS records FROM employee_rows GROUP BY 1"


def filter_low_band(spark: SparkSession, folder: str) -> DataFrame:
    """Only the Low-band records, as a user filter step keeps them."""
    return salary_bands(spark, folder).where(F.col("salary_category") == F.lit("Low"))


FILTER_LOW_BAND_SQL = f"SELECT * FROM ({SALARY_BANDS_SQL}) WHERE salary_category = 'Low'"


def dense_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every record numbered 1..N without gaps, in no particular assignment."""
    # A Parquet scan splits the same way on every read, so no materialisation is needed.
    return row_ids.dense_row_ids(_rows(spark, folder), materialize=False)


def ordered_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every record numbered 1..N by (updated_at NULLs first, id NULLs first, load_id)."""
    order = [F.col("updated_at").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("load_id").asc_nulls_first()]
    return row_ids.ordered_row_ids(_rows(spark, folder), order)


ORDERED_ROW_IDS_KEYS_SQL = (
    "SELECT *, rank() OVER (ORDER BY updated_at ASC NULLS FIRST, id ASC NULLS FIRST, load_id ASC NULLS FIRST) AS first_id, "
    "count(*) OVER (PARTITION BY updated_at, id, load_id) AS tied FROM employee_rows"
)


def transform_chain(spark: SparkSession, folder: str) -> DataFrame:
    """User steps in order: band salaries, keep rows with a city, count per city and band."""
    from ..plans.pipeline import apply_steps

    steps = [
        ("band salaries", add_salary_category),
        ("keep rows with a city", lambda df: df.where(F.col("city").isNotNull())),
        ("count per city and band", lambda df: df.groupBy("city", "salary_category").agg(F.count(F.lit(1)).alias("records"))),
    ]
    return apply_steps(_rows(spark, folder), steps)


TRANSFORM_CHAIN_SQL = (
    f"SELECT city, {BAND_SQL} AS salary_category, count(*)::BIGINT AS records FROM employee_rows "
    "WHERE city IS NOT NULL GROUP BY 1, 2"
)


def check_unique_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Employee ids occurring more than once within one delivery, with their occurrences."""
    return quality.unique_violations(_rows(spark, folder), "id", by=["load_id"])


CHECK_UNIQUE_IDS_SQL = (
    "SELECT load_id, id, count(*)::BIGINT AS occurrences FROM employee_rows WHERE id IS NOT NULL "
    "GROUP BY 1, 2 HAVING count(*) > 1"
)


def check_not_null_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: records, records missing an id, and whether the not-null test passes."""
    return (
        _rows(spark, folder)
        .groupBy("load_id")
        .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"))
        .withColumn("passed", F.col("null_ids") == 0)
    )


CHECK_NOT_NULL_IDS_SQL = (
    "SELECT load_id, count(*)::BIGINT AS records, count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids, "
    "count(*) FILTER (WHERE id IS NULL) = 0 AS passed FROM employee_rows GROUP BY 1"
)


def drop_null_rows(spark: SparkSession, folder: str, subset=("id", "name", "salary"), how: str = "any") -> DataFrame:
    """Records with a value (NaN and '' count) in every one of the required columns."""
    return cleaning.drop_null_rows(_rows(spark, folder), list(subset), how)


DROP_NULL_ROWS_SQL = "SELECT * FROM employee_rows WHERE id IS NOT NULL AND name IS NOT NULL AND salary IS NOT NULL"

FILL_DEFAULTS = {"name": "", "city": "unknown", "bonus": 0}


def fill_missing(spark: SparkSession, folder: str, values: dict | None = None) -> DataFrame:
    """NULLs of listed columns replaced by constants (NaN and empty text untouched)."""
    return cleaning.fill_missing(_rows(spark, folder), values or FILL_DEFAULTS)


FILL_MISSING_SQL = (
    "SELECT load_id, id, coalesce(name, '') AS name, age, coalesce(city, 'unknown') AS city, salary, "
    "coalesce(bonus, 0)::BIGINT AS bonus, note, updated_at FROM employee_rows"
)


def drop_named_columns(spark: SparkSession, folder: str, names=("NOTE", "bonus", "no_such_column")) -> DataFrame:
    """The records without the listed columns, names matched ignoring case."""
    return cleaning.drop_columns(_rows(spark, folder), list(names))


DROP_NAMED_COLUMNS_SQL = "SELECT load_id, id, name, age, city, salary, updated_at FROM employee_rows"


def sparse_column_decisions(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Per column: rows, NULLs, NULL share and whether the transform keeps it."""
    return cleaning.sparse_column_profile(_rows(spark, folder), threshold)


def dedupe_exact_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct record (load_id ignored) with its number of copies."""
    return cleaning.distinct_with_copies(_rows(spark, folder), RECORD_COLUMNS)


DEDUPE_EXACT_RECORDS_SQL = (
    "SELECT id, name, age, city, salary, bonus, note, updated_at, count(*)::BIGINT AS copies "
    "FROM employee_rows GROUP BY ALL"
)


def salary_stats_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per city as written: records, usable salaries and their min, max and mean."""
    usable = F.col("salary").isNotNull() & ~F.isnan("salary")
    s = F.when(usable, F.col("salary"))
    return _rows(spark, folder).groupBy("city").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(s).alias("salaried"),
        F.min(s).alias("min_salary"),
        F.max(s).alias("max_salary"),
        F.avg(s).alias("avg_salary"),
    )


SALARY_STATS_BY_CITY_SQL = (
    "SELECT city, count(*)::BIGINT AS records, count(*) FILTER (WHERE salary IS NOT NULL AND NOT isnan(salary))::BIGINT AS salaried, "
    "min(salary) FILTER (WHERE NOT isnan(salary)) AS min_salary, max(salary) FILTER (WHERE NOT isnan(salary)) AS max_salary, "
    "avg(salary) FILTER (WHERE NOT isnan(salary)) AS avg_salary FROM employee_rows GROUP BY city"
)


def lineage_columns(spark: SparkSession, folder: str, run_ts: str = "2026-01-01 00:00:00") -> DataFrame:
    """Records plus processing_time (the run's instant), source_name (the delivery's dataset), row_id."""
    from ..plans.pipeline import add_lineage

    rows = _rows(spark, folder)
    names = table(spark, folder, "deliveries").select("load_id", F.col("dataset").alias("__src"))
    # Attach the dataset name by delivery; rows of unknown deliveries keep NULL.
    with_src = rows.join(names, "load_id", "left").select(*[q(c) for c in rows.columns], "__src")
    out = add_lineage(with_src, run_ts=run_ts, source_name=F.col("__src"), materialize=True)
    return out.select(*[q(c) for c in rows.columns], "processing_time", "source_name", "row_id")
