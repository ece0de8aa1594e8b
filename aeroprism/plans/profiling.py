"""Exploratory and data-quality jobs over the raw flight feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroprism import schemas
from aeroprism.functions.calendar import month_name
from aeroprism.operators import profile as pr
from aeroprism.operators import recommend as rc
from aeroprism.plans.common import flights
from aeroprism.session import persist


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each label value (nulls left out)."""
    return label_distribution(flights(spark, folder))


def label_distribution(df: DataFrame, label: str = schemas.LABEL) -> DataFrame:
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias("flights"))
    total = F.sum("flights").over(Window.partitionBy())
    return counts.withColumn("share", F.col("flights") / total)


def cancellation_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per cancellation reason, null reasons as their own group."""
    counts = flights(spark, folder).groupBy("CANCELLATION_REASON").agg(
        F.count(F.lit(1)).alias("flights"))
    w = Window.orderBy(F.col("flights").desc(), F.col("CANCELLATION_REASON").asc_nulls_last())
    return counts.withColumn("reason_rank", F.row_number().over(w).cast("int"))


def monthly_cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean label per month with its English name, lowest rate first."""
    rates = flights(spark, folder).groupBy("MONTH").agg(
        F.avg(schemas.LABEL).alias("cancellation_rate"))
    w = Window.orderBy(F.col("cancellation_rate").asc_nulls_last(), F.col("MONTH").asc())
    return rates.select("MONTH", month_name("MONTH").alias("month_name"), "cancellation_rate",
                        F.row_number().over(w).cast("int").alias("rate_rank"))


def describe_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of the delay causes."""
    return pr.describe(flights(spark, folder), schemas.DELAY_COLUMNS)


def describe_all(spark: SparkSession, folder: str) -> DataFrame:
    return pr.describe_all(flights(spark, folder))


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    return pr.table_overview(flights(spark, folder))


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    return pr.missing_report(flights(spark, folder))


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pr.distinct_counts(flights(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pr.approx_distinct_counts(flights(spark, folder))


def column_mode(spark: SparkSession, folder: str) -> DataFrame:
    return pr.column_mode(flights(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return pr.duplicate_rows(flights(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return pr.correlation_matrix(flights(spark, folder))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return pr.histogram(flights(spark, folder))


def log_delay_density(spark: SparkSession, folder: str) -> DataFrame:
    return pr.log_density(flights(spark, folder), schemas.DELAY_COLUMNS)


def top_cancelled_origins(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k raw origin codes with the most cancelled flights (a top-k report)."""
    counts = (flights(spark, folder).where(F.col(schemas.LABEL) == 1)
              .groupBy("ORIGIN_AIRPORT").agg(F.count(F.lit(1)).alias("cancelled_flights")))
    top = counts.orderBy(F.col("cancelled_flights").desc(), F.col("ORIGIN_AIRPORT").asc()).limit(k)
    w = Window.orderBy(F.col("cancelled_flights").desc(), F.col("ORIGIN_AIRPORT").asc())
    return top.select(F.row_number().over(w).cast("int").alias("origin_rank"),
                      "ORIGIN_AIRPORT", "cancelled_flights")


def categorical_profile(spark: SparkSession, folder: str) -> DataFrame:
    return pr.categorical_profile(flights(spark, folder))


def sample_values(spark: SparkSession, folder: str) -> DataFrame:
    return pr.sample_values(flights(spark, folder))


def recommend_imputation(spark: SparkSession, folder: str) -> DataFrame:
    return rc.recommend_imputation(flights(spark, folder))


def imputation_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: recommendation, fill value and a runnable fill expression."""
    return rc.imputation_expressions(flights(spark, folder))


def approx_column_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return pr.approx_quantiles(flights(spark, folder))


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return rc.missing_value_profile(flights(spark, folder))


REPORT_SCHEMA = T.StructType([
    T.StructField("section", T.StringType()), T.StructField("subject", T.StringType()),
    T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("detail", T.StringType())])


def _rows(df: DataFrame, section: str, subject: str, metrics: list[str], detail=None) -> DataFrame:
    stacked = df.select(
        F.lit(section).alias("section"), F.col(subject).cast("string").alias("subject"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                     F.col(m).cast("double").alias("value")) for m in metrics]))
         .alias("m"),
        (detail if detail is not None else F.lit(None).cast("string")).alias("detail"))
    return stacked.select("section", "subject", "m.metric", "m.value", "detail")


def quality_report(df: DataFrame, label: str | None = schemas.LABEL,
                   density_columns=None) -> DataFrame:
    """Long (section, subject, metric, value, detail) report over one table:
    overview, missing values, duplicates, class balance, numeric summaries,
    histograms, densities, categorical shares and correlations."""
    parts = [
        _rows(pr.table_overview(df), "overview", "column_name", ["non_null", "row_count",
                                                                 "column_count"],
              F.col("data_type")),
        _rows(pr.missing_report(df), "missing", "column_name",
              ["null_count", "null_percent", "missing_rank"]),
        _rows(pr.duplicate_rows(df).withColumn("t", F.lit("table")), "duplicates", "t",
              ["total_rows", "distinct_rows", "duplicate_rows"]),
    ]
    if label and label in df.columns:
        parts.append(_rows(label_distribution(df, label), "class_balance", label,
                           ["flights", "share"]))
    num = pr.numeric_columns(df)
    summary = pr.describe_numeric(df, num)
    parts.append(_rows(pr.describe(df, num, summary), "numeric_summary", "column_name",
                       ["count", "mean", "std", "min", "q25", "median", "q75", "max"]))
    hist = pr.histogram(df, num, summary)
    parts.append(_rows(hist, "histogram",
                       "column_name", ["count"],
                       F.format_string("%d [%s, %s)", "bin", "lower", "upper")))
    dens_cols = [c for c in (density_columns or schemas.DELAY_COLUMNS) if c in df.columns]
    if dens_cols:
        parts.append(_rows(pr.log_density(df, dens_cols), "density", "column_name",
                           ["x", "density"], F.col("grid_index").cast("string")))
    txt = pr.text_columns(df)
    if txt:
        parts.append(_rows(pr.categorical_profile(df, txt), "categorical", "column_name",
                           ["count", "share", "value_rank"], F.col("value")))
    if len(num) >= 2:
        parts.append(_rows(pr.correlation_matrix(df, num), "correlation", "column_a",
                           ["correlation"], F.col("column_b")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report over the persisted flight feed."""
    table = persist(flights(spark, folder), spark, "quality_input")
    return quality_report(table)


_TEXT = ["AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "CANCELLATION_REASON"]
_NUMERIC = ["record_id", "MONTH", "DAY", "FLIGHT_NUMBER", "SCHEDULED_DEPARTURE", "SCHEDULED_TIME",
            "DEPARTURE_DELAY", "ARRIVAL_DELAY", "DIVERTED", "Flight_Status", "AIR_SYSTEM_DELAY",
            "SECURITY_DELAY", "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY", "DISTANCE"]
_ALL = ["record_id", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "TAIL_NUMBER", "ORIGIN_AIRPORT",
        "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE", "SCHEDULED_TIME", "DEPARTURE_DELAY",
        "ARRIVAL_DELAY", "DIVERTED", "Flight_Status", "CANCELLATION_REASON", "AIR_SYSTEM_DELAY",
        "SECURITY_DELAY", "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY", "DISTANCE",
        "loaded_at"]

CLASS_DISTRIBUTION_SQL = """
SELECT Flight_Status, count(*) AS flights, count(*) / sum(count(*)) OVER () AS share
FROM flight_records WHERE Flight_Status IS NOT NULL GROUP BY Flight_Status"""

CANCELLATION_REASONS_SQL = """
SELECT CANCELLATION_REASON, count(*) AS flights,
       CAST(row_number() OVER (ORDER BY count(*) DESC, CANCELLATION_REASON ASC NULLS LAST) AS INTEGER)
           AS reason_rank
FROM flight_records GROUP BY CANCELLATION_REASON"""

MONTHLY_CANCELLATION_RATE_SQL = """
SELECT MONTH, strftime(make_date(2020, MONTH, 1), '%B') AS month_name,
       avg(Flight_Status) AS cancellation_rate,
       CAST(row_number() OVER (ORDER BY avg(Flight_Status) ASC NULLS LAST, MONTH) AS INTEGER) AS rate_rank
FROM flight_records GROUP BY MONTH"""


def _describe_sql(cols):
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
        f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, "
        f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median, "
        f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM flight_records"
        for c in cols)


DESCRIBE_DELAYS_SQL = _describe_sql(schemas.DELAY_COLUMNS)

DESCRIBE_ALL_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
     f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, "
     f"CAST(quantile_cont({c}, 0.25) AS DOUBLE) AS q25, CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS median, "
     f"CAST(quantile_cont({c}, 0.75) AS DOUBLE) AS q75, CAST(max({c}) AS DOUBLE) AS max, "
     f"CAST(NULL AS BIGINT) AS unique, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq "
     f"FROM flight_records" for c in _NUMERIC]
    + [f"SELECT '{c}', (SELECT count({c}) FROM flight_records), NULL, NULL, NULL, NULL, NULL, NULL, NULL, "
       f"(SELECT count(DISTINCT {c}) FROM flight_records), v, n FROM ("
       f"SELECT {c} AS v, count(*) AS n FROM flight_records WHERE {c} IS NOT NULL GROUP BY 1 "
       f"ORDER BY n DESC, v ASC LIMIT 1)" for c in _TEXT]
    + ["SELECT 'loaded_at', count(loaded_at), NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL "
       "FROM flight_records"])

TABLE_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, count(*) AS row_count, "
    f"{len(_ALL)} AS column_count FROM flight_records"
    for c, t in zip(_ALL, ["bigint", "int", "int", "string", "int", "string", "string", "string", "int",
                           "double", "double", "double", "int", "int", "string", "double", "double",
                           "double", "double", "double", "int", "timestamp"]))

MISSING_REPORT_SQL = """
WITH n AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, "
    f"100.0 * (count(*) - count({c})) / count(*) AS null_percent FROM flight_records" for c in _ALL) + """)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, null_percent,
       CAST(row_number() OVER (ORDER BY null_percent DESC, column_name) AS INTEGER) AS missing_rank
FROM n WHERE null_count > 0"""

DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM flight_records"
    for c in _ALL)


def _mode_text(c):
    if c in ("SCHEDULED_TIME", "DEPARTURE_DELAY", "ARRIVAL_DELAY", *schemas.DELAY_COLUMNS):
        return "CAST(v AS VARCHAR)"
    if c == "loaded_at":
        return "strftime(v, '%Y-%m-%d %H:%M:%S')"
    return "CAST(v AS VARCHAR)"


COLUMN_MODE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (SELECT {_mode_text(c)} FROM (SELECT {c} AS v, count(*) AS n "
    f"FROM flight_records WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)) AS mode_value, "
    f"coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM flight_records WHERE {c} IS NOT NULL "
    f"GROUP BY {c})), 0) AS mode_count"
    for c in _ALL)

DUPLICATE_ROWS_SQL = """
SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_records)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_records)) AS duplicate_rows
FROM flight_records"""

# Ids count from zero here: shifting changes no correlation, but DuckDB loses digits on large values.
CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS correlation "
    f"FROM (SELECT * REPLACE (record_id - (SELECT min(record_id) FROM flight_records) AS record_id) FROM flight_records)"
    for a in _NUMERIC for b in _NUMERIC)

TOP_CANCELLED_ORIGINS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ORIGIN_AIRPORT) AS INTEGER) AS origin_rank,
       ORIGIN_AIRPORT, count(*) AS cancelled_flights
FROM flight_records WHERE Flight_Status = 1 GROUP BY ORIGIN_AIRPORT
ORDER BY cancelled_flights DESC, ORIGIN_AIRPORT LIMIT 10"""

CATEGORICAL_PROFILE_SQL = """
WITH vc AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count FROM flight_records "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in _TEXT) + """),
r AS (SELECT *, count(*) OVER (PARTITION BY column_name) AS d,
             sum(count) OVER (PARTITION BY column_name) AS nn,
             row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS value_rank
      FROM vc)
SELECT column_name, value, count, count / nn AS share, CAST(value_rank AS INTEGER) AS value_rank
FROM r WHERE d < 20 OR value_rank <= 5"""

