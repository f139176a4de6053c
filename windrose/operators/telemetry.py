"""From raw SCADA deliveries to the gap-filled hourly table.

The raw table is the largest input and may hold one very hot turbine (a test
turbine logging at its own high rate), so nothing here partitions raw rows by
turbine alone. Raw rows are hash-partitioned once on (turbine, hour); the
latest-delivery de-duplication and the hourly means then both run inside that
partitioning without a second exchange. After resampling a turbine has at most
one row per hour, so later per-turbine windows are bounded (under 90,000 rows
per turbine for ten years of data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrose.functions.columns import expected_power, hour_start, nan_to_null
from windrose.params import NO_FAULT, SIGNAL_COLUMNS, TurbineSpec
from windrose.schema import HOURLY_REQUIRED, READINGS_SCHEMA, require_columns

READING_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]
HOURLY_COLUMNS = ["timestamp", "turbine_id", *SIGNAL_COLUMNS, "fault_type"]
EXPECTED_COLUMNS = [
    "expected_power_kw",
    "expected_capacity_factor",
    "power_gap_kw",
    "power_gap_pct",
]
# Hidden column carried by the hourly table: the earliest label in the hour
# among deliveries whose label was not NULL as delivered.
GIVEN_LABEL = "_given_label"


def clean_readings(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """NaN to NULL in every signal; a NULL label reads as 'none'. Keeps the label as delivered."""
    require_columns(raw, READING_COLUMNS, "readings")
    return raw.select(
        *by,
        "timestamp",
        "turbine_id",
        *[nan_to_null(c).alias(c) for c in SIGNAL_COLUMNS],
        F.coalesce(F.col("fault_type"), F.lit(NO_FAULT)).alias("fault_type"),
        "received_at",
        F.col("fault_type").alias(GIVEN_LABEL),
    )


def _latest_first(by: Sequence[str], extra_keys: Sequence[str] = ()) -> Window:
    """Order deliveries of one reading key latest first; value columns break exact ties."""
    keys = [*by, "turbine_id", *extra_keys, "timestamp"]
    return Window.partitionBy(*keys).orderBy(
        F.col("received_at").desc(),
        *[F.col(c).desc_nulls_last() for c in SIGNAL_COLUMNS],
        F.col("fault_type").desc_nulls_last(),
    )


def ingest_telemetry(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (turbine_id, timestamp): the latest delivery, NaN as NULL, labels defaulted.

    Output columns are those of the raw table, same names and types.
    """
    clean = clean_readings(raw, by)
    w = _latest_first(by)
    return (
        clean.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(*by, *READING_COLUMNS)
    )


def ingest_by_day(raw: DataFrame) -> DataFrame:
    """The rows of ``ingest_telemetry`` with their ``day``, each day of a turbine in one partition.

    Windows and groups of a turbine's day need no further exchange.
    """
    return ingest_telemetry(raw.withColumn("day", F.to_date("timestamp")).repartition("turbine_id", "day"), ("day",))


def hourly_means(raw: DataFrame, by: Sequence[str] = (), keep_given_label: bool = False) -> DataFrame:
    """Ingest and resample in one exchange: hourly means of the latest deliveries.

    One row per turbine and hour that holds at least one reading; ``timestamp``
    is the hour's start and the hour is [h, h+1). Each signal is the mean of
    its non-NULL values; ``fault_type`` is the label of the earliest reading.
    """
    clean = clean_readings(raw, by).withColumn("_hour", hour_start("timestamp"))
    # One shuffle on (turbine, hour): a hot turbine spreads over its hours.
    clean = clean.repartition(*[F.col(c) for c in by], F.col("turbine_id"), F.col("_hour"))
    w = _latest_first(by, extra_keys=["_hour"])
    latest = clean.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    aggs = [F.avg(c).alias(c) for c in SIGNAL_COLUMNS]
    aggs.append(F.min_by("fault_type", "timestamp").alias("fault_type"))
    if keep_given_label:
        aggs.append(
            F.min_by(GIVEN_LABEL, F.when(F.col(GIVEN_LABEL).isNotNull(), F.col("timestamp"))).alias(GIVEN_LABEL)
        )
    out = latest.groupBy(*by, "turbine_id", "_hour").agg(*aggs).withColumnRenamed("_hour", "timestamp")
    cols = [*by, *HOURLY_COLUMNS] + ([GIVEN_LABEL] if keep_given_label else [])
    return out.select(*cols)


def resample_hourly(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hourly means over already de-duplicated clean readings (see ``hourly_means``)."""
    out = clean.groupBy(*by, "turbine_id", hour_start("timestamp").alias("timestamp")).agg(
        *[F.avg(c).alias(c) for c in SIGNAL_COLUMNS],
        F.min_by("fault_type", "timestamp").alias("fault_type"),
    )
    return out.select(*by, *HOURLY_COLUMNS)


def fill_hour_gaps(hourly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add an all-missing row for every empty hour between a turbine's first and last row.

    Each row emits itself and then the empty hours up to the next row, so no
    join and no extra shuffle are needed beyond the per-turbine window.
    """
    w = Window.partitionBy(*by, "turbine_id").orderBy("timestamp")
    one_hour = F.expr("INTERVAL 1 HOUR")
    ts = F.col("timestamp")
    with_next = hourly.withColumn("_next", F.lead("timestamp").over(w))
    last = F.coalesce(F.col("_next") - one_hour, ts)
    stepped = with_next.select("*", F.posexplode(F.sequence(ts, F.greatest(last, ts), one_hour)).alias("_k", "_ts"))
    keep = F.col("_k") == 0
    value_cols = [c for c in hourly.columns if c not in (*by, "turbine_id", "timestamp")]
    return stepped.select(
        *by,
        F.col("_ts").alias("timestamp"),
        "turbine_id",
        *[F.when(keep, F.col(c)).alias(c) for c in value_cols],
    )


def add_expected_power(df: DataFrame, spec: TurbineSpec = TurbineSpec()) -> DataFrame:
    """Expected power from the hourly mean wind, capacity factor, and the shortfall against it."""
    e = expected_power("wind_speed", spec)
    p = F.col("power_kw")
    gap = F.when(e.isNull() | p.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(e - p, F.lit(0.0)))
    # One projection for all four columns; the shared curve expression is a common
    # subexpression, evaluated once per row in generated code.
    return df.select(
        "*",
        e.alias("expected_power_kw"),
        (e / F.lit(float(spec.rated_kw))).alias("expected_capacity_factor"),
        gap.alias("power_gap_kw"),
        F.when(e > 0, gap / e).otherwise(F.lit(0.0)).alias("power_gap_pct"),
    )


def hourly_expected_power(
    raw: DataFrame,
    by: Sequence[str] = (),
    fill_gaps: bool = True,
    spec: TurbineSpec = TurbineSpec(),
    keep_given_label: bool = False,
) -> DataFrame:
    """Raw deliveries to the hourly table with expected power and the power gap."""
    hourly = hourly_means(raw, by, keep_given_label=keep_given_label)
    if fill_gaps:
        hourly = fill_hour_gaps(hourly, by)
    return add_expected_power(hourly, spec)


def validate_telemetry(hourly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fail on missing required columns; count rows and negative-rpm rows per turbine."""
    require_columns(hourly, HOURLY_REQUIRED, "hourly table")
    return hourly.groupBy(*by, "turbine_id").agg(
        F.count(F.lit(1)).alias("hourly_rows"),
        F.count_if(F.col("rotor_rpm") < 0).alias("negative_rpm_rows"),
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL
# The same stages as plain SQL over the raw ``scada_readings`` table, used by
# the tests to check the DataFrame jobs.

def latest_readings_cte(where: str = "") -> str:
    """Clean readings and the latest delivery per key, optionally over filtered deliveries."""
    return f"""
clean AS (
  SELECT timestamp, turbine_id,
         CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
         CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw,
         CASE WHEN isnan(rotor_rpm) THEN NULL ELSE rotor_rpm END AS rotor_rpm,
         CASE WHEN isnan(nacelle_temp_c) THEN NULL ELSE nacelle_temp_c END AS nacelle_temp_c,
         CASE WHEN isnan(gear_oil_temp_c) THEN NULL ELSE gear_oil_temp_c END AS gear_oil_temp_c,
         CASE WHEN isnan(availability) THEN NULL ELSE availability END AS availability,
         coalesce(fault_type, 'none') AS fault_type,
         received_at,
         fault_type AS given_label
  FROM scada_readings {where}
),
latest AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (
    PARTITION BY turbine_id, timestamp
    ORDER BY received_at DESC, wind_speed DESC NULLS LAST, power_kw DESC NULLS LAST,
             rotor_rpm DESC NULLS LAST, nacelle_temp_c DESC NULLS LAST,
             gear_oil_temp_c DESC NULLS LAST, availability DESC NULLS LAST, fault_type DESC NULLS LAST) = 1
)"""


LATEST_READINGS_CTE = latest_readings_cte()

HOURLY_MEANS_BODY = """,
hourly AS (
  SELECT hour_ts AS timestamp, turbine_id, wind_speed, power_kw, rotor_rpm, nacelle_temp_c,
         gear_oil_temp_c, availability, fault_type
  FROM (
    SELECT date_trunc('hour', timestamp) AS hour_ts, turbine_id,
           avg(wind_speed) AS wind_speed, avg(power_kw) AS power_kw, avg(rotor_rpm) AS rotor_rpm,
           avg(nacelle_temp_c) AS nacelle_temp_c, avg(gear_oil_temp_c) AS gear_oil_temp_c,
           avg(availability) AS availability, arg_min(fault_type, timestamp) AS fault_type
    FROM latest
    GROUP BY date_trunc('hour', timestamp), turbine_id
  )
)"""
HOURLY_MEANS_CTE = LATEST_READINGS_CTE + HOURLY_MEANS_BODY

FILLED_HOURS_CTE = HOURLY_MEANS_CTE + """,
spans AS (
  SELECT turbine_id, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 HOUR)) AS ts
  FROM hourly GROUP BY turbine_id
),
filled AS (
  SELECT s.ts AS timestamp, s.turbine_id, h.wind_speed, h.power_kw, h.rotor_rpm, h.nacelle_temp_c,
         h.gear_oil_temp_c, h.availability, h.fault_type
  FROM spans s LEFT JOIN hourly h ON h.turbine_id = s.turbine_id AND h.timestamp = s.ts
)"""

HOURLY_EXPECTED_CTE = FILLED_HOURS_CTE + """,
curve AS (
  SELECT *, CASE WHEN wind_speed IS NULL THEN NULL
                 WHEN wind_speed < 3e0 OR wind_speed >= 25e0 THEN 0e0
                 WHEN wind_speed >= 12e0 THEN 3000e0
                 ELSE 3000e0 * power((wind_speed - 3e0) / 9e0, 3) END AS expected_power_kw
  FROM filled
),
gapped AS (
  SELECT *, expected_power_kw / 3000e0 AS expected_capacity_factor,
         CASE WHEN expected_power_kw IS NULL OR power_kw IS NULL THEN NULL
              ELSE greatest(expected_power_kw - power_kw, 0e0) END AS power_gap_kw
  FROM curve
),
expected AS (
  SELECT *, CASE WHEN expected_power_kw > 0 THEN power_gap_kw / expected_power_kw ELSE 0e0 END AS power_gap_pct
  FROM gapped
)"""

HOURLY_COLUMNS_SQL = (
    "timestamp, turbine_id, wind_speed, power_kw, rotor_rpm, nacelle_temp_c, gear_oil_temp_c, availability, fault_type"
)

LATEST_READINGS_SQL = "WITH " + LATEST_READINGS_CTE + """
SELECT timestamp, turbine_id, wind_speed, power_kw, rotor_rpm, nacelle_temp_c, gear_oil_temp_c, availability,
       fault_type, received_at
FROM latest"""

HOURLY_MEANS_SQL = "WITH " + HOURLY_MEANS_CTE + f"\nSELECT {HOURLY_COLUMNS_SQL} FROM hourly"

FILLED_HOURS_SQL = "WITH " + FILLED_HOURS_CTE + f"\nSELECT {HOURLY_COLUMNS_SQL} FROM filled"

HOURLY_EXPECTED_POWER_SQL = "WITH " + HOURLY_EXPECTED_CTE + f"""
SELECT {HOURLY_COLUMNS_SQL}, expected_power_kw, expected_capacity_factor, power_gap_kw, power_gap_pct
FROM expected"""

NEGATIVE_RPM_COUNTS_SQL = "WITH " + HOURLY_EXPECTED_CTE + """
SELECT turbine_id, count(*) AS hourly_rows, count(*) FILTER (WHERE rotor_rpm < 0) AS negative_rpm_rows
FROM expected GROUP BY turbine_id"""
