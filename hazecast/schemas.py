"""Column lists and declared schemas of the air-quality panel.

Every source is read with a declared ``StructType`` so a drifting file fails
loudly instead of silently changing types, and every job passes column lists
explicitly instead of discovering them at run time.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Air-quality feed variables, in request order. us_aqi is the provider's index
# and the label the models learn; the other six are pollutant concentrations.
AIR_VARIABLES = [
    "us_aqi",
    "pm10",
    "pm2_5",
    "ozone",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
]
POLLUTANTS = AIR_VARIABLES[1:]

# Weather feed variables, in request order (also the order of the arrays of a
# decoded weather series).
WEATHER_VARIABLES = [
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "cloud_cover",
    "precipitation",
]

LABEL = "us_aqi"
# The eleven measured covariates.
MEASURES = POLLUTANTS + WEATHER_VARIABLES
# The twelve measures a complete history row needs: the label plus covariates.
ALL_MEASURES = [LABEL] + MEASURES
CALENDAR = ["dayofweek", "hour", "month"]
# Model features, in the order training and scoring share.
FEATURES = MEASURES + CALENDAR + ["city"]
# The seventeen columns of the stored history, in stored order.
HISTORY_COLUMNS = ["time", LABEL] + MEASURES + CALENDAR + ["city"]
# The stored forecast: history columns without the label, plus the score.
SCORE = "predicted_us_aqi"
FORECAST_COLUMNS = ["time"] + MEASURES + CALENDAR + ["city", SCORE]

LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("city_code", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("tz", T.StringType()),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

WEATHER_SERIES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("start_epoch", T.LongType()),
        T.StructField("end_epoch", T.LongType()),
        T.StructField("interval_s", T.LongType()),
        T.StructField("variables", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [T.StructField("time", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in ALL_MEASURES]
    + [T.StructField(c, T.IntegerType()) for c in CALENDAR]
    + [T.StructField("city", T.LongType())]
)

# The published forecast: inputs beside the unrounded score.
FORECAST_SCHEMA = T.StructType(
    [T.StructField("time", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
    + [T.StructField(c, T.IntegerType()) for c in CALENDAR]
    + [T.StructField("city", T.LongType()), T.StructField(SCORE, T.DoubleType())]
)

MODEL_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("feature", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

# Hourly covariates of forecast runs that revise their forecast.
FORECAST_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("city", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("time", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
)

FEED_PLAN_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("variables", T.ArrayType(T.StringType())),
        T.StructField("days_before", T.IntegerType()),
        T.StructField("days_after", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "locations": LOCATIONS_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "weather_series": WEATHER_SERIES_SCHEMA,
    "aqi_history": HISTORY_SCHEMA,
    "forecast_updates": FORECAST_UPDATES_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
    "feed_plan": FEED_PLAN_SCHEMA,
}


def payload_schema(variables: list[str]) -> T.StructType:
    """JSON payload of one feed response: an ``hourly`` object of parallel arrays.

    Only the requested fields are declared, so the parser skips everything else
    in the body (units, coordinates, generation time).
    """
    arrays = [T.StructField("time", T.ArrayType(T.StringType()))] + [
        T.StructField(v, T.ArrayType(T.DoubleType())) for v in variables
    ]
    return T.StructType([T.StructField("hourly", T.StructType(arrays))])
