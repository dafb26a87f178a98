"""Air-quality analytics and forecasting on Spark.

Landed hourly pollutant and weather feeds become one hourly history per
location; the history is refreshed by batch and streaming upserts, regressors
of the US AQI are trained and compared, a 72-hour horizon is scored and
explained, and the report data (bands, alerts, correlations, histograms,
trends) comes out as DataFrames.
"""
