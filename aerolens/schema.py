"""Column lists shared by the jobs."""

from __future__ import annotations

# The ten measured values of a reading, in store order.
MEASURES = ["pm25", "pm10", "o3", "no2", "so2", "co", "temperature", "humidity", "pressure", "wind_speed"]
# Fields a reading must carry to enter the hourly store.
REQUIRED = ["aqi"] + MEASURES
POLLUTANTS = ["pm25", "pm10", "o3", "no2", "so2", "co"]
WEATHER = ["temperature", "humidity", "pressure", "wind_speed"]
CALENDAR = ["date", "hour", "day", "month", "year", "day_of_week", "is_weekend", "time_of_day"]

# Columns of an ingested reading.
READING_COLUMNS = ["seq", "series_id", "ts", "aqi"] + MEASURES + ["latitude", "longitude", "station_name", "source"]
# Columns of the hourly store (without the inserted_at stamp).
STORE_COLUMNS = ["series_id", "seq", "ts", "aqi"] + MEASURES + ["latitude", "longitude"] + CALENDAR

# Model inputs, in the order the models see them.
CALENDAR_FEATURES = ["hour", "day", "month", "year", "day_of_week", "is_weekend", "time_of_day"]
LAG_STEPS = [1, 3, 6, 12, 24]
ROLLING_STEPS = [6, 12, 24]
INDEX_FEATURES = (
    [f"aqi_lag_{k}h" for k in LAG_STEPS]
    + [f"aqi_rolling_mean_{k}h" for k in ROLLING_STEPS]
    + ["aqi_rolling_std_24h", "aqi_change_1h", "aqi_change_6h"]
)
FEATURES = CALENDAR_FEATURES + WEATHER + INDEX_FEATURES
