"""Power job entry points. Jobs read tables from ``data_dir``; writes go to shared scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans.power import (
    battery,
    drift,
    estimates,
    quality,
    readings,
    usage,
)
from tallyforge.sources.scratch import allocate_scratch_dir
from tallyforge.sources.tables import read_table, table_path


def _load_power_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "power_readings")


def power_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five model features, day of week and weekend label for complete readings."""
    return readings.build_model_inputs(_load_power_readings(spark, data_dir))


def power_features_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model inputs with local-time weekend labels, keeping rows missing only weather data."""
    return readings.build_local_model_inputs(_load_power_readings(spark, data_dir))


def readings_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per building and sensor, including rows missing only that sensor."""
    return quality.profile_sensors(_load_power_readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in each building's per-minute time series."""
    return quality.find_outages(_load_power_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a sensor was stuck at one value."""
    return quality.find_stuck_sensor_runs(_load_power_readings(spark, data_dir))


def readings_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate values for short gaps in each sensor's time series."""
    return quality.interpolate_gaps(_load_power_readings(spark, data_dir))


def daily_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each building's daily energy usage by consumer with its solar production."""
    return usage.compute_daily_balance(_load_power_readings(spark, data_dir))


def weekly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's typical consumption for every hour of the week."""
    return usage.compute_weekly_profile(_load_power_readings(spark, data_dir))


def monthly_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak rolling 15-minute consumption per building and month."""
    return usage.find_monthly_peaks(_load_power_readings(spark, data_dir))


def power_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a building's consumption deviates sharply from the preceding hour."""
    return usage.detect_spikes(_load_power_readings(spark, data_dir))


def weather_power_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each power column with temperature and humidity per building."""
    return usage.compute_weather_correlations(_load_power_readings(spark, data_dir))


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each power column for weekdays and weekends."""
    return usage.estimate_power_quantiles(_load_power_readings(spark, data_dir))


def power_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift against a baseline of readings before October 2025."""
    return drift.compute_feature_drift(_load_power_readings(spark, data_dir))


def month_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the month of held-out readings from weather and solar power."""
    return estimates.predict_month(_load_power_readings(spark, data_dir))


def cooling_power_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cooling power of held-out readings from weather, ventilation and solar power."""
    return estimates.predict_cooling_power(_load_power_readings(spark, data_dir))


def hourly_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each building's hourly consumption in October 2025 from the preceding months."""
    return estimates.forecast_hourly_load(_load_power_readings(spark, data_dir))


def solar_battery_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each building's monthly grid energy savings for three battery capacities."""
    return battery.simulate_batteries(_load_power_readings(spark, data_dir))
