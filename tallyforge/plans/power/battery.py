"""Simulate a lossless battery that stores each building's solar surplus.

The state of charge depends on every preceding minute, but no task scans a whole series. For any
initial charge, a period's grid exports and imports can be derived from two simulations, one
starting empty and one full. Minutes are therefore aggregated into days, and days into months, in
parallel; only the monthly summaries are then processed sequentially.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    trunc,
)

from tallyforge.functions.dates import calendar_date
from tallyforge.functions.numbers import row_sum
from tallyforge.plans.power.readings import (
    CONSUMER_COLUMNS,
    POWER_COLUMNS,
    WATT_MINUTES_PER_KWH,
    deduplicate_readings,
)

CAPACITIES_KWH = (5, 20, 80)

_BATTERY_KEY = ["building_id", "capacity_kwh"]
_TOTAL_COLUMNS = ("readings", "surplus", "deficit")


def _capacity_watt_minutes() -> Column:
    return col("capacity_kwh").cast("double") * WATT_MINUTES_PER_KWH


def _clip_at_zero(value: Column) -> Column:
    return greatest(value, lit(0.0))


def _battery_state(charge: Column, exported: Column, drawn: Column) -> Column:
    return struct(
        charge.alias("charge"), exported.alias("exported"), drawn.alias("drawn")
    )


def _apply_minute(so_far: Column, minute: Column) -> Column:
    unclipped_charge = so_far.charge + minute.net
    return _battery_state(
        least(_clip_at_zero(unclipped_charge), _capacity_watt_minutes()),
        so_far.exported + _clip_at_zero(unclipped_charge - _capacity_watt_minutes()),
        so_far.drawn + _clip_at_zero(-unclipped_charge),
    )


def _apply_period(so_far: Column, period: Column) -> Column:
    empty, full = period.from_empty, period.from_full
    return _battery_state(
        least(greatest(so_far.charge + period.net, empty.charge), full.charge),
        so_far.exported
        + greatest(
            empty.exported, full.exported - (_capacity_watt_minutes() - so_far.charge)
        ),
        so_far.drawn + greatest(full.drawn, empty.drawn - so_far.charge),
    )


def _fold_steps(steps: Column | str, initial_charge: Column, step_fn) -> Column:
    return F.reduce(steps, _battery_state(initial_charge, lit(0.0), lit(0.0)), step_fn)


def _summarize_period(start_col: str, step_fn) -> Column:
    """Reduce a row's ``steps`` array to a single step that summarizes the period."""
    return struct(
        start_col,
        (col("surplus") - col("deficit")).alias("net"),
        _fold_steps("steps", lit(0.0), step_fn).alias("from_empty"),
        _fold_steps("steps", _capacity_watt_minutes(), step_fn).alias("from_full"),
    )


def simulate_batteries(
    readings: DataFrame, capacities_kwh: Sequence[int] = CAPACITIES_KWH
) -> DataFrame:
    """Return kWh charged, discharged, exported and imported per building, capacity and UTC month.

    Each battery starts empty and retains its charge across gaps. Readings are deduplicated and
    included only if all seven power values are finite.
    """
    all_finite = reduce(and_, (F.abs(name) < math.inf for name in POWER_COLUMNS))
    net_power = (col("power_solar_plant") - row_sum(CONSUMER_COLUMNS)).alias("net")
    daily_df = (
        deduplicate_readings(readings.filter(all_finite), net_power)
        .groupBy("building_id", calendar_date("measured_at").alias("day"))
        .agg(
            count("*").alias("readings"),
            F.sum(_clip_at_zero(col("net"))).alias("surplus"),
            F.sum(_clip_at_zero(-col("net"))).alias("deficit"),
            sort_array(collect_list(struct("measured_at", "net"))).alias("steps"),
        )
        .withColumn("capacity_kwh", explode(lit(list(capacities_kwh))))
    )
    monthly_df = daily_df.groupBy(
        *_BATTERY_KEY, trunc("day", "month").alias("month")
    ).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
        sort_array(collect_list(_summarize_period("day", _apply_minute))).alias(
            "steps"
        ),
    )
    battery_window = Window.partitionBy(*_BATTERY_KEY).orderBy("month")
    preceding_window = battery_window.rowsBetween(Window.unboundedPreceding, -1)
    monthly_df = monthly_df.withColumn(
        "earlier",
        collect_list(_summarize_period("month", _apply_period)).over(preceding_window),
    )
    initial_charge = _fold_steps("earlier", lit(0.0), _apply_period).charge
    end_state = col("end")
    energy_metrics = {
        "charged_kwh": col("surplus") - end_state.exported,
        "discharged_kwh": col("deficit") - end_state.drawn,
        "exported_kwh": end_state.exported,
        "grid_kwh": end_state.drawn,
        "end_charge_kwh": end_state.charge,
    }
    # Round twice so floating-point error from the summation order cannot flip halfway cases.
    rounded_metrics = [
        F.round(F.round(_clip_at_zero(energy) / WATT_MINUTES_PER_KWH, 10), 6).alias(
            name
        )
        for name, energy in energy_metrics.items()
    ]
    simulated_df = monthly_df.withColumn(
        "end", _fold_steps("steps", initial_charge, _apply_period)
    )
    return simulated_df.select(*_BATTERY_KEY, "month", "readings", *rounded_metrics)
