"""Reports for tuning the fleet's alerts: incidents, better thresholds, and what firmware updates changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import asof_join
from eventide.operators.numbering import numbered
from eventide.operators.scans import running_sum
from eventide.plans import alerts, devices, telemetry
from eventide.session import run_dir, stored

PLACE = ["timestamp", "partition", "offset"]
MAX_ALERT_PERCENT = 1


def incidents_of(with_state: DataFrame, folder: str) -> DataFrame:
    """Runs of consecutive alerting readings of a key, from distinct readings with the ``state`` at their time.

    Readings without a live device are left out and end nothing. All alerts between two readings without an
    alert form one incident, so it is named by the number of such readings before it. That number is counted
    in blocks, and a hot key is spread over tasks. ``folder`` is a new folder for the ordered readings.
    """
    taken = with_state.filter(~F.col("state.deleted")).select(
        "key", *PLACE, *alerts.alert_columns(F.col("state.temperature_threshold")))
    calm = (~F.coalesce(F.col("excess") > 0, F.lit(False))).cast("int")
    rows = numbered(taken.withColumn("calm", calm), ["key"], PLACE, folder, "number")
    runs = running_sum(rows, ["key"], "number", "calm", "run")
    hot = lambda column: F.when(F.col("calm") == 0, column)
    return (runs.groupBy("key", "run")
            .agg(F.min(hot(F.struct(*PLACE))).alias("first"), F.max(hot(F.col("timestamp"))).alias("last_alert_at"),
                 F.max(F.when(F.col("calm") == 1, F.col("timestamp"))).alias("resolved_at"),
                 F.count(hot(F.lit(1))).alias("alerts"), F.max(hot(F.col("excess"))).alias("max_excess"),
                 F.min(hot(F.col("alert_level"))).alias("alert_level"))  # HIGH sorts before WARNING
            .filter(F.col("alerts") > 0)
            .select("key", "first.partition", "first.offset", F.col("first.timestamp").alias("started_at"), "last_alert_at",
                    "resolved_at", "alerts", "max_excess", "alert_level"))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per overheating of a device, from its first alert to the reading that ended it."""
    readings = telemetry.stored_keyed_readings(spark, data_dir)
    with_state = alerts.readings_with_state(readings, devices.device_changes_parsed(spark, data_dir))
    return incidents_of(with_state, f"{run_dir(spark, 'alert_incidents')}/readings")


def firmware_periods(parsed_changes: DataFrame, folder: str) -> DataFrame:
    """Applicable device changes with the ``period`` of equal firmware that each belongs to, numbered per key.

    A deletion is a period of its own. ``updated_from`` is set on the first change after an update: a struct
    with the former ``firmware``, which may be null. ``folder`` is a new folder for the ordered changes.
    """
    changes = (devices.applicable_changes(parsed_changes).dropDuplicates(["topic", "partition", "offset"])
               .select("key", *PLACE, (F.col("status") == F.lit(devices.TOMBSTONE)).alias("deleted"), "firmware",
                       "temperature_threshold"))
    rows = numbered(changes, ["key"], PLACE, f"{folder}/ordered", "number")
    before = rows.select("key", (F.col("number") + 1).alias("number"), F.struct("deleted", "firmware").alias("before"))
    rows = rows.join(before, ["key", "number"], "left")
    lives_on = F.coalesce(~F.col("deleted") & ~F.col("before.deleted"), F.lit(False))
    same = lives_on & F.col("firmware").eqNullSafe(F.col("before.firmware"))
    rows = rows.withColumns({"starts": (~same).cast("int"),
                             "updated_from": F.when(lives_on & ~same, F.struct("before.firmware"))})
    periods = running_sum(rows, ["key"], "number", "starts", "period")
    return periods.withColumn("period", F.col("period") + F.col("starts")).drop("number", "before", "starts")


def update_effect_of(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Readings, alerts and mean temperature before and after each kind of firmware update.

    ``readings`` are distinct keyed readings, ``periods`` come from :func:`firmware_periods`. Readings are
    summed per period first, so only small sums meet the updates.
    """
    left = readings.select("key", *PLACE, "temperature")
    state = asof_join(left, periods, "key", ["deleted", "temperature_threshold", "period"],
                      piece=F.xxhash64("partition", F.floor(F.col("offset") / alerts.PIECE_OFFSETS)))
    sums = (state.filter(~F.col("state.deleted")).groupBy("key", F.col("state.period").alias("period"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("total"),
                 F.count_if(F.col("temperature") > F.col("state.temperature_threshold")).alias("alerts")))
    updates = (periods.filter(F.col("updated_from").isNotNull())
               .select("key", "period", F.col("updated_from.firmware").alias("old_firmware"), F.col("firmware").alias("new_firmware")))
    side = lambda shift, name: sums.select("key", (F.col("period") + shift).alias("period"),
                                           F.struct("readings", "total", "alerts").alias(name))
    both = updates.join(side(1, "before"), ["key", "period"], "left").join(side(0, "after"), ["key", "period"], "left")

    def totals(name: str) -> list:
        count = lambda field: F.coalesce(F.sum(f"{name}.{field}"), F.lit(0))
        return [count("readings").alias(f"readings_{name}"), count("alerts").alias(f"alerts_{name}"),
                F.try_divide(F.sum(f"{name}.total"), F.sum(f"{name}.readings")).alias(f"mean_{name}")]

    return (both.groupBy("old_firmware", "new_firmware")
            .agg(F.count(F.lit(1)).alias("updates"), *totals("before"), *totals("after")))


def firmware_update_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether devices read or alert differently since a firmware update, per old and new firmware."""
    folder = run_dir(spark, "firmware_update_effect")
    periods = stored(firmware_periods(devices.device_changes_parsed(spark, data_dir), folder), f"{folder}/periods")
    return update_effect_of(telemetry.stored_keyed_readings(spark, data_dir), periods)


def proposals_of(readings: DataFrame, snapshot: DataFrame, max_percent: int = MAX_ALERT_PERCENT) -> DataFrame:
    """For each device of ``snapshot`` with readings, the least threshold that so few readings exceed.

    ``readings`` is a stored table. They are counted per key and temperature before anything is ordered.
    """
    counts = readings.groupBy("key", F.col("temperature").cast("long").alias("temperature")).agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts, f"{run_dir(readings.sparkSession, 'threshold_proposals')}/counts")
    known = (counts.join(snapshot.select("key", "temperature_threshold"), "key").groupBy("key", "temperature_threshold")
             .agg(F.sum("n").alias("readings"),
                  F.sum(F.when(F.col("temperature") > F.col("temperature_threshold"), F.col("n")).otherwise(0)).alias("alerts_now")))
    above = F.col("readings") - F.col("lower") - F.col("n")
    fits = (running_sum(counts, ["key"], "temperature", "n", "lower").join(known, "key").withColumn("above", above)
            .filter(100 * F.col("above") <= max_percent * F.col("readings")))
    return (fits.groupBy("key", "temperature_threshold", "readings", "alerts_now")
            .agg(F.min("temperature").cast("int").alias("proposed_threshold"), F.max("above").alias("alerts_proposed")))


def threshold_proposals(spark: SparkSession, data_dir: str, max_percent: int = MAX_ALERT_PERCENT) -> DataFrame:
    """A temperature threshold per device that at most ``max_percent`` of its readings exceed."""
    return proposals_of(telemetry.stored_keyed_readings(spark, data_dir), devices.device_snapshot(spark, data_dir), max_percent)
