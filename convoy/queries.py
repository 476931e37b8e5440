"""Table-level jobs: each function takes a SparkSession and a folder of feed tables.

Every function reads the feeds it needs from ``folder`` (one Parquet table per
feed) and returns a DataFrame; nothing is collected.  Silver tables shared by
several marts are built once per run (see :class:`convoy.plans.context.FleetRun`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convoy.config import DEFAULT_CONFIG, FleetConfig
from convoy.plans import (assignments, fuel, operations, quality_report,
                          safety, telemetry, vehicles, violations, zones)
from convoy.plans.context import FleetRun
from convoy.session import materialize


def fleet_run(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> FleetRun:
    return FleetRun.of(spark, folder, config)


# ---- silver building blocks -------------------------------------------------------------------

def _vehicles(run: FleetRun):
    return run.once("vehicles", lambda: vehicles.clean_vehicles(run.feed("vehicle_feed"), run.config))


def _registry(run: FleetRun) -> DataFrame:
    return _vehicles(run)[0]


def _checked_bookings(run: FleetRun) -> DataFrame:
    return run.once("checked_bookings", lambda: assignments.checked_bookings(
        run.feed("assignment_feed"), _registry(run), run.config))


def _overlap_losers(run: FleetRun) -> DataFrame:
    return run.once("overlap_losers", lambda: assignments.file_overlap_losers(_checked_bookings(run)))


def _assignments(run: FleetRun):
    def build():
        checked, losers = _checked_bookings(run), _overlap_losers(run)
        chosen = materialize(assignments.per_file_choice(assignments.contest_winners(checked, losers)))
        state, removed = assignments.fold_bookings(chosen)
        return assignments.history_table(state, run.config), assignments.reject_rows(checked, losers, removed)
    return run.once("assignments", build)


def _history(run: FleetRun) -> DataFrame:
    return _assignments(run)[0]


def _fuel(run: FleetRun):
    return run.once("fuel", lambda: fuel.clean_fuel(run.feed("fuel_feed"), _registry(run), run.config))


def _zones(run: FleetRun):
    return run.once("zones", lambda: zones.clean_zones(run.feed("zone_feed")))


def _decoded(run: FleetRun) -> DataFrame:
    """Messages decoded once and stored: later stages filter on the fields without parsing JSON again."""
    return run.once("decoded", lambda: telemetry.decode_ping_messages(run.feed("ping_messages")), cut_lineage=False)


def _telemetry(run: FleetRun):
    return run.once("telemetry", lambda: telemetry.clean_telemetry(_decoded(run), _history(run), run.config))


def _violations(run: FleetRun) -> DataFrame:
    return run.once("violations", lambda: violations.violation_events(_telemetry(run)[0], _zones(run)[0],
                                                                      run.config))


def _daily_strikes(run: FleetRun) -> DataFrame:
    return run.once("daily_strikes", lambda: safety.daily_driver_strikes(_violations(run)))


def _suspensions(run: FleetRun) -> DataFrame:
    return run.once("suspensions", lambda: safety.driver_suspensions(
        safety.running_monthly_strikes(_daily_strikes(run)), run.config))


def _kept_strikes(run: FleetRun) -> DataFrame:
    return safety.strikes_until_suspension(_daily_strikes(run), _suspensions(run))


def _earnings_exact(run: FleetRun) -> DataFrame:
    def build():
        paid = safety.payable_assignment_days(_history(run), _suspensions(run), run.config)
        return safety.daily_earnings_exact(paid, _kept_strikes(run), run.config)
    return run.once("earnings", build)


def _safety_status(run: FleetRun) -> DataFrame:
    def build():
        pay = safety.driver_monthly_pay(_earnings_exact(run))
        strikes = safety.monthly_strike_totals(_kept_strikes(run))
        return safety.driver_safety_status(pay, strikes, _suspensions(run))
    return run.once("safety_status", build)


def safety_status_of(run: FleetRun) -> DataFrame:
    """The driver safety mart of a run, over its feeds or its stored tables."""
    return _safety_status(run)


# ---- vehicles ---------------------------------------------------------------------------------

def clean_vehicles(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Vehicle registry after folding every vehicle file in name order."""
    return _registry(fleet_run(spark, folder, config))


def vehicle_rejects(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rejected vehicle rows with every failed rule."""
    return _vehicles(fleet_run(spark, folder, config))[1]


def kmpl_mode_by_model(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Most frequent rated KMPL per (model, fuel) over all vehicle rows."""
    return vehicles.kmpl_mode_by_model(fleet_run(spark, folder, config).feed("vehicle_feed"))


def impute_vehicle_kmpl(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each vehicle row's own KMPL and its group's most frequent one."""
    return vehicles.impute_vehicle_kmpl(fleet_run(spark, folder, config).feed("vehicle_feed"))


def parse_kmpl_text(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct KMPL texts and the numbers they hold."""
    return vehicles.parse_kmpl_text(fleet_run(spark, folder, config).feed("vehicle_feed"))


# ---- assignments ------------------------------------------------------------------------------

def assignment_row_checks(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every booking parsed, with its row-rule or registry verdict."""
    return assignments.assignment_row_checks(_checked_bookings(fleet_run(spark, folder, config)))


def assignment_overlap_losers(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bookings beaten by a higher-rate overlapping booking of another driver in the same file."""
    return _overlap_losers(fleet_run(spark, folder, config))


def assignment_upsert(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latest version of each booking key across files, before alignment."""
    run = fleet_run(spark, folder, config)
    return assignments.assignment_upsert(assignments.contest_winners(_checked_bookings(run), _overlap_losers(run)))


def assignment_scd2_align(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """The upserted bookings aligned into a gapless chain per vehicle in one batch."""
    return assignments.assignment_scd2_align(assignment_upsert(spark, folder, config))


def clean_assignments(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Assignment history after folding every assignment file in name order."""
    return _history(fleet_run(spark, folder, config))


def assignment_rejects(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Quarantine of the assignment history job."""
    return _assignments(fleet_run(spark, folder, config))[1]


def latest_open_assignment(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each vehicle's current open booking."""
    return assignments.latest_open_assignment(_history(fleet_run(spark, folder, config)))


def parse_epoch_times(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct assignment time texts read as epoch seconds."""
    return assignments.parse_epoch_times(fleet_run(spark, folder, config).feed("assignment_feed"))


def parse_decimal_comma_values(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct rate and litre texts read with a decimal comma or point."""
    run = fleet_run(spark, folder, config)
    return assignments.parse_decimal_comma_values(run.feed("assignment_feed"), run.feed("fuel_feed"))


# ---- fuel and maintenance ---------------------------------------------------------------------

def clean_fuel(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accepted refuelling transactions, one per id."""
    return _fuel(fleet_run(spark, folder, config))[0]


def fuel_rejects(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rejected refuelling rows with their reasons."""
    return _fuel(fleet_run(spark, folder, config))[1]


def parse_fuel_timestamps(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct fuel timestamp texts and the UTC time they hold."""
    return fuel.parse_fuel_timestamps(fleet_run(spark, folder, config).feed("fuel_feed"))


def refuel_gap_violations(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Refuels less than an hour after the vehicle's previous one in the same file."""
    run = fleet_run(spark, folder, config)
    return fuel.refuel_gap_violations(run.feed("fuel_feed"), run.config)


# ---- zones ------------------------------------------------------------------------------------

def clean_zones(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Validated restricted zones, one per case-insensitive name."""
    return _zones(fleet_run(spark, folder, config))[0]


def zone_rejects(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rejected zone records with every reason."""
    return _zones(fleet_run(spark, folder, config))[1]


def parse_zone_records(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Zone JSON records read into a text name and numeric bounds."""
    return zones.parse_zone_records(fleet_run(spark, folder, config).feed("zone_feed"))


# ---- telemetry --------------------------------------------------------------------------------

def decode_ping_messages(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Broker messages decoded into typed telemetry fields."""
    return _decoded(fleet_run(spark, folder, config))


def clean_telemetry(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Silver telemetry: valid pings matched to an assignment, one per vehicle and instant."""
    return _telemetry(fleet_run(spark, folder, config))[0]


def telemetry_rejects(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rejected messages with the first failing reason."""
    return _telemetry(fleet_run(spark, folder, config))[1]


def ping_assignment_match(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every (valid ping, containing assignment interval) pair."""
    run = fleet_run(spark, folder, config)
    return telemetry.ping_assignment_match(_decoded(run), _history(run))


# ---- violations and safety --------------------------------------------------------------------

def violation_events(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every clean ping flagged for speeding and restricted zones, one row per zone hit."""
    return _violations(fleet_run(spark, folder, config))


def geofence_hits(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean pings inside restricted zones, all zones included."""
    run = fleet_run(spark, folder, config)
    return violations.geofence_hit_rows(_telemetry(run)[0], _zones(run)[0], run.config)


def ping_zone_first(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per clean ping with its smallest containing zone and the zone count."""
    run = fleet_run(spark, folder, config)
    return violations.ping_zone_first(_telemetry(run)[0], _zones(run)[0], run.config)


def zone_violation_summary(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pings, vehicles, drivers and speeding inside each zone per month."""
    return violations.zone_violation_summary(_violations(fleet_run(spark, folder, config)))


def daily_driver_strikes(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Strike, speeding and zone totals per driver and day."""
    return _daily_strikes(fleet_run(spark, folder, config))


def running_monthly_strikes(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Running strike count per driver within each month."""
    return safety.running_monthly_strikes(_daily_strikes(fleet_run(spark, folder, config)))


def driver_suspensions(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drivers who reached the strike threshold within a month, and the day they did."""
    return _suspensions(fleet_run(spark, folder, config))


def monthly_strike_totals(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly strike totals per driver, up to the suspension day."""
    return safety.monthly_strike_totals(_kept_strikes(fleet_run(spark, folder, config)))


def payable_assignment_days(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Paid calendar days of every assignment."""
    run = fleet_run(spark, folder, config)
    return safety.payable_assignment_days(_history(run), _suspensions(run), run.config)


def driver_daily_earnings(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Gross pay, strikes, deduction and net pay per driver and paid day."""
    return safety.driver_daily_earnings(_earnings_exact(fleet_run(spark, folder, config)))


def driver_monthly_pay(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly gross pay, deductions and net pay per driver."""
    return safety.driver_monthly_pay(_earnings_exact(fleet_run(spark, folder, config)))


def driver_safety_status(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """The monthly driver safety and pay mart."""
    return _safety_status(fleet_run(spark, folder, config))


def driver_reports(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly text report of every driver-month of the safety mart."""
    return safety.render_report(_safety_status(fleet_run(spark, folder, config)))


# ---- fleet ------------------------------------------------------------------------------------


# ---- fuel audit -------------------------------------------------------------------------------


# ---- quality ----------------------------------------------------------------------------------


def duplicate_keys_report(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keys held by more than one row within a batch."""
    run = fleet_run(spark, folder, config)
    return quality_report.duplicate_keys_report(run.feed("vehicle_feed"), run.feed("fuel_feed"),
                                                zones.parse_zone_records(run.feed("zone_feed")))


def orphan_vin_rows(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows failing only because their vehicle is not registered."""
    run = fleet_run(spark, folder, config)
    return quality_report.orphan_vin_rows(_fuel(run)[1], _checked_bookings(run))


# ---- operations -------------------------------------------------------------------------------

def fleet_utilization_by_region(spark: SparkSession, folder: str,
                                config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Booked vehicle-days and distinct vehicles per region, model and month."""
    run = fleet_run(spark, folder, config)
    return operations.fleet_utilization_by_region(_history(run), _registry(run), run.config)


def driver_speeding_streaks(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Runs of consecutive speeding pings per driver and day."""
    run = fleet_run(spark, folder, config)
    return operations.driver_speeding_streaks(_telemetry(run)[0], run.config)


# ---- checks for fleet managers ------------------------------------------------------------------


def driver_double_bookings(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stretches of time in which a driver is booked, and so paid, for two or more vehicles."""
    run = fleet_run(spark, folder, config)
    return operations.driver_double_bookings(_history(run), run.config)


# ---- dashboards -------------------------------------------------------------------------------


def safety_policy_trial(spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """What other speed limits and strike thresholds would have meant for suspensions and pay."""
    run = fleet_run(spark, folder, config)
    return safety.safety_policy_trial(_violations(run), _history(run), (90, 100, 110, 120), (5, 10, 15), run.config)
