"""Test cron run counts against a Python reference that iterates over calendar days."""

import itertools
from datetime import UTC, datetime, time, timedelta
from zoneinfo import ZoneInfo

from landfall.plans.workloads.schedules import missed_job_runs
from tests.fleet import TARGET_URL, SOURCE_URL, make_job, make_schedule, parse_utc
from tests.support import CODEGEN_CONF, assert_rows, get_definition_rows, settings

WEEKDAYS = ["SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT"]
RANGES = [(0, 59), (0, 59), (0, 23), (1, 31), (1, 12), (1, 7)]


def _expand_cron_field(field, min_value, max_value):
    values = set()
    for term in ["*/1"] if field in ("*", "?") else field.split(","):
        start, _, step = term.replace("*", str(min_value)).partition("/")
        bounds = [
            WEEKDAYS.index(token) + 1 if token in WEEKDAYS else int(token)
            for token in start.split("-")
        ]
        values.update(
            range(bounds[0], (max_value if step else bounds[-1]) + 1, int(step or 1))
        )
    return values


def _compute_cron_firings(cron, zone_name, cutover):
    """Return the number of scheduled runs in the 30 days from cutover and the first run time."""
    seconds, minutes, hours, days, months, weekdays = (
        _expand_cron_field(field, *limits)
        for field, limits in zip(cron.split(), RANGES)
    )
    zone = ZoneInfo(zone_name)
    window_start = cutover.astimezone(UTC)
    run_times = []
    for day in (window_start.date() + timedelta(offset) for offset in range(-2, 33)):
        if (
            day.day in days
            and day.month in months
            and day.isoweekday() % 7 + 1 in weekdays
        ):
            for time_parts in itertools.product(hours, minutes, seconds):
                run_time = datetime.combine(day, time(*time_parts), zone).astimezone(
                    UTC
                )
                local_time_exists = run_time.astimezone(zone).time() == time(
                    *time_parts
                )
                if (
                    local_time_exists
                    and window_start <= run_time < window_start + timedelta(30)
                ):
                    run_times.append(run_time)
    return len(run_times), min(run_times, default=None)


def test_runs_are_counted_across_dst_transitions_and_at_window_boundaries(spark, fleet):
    crons = [
        "0 30 2 * * ?",
        "0 0 0 * * *",
        "0 */20 * ? * SAT,SUN",
        "10,40 0/30 1-3 ? * 1",
        "0 0 9 ? * MON-FRI",
        "0  0 12/5,13 1/7 3,10-11 TUE/2",
        "0 0 0 30 2 ?",
    ]
    zones = [
        "UTC",
        "Europe/Oslo",
        "America/Denver",
        "Australia/Lord_Howe",
        "America/Santiago",
    ]
    cutovers = [
        parse_utc("2024-03-09"),
        parse_utc("2024-08-20 23:59:59.5"),
        parse_utc("2024-10-05 01:00:40"),
    ]
    schedules = list(itertools.product(crons, [*zones, "Pacific/Kiritimati"]))
    for migration_id, cutover in enumerate([*cutovers, None]):
        fleet.migration(migration_id=migration_id, cutover_at=cutover)
    jobs = [
        make_job("lost", n, schedule=make_schedule(*schedule))
        for n, schedule in enumerate(schedules)
    ]
    migrated_job = make_job("arrived", 998, schedule=make_schedule(crons[0]))
    fleet.listing(
        SOURCE_URL, "jobs", [*jobs, migrated_job, make_job("unscheduled", 999)]
    )
    fleet.listing(TARGET_URL, "jobs", [make_job("arrived")])
    expected = [
        (migration_id, str(n), "lost", *_compute_cron_firings(*schedule, cutover))
        for migration_id, cutover in enumerate(cutovers)
        for n, schedule in enumerate(schedules)
    ]
    assert_rows(missed_job_runs(spark, fleet.write()), expected)


def test_unsupported_schedules_and_unknown_time_zones_return_nulls(spark, fleet):
    crons = [
        "0 0 2 L * ?",
        "0 0 2 * *",
        "0 0 2 * * ? 2024",
        "0 0 5-2 * * ?",
        "0 60 2 * * ?",
        "",
    ]
    crons += [
        "0 0/0 2 * * ?",
        "0 0 2 0 * ?",
        "0 0 1-5/2 * * ?",
        "0 0 2 ? * 6#3",
        "0 0 MON * * ?",
    ]
    crons += ["0 0 2, * * ?", "0 0 *,2 * * ?", "0 0 99999999999 * * ?"]
    schedules = [make_schedule(cron) for cron in crons]
    schedules += [make_schedule("0 0 2 * * ?", zone) for zone in ("Mars/Base", "")]
    fleet.migration(cutover_at=parse_utc("2024-06-01"))
    fleet.listing(
        SOURCE_URL,
        "jobs",
        [make_job("a", n, schedule=schedule) for n, schedule in enumerate(schedules)],
    )
    with settings(spark, CODEGEN_CONF):
        runs = missed_job_runs(spark, fleet.write())
        assert_rows(
            runs, [(None, None)] * len(schedules), "missed_runs", "first_run_at"
        )


def test_sample_schedules(spark, larger_sample_dir):
    missing_jobs = get_definition_rows("lost_jobs", larger_sample_dir)
    expected = []
    for migration_id, cutover, job_id, name, cron, zone in missing_jobs:
        if cutover and cron:
            run_stats = (
                (None, None)
                if "L" in cron
                else _compute_cron_firings(cron, zone, cutover)
            )
            expected.append((migration_id, job_id, name, *run_stats))
    with settings(spark, CODEGEN_CONF):
        assert_rows(missed_job_runs(spark, larger_sample_dir), expected)
