"""Check reporting jobs against hand-computed results, covering ties, nulls, empty periods and boundary values."""

import math
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pytest import approx

from crashmart.plans import (
    cleaning,
    delivery_quality,
    factors,
    profiling,
    quality,
    star_reports,
    star_upkeep,
    trends,
)
from crashmart.schema import DIMENSIONS
from tests.builders import report, write_inputs
from tests.comparison import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns its filtered, sorted rows."""
    empty_dimensions = {f"prior_{dimension.name}": [] for dimension in DIMENSIONS}

    def run_job(job, where="true", **tables):
        return collect_sorted_rows(
            job(spark, write_inputs(tmp_path, **empty_dimensions | tables)).filter(
                where
            )
        )

    return run_job


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_damage_rows(*damages, **columns):
    return [{"damage": damage, **columns} for damage in damages]


def test_imputation_audit(run):
    # The lower bounds 100, 400 and 1500 tie for the mode, so 100 is imputed. The upper bounds 200 and 600 have median 400.
    raw = make_damage_rows("$100 - $200", "$400 - $600", "OVER $1,500", None)
    assert run(cleaning.imputation_audit, raw_accidents=raw) == [
        ("damage_max", 400, 2, 0, 400, 400, 1),
        ("damage_min", 100, 1, 0, approx(2000 / 3), 525, 0),
    ]


def test_batch_fill_shift(run):
    deliveries = make_damage_rows(
        "$150 - $300", "$130 - $500", None, batch_id="a"
    ) + make_damage_rows("unknown", batch_id="b")
    shifts = run(
        delivery_quality.batch_fill_shift,
        raw_accidents=make_damage_rows("$100 - $200"),
        crash_deliveries=deliveries,
    )
    assert shifts == [
        ("a", 1, 1, 130, 400, 30, 200),
        ("b", 1, 1, None, None, None, None),
    ]


def test_delivery_lateness(run):
    received_at = datetime(2025, 1, 9, 12)

    def make_delivery(batch_id, hours_late):
        crash_date = (
            None if hours_late is None else received_at - timedelta(hours=hours_late)
        )
        return {
            "batch_id": batch_id,
            "received_at": received_at,
            "crash_date": crash_date,
        }

    deliveries = [
        *map(partial(make_delivery, "a"), (None, -1, 0, 48, 58)),
        *map(partial(make_delivery, "b"), (None, None, -2)),
    ]
    assert run(delivery_quality.delivery_lateness, crash_deliveries=deliveries) == [
        ("a", 5, 1, 1, 1, 0, 48, approx(57)),
        ("b", 3, 2, 1, 0, 2, None, None),
    ]


def test_consistency_checks(run):
    typed = [
        report(id=1),
        report(id=2, crash_hour=14, crash_day_of_week=1, injuries_fatal=2),
        report(
            id=3, crash_date=None, crash_month=13, injuries_fatal=None, injuries_total=9
        ),
    ]
    assert run(quality.consistency_checks, typed_accidents=typed) == [
        (2, "crash_day_of_week", 1, 7),
        (2, "crash_hour", 14, 13),
        (2, "injuries_total", 0, 2),
    ]


def test_monthly_completeness(run):
    raw = [
        report(),
        report(alignment=None, crash_date=datetime(2023, 7, 31, 23, 59)),
        report(crash_date=None),
    ]
    assert run(
        quality.monthly_completeness, "column_name = 'alignment'", raw_accidents=raw
    ) == [
        (None, "alignment", 1, 0, 0),
        (date(2023, 7, 1), "alignment", 2, 1, 0.5),
    ]


def test_label_variants(run):
    raw = [
        {"alignment": label}
        for label in ("curve", "curve", "Curve", "Curve", "CURVE\t", "level", None)
    ]
    assert run(quality.label_variants, raw_accidents=raw) == [
        ("alignment", "CURVE", 3, "Curve", 5, 3)
    ]


def test_monthly_trend(run):
    dim_rows = make_rows(
        "id_tiempo crash_year crash_month",
        (1, 2020, 1),
        (2, 2021, 1),
        (3, 2021, 2),
        (4, 2021, 13),
    )
    facts = make_rows(
        "id_tiempo injuries_total",
        (1, 5),
        (1, None),
        *[(2, 0)] * 3,
        (3, 1),
        (4, 1),
        (9, 1),
    )
    months = run(
        star_reports.monthly_trend, prior_facts=facts, prior_dim_tiempo=dim_rows
    )
    assert len(months) == 14
    assert [months[0], *months[10:]] == [
        (2020, 1, 2, 5, 0, None, None),
        (2020, 11, 0, 0, 0, None, None),
        (2020, 12, 0, 0, 0, approx(2 / 12), None),
        (2021, 1, 3, 0, 0, approx(3 / 12), 0.5),
        (2021, 2, 1, 1, 0, approx(4 / 12), None),
    ]


def test_hour_weekday_matrix(run):
    dim_rows = make_rows(
        "id_tiempo crash_day_of_week crash_hour",
        (1, 1, 0),
        (2, 1, 0),
        (3, 7, 23),
        (4, 7, 24),
    )
    facts = make_rows(
        "id_tiempo injuries_total", (1, 2), (1, None), (2, 0), (3, 1), (4, 1)
    )
    cells = run(
        star_reports.hour_weekday_matrix, prior_facts=facts, prior_dim_tiempo=dim_rows
    )
    assert len(cells) == 168
    assert [*cells[:2], cells[-1]] == [
        (1, 0, 3, 1, 0.75, 1 / 3),
        (1, 1, 0, 0, 0, None),
        (7, 23, 1, 1, 0.25, 1),
    ]


def test_conditions_cube(run):
    dim_rows = make_rows("id_clima weather_condition", (1, "fog"), (2, None))
    facts = make_rows(
        "id_clima injuries_total injuries_fatal",
        (1, 3, 1),
        (2, None, None),
        (None, 9, 9),
    )
    assert run(
        star_reports.conditions_cube,
        "rolled_up >= 6",
        prior_facts=facts,
        prior_dim_clima=dim_rows,
    ) == [
        (6, None, None, None, 1, 0, 0, 0),
        (6, None, None, "fog", 1, 3, 1, 3),
        (7, None, None, None, 2, 3, 1, 1.5),
    ]


def test_severity_by_cause(run):
    star_tables = {
        "prior_dim_causa": make_rows(
            "id_causa prim_contributory_cause", (1, "ice"), (2, "ICE "), (3, None)
        ),
        "prior_dim_lesion": make_rows(
            "id_lesion most_severe_injury", (1, "fatal"), (2, "none")
        ),
        "prior_facts": make_rows(
            "id_causa id_lesion", (1, 1), (2, 2), (3, 2), (3, 2), (4, 1), (1, None)
        ),
    }
    assert run(star_reports.severity_by_cause, **star_tables) == [
        (None, "NONE", 2, 1, approx(4 / 3)),
        ("ICE", "FATAL", 1, 0.5, 2),
        ("ICE", "NONE", 1, 0.5, approx(2 / 3)),
    ]


def test_road_layout_risk(run):
    dim_rows = make_rows(
        "id_trafico trafficway_type", (1, "ramp"), (2, "Ramp"), (3, "unknown outcome")
    )
    outcomes = [
        (1, 1, None),
        (2, 0, 1),
        *[(1, 0, 0)] * 8,
        (1, 0, None),
        (3, None, None),
    ]
    facts = make_rows("id_trafico injuries_fatal injuries_incapacitating", *outcomes)
    [ramp_row] = run(
        star_reports.road_layout_risk, prior_facts=facts, prior_dim_trafico=dim_rows
    )
    # Wilson score interval for 2 out of 10, taken from statistical tables.
    assert ramp_row == (
        None,
        None,
        "RAMP",
        10,
        2,
        0.2,
        approx(0.0567, abs=1e-4),
        approx(0.5098, abs=1e-4),
    )


def test_dimension_usage(run):
    dim_rows = make_rows(
        "id_causa prim_contributory_cause",
        (1, None),
        (2, None),
        (3, "ice"),
        (4, "unused"),
    )
    facts = [{"id_causa": cause_id} for cause_id in (1, 2, 2, 3, 99, None)]
    assert run(
        star_upkeep.dimension_usage, prior_facts=facts, prior_dim_causa=dim_rows
    ) == [("dim_causa", 4, 3, 1, 4, 0.75)]


def test_top_causes_by_year(run):
    crashes = [
        (2020, "b", 1),
        (2020, "a", 2),
        (2020, "a", 2),
        (2021, "B", 1),
        (2021, "b ", 1),
        (2021, "c", 0),
    ]
    dated_crashes = [
        (datetime(year, 1, 1), *rest)
        for year, *rest in [*crashes, (2021, None, 7), (2023, "b", None)]
    ]
    raw = make_rows("crash_date prim_contributory_cause injuries_total", *dated_crashes)
    assert run(partial(trends.top_causes_by_year, top=1), raw_accidents=raw) == [
        (2020, "A", 1, 1, 2, 0.5, None),
        (2021, "B", 1, 2, 2, approx(2 / 3), 2),
        (2023, "B", 1, 1, 0, 1, None),
    ]


@pytest.mark.parametrize(("last_day", "is_spike"), [(4, False), (5, True)])
def test_daily_spikes(run, last_day, is_spike):
    daily_counts = enumerate([2, 0] * 14 + [last_day], start=1)
    raw = [
        {"crash_date": datetime(2024, 1, day, hour)}
        for day, count in daily_counts
        for hour in range(count)
    ]
    days = run(trends.daily_spikes, raw_accidents=raw * 2)
    stddev = math.sqrt(28 / 27)
    assert days[-2:] == [
        (date(2024, 1, 28), 0, None, None, None, False),
        (
            date(2024, 1, 29),
            last_day,
            1,
            approx(stddev),
            approx((last_day - 1) / stddev),
            is_spike,
        ),
    ]


def test_weather_day_effect(run):
    # Two Mondays with 4 and 2 crashes. On the second, the tie between weather conditions is broken alphabetically.
    crashes = [
        (1, "snow"),
        (1, "Snow"),
        (1, "snow "),
        (1, "clear"),
        (8, "fog"),
        (8, "clear"),
    ]
    raw = make_rows(
        "crash_date weather_condition",
        *((datetime(2024, 1, day), weather) for day, weather in crashes),
    )
    assert run(trends.weather_day_effect, raw_accidents=raw) == [
        ("CLEAR", 1, 2, 3, 2 / 3),
        ("SNOW", 1, 4, 3, 4 / 3),
    ]


def test_circumstance_trends(run):
    # January's curve share rises from 0 to 1/2 in one year, then is flat for two. May has no other year to compare with.
    crashes = [
        (2020, 1, None),
        (2021, 1, "curve"),
        (2021, 1, None),
        (2023, 1, "Curve"),
        (2023, 1, None),
    ]
    crashes.append((2023, 5, None))
    raw = make_rows(
        "crash_date alignment",
        *((datetime(year, month, 1), label) for year, month, label in crashes),
    )
    assert run(
        trends.circumstance_trends,
        "column_name = 'alignment'",
        raw_accidents=[*raw, raw[0], {}],
    ) == [
        ("alignment", None, 4, 3, 0, 2, approx(-1 / 6)),
        ("alignment", "CURVE", 2, 3, 2, 0, approx(1 / 6)),
    ]


def test_damage_by_cause(run):
    raw = make_damage_rows(
        "$5 - $100", "$1 - $200", "$9 - $600", "OVER", prim_contributory_cause="ice"
    ) + make_damage_rows(None)
    assert run(factors.damage_by_cause, raw_accidents=raw) == [
        (None, 1, 0, None, None, None, None, None),
        ("ice", 4, 3, 300, 150, 200, 400, 1),
    ]


def test_injury_risk_by_factor(run):
    crashes = [("curve", 2), ("Curve", 0), ("curve", None), (None, 1), *[(None, 0)] * 3]
    raw = make_rows("alignment injuries_total", *crashes)
    assert run(
        factors.injury_risk_by_factor,
        "column_name IN ('alignment', 'road_defect')",
        raw_accidents=raw,
    ) == [
        ("alignment", None, 4, 1, 0.25, 0.5, 0.5),
        ("alignment", "CURVE", 2, 1, 0.5, 0.25, 2),
        ("road_defect", None, 6, 2, 1 / 3, None, None),
    ]


def test_injury_rules(run):
    # The baseline injury rate is 1/3. Curves have a lift of exactly 1.5, while slopes fall just below that.
    crashes = [
        ("curve", 1),
        ("curve", 0),
        *[("slope", 1)] * 4,
        *[("slope", 0)] * 5,
        *[(None, 0)] * 4,
        ("curve", None),
    ]
    raw = make_rows("alignment injuries_total", *crashes)
    assert run(factors.injury_rules, raw_accidents=raw) == [
        ("alignment=CURVE", 2, 1, 0.5, 1.5)
    ]


def test_column_dependencies(run):
    pairs = [("a", "x"), ("b", "x"), ("c", "y"), ("d", "y")]
    assert run(
        factors.column_dependencies,
        raw_accidents=make_rows("alignment road_defect", *pairs, ("a", None)),
    ) == [
        ("alignment", "road_defect", 4, 0, 1),
        ("road_defect", "alignment", 4, 2, approx(1 / 3)),
    ]


def test_rank_correlations(run):
    crashes = [(1, 1, 10), (2, 2, 30), (3, 2, 20), (4, 9000, 40)]
    predicate = (
        "column_a = 'num_units' AND column_b IN ('injuries_total', 'crash_hour')"
    )
    actual = run(
        profiling.rank_correlations,
        predicate,
        typed_accidents=make_rows("id num_units injuries_total", *crashes),
    )
    # The ranks are 1, 2.5, 2.5, 4 and 1, 3, 2, 4.
    assert [row[-1] for row in actual] == [None, approx(4.5 / math.sqrt(4.5 * 5))]
