"""Test profiles, audits and studies against hand-calculated results for the example dataset.

In January, the south well produces 1,806 boe, the north well 629 and the unregistered well 62.9.
In April, the south well produces 629. Fuel emits 19.16 t CO2, flaring 1.87768 and venting 0.018393.
"""

from datetime import date

import pytest

from tests import basins
from tests.basins import (
    IDLE_WELL_UWI,
    NORTH_WELL_UWI,
    SOUTH_WELL_UWI,
    UNREGISTERED_WELL_UWI,
    make_filing,
)
from tests.comparison import approx_rows, collect_sorted_rows
from wellstar.constants import UNREGISTERED_REGION
from wellstar.jobs import JOBS
from wellstar.reporting import Selection

FUEL_CO2E = 19.17036
FLARE_CO2E = 2.1816032
VENT_CO2E = 15.214553
TOTAL_CO2E = FUEL_CO2E + FLARE_CO2E + VENT_CO2E

EXAMPLE_RESULTS = {
    "profile_prices": [(4, 12, 9, 15, 2, 2, 2, "2025-02, 2025-03, 2025-04")],
    "product_recap": [
        ("COND", 1, 10, 62.9, 3),
        ("GAS", 4, 212, 1247.62, 2),
        ("OIL", 4, 300, 1887, 1),
        ("WATER", 1, 500, 0, 4),
    ],
    "key_coverage": [(6, 3, 3, 50, True)],
    "emissions_summary": [
        (
            "FLARE, FUEL, VENT",
            11 / 12,
            4,
            21.056073e-6,
            0.5539444e-6,
            TOTAL_CO2E / 1e6,
            FLARE_CO2E / 1e6,
        )
        + (TOTAL_CO2E / 3126.9, 1, False)
    ],
    "unregistered_wells": [(UNREGISTERED_WELL_UWI, 202501, 62.9)],
    "allocation_weights": [
        ("A001", 202501, NORTH_WELL_UWI, 629, 629 / 2435),
        ("A001", 202501, SOUTH_WELL_UWI, 1806, 1806 / 2435),
        ("A001", 202504, SOUTH_WELL_UWI, 629, 1),
        ("B002", 202501, UNREGISTERED_WELL_UWI, 62.9, 1),
    ],
    "unallocated_emissions": [
        ("M000", 202501, "0000002", 1.87768, 0.0108544, FLARE_CO2E)
    ],
    "reconcile_co2": [
        (202501, 21.056073, 21.056073, 21.03768, 19.16, 0.018393, 1.87768),
        *((month, 0, 0, 0, 0, 0, 0) for month in (202502, 202503, 202504)),
    ],
    "opex_waterfall": [
        ("ALL", 51082, 4, 0, 51082),
        ("Nord", 14467, 2, 35168.3, 49635.3),
        (UNREGISTERED_REGION, 1446.7, 3, 49635.3, 51082),
        ("Sud", 35168.3, 1, 0, 35168.3),
    ],
    "gas_share_vs_opex": [
        ("Nord", 629, 0, 0, 23, None, 23),
        (UNREGISTERED_REGION, 62.9, 0, 0, 23, None, 23),
        ("Sud", 2435, 1177 / 2435, 1806 / 2435, 35168.3 / 2435, 6.9, 21.5),
    ],
    "operator_carbon_intensity": [
        (
            "A001",
            2025,
            3064,
            19.16,
            FUEL_CO2E,
            FUEL_CO2E,
            0,
            0,
            19.16 / 3064,
            19.16 / 3064 / 0.04 - 1,
        ),
        (
            "B002",
            2025,
            62.9,
            0.018393,
            VENT_CO2E,
            0,
            VENT_CO2E,
            0,
            0.018393 / 62.9,
            0.018393 / 62.9 / 0.04 - 1,
        ),
        ("M000", 2025, 0, 1.87768, FLARE_CO2E, 0, 0, FLARE_CO2E, None, None),
    ],
    "inactive_well_inventory": [
        ("Alder Oil", "Nord", "SUSPENDED", 1, 0, 0, None),
        ("Alder Oil", "Sud", "ACTIVE", 1, 0, 0, None),
        ("Birch Gas", "Peace River", "ABANDONED", 1, 1, 1, None),
    ],
    "price_assumption_impact": [
        (
            202501,
            1320.9 * 84 + 14924.36,
            1320.9 * 57.5 * 1.4 + 14924.36,
            1320.9 * 84,
            2497.9 * 84,
        ),
        (202504, 629 * 89.1, 629 * 57.5 * 1.35, 629 * 89.1, 629 * 89.1),
    ],
    "role_scoped_star": [
        ("Admin", "Nord", 1, 1, 629, 629, 4.949339, 629 / 3126.9),
        ("Admin", "Peace River", 1, 0, None, None, 0.018393, None),
        ("Admin", UNREGISTERED_REGION, 1, 1, 62.9, 62.9, 1.87768, 62.9 / 3126.9),
        ("Admin", "Sud", 1, 4, 2435, 2435, 14.210661, 2435 / 3126.9),
        ("Nord", "Nord", 1, 1, 629, 629, 4.949339, 1),
        ("Sud", "Sud", 1, 4, 2435, 2435, 14.210661, 1),
    ],
    "slice_star": [
        ("Nord", 202501, 629, 1, 629, 4.949339, 0),
        *(
            ("Nord", month, None, 0, None, None, 0)
            for month in (202502, 202503, 202504)
        ),
    ],
    "slicer_values": [
        (slicer, value)
        for slicer, values in {
            "month": ["2025-01", "2025-02", "2025-03", "2025-04"],
            "operator": [None, "Alder Oil", "Birch Gas"],
            "product": ["COND", "GAS", "OIL"],
            "region": ["Nord", "Peace River", UNREGISTERED_REGION, "Sud"],
            "status": [None, "ABANDONED", "ACTIVE", "SUSPENDED"],
            "well": [
                UNREGISTERED_WELL_UWI,
                NORTH_WELL_UWI,
                SOUTH_WELL_UWI,
                IDLE_WELL_UWI,
            ],
            "year": ["2025"],
        }.items()
        for value in values
    ],
}

# Deliberately invalid filings, plus two that pass every filter.
DIRTY_LINES = [
    make_filing(None, "2025-01", "SAND", -1),
    *[make_filing(SOUTH_WELL_UWI, "2025-01", "oil", 1)] * 2,
    make_filing(SOUTH_WELL_UWI, "2025-01", "OIL", "***", "INJ"),
    *(
        make_filing(SOUTH_WELL_UWI, "2025-01", "OIL", volume)
        for volume in (-2, None, "NaN", "1,000.3")
    ),
    make_filing(SOUTH_WELL_UWI, "2025-03", "OIL", 0),
    make_filing(SOUTH_WELL_UWI.lower(), "2025-13", "GAS", 1, operator=None),
]


@pytest.mark.parametrize("job", EXAMPLE_RESULTS)
def test_job_matches_hand_calculated_results(spark, example_dir, job):
    assert collect_sorted_rows(JOBS[job](spark, example_dir)) == approx_rows(
        EXAMPLE_RESULTS[job]
    )


def test_well_register_profile(spark, example_dir):
    assert collect_sorted_rows(
        JOBS["profile_wells"](spark, example_dir).filter(
            "region IN ('ALL', 'Peace River')"
        )
    ) == approx_rows(
        [
            ("ALL", 3, 100, 100, 100, 200 / 3, date(2010, 3, 1), date(2023, 11, 15))
            + (49.005428, 55.946083, -114.771277, -110.008264),
            (
                "Peace River",
                1,
                100,
                100,
                100,
                0,
                None,
                None,
                55.946083,
                55.946083,
                -114.771277,
                -114.771277,
            ),
        ]
    )


def test_daily_calendars_cover_whole_years(spark, example_dir):
    calendar_df = JOBS["date_hierarchy"](spark, example_dir)
    assert collect_sorted_rows(calendar_df.groupBy("calendar_name").count()) == [
        ("filing", 365),
        ("spud", 14 * 365 + 3),
    ]
    assert collect_sorted_rows(calendar_df.filter("date = '2012-02-29'")) == [
        ("spud", date(2012, 2, 29), 2012, 1, "Trim 1", 2, 29)
    ]


def test_invalid_filing_is_counted_under_first_failed_rule(spark, land):
    landing_dir = land(filings=DIRTY_LINES)
    assert collect_sorted_rows(JOBS["filter_funnel"](spark, landing_dir)) == [
        (0, "read", 10, 0, 0),
        (1, "uwi", 9, 1, 10),
        (2, "product", 7, 2, 30),
        (3, "activity", 6, 1, 40),
        (4, "volume", 2, 4, 80),
    ]
    march = date(2025, 3, 1)
    assert collect_sorted_rows(JOBS["profile_filings"](spark, landing_dir)) == [
        (10, 2, 2, march, march, 1, 2, 1, 1, 1)
    ]


def test_top_operators_breaks_ties_by_code_point_order(spark, land):
    volumes = [
        *((f"L{n}", 100 - n) for n in range(9)),
        ("a", 0.1),
        ("a", 0.2),
        ("Z", 0.3),
        (None, 500),
    ]
    filings = [
        make_filing(SOUTH_WELL_UWI, "2025-01", "OIL", volume, operator=operator_id)
        for operator_id, volume in volumes
    ]
    top_operators_df = JOBS["top_operators"](spark, land(filings=filings))
    assert collect_sorted_rows(top_operators_df, "place", "operator_id") == [
        *((n + 1, f"L{n}") for n in range(9)),
        (10, "Z"),
    ]


def test_uwi_variants_are_reported_with_canonical_uwi(spark, land):
    uwis = [
        SOUTH_WELL_UWI,
        SOUTH_WELL_UWI.lower(),
        SOUTH_WELL_UWI.lower(),
        UNREGISTERED_WELL_UWI,
        f"{UNREGISTERED_WELL_UWI} ",
    ]
    variants_df = JOBS["check_fact_wells"](
        spark, land(filings=[make_filing(uwi, "2025-01", "OIL", 10) for uwi in uwis])
    )
    assert collect_sorted_rows(variants_df) == approx_rows(
        [
            (uwis[4], UNREGISTERED_WELL_UWI, UNREGISTERED_REGION, 1, 62.9),
            (uwis[1], SOUTH_WELL_UWI, "Sud", 2, 125.8),
        ]
    )


def test_unallocated_emissions_add_no_region_to_roles_or_slices(spark, land):
    facility_filing = make_filing(
        "0000002", "2025-01", "GAS", 1, "FUEL", operator="M000"
    )
    landing_dir = land(
        filings=[make_filing(SOUTH_WELL_UWI, "2025-01", "OIL", 1), facility_filing]
    )
    admin_df = JOBS["role_scoped_star"](spark, landing_dir).filter(
        "role_name = 'Admin'"
    )
    assert collect_sorted_rows(admin_df, "region") == [
        ("Nord",),
        ("Peace River",),
        ("Sud",),
    ]
    sliced_df = JOBS["slice_star"](spark, landing_dir, Selection().include(annee=2025))
    assert collect_sorted_rows(
        sliced_df, "region", "producing_wells", "abandoned_wells"
    ) == [
        ("Nord", 0, 0),
        ("Peace River", 0, 1),
        ("Sud", 1, 0),
    ]


def test_decline_fit_recovers_exact_exponential_with_missing_months(spark, land):
    declining_filings = [
        make_filing(SOUTH_WELL_UWI, f"2025-{t + 1:02}", "OIL", 1024 / 2**t)
        for t in (0, 1, 2, 5, 6, 7)
    ]
    short_history_filings = [
        make_filing(NORTH_WELL_UWI, f"2025-{t + 1:02}", "OIL", t) for t in range(6)
    ]
    assert collect_sorted_rows(
        JOBS["well_decline_fit"](
            spark, land(filings=declining_filings + short_history_filings)
        )
    ) == approx_rows([(SOUTH_WELL_UWI, 6, 202501, 1024 * 6.29, 0.5, 7.875 * 6.29)])


def test_filing_is_late_only_if_file_month_is_valid_and_after_production_month(
    spark, land
):
    volume_by_file_month = {
        "2024-11": 40,
        "2024-10": 10,
        "soon": 10,
        "2024-12": 10,
        "2025-02": 30,
    }
    filings = [
        make_filing(SOUTH_WELL_UWI, "2024-11", "OIL", volume, filed=month)
        for month, volume in volume_by_file_month.items()
    ]
    assert collect_sorted_rows(
        JOBS["late_filing_restatement"](spark, land(filings=filings))
    ) == approx_rows([("A001", 202411, 377.4, 251.6, 2, 3, 0.4)])


def test_operator_periods_span_gaps_and_restart_when_operator_returns(spark, land):
    operator_volumes = [
        (1, "B", 10),
        (3, "B", 20),
        (3, "A", 10),
        (4, "B", 0.1),
        (4, "B", 0.2),
        (4, "A", 0.3),
        (5, None, 9),
        (6, "B", 0),
    ]
    filings = [
        make_filing(
            SOUTH_WELL_UWI.lower(),
            f"2025-{month:02}",
            "OIL",
            volume,
            operator=operator_id,
        )
        for month, operator_id, volume in operator_volumes
    ]
    assert collect_sorted_rows(
        JOBS["build_operator_history"](spark, land(filings=filings))
    ) == approx_rows(
        [
            (SOUTH_WELL_UWI, 1, "B", None, 202501, 202503, 2, 251.6, False),
            (SOUTH_WELL_UWI, 2, "A", "B", 202504, 202504, 1, 3.774, False),
            (SOUTH_WELL_UWI, 3, "B", "A", 202506, 202506, 1, 0, True),
        ]
    )


def test_production_bridge_classifies_changes_by_well_activity(spark, land):
    later_filings = [
        make_filing(SOUTH_WELL_UWI.lower(), "2025-05", "OIL", 80),
        make_filing(NORTH_WELL_UWI, "2025-02", "OIL", 0),
    ]
    later_filings += [
        make_filing(IDLE_WELL_UWI, "2025-03", "OIL", 0),
        make_filing(IDLE_WELL_UWI, "2025-05", "OIL", 10),
    ]
    bridge_df = JOBS["production_change_bridge"](
        spark, basins.write(land(), {"filings": later_filings})
    )
    assert bridge_df.count() == 4 * 4
    assert collect_sorted_rows(
        bridge_df.filter("previous_boe + production_boe > 0 OR region = 'Sud'")
    ) == approx_rows(
        [
            ("Nord", 202502, 629, 0, 0, -629, 0, 0, 0, 0, 1, 0),
            ("Peace River", 202505, 0, 62.9, 0, 0, 0, 62.9, 1, 0, 0, 0),
            (UNREGISTERED_REGION, 202502, 62.9, 0, 0, -62.9, 0, 0, 0, 0, 1, 0),
            ("Sud", 202502, 1806, 0, 0, -1806, 0, 0, 0, 0, 1, 0),
            ("Sud", 202503, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
            ("Sud", 202504, 0, 0, 629, 0, 0, 629, 0, 1, 0, 0),
            ("Sud", 202505, 629, 0, 0, 0, -125.8, 503.2, 0, 0, 0, 1),
        ]
    )
