"""Small raw input datasets for tests. All companies, wells, figures and corrupt files are synthetic."""

from __future__ import annotations

import io
import json
import random
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wellstar.etl.refresh import RAW_INPUTS
from wellstar.sources.register import REGISTER_LAYOUT
from wellstar.tables import FILING_ARCHIVES

Rows = list[tuple]

ARROW_TYPES = {"int": "int32", "bigint": "int64"}
INPUTS = {table.name: table for table in (*RAW_INPUTS, FILING_ARCHIVES)}

SOUTH_WELL_UWI = "100060600101W400"
NORTH_WELL_UWI = "100010106010W400"
IDLE_WELL_UWI = "100163608005W502"
UNREGISTERED_WELL_UWI = "100010104001W400"


def write(folder: Path, tables: dict[str, Rows]) -> str:
    """Append one Parquet part file to each given input table in a landing directory."""
    for name, rows in tables.items():
        fields = INPUTS[name].types.items()
        schema = pa.schema(
            [(column, ARROW_TYPES.get(dtype, dtype)) for column, dtype in fields]
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_dir / f"part-{part_index}.parquet",
        )
    return str(folder)


def make_filing(
    uwi,
    month,
    product,
    volume,
    activity="PROD",
    operator="A001",
    facility="0000001",
    filed=None,
) -> tuple:
    volume_str = None if volume is None else str(volume)
    return (
        operator,
        uwi,
        month,
        product,
        activity,
        volume_str,
        facility,
        filed or month,
    )


def make_register_line(display_id: str, **fields: str) -> str:
    fields = {"uwi_display": display_id, **fields}
    return "\t".join(fields.get(name, "") for name in REGISTER_LAYOUT)


def make_oil_payload(*quotes: tuple) -> str:
    entries = [
        {"Date": f"{m}-01T00:00:00", "Type ": oil_type, "Value": v}
        for m, oil_type, v in quotes
    ]
    return json.dumps(entries)


def make_gas_payload(*quotes: tuple, unit: str = "$/GJ") -> str:
    return json.dumps(
        [{"Date": f"{month}-01", "Unit": unit, "Value": v} for month, v in quotes]
    )


def make_fx_payload(*quotes: tuple) -> str:
    return json.dumps(
        {"observations": [{"d": day, "FXUSDCAD": {"v": v}} for day, v in quotes]}
    )


def make_zip(*members: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"member-{len(members) - index}", member)
    return buffer.getvalue()


def make_filing_archive(csv_text: str) -> bytes:
    return make_zip(make_zip(csv_text.encode("iso-8859-1"), b"a note"), b"another note")


def make_example_inputs() -> dict[str, Rows]:
    """Build inputs small enough to verify by hand: three producing wells, an idle well and two facilities."""
    oil_prices = [
        ("2025-01", "WTI", 75),
        ("2025-01", "WCS", 60),
        ("2025-04", "WCS", 66),
    ]
    return {
        "filings": [
            make_filing(SOUTH_WELL_UWI, "2025-01", "OIL", 100),
            make_filing(SOUTH_WELL_UWI, "2025-01", "GAS", 200),
            make_filing(NORTH_WELL_UWI, "2025-01", "OIL", 100),
            make_filing(SOUTH_WELL_UWI, "2025-04", "OIL", 50),
            make_filing(SOUTH_WELL_UWI, "2025-04", "OIL", 50),
            make_filing(UNREGISTERED_WELL_UWI, "2025-01", "COND", 10, operator="B002"),
            make_filing(SOUTH_WELL_UWI, "2025-01", "WATER", 500),
            make_filing("0000001", "2025-01", "GAS", 10, "FUEL"),
            make_filing("0000002", "2025-01", "GAS", 1, "FLARE", operator="M000"),
            make_filing(IDLE_WELL_UWI, "2025-01", "GAS", 1, "VENT", operator="B002"),
        ],
        "well_register": [
            (1, _make_well_record("00/06-06-001-01W4/0", "A0010", "PUMP", "20231115")),
            (2, _make_well_record("00/01-01-060-10W4/0", "A0010", "SUSP", "20100301")),
            (3, _make_well_record("00/16-36-080-05W5/2", "B0020", "ABD", "")),
        ],
        "operator_codes": [(1, "A001", "Alder Oil"), (2, "B002", "Birch Gas")],
        "field_codes": [(1, "7", "Long Coulee")],
        "price_feeds": [
            (1, "oil", make_oil_payload(*oil_prices)),
            (2, "gas", make_gas_payload(("2025-01", 2.0))),
            (3, "fx", make_fx_payload(("2025-01-02", "1.40"), ("2025-04-01", "1.35"))),
        ],
        "well_rates": [],
        "incidents": [],
        "capex_base": [
            (SOUTH_WELL_UWI, 202501, "OIL", 900.0),
            (SOUTH_WELL_UWI, 202501, "GAS", 1000.0),
            (SOUTH_WELL_UWI, 202504, "OIL", 500.0),
            (NORTH_WELL_UWI, 202501, "OIL", 700.0),
        ],
    }


def _make_well_record(
    display_id: str, operator: str, mode: str, drill_date: str
) -> str:
    return make_register_line(
        display_id,
        operator_code=operator,
        field_code="07",
        mode_short_desc=mode,
        fin_drl_date=drill_date,
    )


def generate_dirty_inputs(seed: int = 7) -> dict[str, Rows]:
    """Generate inputs for forty wells over three years, covering every known type of data quality issue."""
    rng = random.Random(seed)
    display_ids = [
        f"00/{n % 17:02}-{n * 5 % 37:02}-{n * 11 % 120 + 1:03}-{n % 9 + 1:02}W{4 + n % 3}/{n % 12}"
        for n in range(40)
    ]
    wells = [
        "1" + d[:17].replace("/", "").replace("-", "") + d[18:].zfill(2)
        for d in display_ids
    ]
    months = [
        f"{year}-{month:02}"
        for year in (2023, 2024, 2025, 2026)
        for month in range(1, 13)
    ]
    months = [month for month in months[9:42] if month not in ("2024-08", "2025-06")]
    return {
        "filings": _generate_dirty_filings(rng, wells[:34], months),
        "well_register": _generate_dirty_register(rng, display_ids[3:]),
        "operator_codes": [
            (1, "A001", "Old Name"),
            (9, " A001\xa0", " Alder Oil "),
            (2, "B002", "Érable Ltée"),
            (3, "C003", "Érable Ltée"),
            (4, "D004", "Gone Soon"),
            (5, "D004", None),
            (6, None, "No Code"),
            (7, "E5", "Short Code"),
            (8, "a001", "Lower Case"),
        ],
        "field_codes": [
            (1, "1", "First"),
            (2, "0001", "Restated"),
            (3, "12345", "Long"),
            (4, "", "Blank"),
            (5, None, "No Code"),
            (6, " 22 ", None),
        ],
        "price_feeds": _generate_dirty_feeds(rng, months),
        **_generate_dirty_cost_inputs(rng, wells, months),
    }


def _generate_dirty_filings(
    rng: random.Random, wells: list[str], months: list[str]
) -> Rows:
    operators = ["A001", "A001", "B002", "C003", "ZZZZ", None]
    facilities = [f"{index:07}" for index in range(12)]
    rows = []
    for index, well in enumerate(wells):
        filing_kwargs = {
            "operator": operators[index % 6],
            "facility": facilities[index % 9],
        }
        for month in months[rng.randrange(12) : rng.randrange(14, 40)]:
            for product in rng.choices(
                ["OIL", "GAS", "COND", "WATER"], k=rng.randrange(4)
            ):
                volume = (
                    0 if index == 5 or rng.random() < 0.08 else rng.randrange(5000) / 10
                )
                rows.append(make_filing(well, month, product, volume, **filing_kwargs))
            if rng.random() < 0.2:
                rows.append(
                    make_filing(
                        well,
                        month,
                        "GAS",
                        rng.randrange(30) / 10,
                        "VENT",
                        **filing_kwargs,
                    )
                )
    for month in months:
        for activity in rng.choices(["FUEL", "VENT", "FLARE", "SHUTIN"], k=6):
            facility = rng.choice(facilities)
            operator = rng.choice([*operators, "M000"])
            rows.append(
                make_filing(
                    facility,
                    month,
                    "GAS",
                    rng.randrange(90),
                    activity,
                    operator,
                    facility,
                )
            )
    for src, dst in [(0, 1), (1, 2), (2, 0), (5, 4), (4, 3), (6, 6), (7, 99), (1, 0)]:
        activity = rng.choice(["DISP", "REC"])
        rows.append(
            make_filing(
                f"{dst:07}", months[0], None, None, activity, facility=f"{src:07}"
            )
        )

    dirty_value_fns = [
        lambda value: [None, "a001"],
        lambda value: [
            None,
            value.lower(),
            f" {value}",
            f"{value.lower()} ",
            "",
            "puits-é",
        ],
        lambda value: [
            None,
            "",
            "2025-13",
            "2025-1",
            "2025-01\n",
            " 2025-01",
            "2025-01-01",
        ],
        lambda value: [None, "oil", "GAS ", "SAND"],
        lambda value: [None, "prod", " FUEL", "INJ"],
        lambda value: [
            None,
            "",
            "***",
            "NaN",
            "Infinity",
            "1e999",
            "3d",
            "0x1p3",
            "1,200",
            "-4.5",
        ],
        lambda value: [None],
        lambda value: ["2026-05", "2026-06", "2025-02", "2023-01", "unknown", "2025-1"],
    ]
    for original in rng.sample(rows, 400):
        row = list(original)
        col_index = rng.randrange(len(dirty_value_fns))
        row[col_index] = rng.choice(dirty_value_fns[col_index](row[col_index]))
        rows.append(tuple(row))
    rows += [
        make_filing(wells[9], "2025-02", "OIL", text)
        for text in (" 7 ", "+.5", "108E-1", "-0.0")
    ]
    rows.append(make_filing(wells[9], "2022-12", "WATER", 1))
    return rows + rng.sample(rows, 60)


def _generate_dirty_register(rng: random.Random, display_ids: list[str]) -> Rows:
    invalid_ids = [
        "00/01-01-001-01W3/0",
        "00/01-01-001-01E1/0",
        "00/01-01-999-01W4/0",
        "S0/01-01-010-01W4/0",
        "00/01-01-010-01w4/0",
        "00/01-01-010-01W4/123",
        "00/1-01-010-01W4/0",
        "00/01-01-010-0\uff11W4/0",
    ]
    drill_dates = [
        "20230901",
        "20231020",
        "20231231",
        "20240229",
        "20220115",
        "20210630",
        "19000101",
    ]
    lines = [
        make_register_line(
            f" {display_id}\xa0",
            well_name='"Côté 1',
            operator_code=rng.choice(
                ["A0010", "B0020", "C003", "D0040", "E5", "", "Q9990"]
            ),
            licensee_code=rng.choice(["A0010 ", "B002", "E5", ""]),
            field_code=rng.choice(["1", "0001", "12345", "", "22", "9"]),
            mode_short_desc=rng.choice(
                ["FLOW", "PUMP ", "SUSP", "ABD", "J&A", "N/A", "", "flow"]
            ),
            type_short_desc=rng.choice(["N/A", "", "OBSERV"]),
            fin_drl_date=rng.choice(
                [*drill_dates, "18991231", "20230230", "00000000", "", "2023091"]
            ),
        )
        for display_id in display_ids + rng.choices(display_ids, k=12) + invalid_ids
    ]
    lines += [
        "",
        "   ",
        "\t",
        "*** continued ***",
        display_ids[0],
        make_register_line(display_ids[1]) + "\t",
    ]
    numbered_lines = [(3 * index, line) for index, line in enumerate(lines)]
    return rng.sample(numbered_lines, len(numbered_lines))


def _generate_dirty_feeds(rng: random.Random, months: list[str]) -> Rows:
    quote_months = ["2021-01", *rng.sample(months[2:-2], 20), "2027-01"]
    oil_quotes = [
        (month, oil_type, rng.randrange(4000, 9000) / 100)
        for month in quote_months
        for oil_type in rng.sample(["WTI", " wcs", "WCS", "BLEND", "GAS", None], 4)
    ]
    fx_rates = [
        (f"{m}-{d:02}", str(rng.randrange(115, 155) / 100))
        for m in quote_months
        for d in (3, 9)
    ]
    edge_case_entries = [
        7,
        None,
        {"Date": "2025-02-30", "Type": "WCS", "Value": 1},
        {"Date": "2025-03-20", "Type": "WCS", " Value": "61.5"},
        {"Date": "2025-03-05", "Type": "WCS", "Value": -2},
        {"Date": "2025-04-01", "Type": "WCS", "Value": None},
        {"date": "2025-04-01", "Type": "WCS", "Value": 3},
    ]
    return [
        (1, "oil", make_oil_payload(*oil_quotes)),
        (
            2,
            "gas",
            make_gas_payload(
                *[(month, rng.randrange(100, 2800) / 100) for month in quote_months]
            ),
        ),
        (3, "fx", make_fx_payload(*fx_rates, ("2025-05-05", ""))),
        (4, "fx", make_fx_payload(*fx_rates[:9])),
        (12, "oil", json.dumps(edge_case_entries)),
        (5, "gas", make_gas_payload((quote_months[3], 1.5), unit="")),
        (6, "gas", make_gas_payload((quote_months[4], None), unit="$/Mcf")),
        (7, "gas", "The service is busy."),
        (8, "oil", make_oil_payload(*oil_quotes)[:-30]),
        (9, "oil", "[]"),
        (10, "fx", None),
        (11, "coal", make_oil_payload(*oil_quotes)),
    ]


def _generate_dirty_cost_inputs(
    rng: random.Random, wells: list[str], months: list[str]
) -> dict[str, Rows]:
    uwis = [*wells, wells[7].lower(), None]
    month_keys = [*(int(month.replace("-", "")) for month in months[:16]), 202599, None]
    products = ["OIL", "GAS", "COND", "OIL", "GAS", "WATER", None]

    def sample_amount(scale: float) -> float | None:
        typical_values = [rng.randrange(1, 200) * scale] * 8
        return rng.choice(
            [*typical_values, None, float("nan"), -scale, 0.0, 2000 * scale]
        )

    def sample_keys(count: int) -> Rows:
        return [
            tuple(map(rng.choice, (uwis, month_keys, products))) for _ in range(count)
        ]

    return {
        "well_rates": [
            (uwi, product, sample_amount(0.1), sample_amount(0.03))
            for uwi, _, product in sample_keys(150)
        ],
        "incidents": sample_keys(400) * 2,
        "capex_base": [(*key, sample_amount(500.0)) for key in sample_keys(3000)],
    }
