"""Source folders that the tests make up."""

import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ratewright.sources.schemas import DECLARED_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "array<int>": pa.list_(pa.int32()),
}

# Deliberately awkward names, made up for the tests.
REGIONS = [
    "North",
    "north",
    "North ",
    "",
    "Öst",
    "St. Mary's",
    'a,"b"\nc',
    "`x`",
    "\U0001f697",
    "�",
]
VEHICLES = ["SUV", "suv", "sedan", "Sedan", "sports_car"]

# A tree that asks about the amount twice, one that splits on indicators, and a single leaf.
TREES = [
    {
        "tree_id": 1,
        "feature": [
            "claim_amount",
            "",
            "claim_report_delay_days",
            "claim_amount",
            "",
            "",
            "",
        ],
        "threshold": [1000.0, 0.0, 15.0, 4000.0, 0.0, 0.0, 0.0],
        "left_child": [1, -1, 3, 4, -1, -1, -1],
        "right_child": [2, -1, 6, 5, -1, -1, -1],
        "cover": [100.0, 40.0, 60.0, 45.0, 30.0, 15.0, 15.0],
        "fraud_share": [0.4, 0.1, 0.6, 0.5, 0.3, 0.9, 0.9],
    },
    {
        "tree_id": 2,
        "feature": ["region_Öst", "vehicle_type_suv", "", "", "region_Nowhere", "", ""],
        "threshold": [0.5, 0.5, 0.0, 0.0, 0.5, 0.0, 0.0],
        "left_child": [1, 4, -1, -1, 6, -1, -1],
        "right_child": [2, 3, -1, -1, 5, -1, -1],
        "cover": [10.0, 8.0, 2.0, 3.0, 5.0, 1.0, 4.0],
        "fraud_share": [0.5, 0.5, 0.97, 0.0, 0.5, 0.2, 0.41],
    },
    {
        "tree_id": 3,
        "feature": [""],
        "threshold": [0.0],
        "left_child": [-1],
        "right_child": [-1],
        "cover": [5.0],
        "fraud_share": [0.45],
    },
]


def table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Rows of the source `name`; a column that a row does not mention is null."""
    schema = pa.schema(
        {column: ARROW_TYPES[kind] for column, kind in DECLARED_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write(folder: Path, **tables: Iterable[dict] | pa.Table) -> str:
    """Write each table as a folder of three Parquet files, so that it is read in several tasks."""
    for name, rows in tables.items():
        rows = rows if isinstance(rows, pa.Table) else table(name, rows)
        target = folder / f"{name}.parquet"
        target.mkdir(parents=True, exist_ok=True)
        present = len(list(target.iterdir()))
        share = len(rows) // 3 + 1
        for part in range(3):
            pq.write_table(
                rows.slice(min(part * share, len(rows)), share),
                target / f"part-{present + part}.parquet",
            )
    return str(folder)


def read(folder: str, name: str) -> pa.Table:
    return pq.read_table(Path(folder) / f"{name}.parquet")


def edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    pick = rng.choice

    def gappy(keys: dict, **values) -> dict:
        return keys | {
            name: None if rng.random() < 0.04 else value
            for name, value in values.items()
        }

    def hot(value, otherwise):
        return value if rng.random() < 1 / 3 else otherwise

    def day() -> date:
        return date(2024, 1, 1) + timedelta(rng.randrange(790))

    def claim(claim_id: int) -> dict:
        amount = pick(
            [4000.0, 4000.01, 0.0, -1.0, -0.5, -250.0, 1000.0]
            + [rng.gammavariate(2, 1500)] * 30
        )
        return gappy(
            {"claim_id": claim_id},
            policy_id=hot(1, rng.randrange(430)),
            claim_date=day(),
            accident_type=pick(["theft", "", 'a "long",\r\nreport']),
            weather_condition="rain",
            injury_involved=rng.random() < 0.2,
            claim_amount=amount,
            claim_report_delay_days=pick([0, 3, 4, 7, 8, 15, 16, 30, 31, 200]),
            police_report_filed=rng.random() < 0.7,
            fraud_label=int(rng.random() < 0.08 + amount / 30000),
            reported_claim_amount=abs(amount) * rng.uniform(0.5, 1.5),
        )

    customers = [
        gappy(
            {"customer_id": key},
            age=pick([16, 17, 18, 25, 26, 35, 50, 75, 76, 90, 91, 100, 101]),
            region=hot("North", pick(REGIONS)),
            driving_experience_years=7,
            bonus_malus=pick([0.49, 0.5, 0.87, 1.0, 1.1, 1.5, 1.51]),
        )
        for key in range(150)
    ]
    policies = [
        gappy(
            {"policy_id": key},
            customer_id=hot(1, rng.randrange(160)),
            policy_start_date=day(),
            policy_duration_months=pick([-12, 0, 6, 12, 12, 12, 24, 24, 36]),
            vehicle_type=pick(VEHICLES),
            vehicle_power=pick([-200.0] + [rng.uniform(50, 350)] * 30),
            vehicle_age=rng.randrange(20),
            annual_mileage=rng.randrange(30000),
            coverage_type=pick(["basic", "full", "Full", "premium", "Basic"]),
            deductible_amount=0.1,
            annual_premium=pick([0.0, -900.0] + [rng.uniform(300, 2500)] * 30),
            inflation_index=rng.uniform(1, 1.2),
            economic_index=rng.uniform(0.9, 1.1),
        )
        for key in range(400)
    ]
    regions = [
        gappy(
            {"region": name},
            accident_rate_region=rng.uniform(0.03, 0.12),
            fraud_rate_region=rng.uniform(0.02, 0.08),
            average_repair_cost_region=rng.uniform(800, 3000),
            region_risk_index=rng.random(),
        )
        for name in REGIONS[:-2]
    ]
    claims = [claim(key) for key in range(800)]
    updates = [
        {
            "update_id": key,
            "changed_at": datetime(2026, 3, 4, tzinfo=UTC)
            + timedelta(hours=rng.randrange(0, 96, 23)),
        }
        | claim(hot(5, rng.randrange(700, 900)))
        for key in range(300)
    ]
    broker_policies = [
        gappy(
            {"policy_number": f"B{rng.randrange(150)}"},
            region=pick(REGIONS),
            age=rng.randrange(18, 90),
            vehicle_type=pick(VEHICLES),
            vehicle_year=pick(
                ["2010", "2020", "2031", "20l8", " 2015", "", "9" * 30, "0"]
            ),
            annual_mileage=rng.randrange(30000),
            premium=pick([0.0, 500.0, rng.uniform(300, 2500)]),
        )
        for _ in range(200)
    ]
    odd_dates = [
        "",
        "2025-02-30",
        "2025-3-01",
        "0000-01-01",
        "17/11/2023",
        "2025-01-01 ",
    ]
    broker_claims = [
        gappy(
            {},
            claim_id=rng.randrange(100),
            policy_no=hot(None, f"{pick('BBBb')}{rng.randrange(160)}"),
            incident_date=pick(odd_dates + [str(day())] * 20),
            claim_report_date=pick(odd_dates + [str(day())] * 20),
            claim_amount=rng.uniform(-500, 6000),
        )
        for _ in range(400)
    ]
    scored = []
    for key in rng.sample(range(2**60, 2**60 + 5000), 600):
        own_rate = (
            pick([0.0] + [rng.uniform(300, 2500)] * 20),
            rng.uniform(0, 0.8),
            rng.uniform(800, 4000),
        )
        premium, frequency, severity = hot((1000.0, 0.35, 2200.0), own_rate)
        claim_count = pick([-1, 0, 0, 0, 1, 2, 9])
        scored.append(
            gappy(
                {"book_policy_id": key},
                region=hot("North", pick(REGIONS)),
                age=rng.randrange(17, 100),
                **{
                    name: rng.random() < 0.25
                    for name in DECLARED_SCHEMAS["scored_portfolio"]
                    if name.startswith("vehicle")
                },
                premium=premium,
                number_of_claims=claim_count,
                total_claim_amount=claim_count * rng.uniform(0, 3000),
                fraud_label=int(rng.random() < 0.2),
                expected_claim_frequency=frequency,
                expected_claim_severity=severity,
                fraud_probability=hot(
                    0.5, pick([0.0, 1.0, 0.9, rng.random(), rng.random()])
                ),
            )
        )
    return {
        "customers": customers,
        "policies": policies,
        "claims": rng.sample(claims + claims[:30] + claims[3:4] * 400, 1230),
        "external_risk_factors": regions,
        "claim_updates": rng.sample(updates + updates[:20] + updates[3:4] * 150, 470),
        "csv_files": [],
        "broker_policies": broker_policies + broker_policies[:1] * 100,
        "broker_claims": broker_claims + [{"claim_id": 1, "claim_amount": 10.0}] * 200,
        "scored_portfolio": scored,
        "fraud_trees": TREES,
    }
