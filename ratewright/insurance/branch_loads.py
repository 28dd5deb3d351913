"""Schemas, parsing and validation for the claim and policy files sent by branch offices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ratewright.functions.parsing import parse_strict
from ratewright.operators.joins import union_all
from ratewright.sources import aliases, schemas
from ratewright.sources.branch_files import Delivery
from ratewright.sources.scratch import small_table

LINE_KEY_COLUMNS = ("file_name", "line_no")

# Branch claim files have no initial estimate and must use the exact column names.
CLAIM_COLUMNS = {
    name: data_type
    for name, data_type in schemas.CLAIMS.items()
    if name != "reported_claim_amount"
}

POLICY_COLUMNS = {
    name: schemas.POLICIES[name]
    for name in (
        "policy_id",
        "customer_id",
        "policy_start_date",
        "vehicle_type",
        "vehicle_power",
        "vehicle_age",
        "annual_premium",
    )
}
POLICY_COLUMN_ALIASES = {name: aliases.get_aliases(name) for name in POLICY_COLUMNS}
REQUIRED_POLICY_COLUMNS = ("policy_id", "annual_premium")


def parse_claims(delivery: Delivery) -> DataFrame:
    """Parse claim lines and set `status`: 'ok' with typed values, or 'bad_fields' or 'bad_value' with `raw_line`."""
    lines_df = delivery.fields({name: [name] for name in CLAIM_COLUMNS})
    typed_columns = {
        f"typed_{name}": parse_strict(col(name), data_type)
        for name, data_type in CLAIM_COLUMNS.items()
    }
    parse_failed_sql = " OR ".join(
        f"({name} IS NOT NULL AND typed_{name} IS NULL)" for name in CLAIM_COLUMNS
    )
    status_sql = f"CASE WHEN NOT fits_header THEN 'bad_fields' WHEN {parse_failed_sql} THEN 'bad_value' ELSE 'ok' END"
    parsed_df = lines_df.withColumns(typed_columns).withColumn(
        "status", expr(status_sql)
    )
    return parsed_df.selectExpr(
        *LINE_KEY_COLUMNS,
        "status",
        *[f"IF(status = 'ok', typed_{name}, NULL) AS {name}" for name in CLAIM_COLUMNS],
        "IF(status = 'ok', NULL, raw_line) AS raw_line",
    )


def parse_policies(delivery: Delivery) -> DataFrame:
    """Parse the lines of accepted policy files and set `status` to 'ok' or 'bad_fields'. Invalid values become null."""
    lines_df = delivery.fields(POLICY_COLUMN_ALIASES, REQUIRED_POLICY_COLUMNS)
    return lines_df.select(
        *LINE_KEY_COLUMNS,
        expr("IF(fits_header, 'ok', 'bad_fields') AS status"),
        *[
            parse_strict(col(name), data_type).alias(name)
            for name, data_type in POLICY_COLUMNS.items()
        ],
        expr("IF(fits_header, NULL, raw_line) AS raw_line"),
    )


def refused_policy_files(delivery: Delivery) -> DataFrame:
    """Return one row per policy file and missing required column, with the aliases that were tried."""
    layouts_df = delivery.layouts(POLICY_COLUMN_ALIASES)
    return union_all(
        *[
            layouts_df.filter(f"at_{name} IS NULL").select(
                "file_name",
                lit(name).alias("missing_column"),
                lit(list(POLICY_COLUMN_ALIASES[name])).alias("names_tried"),
            )
            for name in REQUIRED_POLICY_COLUMNS
        ]
    )


def list_skipped_files(delivery: Delivery) -> DataFrame:
    """Return one row per file that was skipped only because its name marks it as hidden."""
    return small_table(
        delivery.files.sparkSession, zip(delivery.hidden), "file_name string"
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("status = 'ok'").drop("status", "raw_line")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("status != 'ok'").select(
        *LINE_KEY_COLUMNS, "status", "raw_line"
    )
