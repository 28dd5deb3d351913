"""Shared CTEs and SQL expression builders for the DuckDB reference queries."""

# Policies joined to their customer, region and claim aggregates, plus derived metrics.
POLICY_MASTER = """
policy_master AS (
    SELECT p.*, c.* EXCLUDE (customer_id), r.* EXCLUDE (region),
           coalesce(t.claims, 0) AS total_claims_per_policy,
           coalesce(t.total, 0) AS total_claim_amount_per_policy,
           coalesce(t.mean, 0) AS average_claim_amount_per_policy,
           coalesce(t.frauds, 0)::BIGINT AS fraud_count_per_policy,
           total_claim_amount_per_policy / nullif(annual_premium, 0) AS loss_ratio,
           policy_duration_months / 12e0 AS exposure_years,
           total_claims_per_policy / nullif(exposure_years, 0) AS claim_frequency
    FROM policies p
    LEFT JOIN customers c ON c.customer_id = p.customer_id
    LEFT JOIN external_risk_factors r ON r.region = c.region
    LEFT JOIN (
        SELECT policy_id, count(*) AS claims, sum(claim_amount) AS total, avg(claim_amount) AS mean,
               sum(fraud_label) AS frauds
        FROM claims GROUP BY policy_id
    ) t ON t.policy_id = p.policy_id
)"""

# Scored policies with their vehicle type, pricing columns and pure premium quartile.
PRICED_BOOK = """
unsegmented AS (
    SELECT *,
           CASE WHEN vehicle_type_city_car THEN 'city_car' WHEN vehicle_type_electric THEN 'electric'
                WHEN vehicle_type_sedan THEN 'sedan' WHEN vehicle_type_sports_car THEN 'sports_car'
                ELSE 'unknown' END AS vehicle_type,
           expected_claim_frequency * expected_claim_severity AS pure_premium,
           pure_premium / nullif(premium, 0) AS expected_loss_ratio,
           premium - pure_premium AS profit
    FROM scored_portfolio
),
priced AS (
    SELECT *,
           CASE WHEN pure_premium <= edges[1] THEN 'Low Risk' WHEN pure_premium <= edges[2] THEN 'Medium Risk'
                WHEN pure_premium <= edges[3] THEN 'High Risk' WHEN pure_premium > edges[3] THEN 'Very High Risk'
           END AS risk_segment
    FROM (SELECT *, (SELECT quantile_cont(pure_premium, [0.25, 0.5, 0.75]) FROM unsegmented) AS edges FROM unsegmented)
)"""

DISTINCT_CLAIMS = "(SELECT DISTINCT * FROM claims)"


def claim_master(claims: str = "claims") -> str:
    """Build a CTE that left joins `claims` to policies, customers and regions."""
    return f"""
claim_master AS (
    SELECT k.*, p.* EXCLUDE (policy_id), c.* EXCLUDE (customer_id), r.* EXCLUDE (region),
           claim_amount / nullif(annual_premium, 0) AS claim_to_premium_ratio,
           coalesce(claim_report_delay_days > 15, false)::INT AS delay_flag
    FROM {claims} k
    LEFT JOIN policies p ON p.policy_id = k.policy_id
    LEFT JOIN customers c ON c.customer_id = p.customer_id
    LEFT JOIN external_risk_factors r ON r.region = c.region
)"""


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation expression that returns null instead of NaN when undefined."""
    return f"nullif(corr({x}, {y}), 'NaN'::DOUBLE)"


def summary_statistics(column: str, prefix: str) -> str:
    return f"""
    count({column}) AS {prefix}count, avg({column}) AS {prefix}mean, stddev_samp({column}) AS {prefix}std,
    min({column}) AS {prefix}min, quantile_cont({column}, 0.25) AS {prefix}q1, median({column}) AS {prefix}median,
    quantile_cont({column}, 0.75) AS {prefix}q3, max({column}) AS {prefix}max"""


def indicators(levels_table: str, *columns: str) -> str:
    """One-hot encode `columns` into a single list, using the levels in `levels_table` and dropping each first level."""
    return " || ".join(
        f"""list_transform(
            (SELECT list_sort(list_distinct(coalesce(list(known.{name}), [])))[2:] FROM {levels_table} known),
            lambda level: ({name} IS NOT DISTINCT FROM level)::INT)"""
        for name in columns
    )


def box_plots(query: str, group_by: str, count_alias: str) -> str:
    """Build SQL for the box plot statistics of column `x` in `query`, grouped by `group_by`."""
    return f"""
SELECT {group_by}, count(*) AS {count_alias}, q1, median, q3,
       min(x) FILTER (fenced) AS whisker_low, max(x) FILTER (fenced) AS whisker_high,
       count(*) FILTER (NOT fenced) AS outliers
FROM (
    SELECT *, x BETWEEN q1 - 1.5e0 * (q3 - q1) AND q3 + 1.5e0 * (q3 - q1) AS fenced
    FROM ({query})
    JOIN (
        SELECT {group_by}, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
        FROM ({query}) GROUP BY ALL
    ) USING ({group_by})
    WHERE x IS NOT NULL
)
GROUP BY {group_by}, q1, median, q3"""


def histogram(
    query: str, group_by: str, num_bins: int, count_alias: str, extra: str = ""
) -> str:
    """Build SQL for a histogram of column `x` in `query` per group, with bin edges shared across groups."""
    return f"""
SELECT * FROM (
    WITH spanned AS (
        SELECT *, IF(min(x) OVER () = max(x) OVER (), 5e-1, 0) AS pad,
               min(x) OVER () - pad AS lo, max(x) OVER () + pad AS hi
        FROM ({query}) WHERE x IS NOT NULL AND {group_by} IS NOT NULL
    ),
    counted AS (
        SELECT {group_by}, least({num_bins} - 1, floor({num_bins} * (x - lo) / (hi - lo)))::INT AS bin, count(*) AS hits
        FROM spanned GROUP BY ALL
    ),
    all_bins AS (
        SELECT *, unnest(range({num_bins}))::INT AS bin
        FROM (SELECT {group_by}, lo, hi, count(*) AS total FROM spanned GROUP BY ALL)
    )
    SELECT {group_by}, bin, lo + bin * (hi - lo) / {num_bins} AS bin_start, coalesce(hits, 0) AS {count_alias} {extra}
    FROM all_bins LEFT JOIN counted USING ({group_by}, bin)
)"""


def histograms(table: str, bins_by_column: dict[str, int], count_alias: str) -> str:
    """Build SQL for one histogram per column in `bins_by_column`, each binned over its own range."""
    return " UNION ALL ".join(
        histogram(
            f"SELECT '{name}' AS measure, {name} AS x FROM {table}",
            "measure",
            num_bins,
            count_alias,
        )
        for name, num_bins in bins_by_column.items()
    )


def levels(table: str, dimension_alias: str, *dimensions: str) -> str:
    """Build a subquery that unpivots the `dimensions` columns of `table`, dropping null levels."""
    queries = (
        f"SELECT '{name}' AS {dimension_alias}, {name} AS level, * FROM {table}"
        for name in dimensions
    )
    return f"(SELECT * FROM ({' UNION ALL '.join(queries)}) WHERE level IS NOT NULL)"


def position(partition_by: str, order_by: str) -> str:
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by} NULLS LAST, level)::INT AS position"
