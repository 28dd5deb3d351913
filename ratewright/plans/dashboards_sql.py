"""DuckDB reference queries for the dashboard datasets with their default filters."""

from ratewright.plans import shared_sql as sql

_VIEW_CTES = f"""
{sql.PRICED_BOOK},
measured AS (
    SELECT *,
           (SELECT count(DISTINCT expected_loss_ratio) >= 3 FROM unsegmented) AS by_ratio,
           (SELECT count(DISTINCT pure_premium) >= 3 FROM unsegmented) AS by_premium
    FROM unsegmented
),
ranked AS (
    SELECT *, IF(by_ratio, expected_loss_ratio, pure_premium) AS measure,
           3 * (row_number() OVER (ORDER BY measure NULLS LAST, book_policy_id) - 1)
               // greatest(count(measure) OVER () - 1, 1) AS third
    FROM measured
),
shown AS (
    SELECT book_policy_id, region, age, vehicle_type, premium AS annual_premium, pure_premium, expected_loss_ratio,
           fraud_label AS fraud_flag,
           CASE WHEN NOT (by_ratio OR by_premium) THEN 'Medium' WHEN measure IS NULL THEN NULL
                WHEN third = 0 THEN 'Low' WHEN third = 1 THEN 'Medium' ELSE 'High' END AS risk_segment
    FROM ranked
),
selected AS (SELECT * FROM shown WHERE region IS NOT NULL AND age IS NOT NULL AND risk_segment IS NOT NULL)"""

_KPI_AGGREGATES = """
    count(*) AS policy_count, avg(annual_premium) AS avg_premium, avg(pure_premium) AS avg_pure_premium,
    IF(sum(annual_premium) > 0, coalesce(sum(pure_premium), 0) / sum(annual_premium), NULL) AS portfolio_loss_ratio,
    coalesce(sum(annual_premium), 0) - coalesce(sum(pure_premium), 0) AS total_expected_profit"""

PRICING_DASHBOARD_REFRESH = (
    f"WITH {_VIEW_CTES} SELECT {_KPI_AGGREGATES} FROM selected HAVING count(*) > 0"
)

PORTFOLIO_MONITOR_REFRESH = f"""
WITH {sql.PRICED_BOOK},
box AS ({sql.box_plots("SELECT 0 AS book, fraud_probability AS x FROM scored_portfolio", "book", "scored")}),
totals AS (
    SELECT count(*) AS policy_count, coalesce(sum(premium), 0) AS total_premium,
           coalesce(sum(pure_premium), 0) AS total_pure_premium, avg(coalesce(expected_loss_ratio, 0)) AS avg_loss_ratio
    FROM unsegmented
)
SELECT totals.*, q1, median, q3, whisker_low, whisker_high, coalesce(outliers, 0) AS outliers
FROM totals LEFT JOIN box ON book = 0"""

DASHBOARD_TABLE = f"WITH {_VIEW_CTES} SELECT * FROM shown"

DASHBOARD_FILTER_OPTIONS = f"""
WITH {_VIEW_CTES}
SELECT filter_name, level AS choice, {sql.position("filter_name", "level")}
FROM {sql.levels("shown", "filter_name", "region", "vehicle_type", "risk_segment")} GROUP BY filter_name, level
UNION ALL SELECT 'age_min', min(age)::VARCHAR, 1 FROM shown HAVING count(age) > 0
UNION ALL SELECT 'age_max', max(age)::VARCHAR, 1 FROM shown HAVING count(age) > 0"""

DASHBOARD_FILTERED_EXPORT = f"""
WITH {_VIEW_CTES}
SELECT * FROM selected
WHERE vehicle_type IN ('sedan', 'sports_car') AND age BETWEEN 25 AND 60 AND risk_segment IN ('Medium', 'High')"""

DASHBOARD_GROUP_MEANS = f"""
WITH {_VIEW_CTES}
SELECT dimension, level, count(*) AS policy_count, avg(annual_premium) AS avg_premium,
       avg(expected_loss_ratio) AS avg_loss_ratio, avg(fraud_flag) AS fraud_rate
FROM {sql.levels("selected", "dimension", "region", "vehicle_type", "risk_segment")}
GROUP BY dimension, level"""

DASHBOARD_BOX_STATS = f"""
WITH {_VIEW_CTES} {sql.box_plots("SELECT vehicle_type, pure_premium AS x FROM selected", "vehicle_type", "policy_count")}"""

DASHBOARD_LOSS_HISTOGRAM = sql.histogram(
    "SELECT fraud_label, total_claim_amount AS x FROM scored_portfolio",
    "fraud_label",
    40,
    "policy_count",
)

DASHBOARD_KPI_CUBE = f"""
WITH {_VIEW_CTES}
SELECT region, vehicle_type, risk_segment, {_KPI_AGGREGATES}
FROM selected GROUP BY CUBE (region, vehicle_type, risk_segment) HAVING count(*) > 0"""
