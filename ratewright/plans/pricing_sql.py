"""DuckDB reference queries for the pricing jobs that run on a scored book."""

from ratewright.plans import shared_sql as sql

BUSINESS_IMPACT_REPORT = f"""
WITH {sql.PRICED_BOOK}
SELECT coalesce(sum(premium), 0) AS total_premium, coalesce(sum(pure_premium), 0) AS total_expected_loss,
       coalesce(sum(profit), 0) AS total_profit, avg(profit) AS avg_profit,
       IF(total_premium > 0, total_expected_loss / total_premium, NULL) AS loss_ratio,
       coalesce(sum(total_claim_amount) FILTER (fraud_probability >= 0.5), 0) AS fraud_savings,
       fraud_savings / 200000 AS fraud_roi,
       coalesce(sum(raised), 0) AS new_premium, coalesce(sum(raised - pure_premium), 0) AS new_profit,
       IF(new_premium > 0, total_expected_loss / new_premium, NULL) AS new_loss_ratio
FROM (SELECT *, IF(risk_segment LIKE '%High Risk', premium * 1.1, premium) AS raised FROM priced)"""

POLICY_RISK_SEGMENTS = f"""
WITH {sql.PRICED_BOOK} SELECT book_policy_id, pure_premium, expected_loss_ratio, profit, risk_segment FROM priced"""

SEGMENT_PROFITABILITY = f"""
WITH {sql.PRICED_BOOK}
SELECT risk_segment, count(book_policy_id) AS policy_count, avg(premium) AS avg_premium,
       avg(pure_premium) AS avg_expected_loss, avg(profit) AS avg_profit, avg(expected_loss_ratio) AS avg_loss_ratio
FROM (VALUES ('Low Risk'), ('Medium Risk'), ('High Risk'), ('Very High Risk')) segments(risk_segment)
LEFT JOIN priced USING (risk_segment)
GROUP BY risk_segment"""

PURE_PREMIUM_BY_GROUP = f"""
WITH {sql.PRICED_BOOK}
SELECT dimension, level, count(pure_premium) AS policy_count, avg(pure_premium) AS avg_pure_premium,
       {sql.position("dimension", "avg(pure_premium)")}
FROM {sql.levels("priced", "dimension", "region", "vehicle_type")}
GROUP BY dimension, level"""

PRICING_HISTOGRAMS = f"""
WITH {sql.PRICED_BOOK}
{sql.histograms("priced", {"premium": 30, "pure_premium": 30, "expected_loss_ratio": 30}, "policy_count")}"""

PRICING_VALIDATION = f"""
WITH {sql.PRICED_BOOK}
SELECT count(*) AS policy_count, avg(abs(pure_premium - total_claim_amount)) AS mae,
       sqrt(avg((pure_premium - total_claim_amount) ^ 2)) AS rmse,
       {sql.pearson("pure_premium", "total_claim_amount")} AS correlation,
       greatest(max(pure_premium), max(total_claim_amount)) AS max_loss
FROM priced WHERE pure_premium IS NOT NULL AND total_claim_amount IS NOT NULL"""

FRAUD_SAVINGS_BY_SIGNAL = " UNION ALL ".join(
    f"""SELECT '{signal}' AS signal, count(*) AS flagged_policies,
               coalesce(sum(total_claim_amount), 0) AS fraud_savings, fraud_savings / 200000 AS roi
        FROM scored_portfolio WHERE {predicate}"""
    for signal, predicate in (
        ("probability", "fraud_probability >= 0.5"),
        ("prediction", "trunc(fraud_probability) = 1"),
        ("observed", "fraud_label > 0"),
    )
)

PREMIUM_ADJUSTMENT_SWEEP = f"""
WITH {sql.PRICED_BOOK}
SELECT adjustment_pct::INT AS adjustment_pct, totals.*
FROM range(-20, 21) scenarios(adjustment_pct), LATERAL (
    SELECT coalesce(sum(changed), 0) AS new_premium, coalesce(sum(profit), 0) AS base_profit,
           coalesce(sum(changed - pure_premium), 0) AS new_profit,
           IF(sum(premium) > 0, coalesce(sum(pure_premium), 0) / sum(premium), NULL) AS base_loss_ratio,
           IF(sum(changed) > 0, coalesce(sum(pure_premium), 0) / sum(changed), NULL) AS new_loss_ratio
    FROM (SELECT *, premium * (1 + adjustment_pct / 100) AS changed FROM unsegmented)
) totals"""

SEVERITY_STRESS_HISTOGRAMS = sql.histogram(
    """SELECT multiplier_pct, expected_claim_frequency * expected_claim_severity * (multiplier_pct / 100) AS x
       FROM (SELECT *, unnest(range(80, 151, 5))::INT AS multiplier_pct FROM scored_portfolio)""",
    "multiplier_pct",
    30,
    "policy_count",
)
