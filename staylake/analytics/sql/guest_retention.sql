WITH cohorts AS (
    SELECT guest_id, min(check_in) AS first_stay, strftime(first_stay, '%Y-%m') AS cohort_month
    FROM current_stays
    WHERE guest_id IS NOT NULL
    GROUP BY guest_id
), months AS (
    SELECT cohort_month, count(*) AS members, unnest(generate_series(
        0, datediff('month', min(first_stay), (
            SELECT max(check_in) FROM current_stays WHERE guest_id IS NOT NULL
        ))
    ))::INT AS months_since
    FROM cohorts
    GROUP BY cohort_month
), visits AS (
    SELECT *, datediff('month', first_stay, check_in) AS months_since
    FROM current_stays JOIN cohorts USING (guest_id)
)
SELECT cohort_month, months.months_since, count(DISTINCT guest_id) AS guests,
       count(guest_id) AS stays, coalesce(sum(total_price_usd), 0)::DECIMAL(20, 2) AS revenue_usd,
       100 * guests / any_value(members) AS retention_pct
FROM months LEFT JOIN visits USING (cohort_month, months_since)
GROUP BY cohort_month, months.months_since
