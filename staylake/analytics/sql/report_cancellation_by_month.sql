SELECT *, ({as_hundredths [100 * cancelled_bookings, total_bookings]})::DECIMAL(5, 2)
              AS cancellation_rate_pct
FROM (
    SELECT booking_month, sum(COLUMNS(['total_bookings', 'cancelled_bookings']))::BIGINT
    FROM mart_revenue
    GROUP BY booking_month
)
