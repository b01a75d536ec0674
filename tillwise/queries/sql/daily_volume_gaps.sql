WITH busy AS (
    SELECT invoice_at::DATE AS day, dayname(day) AS day_name, count(*) AS lines
    FROM fact_sales_line
    WHERE revenue_eligible AND quantity > 0
    GROUP BY ALL
), usual AS (
    SELECT day, day_name,
           median(lines) OVER (PARTITION BY day_name ORDER BY day ROWS 11 PRECEDING) AS usual_lines
    FROM busy
    QUALIFY 2 * count(*) OVER (PARTITION BY day_name)
            > (SELECT count(DISTINCT date_trunc('week', day)) FROM busy)
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS full_date
    FROM (SELECT invoice_at::DATE AS day FROM fact_sales_line UNION SELECT full_date FROM dim_date)
)
SELECT strftime(full_date, '%Y%m%d')::BIGINT AS date_key, full_date, usual.day_name,
       coalesce(busy.lines, 0) AS purchase_lines, usual_lines,
       full_date IN (SELECT full_date FROM dim_date) AS in_calendar
FROM days
ASOF JOIN usual ON dayname(full_date) = usual.day_name AND full_date > usual.day
LEFT JOIN busy ON busy.day = full_date
WHERE coalesce(busy.lines, 0) < 0.25 * usual_lines
