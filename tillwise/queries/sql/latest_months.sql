-- uses: monthly_kpis
SELECT * FROM monthly_kpis ORDER BY month DESC LIMIT 5
