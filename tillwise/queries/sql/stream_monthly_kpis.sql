-- uses: monthly_kpis
SELECT * FROM monthly_kpis
