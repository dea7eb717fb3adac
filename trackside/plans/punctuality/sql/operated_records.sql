-- uses: current_records
SELECT *, trains_planned - trains_cancelled AS ran
FROM current_records
WHERE ran > 0 AND late_arrivals BETWEEN 0 AND ran
