-- uses: cleaned_deliveries
SELECT
    make_timestamp(epoch_us(registrado))::DATE AS entry_day,
    carrera,
    count(*) FILTER (NOT is_late) AS on_time,
    count(*) FILTER (is_late) AS late,
    count(*) FILTER (dropped AND NOT is_late) AS dropout_notices
FROM cleaned_deliveries
WHERE registrado IS NOT NULL
GROUP BY ALL
