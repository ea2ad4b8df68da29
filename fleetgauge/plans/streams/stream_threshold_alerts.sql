-- Each cool reading ends a spell, and a spell holds at most one alert.
WITH spells AS (
    SELECT *, count(*) FILTER (value <= 60) OVER (PARTITION BY target ORDER BY ts DESC, sample_id DESC) AS spell
    FROM on_time_values
    WHERE oid = '1.3.6.1.4.1.32473.3.1.0'
)
SELECT first(sample_id ORDER BY ts, sample_id) FILTER (value >= 65) AS sample_id, target,
       min(ts) FILTER (value >= 65) AS opened_ts, min(ts) FILTER (value <= 60) AS closed_ts, max(value) AS peak
FROM spells
GROUP BY target, spell
HAVING peak >= 65
