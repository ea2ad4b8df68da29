WITH counts AS (
    SELECT target, oid, value_tag, ts, lpad(hex(arg_max(raw_value, sample_id)), 18, '0') AS digits,
           ('0x' || digits[1:16])::UBIGINT::HUGEINT * 256 + ('0x' || digits[17:18])::INT AS total
    FROM samples
    WHERE value_tag IN (65, 70) AND octet_length(raw_value) BETWEEN 1 AND 9
      AND target IS NOT NULL AND oid IS NOT NULL AND ts IS NOT NULL
    GROUP BY target, oid, value_tag, ts
), steps AS (
    SELECT *, lag(ts) OVER history AS previous_ts, total - lag(total) OVER history AS difference,
           if(value_tag = 65, difference & 4294967295, difference) AS increase
    FROM counts
    WINDOW history AS (PARTITION BY target, oid, value_tag ORDER BY ts)
)
SELECT target, oid, value_tag, ts, previous_ts,
       CASE WHEN increase >= 0 AND NOT EXISTS (
                SELECT 1 FROM reboot_detect b WHERE b.target = s.target AND boot_ts > s.previous_ts AND boot_ts <= s.ts)
            THEN increase::DOUBLE / ((epoch_us(ts) - epoch_us(previous_ts)) / 1e6) END AS rate_per_s
FROM steps s
WHERE previous_ts IS NOT NULL
