WITH uptimes AS (
    SELECT target, ts, arg_max(int_value, sample_id) & 4294967295 AS ticks
    FROM samples
    WHERE oid = '1.3.6.1.4.1.32473.1.1.0' AND value_tag = 67
      AND target IS NOT NULL AND ts IS NOT NULL AND int_value IS NOT NULL
    GROUP BY target, ts
)
SELECT target, ts, lag(ts) OVER history AS previous_ts, lag(ticks) OVER history AS previous_ticks, ticks,
       if(previous_ticks + (epoch_us(ts) - epoch_us(previous_ts)) // 10000 >= 4294967296 - 6000, 'wrap', 'reboot')
           AS kind,
       if(kind = 'reboot', ts - to_microseconds(ticks * 10000), NULL) AS boot_ts
FROM uptimes
WINDOW history AS (PARTITION BY target ORDER BY ts)
QUALIFY ticks < previous_ticks
