SELECT u.target, u.ts, u.value AS used, t.ts AS total_ts, t.value AS total, used / nullif(total, 0) AS utilisation
FROM (SELECT * FROM reading_store_upsert WHERE oid = '1.3.6.1.4.1.32473.2.2.0') u
LEFT JOIN (SELECT * FROM reading_store_upsert WHERE oid = '1.3.6.1.4.1.32473.2.3.0') t
  ON t.target = u.target AND t.ts >= u.ts - INTERVAL 60 SECOND AND t.ts <= u.ts + INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY u.target, u.ts ORDER BY abs(epoch_us(t.ts) - epoch_us(u.ts)), t.ts) = 1
