WITH RECURSIVE linked AS (
    SELECT a.target, b.target AS other
    FROM reboot_detect a JOIN reboot_detect b
      ON a.target != b.target AND b.boot_ts BETWEEN a.boot_ts - INTERVAL 30 SECOND AND a.boot_ts + INTERVAL 30 SECOND
    GROUP BY a.target, b.target
    HAVING count(DISTINCT a.ts) >= 2 AND count(DISTINCT b.ts) >= 2
), reach AS (
    SELECT target, target AS reached FROM linked
    UNION
    SELECT r.target, other FROM reach r JOIN linked l ON l.target = reached
)
SELECT target, (SELECT count(*) FROM linked l WHERE l.target = reach.target) AS links,
       min(reached) AS group_target, count(*) AS group_size
FROM reach
GROUP BY target
