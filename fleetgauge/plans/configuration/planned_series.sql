-- Each target and OID of the plan once.
SELECT DISTINCT target, oid, true AS planned FROM poll_plan_build
