SELECT seen.asset_id, seen.as_of AS last_seen, min(later.as_of) AS back_on,
    (min(later.run_no) - seen.run_no - 1)::INTEGER AS runs_missed,
    seen.member_id, seen.worth::DECIMAL(28, 2) AS insurable_value
FROM {{asset_timeline}} seen
JOIN {{asset_timeline}} later ON later.asset_id = seen.asset_id AND later.as_of > seen.as_of
GROUP BY seen.asset_id, seen.as_of, seen.run_no, seen.member_id, seen.worth
HAVING runs_missed > 0
