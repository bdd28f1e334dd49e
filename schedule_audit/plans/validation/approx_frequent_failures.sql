SELECT member_id, rule_no, count(*) AS estimated_failures,
    (sum(count(*)) OVER ())::BIGINT AS total_failures
FROM {{building_failures}}
GROUP BY member_id, rule_no
QUALIFY estimated_failures * 200 >= total_failures
