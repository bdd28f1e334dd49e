WITH timeline AS {{asset_timeline}},
sides AS (
    SELECT own.as_of, own.member_id, 'closing' AS side, own.worth, other.worth AS other_worth,
        own.member_id IS DISTINCT FROM other.member_id AND other.row_id IS NOT NULL AS moved
    FROM timeline own
    LEFT JOIN timeline other ON other.asset_id = own.asset_id AND other.as_of = own.previous_run
    WHERE own.previous_run IS NOT NULL
    UNION ALL
    SELECT own.next_run, own.member_id, 'opening', own.worth, other.worth,
        own.member_id IS DISTINCT FROM other.member_id AND other.row_id IS NOT NULL
    FROM timeline own
    LEFT JOIN timeline other ON other.asset_id = own.asset_id AND other.as_of = own.next_run
    WHERE own.next_run IS NOT NULL
), sums AS (
    SELECT as_of, member_id,
        sum(worth) FILTER (side = 'opening') AS opening_value,
        sum(worth) FILTER (side = 'closing' AND other_worth IS NULL) AS added_value,
        sum(worth) FILTER (side = 'opening' AND other_worth IS NULL) AS removed_value,
        sum(worth) FILTER (side = 'closing' AND moved) AS transferred_in,
        sum(worth) FILTER (side = 'opening' AND moved) AS transferred_out,
        sum(worth - other_worth) FILTER (side = 'closing' AND NOT moved) AS revalued_by,
        sum(worth) FILTER (side = 'closing') AS closing_value
    FROM sides GROUP BY ALL
)
SELECT as_of, member_id, coalesce(COLUMNS(* EXCLUDE (as_of, member_id)), 0)::DECIMAL(28, 2)
FROM sums
