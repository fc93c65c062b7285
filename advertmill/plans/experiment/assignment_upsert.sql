-- The stored assignments, and those of first-time visitors.
-- uses: proposed_arms
SELECT *, false AS is_new FROM assignments
UNION ALL
SELECT visitor_id, proposed_group, ts, true FROM proposed_arms ANTI JOIN assignments USING (visitor_id)
WHERE visitor_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY ts, visit_id) = 1
