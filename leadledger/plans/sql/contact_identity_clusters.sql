-- The ids that duplicates connect, found by following every link.
-- uses: contact_groups
WITH RECURSIVE named AS (FROM contact_groups WHERE id IS NOT NULL),
links AS (
    SELECT DISTINCT one.id AS here, other.id AS there
    FROM named AS one JOIN named AS other USING (kept_row_pos)
),
reachable(id, member) AS (
    SELECT id, id FROM named
    UNION SELECT id, there FROM reachable JOIN links ON member = here
),
earliest AS (SELECT id AS member, min(row_pos) AS row_pos FROM named GROUP BY id)
SELECT id, arg_min(member, row_pos) AS cluster_id, count(*) AS cluster_size
FROM reachable JOIN earliest USING (member)
GROUP BY id
