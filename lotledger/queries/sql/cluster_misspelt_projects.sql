SELECT project_key, cluster_key, count(*) OVER (PARTITION BY cluster_key) AS cluster_size
FROM keyed_projects
JOIN (
    WITH RECURSIVE spellings AS (
        SELECT member_key, min(project_key) AS node FROM keyed_projects GROUP BY member_key
    ), links AS (
        SELECT a.member_key, a.node, b.node AS other
        FROM spellings a
        JOIN spellings b ON list_select(a.member_key, [1, 3, 4, 5]) = list_select(b.member_key, [1, 3, 4, 5])
        WHERE levenshtein(a.member_key[2], b.member_key[2]) <= 1
    ), reachable AS (
        SELECT member_key, other FROM links
        UNION
        SELECT r.member_key, l.other FROM reachable r JOIN links l ON l.node = r.other
    )
    SELECT member_key, min(other) AS cluster_key FROM reachable GROUP BY member_key
) USING (member_key)
QUALIFY cluster_size > 1
