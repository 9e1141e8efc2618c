-- uses: lockstep_pairs
WITH RECURSIVE links(ip, partner) AS (
    SELECT unnest([ip_a, ip_b]), unnest([ip_b, ip_a]) FROM lockstep_pairs
), reachable(ip, other) AS (
    SELECT ip, ip FROM links
    UNION
    SELECT r.ip, partner FROM reachable r JOIN links l ON l.ip = r.other
)
SELECT
    ip,
    min(other) AS botnet,
    count(*) AS botnet_size,
    (SELECT count(*) FROM links l WHERE l.ip = r.ip) AS partners
FROM reachable r
GROUP BY ip
