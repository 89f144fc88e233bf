-- Counts every subset of every incident's items, without any pruning.
WITH baskets AS (
    SELECT 'attack_source=' || nullif(attack_source, '') AS a, 'attack_type=' || nullif(attack_type, '') AS b,
           'country=' || nullif(country, '') AS c, 'defense_mechanism=' || nullif(defense_mechanism, '') AS d,
           'target_industry=' || nullif(target_industry, '') AS e,
           'vulnerability_type=' || nullif(vulnerability_type, '') AS f
    FROM incidents
), subsets AS (
    SELECT a, b, c, d, e, f, 6 - bit_count(grouping(a, b, c, d, e, f)) AS size, count(*) AS n
    FROM baskets
    GROUP BY CUBE (a, b, c, d, e, f)
    HAVING 200 * count(*) >= (SELECT count(*) FROM incidents)
), itemsets AS (
    SELECT [item FOR item IN [a, b, c, d, e, f] IF item IS NOT NULL] AS items, n
    FROM subsets
    WHERE len(items) = size
), splits AS (
    SELECT [item FOR item IN items IF item <> consequent] AS rest, consequent, n
    FROM (SELECT *, unnest(items) AS consequent FROM itemsets WHERE len(items) >= 2)
)
SELECT array_to_string(rest, '; ') AS antecedent, consequent, splits.n AS incident_count,
       splits.n / given.n AS confidence,
       confidence / (implied.n / (SELECT count(*) FROM incidents)) AS lift
FROM splits
JOIN itemsets AS given ON given.items = rest
JOIN itemsets AS implied ON implied.items = [consequent]
WHERE 2 * splits.n >= given.n
