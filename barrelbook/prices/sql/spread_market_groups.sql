WITH RECURSIVE codes AS (
    SELECT market FROM settlements UNION SELECT market FROM trades
), legs AS (
    SELECT split_part(market, '/', 1) AS a, split_part(market, '/', 2) AS b
    FROM codes
    WHERE regexp_full_match(market, '[^/]+/[^/]+')
), links AS (
    SELECT a, b FROM legs UNION SELECT b, a FROM legs
), reach(market, other) AS (
    SELECT market, market
    FROM (SELECT market FROM codes WHERE market NOT LIKE '%/%' UNION SELECT a FROM links)
    UNION
    SELECT market, b FROM reach JOIN links ON other = a
)
SELECT market, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY market
