WITH rules (verdict, host, path) AS (
    VALUES
        ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'),
        ('block', 'com', '/de/')
),
wildcards (pattern, regex) AS (
    SELECT '^' || word || '^', '(^|[^a-z0-9])' || word || '($|[^a-z0-9])'
    FROM unnest(['casino', 'free-bets', 'cheap-pills', 'porn']) AS words (word)
    UNION ALL
    VALUES
        ('||adult-', '^([^/?]*\.)?adult-'),
        ('||spam-', '^([^/?]*\.)?spam-'),
        ('||ads^', '^([^/?]*\.)?ads($|[^a-z0-9])'),
        ('/banner/*.gif|', '/banner/.*\.gif$')
),
addresses AS (
    SELECT
        page_id,
        if(contains(url, '://'), split_part(url[strpos(url, '://') + 3:], '#', 1), '') AS address,
        translate(
            split_part(split_part(address, '?', 1), '/', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        split_part(address, '?', 1)[length(host) + 1:] AS path
    FROM pages
)
SELECT
    page_id, addresses.host, addresses.path,
    rules.host || rules.path AS rule,
    coalesce(rules.verdict, if(regex IS NULL, 'allow', 'block')) AS verdict,
    if(rule IS NULL, wildcards.pattern, NULL) AS pattern
FROM addresses
LEFT JOIN rules
    ON ends_with('.' || addresses.host, '.' || rules.host)
    AND starts_with(addresses.path, rules.path)
LEFT JOIN wildcards ON regexp_matches(address, regex, 'is')
QUALIFY row_number() OVER (
    PARTITION BY page_id
    ORDER BY length(rule) DESC, length(wildcards.pattern) DESC, wildcards.pattern DESC
) = 1
