-- The region of each listed state, and whether it also applies to sellers.
SELECT region, state, state NOT IN ('MS', 'DF', 'AM', 'PA') AS for_sellers
FROM (
    SELECT region, unnest(states) AS state
    FROM (VALUES
        ('Southeast', ['SP', 'RJ', 'MG', 'ES']),
        ('South', ['PR', 'SC', 'RS']),
        ('Northeast', ['BA', 'CE', 'PE']),
        ('Central-West', ['GO', 'MT', 'MS', 'DF']),
        ('North', ['AM', 'PA'])
    ) AS regions(region, states)
)
