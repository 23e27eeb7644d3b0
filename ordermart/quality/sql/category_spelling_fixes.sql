SELECT category_name_pt, product_category_name AS suggested_name, product_category_name_english AS category_name_en,
       levenshtein(plain, known)::INTEGER AS typos, product_count
FROM (
    SELECT category_name_pt, trim(regexp_replace(lower(category_name_pt), '[ _-]+', ' ', 'g')) AS plain,
           count(*) AS product_count
    FROM product_rows
    WHERE category_name_pt <> ''
      AND category_name_pt NOT IN (SELECT product_category_name FROM stage_category_translation)
    GROUP BY ALL
)
JOIN (
    SELECT *, trim(regexp_replace(lower(product_category_name), '[ _-]+', ' ', 'g')) AS known
    FROM stage_category_translation
) ON levenshtein(plain, known) <= 1
WHERE product_category_name_english IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category_name_pt ORDER BY typos, suggested_name) = 1
