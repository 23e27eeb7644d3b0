-- One row per invalid value of a raw row that has its key.
SELECT *
FROM (
    SELECT feed, cells, column_name, cells[place] AS bad_value,
           regexp_replace(bad_value, '^[\s\v]+|[\s\v]+$', '', 'g') AS bare,
           CASE
               WHEN bad_value = '' AND column_name IN ('order_item_id', 'payment_sequential') THEN 'empty_key'
               WHEN coalesce(bad_value, '') = '' THEN NULL
               WHEN kind = 'int' THEN
                   if(regexp_full_match(bare, '[+-]?[0-9]+') AND try_cast(bare AS INTEGER) IS NOT NULL,
                      NULL, 'bad_integer')
               WHEN kind = 'dec' THEN
                   if(regexp_full_match(bare, '[+-]?([0-9]+\.?|[0-9]*\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND try_cast(bare AS DECIMAL(10, 2)) IS NOT NULL,
                      NULL, 'bad_decimal')
               WHEN kind = 'ts' THEN
                   if(regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?')
                      AND bare[1:4] <> '0000' AND bare[12:13] < '24'
                      AND try_cast(bare AS TIMESTAMP) IS NOT NULL,
                      NULL, 'bad_timestamp')
               WHEN length(bad_value) > try_cast(kind AS INTEGER) THEN 'too_long'
           END AS reason
    FROM all_raw_rows
    JOIN feed_columns USING (feed)
    WHERE keyed
)
WHERE reason IS NOT NULL
