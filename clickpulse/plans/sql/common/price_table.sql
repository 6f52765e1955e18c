SELECT goods_id,
       CASE WHEN regexp_full_match(price, '[+-]?[0-9]+')
            THEN coalesce(TRY_CAST(price AS BIGINT), 0) ELSE 0 END AS price,
       price AS raw_price, write_seq, written_at
FROM goods_prices
QUALIFY row_number() OVER (PARTITION BY goods_id ORDER BY write_seq DESC) = 1
