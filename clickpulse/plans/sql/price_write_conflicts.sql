SELECT goods_id, writes, distinct_prices, winning_seq, winning_price, same_time FROM (
  SELECT goods_id,
         count(*) OVER w AS writes,
         count(DISTINCT price) OVER w AS distinct_prices,
         write_seq AS winning_seq, price AS winning_price,
         (count(*) FILTER (WHERE written_at = w_at) OVER w) > 1 AS same_time,
         row_number() OVER (PARTITION BY goods_id ORDER BY write_seq DESC) AS rn
  FROM (SELECT *, last_value(written_at) OVER (PARTITION BY goods_id ORDER BY write_seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS w_at
        FROM goods_prices)
  WINDOW w AS (PARTITION BY goods_id))
WHERE rn = 1 AND writes >= 2
