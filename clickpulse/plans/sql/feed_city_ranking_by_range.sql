-- with: range_city_counts
SELECT rank, events::VARCHAR AS value, city AS content FROM (
  SELECT row_number() OVER (ORDER BY events DESC, city DESC)::INTEGER AS rank, city, events
  FROM range_city_counts)
WHERE rank <= 5
