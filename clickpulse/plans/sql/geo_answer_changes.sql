-- with: geo_usable, geo_table
SELECT u.ip, u.answers, u.cities, g.city AS final_city
FROM (SELECT ip, count(*)::BIGINT AS answers, count(DISTINCT city)::BIGINT AS cities
      FROM geo_usable GROUP BY ip HAVING count(DISTINCT city) >= 2) u
LEFT JOIN geo_table g ON u.ip = g.ip
