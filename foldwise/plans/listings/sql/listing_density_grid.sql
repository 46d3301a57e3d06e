SELECT least(floor((x + 74020000) / 850), 199)::INT AS cell_x, least(floor((y - 40640000) / 1100), 199)::INT AS cell_y,
    count(*) AS n, log10(count(*)) AS log_n
FROM (SELECT round(longitude * 1e6) AS x, round(latitude * 1e6) AS y FROM listings)
WHERE x BETWEEN -74020000 AND -73850000 AND y BETWEEN 40640000 AND 40860000
GROUP BY cell_x, cell_y
