-- Freight cost in 50 equal-width bins.
, f AS (SELECT CAST(FreightCost AS DOUBLE) AS v FROM sales_view WHERE FreightCost IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi FROM f),
bins AS (SELECT b AS bin FROM s, range(1, CASE WHEN s.lo = s.hi THEN 2 ELSE 51 END) t(b) WHERE s.lo IS NOT NULL),
edges AS (SELECT bin, CASE WHEN lo = hi THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 50.0) END AS low,
                 CASE WHEN lo = hi THEN hi ELSE lo + bin * ((hi - lo) / 50.0) END AS high FROM bins, s)
SELECT CAST(bin AS INTEGER) AS bin, low, high,
       (SELECT count(*) FROM f WHERE (f.v >= edges.low AND f.v < edges.high) OR (edges.bin = 50 AND f.v = (SELECT hi FROM s))
                                   OR ((SELECT lo FROM s) = (SELECT hi FROM s))) AS count
FROM edges ORDER BY bin
