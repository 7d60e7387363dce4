-- Support and confidence from Electronics to every other English category, zeros kept.
WITH numbered AS (
    SELECT row_number() OVER () AS oid, items FROM enriched_orders
), held AS (
    SELECT DISTINCT i.oid, l.english AS category
    FROM (SELECT oid, unnest(items) AS it FROM numbered) i
    JOIN label_names l ON l.kind = 'category' AND l.label = i.it.major_category
), withfocus AS (
    SELECT b.category, count(*) AS both_orders
    FROM held a JOIN held b ON a.oid = b.oid
    WHERE a.category = 'Electronics' GROUP BY 1
), focus AS (
    SELECT count(*) AS f FROM held WHERE category = 'Electronics'
), total AS (
    SELECT count(*) AS n FROM enriched_orders
)
SELECT c.english AS Category,
       CASE WHEN t.n > 0 THEN CAST(coalesce(w.both_orders, 0) AS DOUBLE) / t.n ELSE 0.0 END AS Support,
       CASE WHEN f.f > 0 THEN CAST(coalesce(w.both_orders, 0) AS DOUBLE) / f.f ELSE 0.0 END AS Confidence
FROM label_names c CROSS JOIN total t CROSS JOIN focus f
LEFT JOIN withfocus w ON w.category = c.english
WHERE c.kind = 'category' AND c.english <> 'Electronics'
