SELECT trim(mls_number) AS mls_number, count(DISTINCT (region_type, region_name)) AS regions
FROM portal_export GROUP BY 1 HAVING count(DISTINCT (region_type, region_name)) > 1
