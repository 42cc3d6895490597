-- uses: surviving_lines
SELECT DISTINCT country_norm AS country_name, coalesce(region_name, 'Other') AS region,
       (country_norm = 'United Kingdom') IS TRUE AS is_uk
FROM surviving_lines
LEFT JOIN country_regions ON country_norm = country_regions.country_name
