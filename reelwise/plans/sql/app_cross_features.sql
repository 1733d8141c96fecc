SELECT feature, count(*) AS view_count, count(*) FILTER (label = '1') AS download_count
FROM (SELECT label, unnest(crosses) AS feature FROM crossed_views)
WHERE feature IS NOT NULL
GROUP BY feature
