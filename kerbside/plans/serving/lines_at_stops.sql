-- Each scheduled stop and line with the destination to show when no bus names one.
SELECT stop_id, line_id, b.line_label, bool_or(is_terminus) AS is_terminus,
    coalesce(name_a, name_b, '') AS headsign
FROM catalog_bootstrap b JOIN catalog_lines_dim USING (line_id)
GROUP BY ALL
