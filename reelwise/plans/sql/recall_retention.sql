SELECT *
FROM recall_cells
WHERE col_family NOT IN ('als', 'content', 'online')
    OR written_at > TIMESTAMPTZ '2024-01-02 00:00:00+00'
