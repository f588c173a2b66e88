SELECT file_id, max(cell_no) AS cell_no, stripped AS name
FROM csv_cells
WHERE record_no = 0
GROUP BY ALL
