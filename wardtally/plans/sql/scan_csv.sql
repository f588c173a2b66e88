SELECT file_id, record.record_no, cell_no, header.cell AS name, record.cell
FROM csv_cells AS record
LEFT JOIN (SELECT * FROM csv_cells WHERE record_no = 0) AS header USING (file_id, cell_no)
WHERE record.record_no > 0
