-- uses: current_text_rows
SELECT * FROM current_text_rows
