-- uses: parsed_texts
SELECT * FROM parsed_texts WHERE file_name IS NOT NULL
